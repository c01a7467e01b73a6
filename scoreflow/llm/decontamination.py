"""Detect benchmark contamination in documents by approximate word-level matching.

An item allowed `k` edits is split into `k + 1` segments, so at least one must match exactly
(pigeonhole principle). Documents are scanned for exact segment matches, and the window around each
hit is verified with Myers's bit-parallel edit distance. No match within the edit budget is missed.
The benchmark is broadcast to the executors, one block of bounded size at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import column, digest
from scoreflow.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyIndex,
    RaggedArray,
    is_run_start,
    concat_ranges,
)
from scoreflow.llm.frames import ScratchSpace, split_by_bloom_filter
from scoreflow.llm.words import (
    find_runs,
    fold_case,
    hash_runs,
    map_texts,
    translate,
    utf8_bytes,
)
from scoreflow.storage import checkpoint_to_shared_folder

LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, end_word: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "end_word": pa.int64()})
)

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_CHARACTER = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
# A segment shared by more items than this is boilerplate, such as a question template's prefix.
_FEW_ITEMS = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 16 << 20,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Annotate each row with the `benchmark` items found anywhere in its text, closest first.

    An item of `n` words matches if some passage is within `floor(n * error_rate)` word insertions,
    deletions or substitutions of it. `distance` is the minimum edit distance, and `end_word` is the
    exclusive end offset, in words, of the first passage at that distance. Words are runs of letters
    and digits, or single characters in scripts without spaces. Case, punctuation and whitespace
    are ignored.

    Adds or replaces the `leaks` column (of type `LEAKS_SCHEMA`), preserving all rows and other
    columns. Null items are ignored, as are items shorter than `min_words` words, which would match
    by chance. Items without an integer id are reported with a null id, and duplicate items are
    reported once. A null or empty text, or an empty benchmark, yields an empty array.

    Each executor holds about `block_bytes` of the benchmark at a time. Every additional block
    requires another scan of the documents but does not affect the result.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "the error rate must be at least 0 and below 1, and items need a word"
        )
    items = benchmark.select(
        column(item_id_column).try_cast("long").alias("id"),
        F.make_valid_utf8(column(item_text_column)).alias("text"),
    ).where(F.col("text") != "")
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )

    def broadcast_index(block_id: int) -> Broadcast:
        table = (
            items.where(F.pmod(F.xxhash64("id", "text"), num_blocks) == block_id)
            .distinct()
            .toArrow()
        )
        index = _SegmentIndex(table, error_rate, min_words)
        return benchmark.sparkSession.sparkContext.broadcast(index)

    if num_blocks == 1:
        return documents.withColumn(
            "leaks",
            _sort_by_distance(_search_index(column(text_column), broadcast_index(0))),
        )
    return _search_in_passes(
        documents, text_column, map(broadcast_index, range(num_blocks))
    )


def closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `pattern` in `text`.

    Uses Myers's bit-parallel algorithm (1999). Each column of the distance matrix is encoded as
    two bit vectors marking its positive and negative vertical deltas (`vp`, `vn`). `hp` and `hn`
    mark the horizontal deltas, and `d0` marks where the diagonal delta is zero.
    """
    symbol_masks: dict[object, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        if distance < best[0]:
            best = distance, end
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return best


def hash_normalised_words(texts: pa.Array) -> RaggedArray:
    """Tokenise each text and hash its words, ignoring case and punctuation."""
    normalised = pc.replace_substring_regex(fold_case(texts), _NON_ASCII_SEPARATOR, " ")
    encoded = utf8_bytes(
        pc.replace_substring_regex(normalised, _UNSPACED_CHARACTER, r" \1 ")
    )
    return hash_runs(
        encoded, *find_runs(translate(encoded.values, _IS_WORD_BYTE).view(bool))
    )


def _search_index(text: Column, index: Broadcast) -> Column:
    return map_texts(lambda texts: index.value.search(texts), text, LEAKS_SCHEMA)


def _sort_by_distance(leaks: Column) -> Column:
    def compare_leaks(a: Column, b: Column) -> Column:
        a, b = (F.struct(leak.distance, leak.item_id, leak.end_word) for leak in (a, b))
        return F.when(a < b, -1).when(a > b, 1).otherwise(0)

    return F.array_sort(leaks, compare_leaks)


def _search_in_passes(
    documents: DataFrame, text_column: str, indexes: Iterable[Broadcast]
) -> DataFrame:
    """Scan the documents once per index, destroying each broadcast before creating the next.

    Each pass materialises only its matches, keyed by text digest. A Bloom filter lets rows that
    definitely have no match skip the final join.
    """
    text, pass_results = column(text_column), []
    with ScratchSpace(documents.sparkSession) as scratch:
        for index in indexes:
            matches = documents.select(
                digest(text), F.posexplode(_search_index(text, index))
            )
            pass_results.append(
                scratch.keep(matches.toDF("digest", "place", "leak").distinct())
            )
            index.destroy()
        matches = reduce(DataFrame.union, pass_results).groupBy("digest")
        matches = checkpoint_to_shared_folder(
            matches.agg(_sort_by_distance(F.collect_list("leak")).alias("leaks"))
        )

    empty_leaks = F.array().cast(LEAKS_SCHEMA)
    candidates, unmatched = split_by_bloom_filter(
        documents, digest(text), matches.select("digest")
    )
    candidates = candidates.select(
        F.struct("*").alias("row"), digest(text).alias("digest")
    )
    annotated_row = (
        F.col("row").withField("leaks", F.coalesce("leaks", empty_leaks)).alias("row")
    )
    candidates = (
        candidates.join(matches, "digest", "left").select(annotated_row).select("row.*")
    )
    return unmatched.withColumn("leaks", empty_leaks).union(candidates)


def _passage_hashes(
    words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length in `lengths` with the hashes of all word n-grams of that length."""
    hashes = np.zeros(len(words) + 1, np.int64)
    for length in range(1, min(max(lengths, default=0), len(words)) + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64.view(np.int64) + words[length - 1 :]
        if length in lengths:
            yield length, hashes


class _SegmentIndex:
    """An inverted index from segment hashes to benchmark items, plus each item's word hashes."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        self._ids = items["id"].to_pylist()
        self._words = hash_normalised_words(items["text"].combine_chunks())
        word_counts = self._words.lengths
        self._budgets = np.floor(np.round(word_counts * error_rate, 9)).astype(np.int64)

        segment_counts = np.where(word_counts >= min_words, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(word_counts)), segment_counts)
        segment_idx = concat_ranges(0, segment_counts)
        start, end = (
            (segment_idx + step) * word_counts[item_idx] // segment_counts[item_idx]
            for step in (0, 1)
        )
        self._lengths = set((end - start).tolist())
        keys = np.zeros(len(item_idx), np.int64)
        for length, hashes in _passage_hashes(self._words.values, self._lengths):
            has_length = end - start == length
            keys[has_length] = hashes[
                (self._words.offsets[item_idx] + start)[has_length]
            ]

        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        self._keys = keys[order][run_starts]
        self._pieces = RaggedArray(
            np.column_stack([item_idx, start])[order], np.append(run_starts, len(keys))
        )

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self._keys)

    def search(self, texts: pa.Array) -> pa.Array:
        words = hash_normalised_words(texts)
        leaks: list[list[tuple]] = [[] for _ in range(len(words))]
        for (row, item_idx), candidate_starts in self._suspects(words).items():
            pattern = self._words[item_idx].tolist()
            budget = self._budgets[item_idx]
            best = budget + 1, 0
            for start, stop in _merge_candidate_windows(
                np.concatenate(candidate_starts), len(pattern), budget
            ):
                distance, end = closest_passage(
                    pattern, words[row][start:stop].tolist()
                )
                best = min(best, (distance, start + end))
            if best[0] <= budget:
                leaks[row].append((self._ids[item_idx], *best))
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _suspects(self, words: RaggedArray) -> dict[tuple[int, int], list[np.ndarray]]:
        """Return candidate start offsets for each (text, item) pair with an exact segment match."""
        candidates = defaultdict(list)
        for _, hashes in _passage_hashes(words.values, self._lengths):
            key_indices = self._index.find(hashes)
            hits = np.flatnonzero(key_indices >= 0)
            rows = np.searchsorted(words.offsets, hits, side="right") - 1
            group_ids = rows * len(self._keys) + key_indices[hits]
            order = np.argsort(group_ids)
            for group in np.split(
                order, np.flatnonzero(is_run_start(group_ids[order]))
            )[1:]:
                row, key_idx = divmod(int(group_ids[group[0]]), len(self._keys))
                positions = hits[group] - words.offsets[row]
                segments = self._pieces[key_idx]
                if len(segments) > _FEW_ITEMS:
                    segments = segments[
                        self._may_lie_around(segments[:, 0], words[row], positions)
                    ]
                for item_idx, start in segments.tolist():
                    candidates[row, item_idx].append(positions - start)
        return candidates

    def _may_lie_around(
        self, items: np.ndarray, text: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `items` that could match near the word offsets in `places`.

        This is a vectorised prefilter: each item word missing from the nearby text costs an edit.
        """
        words = self._words.take(items)
        budgets = self._budgets[items]
        windows = _merge_candidate_windows(places, 0, (words.lengths + budgets).max())
        nearby_words = KeyIndex(
            np.unique(np.concatenate([text[start:stop] for start, stop in windows]))
        )
        return words.sums(nearby_words.find(words.values) < 0) <= budgets


def _merge_candidate_windows(
    candidate_starts: np.ndarray, length: int, budget: int
) -> Iterator[tuple[int, int]]:
    """Return the windows that could contain a match, merged so that no word is scanned twice."""
    candidate_starts = np.sort(candidate_starts)
    starts = np.maximum(candidate_starts - budget, 0)
    stops = candidate_starts + length + budget
    has_gap = starts[1:] > stops[:-1]
    return zip(
        starts[np.append(True, has_gap)].tolist(),
        stops[np.append(has_gap, True)].tolist(),
    )
