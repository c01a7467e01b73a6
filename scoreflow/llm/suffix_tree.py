"""A variable-order language model: a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A token is a word, with ASCII letters lowercased, or the end-of-text marker. A *context* is the
sequence of tokens preceding a token, and its parent drops the oldest one. The root is the empty
context and predicts each word from its count plus 0.1. Every other context discounts each count
by 1 and redistributes that mass, plus `prior`, according to its parent's distribution. A frequent
context is retained only if its predictions diverge from its parent's; otherwise its children
inherit the parent's. Each token is scored by the longest retained suffix of its history.

With this smoothing, a token's log-probability is a simple sum: one weight for each retained
context in its history, and one for each n-gram formed by such a context and the token. Only
contexts and n-grams that reach a fixed fraction of the corpus are broadcast, which bounds their
number. The remaining contexts, words and n-grams stay in tables of arbitrary size and are joined.
All of these are rare, so the join has no skewed keys. The frequency thresholds affect where the
work is done, never the result.

An n-gram's key is the XOR of its token hashes, each rotated once more than the next. One further
rotation gives the key of the same tokens as a context, so a single lookup finds both weights.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.llm.arrays import (
    HashIndex,
    RaggedArray,
    assign_buckets,
    combine_hashes,
    is_run_start,
    stable_argsort,
)
from scoreflow.llm.frames import ScratchSpace, create_broadcast_lookup
from scoreflow.llm.packed_join import SUM_COLUMNS, KeyBloomFilter, PackedTable, Weights
from scoreflow.llm.words import split_text_blocks, word_hashes
from scoreflow.session import temporary_settings
from scoreflow.storage import StoragePath, checkpoint_to_shared_folder

WORD_PRIOR = 0.1
BROADCAST_SHARE = 2e-6
"""Contexts and n-grams with at least this fraction of training tokens are broadcast, not joined."""

# Reserved hashes. The end token also precedes the first word of a text.
_ROOT, _END, _ANY = 0, 1, 2
# Bits per rotation. The value is odd, so rotations only repeat after 64 steps.
_HASH_ROTATION_BITS = 21
_FORMAT = 2
_COUNTING_BLOCK_BYTES = 6 << 20
_BUCKET_TOKENS = 1 << 19
# Count rare contexts in several passes to reduce peak shuffle disk usage.
_COUNTING_PASSES = 3
_MAX_FILTER_WORDS = 1 << 21
_SPARK_SETTINGS = {
    # A batch's keys are as large as its texts, and a worker holds several copies of both.
    "spark.sql.execution.arrow.maxBytesPerBatch": "10m",
    # Prefer a shuffled hash join to a sort-merge join when the smaller side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hashes and weights have high cardinality, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class GrowthParams:
    """Hyperparameters for context pruning and smoothing."""

    max_depth: int = 3
    min_share: float = 1e-5
    """Contexts with this fraction of tokens are broadcast for counting; the rest are shuffled."""
    min_count: int = 3
    """Minimum number of occurrences of a context, regardless of corpus size."""
    min_divergence: float = 0.002
    """Minimum divergence in nats per token. Uses a leave-one-out estimate to reject noise."""
    prior: float = 4.0

    def __post_init__(self) -> None:
        if self.max_depth > 63:
            raise ValueError("keys cannot tell apart contexts of more than 63 tokens")


class _LookupTable:
    """Numeric columns indexed by `key` for lookups on executors."""

    def __init__(self, table: pa.Table):
        self._columns = {name: table[name].to_numpy() for name in table.column_names}

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    @cached_property
    def index(self) -> HashIndex:
        return HashIndex(self["key"])


@dataclass(frozen=True)
class SuffixTree:
    train_tokens: int
    vocabulary: int
    contexts: DataFrame
    """(key, depth, n, retained, weight): all retained contexts, plus pruned frequent contexts."""
    ngrams: DataFrame
    """(key, n, is_word, weight): all unigrams, plus repeated n-grams with a retained context."""

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        params: GrowthParams = GrowthParams(),
        *,
        text_column: str = "text",
    ) -> SuffixTree:
        """Fit on every token of every row, including duplicates. Null text is treated as empty."""
        texts = documents.select(F.make_valid_utf8(text_column).alias("text"))
        spark = documents.sparkSession
        with ScratchSpace(spark) as scratch, temporary_settings(spark, _SPARK_SETTINGS):
            candidates, num_tokens = _find_frequent_contexts(texts, params, scratch)
            candidates_bc = spark.sparkContext.broadcast(candidates)
            num_buckets = num_tokens // _BUCKET_TOKENS + 1
            counts = scratch.keep(_count_next_words(texts, candidates_bc, num_buckets))
            contexts = scratch.keep(_compute_context_stats(counts, candidates, params))
            counts = counts.where(F.col("word").isNotNull())
            pass_counts = [
                scratch.keep(
                    _count_rare_next_words(
                        texts, candidates_bc, num_buckets, pass_index, params
                    )
                )
                for pass_index in range(min(_COUNTING_PASSES, num_buckets))
            ]
            rare_counts = reduce(DataFrame.union, pass_counts)
            unigrams = counts.where("context = 0")
            vocab_size = unigrams.count()

            probability = (F.col("n") + WORD_PRIOR) / (
                num_tokens + WORD_PRIOR * (vocab_size + 1)
            )
            predictions = unigrams.select(
                "context", "word", probability.alias("chance")
            )
            parent_predictions = predictions.withColumnRenamed("context", "key")
            weight = F.log10(F.col("n") / WORD_PRIOR + 1)
            ngrams = [unigrams.select("word", "n", F.lit(True), weight)]
            nodes = [
                spark.range(1).select("id", *map(F.lit, [0, num_tokens, True, 0.0]))
            ]
            node_columns = ["key", "depth", "total", "retained", "weight"]
            for depth in range(1, params.max_depth + 1):
                level = contexts.where(F.col("depth") == depth)
                level, predictions = _grow_level(
                    level, counts, predictions, params, scratch
                )
                rare_level = _grow_rare_level(
                    rare_counts.where(F.col("depth") == depth),
                    parent_predictions,
                    params,
                )
                rare_level = scratch.keep(rare_level)
                nodes += [
                    level.select(node_columns),
                    rare_level.where("retained AND leads").select(node_columns),
                ]
                columns = ["key", "word", "n", "retained", "chance", "gain"]
                parent_predictions = predictions.select(columns).union(
                    rare_level.select(columns)
                )
                key = F.col("key").bitwiseXOR(F.col("word"))
                ngrams.append(
                    parent_predictions.where("retained").select(
                        key, "n", F.lit(False), "gain"
                    )
                )
            nodes, ngrams = reduce(DataFrame.union, nodes), reduce(
                DataFrame.union, ngrams
            )
            return cls(
                num_tokens,
                vocab_size,
                checkpoint_to_shared_folder(
                    nodes.toDF("key", "depth", "n", "retained", "weight")
                ),
                checkpoint_to_shared_folder(
                    ngrams.toDF("key", "n", "is_word", "weight")
                ),
            )

    def score(
        self,
        documents: DataFrame,
        *,
        num_passes: int = 2,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the id, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the log10 probability of the whole text, and `base_score` is the same under the
        root (unigram) model. All unknown words map to one token. A null or empty text has only the
        end token. Rows with null or duplicate ids are preserved, other columns are ignored, and
        empty input gives empty output. A tree fitted on no data has only the unknown word in its
        vocabulary, so it scores everything 0.

        Most tokens produce a join key, so texts are joined in `num_passes` sequential passes to
        reduce peak shuffle disk usage.
        """
        is_frequent = F.col("n") >= BROADCAST_SHARE * self.train_tokens
        contexts = self.contexts.where("retained AND depth > 0")
        max_depth = contexts.agg(F.max("depth")).first()[0] or 0
        ngram_key = F.shiftrightunsigned("key", _HASH_ROTATION_BITS).bitwiseOR(
            F.shiftleft("key", 64 - _HASH_ROTATION_BITS)
        )
        weights = self.ngrams.union(
            contexts.select(ngram_key, "n", F.lit(False), "weight")
        )
        # A token sequence has the same count as a context and as an n-gram, so both weights
        # for a key fall on the same side of the broadcast threshold.
        frequent_weights = weights.where(is_frequent).drop("n").toArrow()
        frequent_weights = Weights(
            *(column.to_numpy() for column in frequent_weights.columns)
        )
        rare_weights = PackedTable(weights.where(~is_frequent))
        spark = documents.sparkSession
        texts = documents.select(id_column, text_column).toDF("id", "text")
        assigned_pass = F.pmod(F.xxhash64("id"), num_passes)
        with ScratchSpace(spark) as scratch, temporary_settings(
            spark, _SPARK_SETTINGS
        ), rare_weights.cached():
            rare_key_filter = rare_weights.key_filter(_MAX_FILTER_WORDS, scratch)
            model_bc = spark.sparkContext.broadcast(
                (frequent_weights, rare_key_filter, max_depth)
            )
            scores = [
                scratch.keep(
                    self._score(
                        texts.where(assigned_pass == pass_index), model_bc, rare_weights
                    )
                )
                for pass_index in range(num_passes)
            ]
            return checkpoint_to_shared_folder(
                reduce(DataFrame.union, scores).withColumnRenamed("id", id_column)
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the tree to a new `folder`. Metadata is written last and marks the save complete."""
        path = StoragePath(spark, folder)
        self.contexts.write.parquet(str(path / "contexts"))
        self.ngrams.write.parquet(str(path / "ngrams"))
        metadata = {"train_tokens": self.train_tokens, "vocabulary": self.vocabulary}
        (path / "model.json").write_text(json.dumps({**metadata, "format": _FORMAT}))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTree:
        """Load a tree written by `save`. Its tables are read lazily from `folder`."""
        path = StoragePath(spark, folder)
        metadata = json.loads((path / "model.json").read_text())
        if metadata.pop("format", None) != _FORMAT:
            raise ValueError(
                f"the tree in {folder} has keys of another format; fit it again"
            )
        tables = {
            name: spark.read.parquet(str(path / name))
            for name in ("contexts", "ngrams")
        }
        return cls(**metadata, **tables)

    def _score(
        self, texts: DataFrame, model_bc: Broadcast, rare_weights: PackedTable
    ) -> DataFrame:
        sums = rare_weights.sum_weights(
            texts, lambda texts: _score_frequent(texts, *model_bc.value)
        )
        unknown_log_prob = math.log10(
            WORD_PRIOR / (self.train_tokens + WORD_PRIOR * (self.vocabulary + 1))
        )
        base_score = F.col("tokens") * unknown_log_prob + F.col("base")
        scores = sums.select(
            "id",
            "tokens",
            F.col("known").cast("long"),
            base_score,
            base_score + sums["gain"],
        )
        return scores.toDF("id", "n_tokens", "n_known", "base_score", "score")


def _tokens(texts: pa.Array) -> RaggedArray:
    words = word_hashes(texts)
    tokens = np.insert(words.values, words.offsets[1:], _END)
    return RaggedArray(tokens, words.offsets + np.arange(len(words) + 1))


def _extend_contexts(
    tokens: np.ndarray, places: np.ndarray, keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (positions, parent keys, context keys) for the `places` with a context of `depth`."""
    if depth > 1:
        within_text = tokens[places - depth + 1] != _END
        places = places[within_text]
        keys = keys[within_text]
    return places, keys, _compute_child_keys(keys, tokens[places - depth], depth)


def _compute_child_keys(
    parent_keys: np.ndarray, oldest_tokens: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the context keys at `depth` by extending `parent_keys` with `oldest_tokens`."""
    oldest_tokens = oldest_tokens.view(np.uint64)
    bits = _HASH_ROTATION_BITS * depth % 64
    return parent_keys ^ (oldest_tokens << bits | oldest_tokens >> 64 - bits).view(
        np.int64
    )


def _walk_contexts(
    tokens: np.ndarray, contexts: _LookupTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (token positions, matching rows of `contexts`) for each depth, starting at the root."""
    positions = np.arange(len(tokens))
    keys = np.full(len(tokens), _ROOT)
    depth = 0
    while len(positions):
        rows = contexts.index.find(keys)
        found = rows >= 0
        yield positions[found], rows[found]
        depth += 1
        positions, _, keys = _extend_contexts(
            tokens, positions[found], keys[found], depth
        )


def _count_blocks(
    texts: DataFrame, count: Callable[[np.ndarray], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `count` to each block of tokens, then sum `n` grouped by all other columns."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_text_blocks(batch["text"], _COUNTING_BLOCK_BYTES):
                yield from map(pa.record_batch, count(_tokens(block).values))

    partial_counts = texts.mapInArrow(count_batches, schema)
    return partial_counts.groupBy(*partial_counts.drop("n").columns).agg(
        F.sum("n").alias("n")
    )


def _find_frequent_contexts(
    texts: DataFrame, params: GrowthParams, scratch: ScratchSpace
) -> tuple[_LookupTable, int]:
    """Return candidate frequent contexts as (key, parent, depth), root first, and the token count.

    Each block emits the contexts whose local frequency is at least half of `min_share`. A context
    is therefore undercounted by less than that half, so every frequent one still reaches the
    same threshold globally.
    """
    half_min_share = params.min_share / 2

    def count_block(tokens: np.ndarray) -> Iterator[dict]:
        yield {"key": [_ROOT], "parent": [_ROOT], "depth": [0], "n": [len(tokens)]}
        positions = np.arange(len(tokens))
        keys = np.full(len(tokens), _ROOT)
        for depth in range(1, params.max_depth + 1):
            positions, parent_keys, keys = _extend_contexts(
                tokens, positions, keys, depth
            )
            codes, unique_keys = pd.factorize(keys)
            n = np.bincount(codes)
            parent_by_code = np.empty_like(unique_keys)
            parent_by_code[codes] = parent_keys
            is_frequent = n >= half_min_share * len(tokens)
            columns = {
                "key": unique_keys,
                "parent": parent_by_code,
                "depth": np.full(len(n), depth),
                "n": n,
            }
            yield {name: values[is_frequent] for name, values in columns.items()}
            positions = positions[is_frequent[codes]]
            keys = keys[is_frequent[codes]]

    counts = scratch.keep(
        _count_blocks(texts, count_block, "key long, parent long, depth long, n long")
    )
    num_tokens = counts.where("depth = 0").agg(F.sum("n")).first()[0] or 0
    candidates = (
        counts.where((F.col("depth") > 0) & (F.col("n") >= half_min_share * num_tokens))
        .drop("n")
        .toArrow()
    )
    root = pa.table(
        {"key": [_ROOT], "parent": [_ROOT], "depth": [0]}, candidates.schema
    )
    return (
        _LookupTable(pa.concat_tables([root, candidates.sort_by("depth")])),
        num_tokens,
    )


def _count_buckets(
    texts: DataFrame,
    partition_block: Callable[
        [np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]
    ],
    count: Callable[[np.ndarray, int], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Shuffle rows in packed binary form and apply `count` to each (depth, bucket) group.

    `partition_block` takes a block of tokens and yields (depth, bucket ids, row matrix) per depth.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_text_blocks(batch["text"], _COUNTING_BLOCK_BYTES):
                for depth, bucket_ids, rows in partition_block(_tokens(block).values):
                    order = stable_argsort(bucket_ids)
                    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
                    packed_rows = [
                        rows.take(indices, 0).tobytes()
                        for indices in np.split(order, starts)[1:]
                    ]
                    yield pa.record_batch(
                        {
                            "depth": np.full(len(starts), depth),
                            "bucket": bucket_ids[order[starts]],
                            "rows": pa.array(packed_rows, pa.binary()),
                        }
                    )

    def unpack_and_count(bucket: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(bucket["rows"].to_pylist()), np.int64)
        return pa.concat_tables(
            map(pa.table, count(values, bucket["depth"][0].as_py()))
        )

    packed = texts.mapInArrow(pack_batches, "depth long, bucket long, rows binary")
    return packed.groupBy("depth", "bucket").applyInArrow(unpack_and_count, schema)


def _count_next_words(
    texts: DataFrame, candidates_bc: Broadcast, num_buckets: int
) -> DataFrame:
    """Count the words following each candidate context, as (context, word, n).

    `context` is a row index into `candidates_bc`, and a null word marks the context's total.
    Smoothing discounts a count of 1 to zero, so singletons are omitted below the root.
    """

    def partition_block(
        tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        codes, words = pd.factorize(tokens)
        for depth, (positions, rows) in enumerate(
            _walk_contexts(tokens, candidates_bc.value)
        ):
            pairs, n = np.unique(rows << 32 | codes[positions], return_counts=True)
            totals = np.bincount(rows)
            contexts = np.flatnonzero(totals)
            context = np.append(pairs >> 32, contexts)
            n = np.append(n, totals[contexts])
            word = np.append(words[pairs & 0xFFFFFFFF], np.full(len(contexts), _ANY))
            bucket_ids = assign_buckets(combine_hashes(context, word), num_buckets)
            yield depth, bucket_ids, np.column_stack([context << 32 | n, word])

    def count_bucket(values: np.ndarray, depth: int) -> Iterator[dict]:
        context = values[::2] >> 32
        n = values[::2] & 0xFFFFFFFF
        word = values[1::2]
        pair_codes = pd.factorize(combine_hashes(context, word))[0]
        n = np.bincount(pair_codes, n).astype(np.int64)
        should_emit = (n > 1) | (depth == 0)
        pair_indices = _representative_indices(pair_codes, len(n))[should_emit]
        word = pa.array(word[pair_indices], mask=word[pair_indices] == _ANY)
        yield {"context": context[pair_indices], "word": word, "n": n[should_emit]}

    return _count_buckets(
        texts, partition_block, count_bucket, "context long, word long, n long"
    )


def _count_rare_next_words(
    texts: DataFrame,
    candidates_bc: Broadcast,
    num_buckets: int,
    pass_index: int,
    params: GrowthParams,
) -> DataFrame:
    """Count the repeated words after each non-candidate context, along with the context's totals.

    Each token is shuffled once, to the bucket of its shortest non-candidate context. All longer
    contexts descend from that one, so a bucket holds complete subtrees, each with less than
    `min_share` of the tokens. Each bucket is processed in exactly one pass, chosen by `pass_index`.
    """

    def partition_block(
        tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        positions, keys = np.arange(len(tokens)), np.full(len(tokens), _ROOT)
        for depth in range(1, params.max_depth + 1):
            positions, parent_keys, keys = _extend_contexts(
                tokens, positions, keys, depth
            )
            is_rare = candidates_bc.value.index.find(keys) < 0
            bucket_ids = assign_buckets(keys, num_buckets)
            selected = np.flatnonzero(
                is_rare
                & (np.arange(num_buckets) % _COUNTING_PASSES == pass_index)[bucket_ids]
            )
            lags = [0, *range(depth, params.max_depth + 1)]
            history = [
                tokens.take(positions[selected] - lag, mode="wrap") for lag in lags
            ]
            yield depth, bucket_ids[selected], np.column_stack(
                [parent_keys[selected], *history]
            )
            positions, keys = positions[~is_rare], keys[~is_rare]

    def count_bucket(values: np.ndarray, depth: int) -> Iterator[dict]:
        return _count_branches(
            values.reshape(-1, params.max_depth - depth + 3), depth, params
        )

    pair_schema = "key long, parent long, depth long, word long, n long"
    schema = f"{pair_schema}, total long, kinds long, singles long, leads boolean"
    return _count_buckets(texts, partition_block, count_bucket, schema)


def _representative_indices(codes: np.ndarray, kinds: int) -> np.ndarray:
    """Return the index of one occurrence of each code in `range(kinds)`."""
    indices = np.empty(kinds, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def _count_branches(
    rows: np.ndarray, first_depth: int, params: GrowthParams
) -> Iterator[dict]:
    """Count the `rows` of complete subtrees by depth. `leads` flags one word per context.

    Each row holds the subtree's parent key, a token, and its remaining history, newest first.
    A context that is never followed by the same word twice predicts exactly as its parent does,
    as do its descendants, so they are omitted.
    """
    positions, keys = np.arange(len(rows)), rows[:, 0]
    for depth, oldest_tokens in enumerate(rows.T[2:], first_depth):
        parent_keys = keys
        words = rows[positions, 1]
        oldest_tokens = oldest_tokens[positions]
        keys = _compute_child_keys(parent_keys, oldest_tokens, depth)
        context_codes = pd.factorize(keys)[0]
        pair_codes = pd.factorize(keys ^ words)[0]
        totals = np.bincount(context_codes)
        n = np.bincount(pair_codes)
        pair_indices = _representative_indices(pair_codes, len(n))
        num_singletons = np.bincount(
            context_codes[pair_indices[n == 1]], minlength=len(totals)
        )
        pair_indices = pair_indices[
            (n > 1) & (totals[context_codes[pair_indices]] >= params.min_count)
        ]
        pair_indices = pair_indices[np.argsort(context_codes[pair_indices])]
        pair_contexts = context_codes[pair_indices]
        num_repeated_words = np.bincount(pair_contexts, minlength=len(totals))
        yield {
            "key": keys[pair_indices],
            "parent": parent_keys[pair_indices],
            "depth": np.full(len(pair_indices), depth),
            "word": words[pair_indices],
            "n": n[pair_codes[pair_indices]],
            "total": totals[pair_contexts],
            "kinds": num_repeated_words[pair_contexts],
            "singles": num_singletons[pair_contexts],
            "leads": is_run_start(pair_contexts),
        }
        can_extend = (num_repeated_words[context_codes] > 0) & (oldest_tokens != _END)
        positions = positions[can_extend]
        keys = keys[can_extend]


def _compute_context_stats(
    counts: DataFrame, candidates: _LookupTable, params: GrowthParams
) -> DataFrame:
    """Return candidates that meet `min_count`, with their `total` and backoff mass (`spare`)."""
    context_lookup = create_broadcast_lookup(
        counts.sparkSession,
        context=np.arange(len(candidates["key"])),
        key=candidates["key"],
        parent=candidates.index.find(candidates["parent"]),
        depth=candidates["depth"],
    )
    recurring_total = F.sum(F.when(F.col("word").isNotNull(), F.col("n")).otherwise(0))
    return (
        counts.groupBy("context")
        .agg(
            F.max("n").alias("total"),
            recurring_total.alias("recurring"),
            F.count("word").alias("kinds"),
        )
        .where(F.col("total") >= params.min_count)
        .withColumn("singles", F.col("total") - F.col("recurring"))
        .withColumn("spare", F.col("kinds") + F.col("singles") + params.prior)
        .join(context_lookup, "context")
    )


def _grow_level(
    level: DataFrame,
    counts: DataFrame,
    parent_predictions: DataFrame,
    params: GrowthParams,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Evaluate the contexts at one depth against `parent_predictions`.

    Returns the contexts with `retained` and `weight`, and their repeated words with the updated
    probability (`chance`) and the `gain` that each (context, word) pair adds to that weight.
    """
    parent_predictions = parent_predictions.select("context", "word", "chance").toDF(
        "parent", "word", "inherited"
    )
    pairs = scratch.keep(
        counts.join(F.broadcast(level.select("context", "parent")), "context")
        .join(parent_predictions, ["parent", "word"])
        .drop("parent")
    )
    context_gains = (
        pairs.join(F.broadcast(level), "context")
        .groupBy("context")
        .agg(_context_gain(params).alias("evidence"))
    )
    level = scratch.keep(
        _mark_retained_contexts(level.join(context_gains, "context", "left"), params)
    )
    return level, _add_word_probabilities(
        pairs.join(F.broadcast(level), "context"), params
    )


def _grow_rare_level(
    pairs: DataFrame, parent_predictions: DataFrame, params: GrowthParams
) -> DataFrame:
    """Evaluate rare contexts as in `_grow_level`, returning a single DataFrame.

    Each context has few words, so its window partition fits in one task.
    """
    parent_predictions = parent_predictions.select("key", "word", "chance").toDF(
        "parent", "word", "inherited"
    )
    pairs = (
        pairs.join(parent_predictions, ["parent", "word"])
        .withColumn("spare", F.col("kinds") + F.col("singles") + params.prior)
        .withColumn("evidence", _context_gain(params).over(Window.partitionBy("key")))
    )
    temp_columns = ["parent", "kinds", "singles", "spare", "inherited", "evidence"]
    return _add_word_probabilities(_mark_retained_contexts(pairs, params), params).drop(
        *temp_columns
    )


def _context_gain(params: GrowthParams) -> Column:
    """Sum a context's leave-one-out log-likelihood gain over its parent, for repeated words."""
    n, total, backoff_mass, parent_prob = map(
        F.col, ["n", "total", "spare", "inherited"]
    )
    return F.sum(
        n * F.log(((n - 2) / parent_prob + backoff_mass) / (total - 1 + params.prior))
    )


def _mark_retained_contexts(contexts: DataFrame, params: GrowthParams) -> DataFrame:
    total, backoff_mass, num_singletons = map(F.col, ["total", "spare", "singles"])
    leave_one_out_total = total - 1 + params.prior
    divergence = F.coalesce("evidence", F.lit(0)) + num_singletons * F.log(
        (backoff_mass - 1) / leave_one_out_total
    )
    is_retained = divergence >= params.min_divergence * total
    weight = F.log10(backoff_mass / (total + params.prior))
    return contexts.withColumns({"retained": is_retained, "weight": weight})


def _add_word_probabilities(pairs: DataFrame, params: GrowthParams) -> DataFrame:
    n, total, backoff_mass, parent_prob = map(
        F.col, ["n", "total", "spare", "inherited"]
    )
    smoothed_prob = (n - 1 + backoff_mass * parent_prob) / (total + params.prior)
    probability = F.when(F.col("retained"), smoothed_prob).otherwise(parent_prob)
    return pairs.withColumns(
        {
            "chance": probability,
            "gain": F.log10((n - 1) / (backoff_mass * parent_prob) + 1),
        }
    )


def _score_frequent(
    texts: pa.Array, weights: Weights, rare_key_filter: KeyBloomFilter, max_depth: int
) -> tuple[np.ndarray, ...]:
    """Score texts against the broadcast weights.

    Returns each text's token count and partial sums, followed by the text indices and keys of
    the n-grams that may have rare weights.
    """
    tokens = _tokens(texts)
    text_indices = tokens.owners
    sums = np.zeros((len(SUM_COLUMNS), len(tokens)))
    rare_text_indices, rare_keys = [], []
    positions = np.arange(len(text_indices))
    context_keys = np.full(len(text_indices), _ROOT)
    for depth in range(max_depth + 1):
        if depth:
            positions, _, context_keys = _extend_contexts(
                tokens.values, positions, context_keys, depth
            )
        ngram_text_indices = text_indices[positions]
        keys = context_keys ^ tokens.values[positions]
        unmatched = np.flatnonzero(weights.add_to(sums, ngram_text_indices, keys))
        unmatched = unmatched[rare_key_filter.passes(keys[unmatched])]
        rare_text_indices.append(ngram_text_indices[unmatched])
        rare_keys.append(keys[unmatched])
    return (
        tokens.lengths,
        sums,
        np.concatenate(rare_text_indices),
        np.concatenate(rare_keys),
    )
