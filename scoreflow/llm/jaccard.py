"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Documents are compared only within a block. Blocking relies on the pigeonhole principle: if two sets
differ in at most `d` shingles, and all shingles are hash-partitioned into more than `d` parts, then
at least one part is identical in both. Each part is hashed into a *part key*. A key covers several
shingles from across the text, so unrelated texts rarely share one, however large the corpus.

1. Prefilter with one pre-aggregated count of part keys, which rules out most documents.
2. Deduplicate the remaining shingle sets, keeping one representative (`original`) of each.
3. Drop each representative's most frequent keys, such as those from boilerplate, and assign it to
   the blocks of the remaining keys. Two matching sets are still guaranteed to share a block.
4. Group the sets near the centre of an oversized block into a family, and link them in bulk.
5. In each tile of a block, traverse two signature trees together to generate candidate pairs, then
   verify them exactly. A pair is counted only in the first block that it shares.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.llm.arrays import (
    RaggedArray,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    mix_hash,
)
from scoreflow.llm.families import find_families
from scoreflow.llm.frames import (
    ScratchSpace,
    split_by_bloom_filter,
    aggregate_for_skew_join,
)
from scoreflow.llm.links import (
    TILE_COLUMNS,
    TILE_REPORT_SCHEMA,
    deal_into_tiles,
    build_family_report,
    assign_components,
    build_tile_report,
    split_tile,
)
from scoreflow.llm.signature_tree import SetCollection, SignatureTree, reaches
from scoreflow.llm.words import map_texts, ngram_hashes, word_hashes
from scoreflow.storage import checkpoint_to_shared_folder

# Approximate number of shingles that count as one row when sizing the slices of a block.
_SHINGLES_PER_ROW = 256
# Extra keys emitted beyond the required minimum, as a fraction of a set's parts (steps 1 and 3).
_SCREENING_SPARE, _BLOCKING_SPARE = 1 / 8, 1 / 2
_FINGERPRINT_COLUMNS = ["size", "checksum", "second_checksum"]


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard index of at least `similarity`.

    Texts are split on ASCII whitespace and A to Z are lowercased. A text with fewer than
    `shingle_words` words is one shingle. Shingles are compared by 64-bit hash; no link is missed.
    Each task compares two slices of about `slice_rows` rows, which does not affect the result.
    `count_links=False` omits `n_links` and saves comparisons in large near-duplicate clusters.

    Returns one row per integer id with `n_shingles`, `n_links` (number of directly linked
    documents) and `component_id` (smallest id in the connected component). Null texts and texts
    without words have no links. Rows with a null id are dropped, and duplicate ids use the text
    with the most shingles. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    matcher = _JaccardMatcher(
        shingle_words, Fraction(similarity).limit_denominator(1_000_000)
    )
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_hash"),
    ).where(F.col("id").isNotNull())

    with ScratchSpace(documents.sparkSession) as scratch:
        with ScratchSpace(documents.sparkSession) as prefilter_scratch:
            prefiltered = scratch.keep(
                _prefilter_candidates(texts, matcher, prefilter_scratch)
            )
        representatives = scratch.keep(
            prefiltered.where("may_link")
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(
                F.min("id").alias("original"),
                F.min_by("text_hash", "id").alias("text_hash"),
                F.count("*").alias("copies"),
            )
        )
        sets = scratch.keep(_build_shingle_sets(representatives, texts, matcher))
        members = _explode_block_members(
            scratch.keep(_assign_blocks(sets, scratch)), slice_rows
        )
        candidate_families = scratch.keep(_find_candidate_families(members, slice_rows))
        families = find_families(
            candidate_families,
            sets,
            matcher.similarity,
            scratch,
            all_linked=count_links,
        )
        members = scratch.keep(_mark_families(members, families, slice_rows, scratch))
        reports = _compare_blocks(members, sets, matcher, slice_rows, scratch)
        reports = reports.union(build_family_report(families, ["family"]))
        rows = prefiltered.join(representatives, _FINGERPRINT_COLUMNS, "left")
        rows = rows.select(
            "id", F.col("size").alias("n_shingles"), "original", "copies"
        )
        components = assign_components(rows, reports, scratch)
        components = components if count_links else components.drop("n_links")
        return checkpoint_to_shared_folder(
            components.withColumnRenamed("id", id_column)
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component found by `jaccard_join`.

    All columns are preserved. Rows with the same id are deduplicated to one. Rows with a null id
    or without words have no links and are kept.
    """
    column_kwargs = {"id_column": id_column, "text_column": text_column}
    components = jaccard_join(
        documents, shingle_words, similarity, count_links=False, **column_kwargs
    )
    doc_id = F.col(id_column).cast("long")
    near_duplicate_ids = components.where(doc_id != F.col("component_id")).select(
        id_column
    )
    docs_with_id = documents.where(doc_id.isNotNull())
    repeated_ids = (
        docs_with_id.groupBy(doc_id.alias("id")).count().where("count > 1").select("id")
    )
    candidates, passthrough = split_by_bloom_filter(
        docs_with_id, doc_id, near_duplicate_ids.union(repeated_ids)
    )
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(F.desc(text_column))
    )
    ranked = candidates.join(near_duplicate_ids, id_column, "left_anti").select(
        F.struct("*"), row_number
    )
    deduplicated = ranked.toDF("row", "turn").where("turn = 1").select("row.*")
    return passthrough.unionByName(deduplicated).unionByName(
        documents.where(doc_id.isNull())
    )


@dataclass(frozen=True)
class _PartKeys:
    """Part keys of each set, with one list per size class in which the set can have a match."""

    lists_per_set: np.ndarray
    keys: RaggedArray
    spare: np.ndarray
    """Two matching sets share more than this many keys in the size class of the smaller set."""


@dataclass(frozen=True)
class _JaccardMatcher:
    shingle_words: int
    similarity: Fraction

    def outline(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's fingerprint and prefilter keys; matches share over `spare` keys."""
        sets = self._sets(texts)
        part_keys = self._part_keys(sets, _SCREENING_SPARE)
        list_offsets = lengths_to_offsets(part_keys.lists_per_set)
        keys = RaggedArray(part_keys.keys.values, part_keys.keys.offsets[list_offsets])
        spare = np.append(part_keys.spare, 0)[list_offsets[:-1]]
        return _with_fingerprint(sets, keys=keys.to_arrow(), spare=spare)

    def detail(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's fingerprint, shingles and part keys grouped by size class."""
        sets = self._sets(texts)
        part_keys = self._part_keys(sets, _BLOCKING_SPARE)
        key_lists = pa.StructArray.from_arrays(
            [part_keys.keys.to_arrow(), part_keys.spare], ["keys", "spare"]
        )
        size_classes = pa.ListArray.from_arrays(
            lengths_to_offsets(part_keys.lists_per_set).astype(np.int32), key_lists
        )
        return _with_fingerprint(sets, shingles=sets.to_arrow(), classes=size_classes)

    def compare(self, tile: pa.Table) -> pa.Table:
        """Report links between a tile's two sides, skipping pairs that share an earlier block."""
        sets = SetCollection(RaggedArray.from_arrow(tile["shingles"]))
        trees = [SignatureTree(sets, rows) for rows in split_tile(tile)]
        left = right = np.empty(0, np.int64)
        if trees:
            left, right = trees[0].candidates(trees[-1], self.similarity)
        is_new_pair = (
            SetCollection(RaggedArray.from_arrow(tile["earlier"])).overlaps(left, right)
            == 0
        )
        left = left[is_new_pair]
        right = right[is_new_pair]
        size_sum = sets.sizes[left] + sets.sizes[right]
        is_match = reaches(sets.overlaps(left, right), size_sum, self.similarity)
        return build_tile_report(tile, left[is_match], right[is_match])

    def _sets(self, texts: pa.Array) -> RaggedArray:
        return ngram_hashes(word_hashes(texts), self.shingle_words).distinct()[0]

    def _part_keys(self, sets: RaggedArray, spare_fraction: float) -> _PartKeys:
        """Return the keys of each set's largest parts: as many as can differ, plus `spare` + 1.

        Size class `c` covers the set sizes with bit length `c`. Two sets are compared in the size
        class of the smaller one, which determines the number of parts for both.
        """
        numerator, denominator = self.similarity.as_integer_ratio()
        sizes = sets.lengths
        min_size_class = np.frexp(-(-sizes * numerator // denominator))[1].astype(
            np.int64
        )
        lists_per_set = np.where(sizes > 0, np.frexp(sizes)[1] - min_size_class + 1, 0)
        size_class = concat_ranges(min_size_class, lists_per_set)
        shingles = sets.take(np.repeat(np.arange(len(sets)), lists_per_set))
        max_size = (1 << size_class) - 1
        max_differences = (
            np.minimum(shingles.lengths, max_size)
            * (denominator - numerator)
            // numerator
        )
        n_parts = 2 * (max_size * (denominator - numerator) // numerator + 1)
        spare = (n_parts * spare_fraction).astype(np.int64)

        # Shingles are sorted and partitioned by their high bits, so each part is contiguous.
        part_offsets = lengths_to_offsets(n_parts)
        list_index = shingles.owners
        high_bits = (shingles.values >> 32) + (1 << 31)
        part_index = part_offsets[list_index] + (high_bits * n_parts[list_index] >> 32)
        part_sizes = np.bincount(part_index, minlength=part_offsets[-1])
        part_checksums = RaggedArray(
            shingles.values, lengths_to_offsets(part_sizes)
        ).sums(shingles.values)
        keys = combine_hashes(concat_ranges(size_class << 48, n_parts), part_checksums)

        # Pack the sort key so that one sort orders parts by list, descending size, then index.
        order = np.repeat(np.arange(len(n_parts)) << 40, n_parts) + np.arange(len(keys))
        order = np.sort(order + (255 - np.minimum(part_sizes, 255) << 32)) & 0xFFFFFFFF
        n_keys = max_differences + 1 + spare
        selected = order[concat_ranges(part_offsets[:-1], n_keys)]
        return _PartKeys(
            lists_per_set,
            RaggedArray(keys[selected], lengths_to_offsets(n_keys)),
            spare,
        )


def _with_fingerprint(sets: RaggedArray, **fields: object) -> pa.StructArray:
    fingerprint = sets.lengths, sets.sums(sets.values), sets.sums(mix_hash(sets.values))
    return pa.StructArray.from_arrays(
        [*fingerprint, *fields.values()], [*_FINGERPRINT_COLUMNS, *fields]
    )


def _schema_with_fingerprint(fields: str) -> str:
    return ", ".join([*(f"{name} long" for name in _FINGERPRINT_COLUMNS), fields])


def _prefilter_candidates(
    texts: DataFrame, matcher: _JaccardMatcher, scratch: ScratchSpace
) -> DataFrame:
    """Return each id's fingerprint and `may_link`, true if it shares enough keys for a match."""
    signature = map_texts(
        matcher.outline,
        "text",
        _schema_with_fingerprint("keys array<long>, spare long"),
    )
    signatures = texts.withColumn("outline", signature).select(
        "id", "text_hash", "outline.*"
    )
    signatures = scratch.keep(
        signatures.withColumn("enough", F.size("keys") - F.col("spare"))
    )
    unshared_key_counts = (
        signatures.select("id", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("unshared"))
    )
    documents = signatures.groupBy("id").agg(
        F.max(F.struct(*_FINGERPRINT_COLUMNS, "enough", "text_hash")).alias("text"),
        F.count("*").alias("rows"),
    )
    is_singleton = (F.col("rows") == 1) & (
        F.coalesce("unshared", F.lit(0)) >= F.col("text.enough")
    )
    may_link = (F.col("text.size") > 0) & ~is_singleton
    return documents.join(unshared_key_counts, "id", "left").select(
        "id", "text.*", may_link.alias("may_link")
    )


def _build_shingle_sets(
    representatives: DataFrame, texts: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Return (id, copies, size, shingles, classes) for each representative document."""
    fields = (
        "shingles array<long>, classes array<struct<keys: array<long>, spare: long>>"
    )
    representative_keys = representatives.select(
        F.col("original").alias("id"), "text_hash", "copies"
    )
    texts, _ = split_by_bloom_filter(
        texts, F.col("id"), representative_keys.select("id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id", "text_hash").orderBy("id")
    )
    return (
        texts.join(representative_keys, ["id", "text_hash"])
        .withColumn("turn", row_number)
        .where("turn = 1")
        .withColumn(
            "set", map_texts(matcher.detail, "text", _schema_with_fingerprint(fields))
        )
        .select("id", "copies", "set.size", "set.shingles", "set.classes")
    )


def _assign_blocks(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (id, size, blocks) for each set that can still have a match.

    Two matching sets share more than `spare` keys, so their rarest shared key remains after
    dropping the `spare` most frequent keys of each. A key's block id is the smallest set id with
    that key, so the many keys shared by near-duplicates map to only a few blocks.
    """
    postings = sets.select(
        "id", "size", F.posexplode("classes").alias("class", "list")
    ).select("id", "size", "class", "list.spare", F.explode("list.keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("id").alias("block")
    )
    frequency_window = Window.partitionBy("id", "class").orderBy(
        F.desc("holders"), "key"
    )
    return (
        postings.join(scratch.keep(key_stats.where("holders > 1")), "key")
        .repartition("id")
        .withColumn("place", F.row_number().over(frequency_window))
        .where("place > spare")
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_set("block")).alias("blocks"))
    )


def _explode_block_members(blocks: DataFrame, slice_rows: int) -> DataFrame:
    """Return one row per set and `block`, with its row weight (`room`) and `earlier` blocks."""
    row_weight = F.least(F.ceil(F.col("size") / _SHINGLES_PER_ROW), F.lit(slice_rows))
    return blocks.select("*", F.posexplode("blocks").alias("place", "block")).select(
        "id",
        row_weight.alias("room"),
        "block",
        F.slice("blocks", 1, F.col("place")).alias("earlier"),
    )


def _find_candidate_families(members: DataFrame, slice_rows: int) -> DataFrame:
    """Return (id, family), mapping each set to its largest block if that exceeds one slice."""
    block_sizes = aggregate_for_skew_join(
        members, ["block"], F.sum("room").alias("filling")
    )
    large_block_members = members.join(
        block_sizes.where(F.col("filling") > slice_rows), "block"
    )
    largest_block = F.max_by("block", F.struct("filling", "block"))
    return large_block_members.groupBy("id").agg(largest_block.alias("family"))


def _mark_families(
    members: DataFrame, families: DataFrame, slice_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Exclude pairs within a family from tile link counts, and add the `in_main_family` flag.

    A family's id is that of a block containing all its members. Adding it to `earlier` skips their
    pairs in every block without affecting any other pair. A block's main family is its largest,
    provided it fills more than half a slice and so justifies dedicated slices.
    """
    earlier_blocks = F.array_compact(F.array_union("earlier", F.array("family")))
    members = members.join(families.drop("copies"), "id", "left").withColumn(
        "earlier", earlier_blocks
    )
    family_sizes = members.dropna(subset="family").groupBy("block", "family")
    family_sizes = family_sizes.agg(F.sum("room").alias("share")).where(
        2 * F.col("share") > slice_rows
    )
    main_families = family_sizes.groupBy("block").agg(
        F.max(F.struct("share", "family")).alias("main")
    )
    in_main_family = (F.col("family") == F.col("main.family")).alias("in_main_family")
    marked = members.join(scratch.keep(main_families), "block", "left")
    return marked.select("id", "room", "block", "earlier", in_main_family)


def _compare_blocks(
    members: DataFrame,
    sets: DataFrame,
    matcher: _JaccardMatcher,
    slice_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    subgroup_conditions = [F.col("in_main_family")]
    tiles = deal_into_tiles(
        members, ["block"], slice_rows, F.col("room"), subgroup_conditions, scratch
    )
    tiles = tiles.drop("room", "in_main_family").join(
        sets.select("id", "copies", "shingles"), "id"
    )
    return tiles.groupBy("block", *TILE_COLUMNS).applyInArrow(
        lambda tile: matcher.compare(tile), TILE_REPORT_SCHEMA
    )
