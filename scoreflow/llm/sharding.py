"""Partition documents into balanced shards that co-locate linked documents, using label propagation.

Linked documents are initially hash-partitioned. In each round, a join counts every document's
neighbours by shard, and documents that would gain locality become move candidates. Each shard
accepts the highest-gain candidates up to a quota: its free capacity plus its outflow in the same
round (Ugander and Backstrom, 2013). Afterwards, any shard still over capacity evicts its least
connected documents. Evicted and unlinked documents are then distributed to balance the load.

Decisions are made per *cohort*: documents with similar gain or size that share a hash bucket. Only
cohort totals are collected to the driver, and their number scales with shard count, not corpus size.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.functions.columns import column, digest
from scoreflow.llm.frames import (
    ScratchSpace,
    create_broadcast_lookup,
    aggregate_for_skew_join,
    uniform,
)
from scoreflow.storage import checkpoint_to_shared_folder

MAX_SHARDS = 1024
MAX_REPEATS = 64
"""Maximum number of rows with the same id that are assigned as a single document."""

_TICKETS = 128
_GAIN_CLASSES = 8
_MOVE_FRACTION = 0.7
# Number of window partitions (lanes) per shard used to assign slots.
_LANES = 1024


def link_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Link each duplicate document to the smallest id with the same text. Nulls never match."""
    digests = documents.select(
        F.col(id_column).alias("copy"), digest(F.col(text_column)).alias("digest")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        digests = scratch.keep(digests.dropna())
        min_id = F.min("copy").alias("first")
        row_count = F.count("*").alias("n")
        digest_stats = aggregate_for_skew_join(digests, ["digest"], min_id, row_count)
        links = digests.join(digest_stats.where("n > 1"), "digest").where(
            "copy != first"
        )
        return checkpoint_to_shared_folder(links.select("copy", "first"))


def shard_documents(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: Column,
    *,
    id_column: str = "doc_id",
    max_rounds: int = 20,
    min_progress: float = 0.01,
) -> DataFrame:
    """Assign documents to `num_shards` shards of similar total `size`, keeping the edge cut small.

    `links` is an edge list with two integer id columns. Edge direction, duplicates, self-loops,
    nulls and unknown ids are ignored. Iteration stops when a round reduces the edge cut by a
    fraction below `min_progress`. Balance takes priority: a group larger than a shard is split.

    Returns every row with `shard` and `slot` columns, replacing any existing ones. Slots are
    contiguous from 0 within each shard, ordered by a hash of the id. Rows with the same id,
    including null, are treated as one document and get consecutive slots. If they exceed the shard
    capacity or `MAX_REPEATS` rows, each is instead treated as an unlinked document, identified by
    its position in the input. Null or negative sizes count as 0. Empty input produces empty output,
    and results are deterministic across runs.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")
    rows = documents.select(
        column(id_column).cast("long").alias("id"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.struct(*map(column, documents.drop("shard", "slot").columns)).alias("row"),
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        nodes = scratch.keep(_build_nodes(rows))
        planner = _ShardPlanner(
            num_shards, (nodes.agg(F.sum("size")).first()[0] or 0) / num_shards, scratch
        )
        is_oversized = (F.col("rows") > MAX_REPEATS) | (
            F.col("size") > planner.capacity
        )
        oversized_ids = nodes.where((F.col("rows") > 1) & is_oversized).select(
            F.col("id").alias("bulky_id")
        )
        if not oversized_ids.isEmpty():
            rows = _salt_oversized_ids(rows, checkpoint_to_shared_folder(oversized_ids))
            nodes = scratch.keep(_build_nodes(rows))

        edges = scratch.keep(_build_edges(links, nodes))
        assignments, loads = planner.trim(
            planner.propagate(nodes, edges, max_rounds, min_progress)
        )
        nodes = scratch.keep(nodes.join(assignments, "id", "left"))
        return _assign_row_slots(
            rows,
            checkpoint_to_shared_folder(_assign_node_slots(planner.fill(nodes, loads))),
        )


def order_by_shard_and_slot(sharded_df: DataFrame) -> DataFrame:
    """Range-partition and sort documents by `shard` and `slot`."""
    return sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write documents as Parquet, partitioned by `shard` and sorted by `slot`.

    Returns the data read back from `path`, so filters on `shard` benefit from partition pruning.
    """
    order_by_shard_and_slot(sharded_df).write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.select(*map(column, sharded_df.columns))


def _build_nodes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )


def _salt_oversized_ids(rows: DataFrame, oversized_ids: DataFrame) -> DataFrame:
    """Assign a new hashed id to each row whose id is in `oversized_ids`.

    Identical rows differ only by position, so they are checkpointed to keep the new ids stable. A
    collision with another document's id is harmless: the row is just co-located with that document.
    """
    is_oversized = F.col("id").eqNullSafe(F.col("bulky_id"))
    salted_id = F.xxhash64(F.monotonically_increasing_id())
    salted_rows = checkpoint_to_shared_folder(
        rows.join(oversized_ids, is_oversized, "left_semi").withColumn("id", salted_id)
    )
    return rows.join(oversized_ids, is_oversized, "left_anti").union(salted_rows)


def _build_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return distinct (id, neighbour) edges in both directions, without self-loops or unknown ids."""
    src, dst = (F.col(name).cast("long") for name in "ab")
    directed_edges = [
        F.struct(x.alias("id"), y.alias("neighbour"))
        for x, y in [(src, dst), (dst, src)]
    ]
    return (
        links.toDF("a", "b")
        .where(src != dst)
        .join(nodes.select(F.col("id").alias("a")), "a", "left_semi")
        .join(nodes.select(F.col("id").alias("b")), "b", "left_semi")
        .select(F.inline(F.array(*directed_edges)))
        .distinct()
    )


def _priority_bucket(score: Column, salt: int) -> Column:
    """Return a bucket that sorts by descending log2 bin of `score`, breaking ties by salted hash."""
    score_bin = F.least(F.floor(F.log2(score + 1)), F.lit(_GAIN_CLASSES))
    return F.floor(uniform("id", F.lit(salt)) * _TICKETS) - score_bin * _TICKETS


@dataclass(frozen=True)
class _ShardPlanner:
    shards: int
    capacity: float
    scratch: ScratchSpace

    def propagate(
        self, nodes: DataFrame, edges: DataFrame, max_rounds: int, min_progress: float
    ) -> DataFrame:
        """Run label propagation on linked nodes and return `_votes` for the lowest edge cut found."""
        linked_nodes = nodes.join(edges.select("id").distinct(), "id")
        initial_shard = F.pmod(F.xxhash64("id"), self.shards).cast("int")
        best_votes = self._votes(
            linked_nodes.select("id", "size", initial_shard.alias("shard")), edges, -1
        )
        best_cut = self._cut(best_votes)
        for round_index in range(max_rounds):
            if best_cut == 0:
                break
            votes = self._votes(self._move(best_votes, round_index), edges, round_index)
            cut = self._cut(votes)
            has_stalled = cut > (1 - min_progress) * best_cut
            if cut < best_cut:
                best_votes, best_cut = votes, cut
            if has_stalled and round_index > 0:
                break
        return best_votes

    def trim(self, votes: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Return (id, shard) for the most connected nodes that fit each shard, and the shard loads."""
        nodes = votes.withColumn("cohort", _priority_bucket(F.col("own"), -1))
        retained_cohorts, loads = self._admit(
            nodes, "shard", np.full(self.shards, self.capacity)
        )
        return (
            nodes.join(retained_cohorts, ["shard", "cohort"]).select("id", "shard"),
            loads,
        )

    def fill(self, nodes: DataFrame, loads: np.ndarray) -> DataFrame:
        """Greedily place unassigned nodes in the least loaded shard, largest cohort first."""
        num_buckets = max(4096, 16 * self.shards)
        size_bin = F.floor(F.log2(F.col("size") + 1))
        nodes = nodes.withColumn(
            "cohort", size_bin * num_buckets + F.floor(uniform("id") * num_buckets)
        )
        totals = (
            nodes.where("shard IS NULL")
            .groupBy("cohort")
            .agg(F.sum("size").alias("total"))
        )
        cohorts = totals.toArrow().sort_by(
            [("total", "descending"), ("cohort", "ascending")]
        )

        load_heap = sorted(zip(loads.tolist(), range(self.shards)))
        assigned_shards = np.empty(cohorts.num_rows, np.int32)
        for i, total in enumerate(cohorts["total"].to_pylist()):
            load, assigned_shards[i] = load_heap[0]
            heapq.heapreplace(load_heap, (load + total, load_heap[0][1]))
        shard_lookup = create_broadcast_lookup(
            nodes.sparkSession, cohort=cohorts["cohort"], dealt=assigned_shards
        )
        shard = F.coalesce("shard", "dealt").alias("shard")
        return nodes.join(shard_lookup, "cohort", "left").select("id", "rows", shard)

    def _votes(
        self, labels: DataFrame, edges: DataFrame, round_index: int
    ) -> DataFrame:
        """Add each node's `degree` and its neighbour count in its current shard (`own`).

        `target` is the shard with the most neighbours, `most` is their count, and `leader` is their
        smallest id. Tie-breaking varies by round, so the boundary of a split group can shift.
        """
        neighbour_counts = (
            edges.join(
                labels.select("id", "shard").toDF("neighbour", "target"), "neighbour"
            )
            .groupBy("id", "target")
            .agg(F.count("*").alias("n"), F.min("neighbour").alias("leader"))
        )
        target_score = F.col("n") + uniform("id", "target", F.lit(round_index))
        local_count = F.when(F.col("target") == F.col("shard"), F.col("n")).otherwise(0)
        votes = neighbour_counts.join(labels, "id").groupBy("id", "size", "shard")
        votes = votes.agg(
            F.sum("n").alias("degree"),
            F.sum(local_count).alias("own"),
            F.max("n").alias("most"),
            F.max_by("target", target_score).alias("target"),
            F.max_by("leader", target_score).alias("leader"),
        )
        return self.scratch.keep(votes)

    @staticmethod
    def _cut(votes: DataFrame) -> int:
        return (votes.agg(F.sum(F.col("degree") - F.col("own"))).first()[0] or 0) // 2

    def _move(self, votes: DataFrame, round_index: int) -> DataFrame:
        """Apply one round of moves and return the updated (id, size, shard).

        Neighbours that all moved at once would just swap shards. To avoid this oscillation, nodes
        move only towards smaller ids in the first round, which co-locates a star graph in one step.
        In later rounds, only a random subset of nodes may move.
        """
        gain = F.col("most") - F.col("own")
        can_move = (
            uniform(F.lit(round_index), "id") < _MOVE_FRACTION
            if round_index
            else F.expr("leader < id")
        )
        requested_shard = F.when(
            (F.col("target") != F.col("shard")) & can_move, F.col("target")
        )
        nodes = votes.withColumn("wish", requested_shard).withColumn(
            "cohort", _priority_bucket(gain, round_index)
        )
        admitted_cohorts, _ = self._admit(
            nodes.where("wish IS NOT NULL"), "wish", self._quotas(nodes)
        )
        shard = F.when(F.col("admitted"), F.col("wish")).otherwise(F.col("shard"))
        flagged_nodes = nodes.join(admitted_cohorts, ["wish", "cohort"], "left")
        return flagged_nodes.select("id", "size", shard.alias("shard"))

    def _quotas(self, nodes: DataFrame) -> np.ndarray:
        """Compute each shard's inflow quota, assuming all other shards use their full quotas."""
        flows = (
            nodes.groupBy("shard", F.coalesce("wish", "shard"))
            .agg(F.sum("size"))
            .toArrow()
        )
        source, destination, size = (col.to_numpy() for col in flows.columns)
        free_capacity = np.maximum(
            self.capacity - np.bincount(source, size, self.shards), 0
        )
        size = size * (source != destination)
        quotas = requested = np.bincount(destination, size, self.shards)
        while True:
            admit_ratio = quotas / np.maximum(requested, 1)
            outflow = np.bincount(source, size * admit_ratio[destination], self.shards)
            quotas, prev_quotas = np.minimum(requested, free_capacity + outflow), quotas
            if np.abs(prev_quotas - quotas).max() <= 1e-4 * self.capacity:
                return quotas

    def _admit(
        self, nodes: DataFrame, shard_column: str, quotas: np.ndarray
    ) -> tuple[DataFrame, np.ndarray]:
        """Admit cohorts in priority order within quota; return them and their total size per shard."""
        totals = (
            nodes.groupBy(shard_column, "cohort")
            .agg(F.sum("size"))
            .toArrow()
            .sort_by("cohort")
        )
        used_quota = np.zeros(self.shards)
        is_admitted = np.zeros(totals.num_rows, bool)
        for i, (shard, total) in enumerate(
            zip(totals[0].to_pylist(), totals[2].to_pylist())
        ):
            if used_quota[shard] + total <= quotas[shard] + 0.5:
                used_quota[shard], is_admitted[i] = used_quota[shard] + total, True
        admitted = totals.filter(is_admitted)
        columns = {
            shard_column: admitted[0],
            "cohort": admitted[1],
            "admitted": is_admitted[is_admitted],
        }
        return create_broadcast_lookup(nodes.sparkSession, **columns), used_quota


def _count_preceding_rows(*keys: str) -> Column:
    """Return the exclusive running sum of `rows`, ordered by the last key, partitioned by the rest."""
    return F.sum("rows").over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1])) - F.col(
        "rows"
    )


def _assign_node_slots(nodes: DataFrame) -> DataFrame:
    """Return (id, shard, slot), where slot is the lane's offset plus its running row count."""
    nodes = nodes.withColumn("order", F.xxhash64(F.lit("slot"), "id"))
    nodes = nodes.withColumn("lane", F.pmod("order", _LANES))
    lane_counts = nodes.groupBy("shard", "lane").agg(F.sum("rows").alias("rows"))
    lane_offsets = lane_counts.select(
        "shard", "lane", _count_preceding_rows("shard", "lane").alias("start")
    )
    slot = F.col("start") + _count_preceding_rows("shard", "lane", "order")
    nodes_with_offsets = nodes.join(F.broadcast(lane_offsets), ["shard", "lane"])
    return nodes_with_offsets.select("id", "shard", slot.alias("slot"))


def _assign_row_slots(rows: DataFrame, node_slots: DataFrame) -> DataFrame:
    """Flatten the `row` struct and assign consecutive slots per id, starting at that id's `slot`."""
    # Wrapping the key in a struct makes the join null-safe and lets the window reuse its shuffle.
    rows, node_slots = (
        df.withColumn("id", F.struct("id")) for df in (rows, node_slots)
    )
    row_offset = F.row_number().over(Window.partitionBy("id").orderBy("size")) - 1
    return rows.join(node_slots, "id").select(
        "row.*", "shard", (F.col("slot") + row_offset).alias("slot")
    )
