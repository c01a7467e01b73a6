"""Shared helpers for similarity joins: bounded-size tiles and connected components.

A join finds groups of candidate rows, splits large groups into tiles and compares the rows of each
tile in one task. Pairs never leave that task. It reports one row per linked member, with its link
count and the smallest id reachable within the tile. Rows already known to be linked form a
*family*. They skip pairwise comparison, and their reports are derived from the family's totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.frames import ScratchSpace, aggregate_for_skew_join

TILE_COLUMNS = ["left_slice", "right_slice"]
TILE_REPORT_SCHEMA = "id long, links long, reaches long"


def deal_into_tiles(
    members: DataFrame,
    group_columns: list[str],
    slice_rows: int,
    row_weight: Column,
    subgroup_conditions: Sequence[Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Replicate each member to every tile it belongs to in its group, keyed by `TILE_COLUMNS`.

    A member counts as `row_weight` rows. Most groups fit in one slice and form a single tile.
    Larger groups are hash-partitioned by `id` into slices, and each tile pairs a slice with another
    or with itself, so that any two members are compared exactly once. The exception is members of
    the same subgroup, which are never compared. A member's subgroup is the first of
    `subgroup_conditions` that it satisfies, if any. Members with nothing to compare against are
    dropped.
    """
    subgroup = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(subgroup_conditions, 1)
        ),
        F.lit(0),
    )
    slice_counts = [
        F.ceil(F.sum(F.when(subgroup == index, row_weight).otherwise(0)) / slice_rows)
        for index in range(len(subgroup_conditions) + 1)
    ]
    bounds = F.array(F.lit(0), *accumulate(slice_counts)).alias("bounds")
    group_bounds = members.groupBy(*group_columns).agg(
        bounds, F.count("*").alias("members")
    )
    # Materialise the table so Spark knows its size and shuffles the members only if it is large.
    group_bounds = scratch.keep(group_bounds.where("members > 1").drop("members"))

    start = F.get("bounds", subgroup)
    end = F.get("bounds", subgroup + 1)
    other_slice = F.col("other")
    n_skipped_slices = F.when(subgroup > 0, end - start).otherwise(0)
    n_paired_slices = F.element_at("bounds", -1) - n_skipped_slices
    return (
        members.join(group_bounds, group_columns)
        .withColumn("slice", start + F.pmod(F.xxhash64("id"), end - start))
        .withColumn(
            "other",
            F.explode(
                F.when(n_paired_slices > 0, F.sequence(F.lit(0), n_paired_slices - 1))
            ),
        )
        .withColumn(
            "other",
            F.when(other_slice < start, other_slice).otherwise(
                other_slice + n_skipped_slices
            ),
        )
        .select(
            *members.columns,
            "slice",
            F.least("slice", "other").alias("left_slice"),
            F.greatest("slice", "other").alias("right_slice"),
        )
    )


def split_tile(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's one or two slices, or an empty list if a side is empty."""
    slices = tile["slice"].to_numpy()
    slice_ids = sorted({tile[name][0].as_py() for name in TILE_COLUMNS})
    sides = [np.flatnonzero(slices == slice_id) for slice_id in slice_ids]
    return sides if all(map(len, sides)) else []


def build_tile_report(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate linked pairs of row indices into each row's link count and smallest reachable id.

    Each row represents `copies` identical input rows.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])

    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "links": link_counts[has_links],
            "reaches": min_ids[root[has_links]],
        }
    )


def build_family_report(members: DataFrame, family_columns: list[str]) -> DataFrame:
    """Build a tile report for `members` (id, copies), treating each family as fully connected."""
    totals = aggregate_for_skew_join(
        members,
        family_columns,
        F.sum("copies").alias("total"),
        F.min("id").alias("first"),
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return members.join(totals, family_columns).select(
        "id", link_count, F.col("first").alias("reaches")
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (id, component_id) for each non-root node; a component's root is its smallest id.

    `edges` has two id columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, in a number of rounds that grows with the logarithm of its
    diameter. Each step is an aggregation and a join, so no adjacency list is ever collected.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")

    def find_min_neighbours(pairs: DataFrame, key_column: str) -> DataFrame:
        return aggregate_for_skew_join(pairs, ["high"], F.min(low)).toDF(
            key_column, "lowest"
        )

    def has_converged(pairs: DataFrame) -> bool:
        endpoints = pairs.select(
            F.posexplode(F.array(low, high)).alias("points_down", "id")
        )
        nodes = endpoints.groupBy("id").agg(
            F.max("points_down").alias("leaf"), F.count("*").alias("n")
        )
        return (
            nodes.agg(F.count_if((F.col("leaf") == 1) & (F.col("n") > 1))).first()[0]
            == 0
        )

    pairs = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    ).where(high != low)
    while True:
        large_star = pairs.join(find_min_neighbours(pairs, "low"), "low", "left")
        large_star = large_star.select(high, F.coalesce(lowest, low).alias("low"))
        small_star = large_star.join(
            find_min_neighbours(large_star, "high"), "high"
        ).select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
        )
        pairs = scratch.keep(small_star.distinct())
        if has_converged(pairs):
            return pairs.toDF("id", "component_id")


def assign_components(
    rows: DataFrame, reports: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add `n_links` and `component_id` to `rows`, using the reports of all tiles.

    Each row has an `id`, the size of its exact-duplicate group (`copies`) and the smallest id in
    that group (`original`). The last two are null for a row that is known to have no links.
    """
    reports = scratch.keep(reports)
    components = connected_components(reports.select("id", "reaches"), scratch)
    representatives = reports.groupBy("id").agg(F.sum("links").alias("links"))
    representatives = scratch.keep(representatives.join(components, "id", "left"))
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    rows = rows.withColumn("original", F.coalesce("original", "id"))
    return rows.join(
        representatives.withColumnRenamed("id", "original"), "original", "left"
    ).select(
        *(name for name in rows.columns if name not in ("original", "copies")),
        n_links.alias("n_links"),
        F.coalesce("component_id", "original").alias("component_id"),
    )
