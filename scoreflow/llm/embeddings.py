"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Sampled pivots partition each group into Voronoi cells,
and a vector's primary cell is that of its nearest pivot. Two linked vectors with different primary
cells lie on opposite sides of the hyperplane bisecting their pivots, so one is within half the
distance threshold of it and is replicated to the other's cell. Cells of any size are split into
tiles, each searched with cover trees. Pivot selection affects only performance, never the result.

Multiple samples from one cluster of near-duplicates are replaced by their centroid as a single
pivot. Vectors within half the distance threshold of it form a family: all pairs are linked without
being compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import is_finite
from scoreflow.llm.arrays import RaggedArray, is_run_start
from scoreflow.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    VectorSet,
    chord_distance,
)
from scoreflow.llm.frames import ScratchSpace, bounded_sample, uniform
from scoreflow.llm.links import (
    TILE_COLUMNS,
    TILE_REPORT_SCHEMA,
    deal_into_tiles,
    build_family_report,
    assign_components,
    build_tile_report,
    split_tile,
)
from scoreflow.storage import checkpoint_to_shared_folder

MAX_PIVOT_BYTES = 32 << 20
# Number of vector-to-pivot cosines that a task holds in memory at once.
_COSINES_PER_BATCH = 1 << 20
_FINGERPRINT_COLUMNS = ["group", "dimension", "checksum", "second_checksum"]
_CELL_ASSIGNMENT_TYPE = pa.struct(
    {"cells": pa.list_(pa.int32()), "in_family": pa.bool_()}
)


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    *,
    group_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_rows: int = 1024,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least `min_cosine`.

    If `group_column` is set, only rows in the same group are compared. Cells hold about
    `cell_rows` vectors, or more once the pivots reach `MAX_PIVOT_BYTES`.

    Returns one row per integer id with `n_links` (the number of other vectors directly linked),
    `component_id` (the smallest id in its connected component) and `kept` (whether its id equals
    `component_id`). Vectors that are null, empty or zero, contain a null or non-finite element, or
    have a null group get no links. Vectors of different dimensions are never linked. Rows without
    an id are dropped, and duplicate ids are resolved by keeping the maximum valid (group, vector).
    Other columns are ignored, and empty input yields an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    group = F.col(group_column) if group_column else F.lit(0)
    vector = F.col(vector_column).cast("array<double>")
    point = F.when(
        group.isNotNull() & _is_valid_vector(vector),
        F.struct(group.alias("group"), vector.alias("vector")),
    )
    points = (
        embeddings.select(
            F.col(id_column).cast("long").alias("id"), point.alias("point")
        )
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("point").alias("point"))
        .select("id", "point.*")
        .withColumn("dimension", F.array_size("vector"))
        .withColumn("checksum", F.xxhash64("vector"))
        .withColumn("second_checksum", F.xxhash64("checksum", "vector"))
    )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        points = scratch.keep(points)
        unique_vectors = points.where(F.col("vector").isNotNull()).groupBy(
            *_FINGERPRINT_COLUMNS
        )
        unique_vectors = scratch.keep(
            unique_vectors.agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        assignments = unique_vectors.withColumn(
            "place", _place(unique_vectors, min_cosine, cell_rows)
        )
        assignments = assignments.select(
            "id", "copies", "group", "dimension", "vector", "place.*"
        )
        reports = _search_cells(
            scratch.keep(assignments), min_cosine, cell_rows, scratch
        )
        canonical_ids = unique_vectors.select(
            *_FINGERPRINT_COLUMNS, F.col("id").alias("original"), "copies"
        )
        id_mapping = points.join(canonical_ids, _FINGERPRINT_COLUMNS, "left").select(
            "id", "original", "copies"
        )
        components = assign_components(id_mapping, reports, scratch)
        components = components.withColumn("kept", F.col("id") == F.col("component_id"))
        return checkpoint_to_shared_folder(
            components.withColumnRenamed("id", id_column)
        )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: x.isNotNull() & is_finite(x))
    return all_finite & F.exists(vector, lambda x: x != 0)


@dataclass(frozen=True)
class _Pivots:
    units: np.ndarray
    has_family: np.ndarray
    link: float
    """The maximum chord distance between linked unit vectors."""

    @classmethod
    def among(cls, sample: np.ndarray, max_distance: float) -> _Pivots:
        """Cluster the sampled unit vectors within `max_distance` and use centroids as pivots."""
        # A cluster of radius at most 1 lies in a half-space, so its vectors cannot sum to zero.
        centres, _ = VectorSet(sample).cover(
            np.arange(len(sample)), min(max_distance, 1)
        )
        _, labels, cluster_sizes = np.unique(
            centres, return_inverse=True, return_counts=True
        )
        sums = np.zeros((len(cluster_sizes), sample.shape[1]))
        np.add.at(sums, labels, sample)
        return cls(VectorSet(sums).units, cluster_sizes > 1, max_distance)

    def place(self, unit_vectors: np.ndarray) -> Iterator[tuple[list[int], bool]]:
        """Yield each vector's cells and whether it belongs to its nearest pivot's family.

        The primary cell comes first, followed by replica cells within half the distance threshold.
        """
        margin = self.link / 2 + ROUNDING_TOLERANCE
        pivots = self.units
        batch_size = _COSINES_PER_BATCH // len(pivots) + 1
        for start in range(0, len(unit_vectors), batch_size):
            for cosines in unit_vectors[start : start + batch_size] @ pivots.T:
                primary = int(cosines.argmax())
                # Distance to the bisecting hyperplane = cosine gap / distance between the pivots.
                cosine_gaps = cosines[primary] - cosines - ROUNDING_TOLERANCE
                candidates = np.flatnonzero(cosine_gaps <= 2 * margin)
                pivot_distances = np.linalg.norm(
                    pivots[candidates] - pivots[primary], axis=1
                )
                replicas = candidates[
                    (cosine_gaps[candidates] <= margin * pivot_distances)
                    & (candidates != primary)
                ]
                in_family = (
                    self.has_family[primary]
                    and chord_distance(cosines[primary])
                    <= self.link / 2 - ROUNDING_TOLERANCE
                )
                yield [primary, *replicas.tolist()], bool(in_family)


def _place(unique_vectors: DataFrame, min_cosine: float, cell_rows: int) -> Column:
    """Return a struct column of each vector's `cells` (primary, then replicas) and `in_family`."""
    space_key = F.xxhash64("group", "dimension")
    num_rows, max_dimension = unique_vectors.agg(
        F.count("*"), F.max("dimension")
    ).first()
    sample_size = min(
        num_rows // cell_rows, MAX_PIVOT_BYTES // (8 * (max_dimension or 1))
    )
    sample = (
        bounded_sample(unique_vectors, uniform("id"), sample_size)
        .select(space_key, "vector")
        .toArrow()
    )
    max_distance = chord_distance(min_cosine)
    pivots = {
        key: _Pivots.among(unit_vectors, max_distance)
        for key, _, unit_vectors in _group_by_space(*sample.columns)
    }
    broadcast_pivots = unique_vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(space_keys: pa.Array, vectors: pa.Array) -> pa.Array:
        assignments = [([0], False)] * len(space_keys)
        for key, rows, unit_vectors in _group_by_space(space_keys, vectors):
            if key in broadcast_pivots.value:
                for row, assignment in zip(
                    rows, broadcast_pivots.value[key].place(unit_vectors)
                ):
                    assignments[row] = assignment
        return pa.array(assignments, _CELL_ASSIGNMENT_TYPE)

    return F.arrow_udf(assign_cells, "cells array<int>, in_family boolean")(
        space_key, "vector"
    )


def _group_by_space(
    space_keys: pa.Array, vectors: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (key, row indices, unit vectors) for each distinct value in `space_keys`."""
    keys = space_keys.to_numpy()
    ragged_vectors = RaggedArray.from_arrow(vectors)
    order = np.argsort(keys, kind="stable")
    for rows in np.split(order, np.flatnonzero(is_run_start(keys[order])))[1:]:
        matrix = ragged_vectors.take(rows).values.reshape(len(rows), -1)
        yield int(keys[rows[0]]), rows, VectorSet(matrix).units


def _search_cells(
    assignments: DataFrame, min_cosine: float, cell_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Search every cell for links and return the union of the tile and family reports."""
    members = assignments.withColumn("cell", F.explode("cells"))
    cell_keys = ["group", "dimension", "cell"]
    is_replica = F.col("cell") != F.col("cells")[0]
    in_family = F.col("in_family") & ~is_replica
    tiles = deal_into_tiles(
        members, cell_keys, cell_rows, F.lit(1), [in_family, is_replica], scratch
    )
    reports = tiles.groupBy(*cell_keys, *TILE_COLUMNS).applyInArrow(
        lambda tile: _search_tile(tile, min_cosine), TILE_REPORT_SCHEMA
    )
    return reports.union(build_family_report(members.where(in_family), cell_keys))


def _search_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Report the links between the two sides of a tile."""
    points = VectorSet(
        RaggedArray.from_arrow(tile["vector"]).values.reshape(tile.num_rows, -1)
    )
    trees = [CoverTree(points, rows) for rows in split_tile(tile)]
    left = right = np.empty(0, np.int64)
    if trees:
        left, right = trees[0].pairs_within(trees[-1], min_cosine)

    # Vectors replicated to each other's cells match twice. Keep the pair in the lower-numbered cell.
    cells = RaggedArray.from_arrow(tile["cells"])
    primary_cells = cells.values[cells.offsets[:-1]]
    is_duplicate = primary_cells[right] < primary_cells[left]
    row_cell_keys = cells.owners << 32 | cells.values
    is_duplicate[is_duplicate] = np.isin(
        (left << 32 | primary_cells[right])[is_duplicate], row_cell_keys
    )
    return build_tile_report(tile, left[~is_duplicate], right[~is_duplicate])
