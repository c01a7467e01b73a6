"""Group near-duplicates into families, inferring matches from distances to a shared centroid.

If a set is missing `m` of a centroid's `c` shingles and has `a` extra ones, its weighted distance
(the `drift` column) is `m + t * a` for the Jaccard threshold `t`. Two sets have an intersection of
at least `c - m1 - m2` shingles and a union of at most `c + a1 + a2`, so they match whenever their
distances sum to at most `(1 - t) * c`. A group of `n` near-duplicates therefore needs only `n`
comparisons. The choice of centroid affects only the cost of a join, not its result.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.arrays import RaggedArray
from scoreflow.llm.frames import ScratchSpace, aggregate_for_skew_join, uniform

# Approximate number of sets sampled from each candidate family to compute its centroid.
_CENTROID_SAMPLE_SIZE = 32


def find_families(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
    *,
    all_linked: bool,
) -> DataFrame:
    """Return (id, copies, family) for the sets close to their candidate family's centroid.

    `candidates` (id, family) assigns one candidate family to some of the `shingle_sets`
    (id, copies, size, shingles). With `all_linked`, every pair in a family meets the threshold.
    Otherwise each member matches the one nearest the centroid, which allows up to twice the
    distance while still forming a single connected component.
    """
    family_sizes = aggregate_for_skew_join(
        candidates, ["family"], F.count("*").alias("proposed")
    )
    sampled = candidates.join(family_sizes, "family").where(
        uniform("id") * F.col("proposed") < _CENTROID_SAMPLE_SIZE
    )
    grouped_samples = (
        sampled.join(shingle_sets, "id").select("family", "shingles").groupBy("family")
    )
    centroids = scratch.keep(
        grouped_samples.applyInArrow(
            _compute_majority_centroid, "family long, centre array<long>"
        )
    )

    # Scale the distances and their upper bound by the threshold's denominator to keep them integers.
    numerator, denominator = threshold.as_integer_ratio()
    centroid_size = F.size("centre").cast("long")
    overlap = F.col("common")
    distances = scratch.keep(
        shingle_sets.join(candidates, "id")
        .join(centroids, "family")
        .withColumn("common", F.size(F.array_intersect("shingles", "centre")))
        .withColumn(
            "drift",
            denominator * (centroid_size - overlap)
            + numerator * (F.col("size") - overlap),
        )
        .withColumn("allowance", (denominator - numerator) * centroid_size)
        .select("id", "copies", "family", "drift", "allowance")
    )
    if all_linked:
        members = distances.where("2 * drift <= allowance")
    else:
        min_distances = aggregate_for_skew_join(
            distances, ["family"], F.min("drift").alias("least_drift")
        )
        members = distances.join(min_distances, "family").where(
            "drift + least_drift <= allowance"
        )
    return scratch.keep(members.select("id", "copies", "family"))


def _compute_majority_centroid(voters: pa.Table) -> pa.Table:
    """Compute a family's centroid: the shingles present in more than half of its sampled sets."""
    shingles, counts = np.unique(
        RaggedArray.from_arrow(voters["shingles"]).values, return_counts=True
    )
    centroid = pa.array([shingles[2 * counts > voters.num_rows]], pa.list_(pa.int64()))
    return pa.table({"family": voters["family"][:1], "centre": centroid})
