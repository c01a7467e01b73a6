"""K-means segmentation with fixed initial centroids, so cluster IDs are stable across runs.

MLlib's `KMeans` estimator only supports random initialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import column, quoted, sql_double
from scoreflow.models.tabular import build_sql_stage
from scoreflow.session import cached

Centroids = Sequence[tuple[float, ...]]


def fit_segments(
    df: DataFrame,
    features: Sequence[str],
    initial_centroids: Centroids,
    iterations: int = 20,
) -> PipelineModel:
    """Standardise `features` and run k-means from `initial_centroids`, in standardised units.

    The model adds `prediction`, the index of the nearest centroid (the lowest on a tie), and
    `distance`. Each iteration runs one aggregation, which returns a row per cluster.
    """
    scaler = _fit_scaler(df, features)
    scaled_cols = [f"_axis_{index}" for index in range(len(features))]
    centroids = [tuple(centroid) for centroid in initial_centroids]
    with cached(scaler.transform(df).select(*scaled_cols)) as scaled_df:
        for _ in range(iterations):
            means = (
                _build_cluster_assigner(centroids)
                .transform(scaled_df)
                .groupBy("prediction")
                .avg(*scaled_cols)
                .collect()
            )
            cluster_means = {
                int(cluster_id): tuple(mean) for cluster_id, *mean in means
            }
            new_centroids = [
                cluster_means.get(i, centroid) for i, centroid in enumerate(centroids)
            ]
            if new_centroids == centroids:
                break
            centroids = new_centroids
    return PipelineModel([scaler, _build_cluster_assigner(centroids)])


def _fit_scaler(df: DataFrame, features: Sequence[str]) -> Transformer:
    """Fit a z-score scaler using the sample standard deviation. Constant features map to 0."""
    moments = df.agg(
        *(
            F.struct(F.avg(column(name)), F.stddev_samp(column(name)))
            for name in features
        )
    ).first()
    scaled_exprs = [
        (
            f"({quoted(name)} - {sql_double(mean)}) / {sql_double(stddev)}"
            if stddev
            else sql_double(0)
        )
        for name, (mean, stddev) in zip(features, moments)
    ]
    return build_sql_stage(
        **{f"_axis_{index}": expr for index, expr in enumerate(scaled_exprs)}
    )


def _build_cluster_assigner(centroids: Centroids) -> Transformer:
    def squared_distance_sql(centroid: tuple[float, ...]) -> str:
        deltas = [
            f"(_axis_{index} - {sql_double(value)})"
            for index, value in enumerate(centroid)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return build_sql_stage(
        _squares=f"array({', '.join(map(squared_distance_sql, centroids))})",
        prediction="double(array_position(_squares, array_min(_squares)) - 1)",
        distance="sqrt(array_min(_squares))",
    )
