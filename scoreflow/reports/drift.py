"""Model drift reports: label drift, out-of-vocabulary tokens and feature drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.functions.columns import column, is_finite, quoted, sql_double
from scoreflow.functions.text import tokens
from scoreflow.functions.times import utc_day
from scoreflow.models.text import TOKENS, build_linear_text_model
from scoreflow.operators.ranking import cumulative_counts

N_BINS = 10


def label_drift(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute label counts (`n_<label>`) and label distribution drift per UTC day.

    `distance` is the total variation distance between the daily and overall distributions.
    """
    daily_counts = predictions.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("total"),
        *(
            F.count_if(F.col("prediction_label") == label).alias(f"n_{label}")
            for label in labels
        ),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    global_window = Window.partitionBy()
    counts = [column(f"n_{label}") for label in labels]
    differences = [
        F.abs(
            count / F.col("total")
            - F.sum(count).over(global_window) / F.sum("total").over(global_window)
        )
        for count in counts
    ]
    return daily_counts.select("day", *counts, (sum(differences) / 2).alias("distance"))


def daily_coverage(
    records: DataFrame, text_column: str, vocabulary: DataFrame
) -> DataFrame:
    """Count out-of-vocabulary tokens and texts with no known tokens per UTC day.

    Known tokens are counted by scoring each text with a model that gives every term weight 1. This
    reuses the scoring path, which avoids a shuffle unless the vocabulary is very large.
    """
    weights = vocabulary.select(
        "term", F.lit(1).alias("class_index"), F.lit(1.0).alias("weight")
    )
    texts = records.select("timestamp", column(text_column))
    scored = build_linear_text_model(text_column, weights).transform(texts)
    per_message = scored.select(
        utc_day(F.col("timestamp")).alias("day"),
        F.size(TOKENS).alias("n_tokens"),
        vector_to_array(F.col("rawPrediction"))[1].cast("bigint").alias("n_known"),
    )
    n_unknown = F.sum("n_tokens") - F.sum("n_known")
    return per_message.groupBy("day").agg(
        F.count("*").alias("n_messages"),
        F.sum("n_tokens").alias("n_tokens"),
        n_unknown.alias("n_unknown"),
        F.try_divide(n_unknown, F.sum("n_tokens")).alias("unknown_share"),
        F.count_if(F.col("n_known") == 0).alias("n_blind"),
    )


def unknown_terms(
    records: DataFrame, text_column: str, vocabulary: DataFrame, limit: int
) -> DataFrame:
    """Return the `limit` most frequent out-of-vocabulary tokens.

    Partial aggregation before the shuffle makes exact counts only slightly more expensive than an
    approximate sketch.
    """
    counts = (
        records.select(F.explode(tokens(text_column)).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n_occurrences"))
    )
    oov_counts = counts.join(
        vocabulary.select(F.col("term").alias("token")), "token", "left_anti"
    )
    return oov_counts.orderBy(F.desc("n_occurrences"), "token").limit(limit)


class Deciles(NamedTuple):
    """A feature's nine decile edges and the counts of the ten resulting bins.

    A value's bin index is the number of edges strictly below it.
    """

    edges: list[float]
    counts: list[int]


def exact_deciles(df: DataFrame, features: Sequence[str]) -> dict[str, Deciles]:
    """Compute deciles of each feature's finite values. Edge k is at rank ceil(k * n / 10)."""
    numeric_df = df.select(
        *(column(name).cast("double").alias(name) for name in features)
    )
    values = numeric_df.unpivot([], None, "feature", "value").where(
        is_finite(F.col("value"))
    )
    ranks = F.expr(
        f"transform(sequence(1, {N_BINS - 1}), k -> (k * n_group + {N_BINS - 1}) div {N_BINS})"
    )
    first_rank = F.col("n_up_to") - F.col("n_equal") + 1
    matching_ranks = F.filter(
        ranks, lambda rank: rank.between(first_rank, F.col("n_up_to"))
    )
    edges = cumulative_counts(values, "feature", "value").withColumn(
        "rank", F.explode(matching_ranks)
    )

    # Safe to collect: there are only nine rows per feature.
    edges_by_feature = defaultdict(list)
    for edge in sorted(edges.collect(), key=lambda edge: edge["rank"]):
        edges_by_feature[edge.feature].append(edge)
    deciles = {name: Deciles([], [0] * N_BINS) for name in features}
    for name, feature_edges in edges_by_feature.items():
        cumulative = [
            0,
            *(edge.n_up_to for edge in feature_edges),
            feature_edges[0].n_group,
        ]
        counts = [upper - lower for lower, upper in zip(cumulative, cumulative[1:])]
        deciles[name] = Deciles([edge.value for edge in feature_edges], counts)
    return deciles


def population_stability(records: DataFrame, baseline: dict[str, Deciles]) -> DataFrame:
    """Compute the population stability index (`psi`) against `baseline` per UTC day and feature."""
    feature_bins = [
        F.struct(
            F.lit(name).alias("feature"), _bin_index(name, deciles.edges).alias("bin")
        )
        for name, deciles in baseline.items()
    ]
    histogram = F.array(*(F.count_if(F.col("bin") == index) for index in range(N_BINS)))
    daily_counts = (
        records.select(
            utc_day(F.col("timestamp")).alias("day"), F.inline(F.array(*feature_bins))
        )
        .groupBy("day", "feature")
        .agg(F.count("*").alias("n_messages"), histogram.alias("counts"))
    )
    expected = F.map_from_arrays(
        F.lit(list(baseline)),
        F.array(
            *(
                F.lit([_share(n, sum(counts)) for n in counts])
                for _, counts in baseline.values()
            )
        ),
    )
    observed = F.transform("counts", lambda count: _share(count, F.col("n_messages")))
    psi_terms = F.zip_with(
        observed, expected[F.col("feature")], lambda p, q: (p - q) * F.log(p / q)
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term)
    return daily_counts.select("day", "feature", "n_messages", psi.alias("psi"))


def _bin_index(feature: str, edges: Sequence[float]) -> Column:
    indicators = [f"int({quoted(feature)} > {sql_double(edge)})" for edge in edges]
    return F.expr(" + ".join(["0", *indicators]))


def _share(count: Column | int, total: Column | int) -> Column | float:
    """Return a bin's proportion, with additive smoothing of 0.5 per bin to avoid zeros."""
    return (count + 0.5) / (total + N_BINS / 2)
