"""Evaluate model packages against ground-truth labels and against each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.times import utc_day
from scoreflow.operators.score import Scorer
from scoreflow.reports.quality import fraction_of_group


def score_with_models(records: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Add `prediction_<i>` and `label_<i>` from each scorer, in one pass and without a join."""
    for index, scorer in enumerate(scorers):
        records = scorer.apply(records).withColumnsRenamed(
            {"prediction": f"prediction_{index}", "prediction_label": f"label_{index}"}
        )
    return records


def daily_agreement(
    records: DataFrame, old_scorer: Scorer, new_scorer: Scorer
) -> DataFrame:
    """Count records for each (`old_label`, `new_label`) pair per UTC day."""
    label_pairs = score_with_models(records, [old_scorer, new_scorer]).groupBy(
        utc_day(F.col("timestamp")).alias("day"),
        F.col("label_0").alias("old_label"),
        F.col("label_1").alias("new_label"),
    )
    return label_pairs.agg(F.count("*").alias("n_messages")).withColumn(
        "share", fraction_of_group("day")
    )


def count_correct(
    examples: DataFrame, scorers: Sequence[Scorer]
) -> tuple[int, list[int]]:
    """Return the number of examples and each scorer's count of predictions matching `label`."""
    correct_counts = [
        F.count_if(F.col(f"prediction_{i}") == F.col("label"))
        for i in range(len(scorers))
    ]
    n_examples, *n_correct = (
        score_with_models(examples, scorers).agg(F.count("*"), *correct_counts).first()
    )
    return n_examples, n_correct


def class_metrics(
    examples: DataFrame, scorers: Sequence[Scorer], n_classes: int
) -> DataFrame:
    """Compute precision, recall and F1 per package and class, including classes with no examples."""
    metric_structs = []
    for scorer_index, scorer in enumerate(scorers):
        prediction, label = F.col(f"prediction_{scorer_index}"), F.col("label")
        accuracy = F.avg((prediction == label).cast("double"))
        metric_structs += [
            F.struct(
                F.lit(scorer.package.name).alias("package_name"),
                F.lit(class_index).alias("class_index"),
                F.count_if(label == class_index).alias("n_true"),
                F.count_if(prediction == class_index).alias("n_predicted"),
                F.count_if((label == class_index) & (prediction == class_index)).alias(
                    "n_correct"
                ),
                accuracy.alias("accuracy"),
            )
            for class_index in range(n_classes)
        ]
    counts = score_with_models(examples, scorers).agg(
        F.array(*metric_structs).alias("rows")
    )
    n_true, n_predicted, n_correct = map(F.col, ["n_true", "n_predicted", "n_correct"])
    return counts.select(F.inline("rows")).select(
        "package_name",
        "class_index",
        n_true,
        n_predicted,
        n_correct,
        F.try_divide(n_correct, n_predicted).alias("precision"),
        F.try_divide(n_correct, n_true).alias("recall"),
        F.try_divide(2 * n_correct, n_true + n_predicted).alias("f1"),
        "accuracy",
    )


def calibration(examples: DataFrame, scorer: Scorer, n_bins: int = 10) -> DataFrame:
    """Compute accuracy against `label` in each of `n_bins` equal-width confidence bins."""
    scored = scorer.apply(examples, keep=["probability"]).select(
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        (F.col("prediction") == F.col("label")).cast("double").alias("correct"),
    )
    bin_index = F.least(F.floor(F.col("confidence") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return scored.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("n_examples"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("correct").alias("accuracy"),
    )
