"""Token-level explanations for the predictions of a linear text classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scoreflow.functions.labels import LabelDictionary
from scoreflow.functions.text import tokens
from scoreflow.models.config import PackageConfig
from scoreflow.models.term_table import INTERCEPT_TERM, weights_by_term
from scoreflow.operators.decode import POSITION_COLUMNS, position
from scoreflow.operators.validate import decode_valid_records
from scoreflow.partitioning import broadcast_if_small


def explain_predictions(
    messages: DataFrame, config: PackageConfig, weights: DataFrame, n_terms: int = 3
) -> DataFrame:
    """Return each valid message's predicted label, runner-up, `margin` and top contributing terms.

    `weights` has columns (term, class_index, weight). Each token occurrence contributes its weight
    for the predicted class minus its weight for the runner-up. `top_terms` lists up to `n_terms`
    tokens with the largest positive contributions, and `top_contribution` is their sum. Ties are
    broken by lowest class index and by token code point order. Only in-vocabulary tokens are
    shuffled.
    """
    (text_column,) = config.features
    term_weights = weights_by_term(weights)
    class_cols = term_weights.drop("term").columns
    occurrences = (
        decode_valid_records(messages, config.record_schema())
        .select(
            *position(),
            "id",
            F.explode(F.array_append(tokens(text_column), INTERCEPT_TERM)),
        )
        .withColumnRenamed("col", "term")
        .join(broadcast_if_small(term_weights), "term", "left")
        .where(F.col(class_cols[0]).isNotNull() | (F.col("term") == INTERCEPT_TERM))
        .fillna(0.0, class_cols)
        .repartition(*POSITION_COLUMNS)
    )
    weight_sums = [F.sum(name).alias(name) for name in class_cols]
    term_struct = F.struct("term", F.array(*class_cols).alias("weights"))
    by_message = (
        occurrences.groupBy(*POSITION_COLUMNS, "id", "term")
        .agg(*weight_sums)
        .groupBy(*POSITION_COLUMNS, "id")
        .agg(
            F.collect_list(F.when(F.col("term") != INTERCEPT_TERM, term_struct)).alias(
                "terms"
            ),
            *weight_sums,
        )
    )

    class_scores = F.array(
        *(
            _descending_sort_key(F.col(name), F.lit(index))
            for index, name in enumerate(class_cols)
        )
    )
    predicted = F.col("ranking")[0]
    runner_up = F.get("ranking", 1)
    top_terms = F.col("top")
    contributions = F.transform(
        "terms",
        lambda t: _descending_sort_key(
            t.weights[predicted.item] - t.weights[runner_up.item], t.term
        ),
    )
    positive_contributions = F.sort_array(
        F.filter(contributions, lambda entry: entry.merit > 0)
    )
    ranked = by_message.withColumn("ranking", F.sort_array(class_scores))
    to_label = LabelDictionary(config.labels, DoubleType())
    return ranked.withColumn("top", F.slice(positive_contributions, 1, n_terms)).select(
        *POSITION_COLUMNS,
        "id",
        to_label(predicted.item.cast("double"))
        .cast("string")
        .alias("prediction_label"),
        to_label(runner_up.item.cast("double")).cast("string").alias("runner_up_label"),
        (predicted.merit - runner_up.merit).alias("margin"),
        F.array_join(top_terms.item, " ").alias("top_terms"),
        F.aggregate(top_terms.merit, F.lit(0.0), lambda a, b: a + b).alias(
            "top_contribution"
        ),
    )


def _descending_sort_key(score: Column, item: Column) -> Column:
    """Build a struct that sorts by `score` descending, then by `item` ascending."""
    return F.struct((-score).alias("order"), item.alias("item"), score.alias("merit"))
