"""Choosing predictions for people to check."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import column
from scoreflow.functions.times import utc_day
from scoreflow.operators.decode import POSITION_COLUMNS, origin, position
from scoreflow.operators.ranking import top_per_group
from scoreflow.operators.score import Scorer
from scoreflow.partitioning import broadcast_if_small
from scoreflow.storage import checkpoint_to_shared_folder


def select_lowest_margins(
    messages: DataFrame, scorer: Scorer, per_day: int
) -> DataFrame:
    """Each UTC day's messages with the smallest `margin` between their two best class scores."""
    scores = F.sort_array(vector_to_array(F.col("rawPrediction")), asc=False)
    predictions = scorer.predict(messages, keep=["rawPrediction"]).withColumn(
        "_scores", scores
    )
    candidates = predictions.select(
        utc_day(F.col("timestamp")).alias("day"),
        *position(),
        *map(column, scorer.schema.fieldNames()),
        "prediction_label",
        (F.col("_scores")[0] - F.col("_scores")[1]).alias("margin"),
    )
    chosen = top_per_group(candidates, "day", ["margin", *POSITION_COLUMNS], per_day)
    return chosen.select("day", "place", *map(column, candidates.columns[1:]))


def sample_per_label(
    messages: DataFrame, scorer: Scorer, size: int, seed: int
) -> DataFrame:
    """A uniform sample of `size` messages for each label, with the label's total as `n_label`.

    The draw is by a seeded hash of the position, so it does not depend on how the data is split.
    Texts are neither sorted nor shuffled: only the drawn messages are fetched again for theirs.
    """
    labels = checkpoint_to_shared_folder(
        scorer.predict(messages).select(*position(), "prediction_label")
    )
    order = [F.xxhash64(F.lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS]
    drawn = top_per_group(labels, "prediction_label", order, size)
    totals = labels.groupBy(F.col("prediction_label").alias("label")).count()
    drawn = drawn.join(
        totals, F.col("prediction_label").eqNullSafe(F.col("label"))
    ).select(*POSITION_COLUMNS, "prediction_label", F.col("count").alias("n_label"))
    return scorer.decode(
        messages.join(broadcast_if_small(drawn), list(POSITION_COLUMNS))
    ).select(
        *position(),
        *map(column, scorer.schema.fieldNames()),
        origin("prediction_label"),
        origin("n_label"),
    )
