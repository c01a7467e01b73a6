"""Jobs that demonstrate the four ways to map predictions to labels."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoreflow.functions.labels import LabelRule, bands, row_function
from scoreflow.operators.decode import (
    POSITION_COLUMNS,
    decode_messages,
    origin,
    position,
    with_position,
)
from scoreflow.operators.validate import Reason
from scoreflow.plans.workspace import (
    BACKLOG_MESSAGES,
    COMMENTS_CONFIG,
    FINITE_ONLY,
    Workspace,
)
from scoreflow.sinks.files import AppendTable
from scoreflow.streaming.service import serve

_RESULT_COLUMNS = ("id", "prediction", "prediction_label")


def label_with_dictionary(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Label with an incomplete dictionary, rejecting only the rows with unmapped predictions."""
    workspace = Workspace(spark, data_dir, max_messages=max_messages)
    outputs = workspace.outputs()
    sink = AppendTable(workspace.path("labelled"))
    route = outputs.route("mood_stars", workspace.backlog("messages"), predictions=sink)
    serve(spark, workspace.catalog, route)

    dead_letters = outputs.errors.read(spark, "reason string, detail string")
    dead_letters = dead_letters.where(dead_letters.reason == Reason.UNKNOWN_LABEL)
    unlabelled = decode_messages(dead_letters, COMMENTS_CONFIG.record_schema()).select(
        *position(),
        "id",
        origin("detail").cast("double").alias("prediction"),
        origin("reason"),
    )
    published = sink.read(spark, with_position(COMMENTS_CONFIG.prediction_schema()))
    return published.select(*POSITION_COLUMNS, *_RESULT_COLUMNS).unionByName(
        unlabelled, allowMissingColumns=True
    )


def label_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with an empty dictionary, so each label is the prediction cast to a string."""
    workspace = Workspace(spark, data_dir)
    predictions = workspace.scorer("mood_plain").predict(workspace.messages("messages"))
    return predictions.select(*position(), *_RESULT_COLUMNS)


def label_with_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket cost estimates with a custom label rule that overrides the package's dictionary."""
    return _label_costs(
        Workspace(spark, data_dir), bands([10, 100], ["low", "mid", "high"])
    )


def label_with_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label cost estimates with a Python function that rounds down to a multiple of 5.

    Negative and non-finite estimates get a null label.
    """

    def round_down_cost(cost: float) -> int | None:
        return math.floor(cost) // 5 * 5 if 0 <= cost < math.inf else None

    return _label_costs(Workspace(spark, data_dir), row_function(round_down_cost))


def _label_costs(workspace: Workspace, rule: LabelRule) -> DataFrame:
    scorer = workspace.scorer("cost_v1", replace(FINITE_ONLY, label_rule=rule))
    return scorer.predict(workspace.messages("feature_messages")).select(
        *position(), *_RESULT_COLUMNS
    )
