"""Scoring jobs for stored messages and typed records. Dead letters go to `errors` in `work_dir`."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from scoreflow.batch import Batch
from scoreflow.functions.times import assume_utc
from scoreflow.models.catalog import WeightCatalog
from scoreflow.models.config import PackageConfig
from scoreflow.models.package import ModelPackage
from scoreflow.models.tabular import build_threshold_model
from scoreflow.operators.decode import (
    PAYLOAD,
    POSITION_COLUMNS,
    decode_messages,
    decode_published,
    flatten,
    origin,
    position,
    with_position,
)
from scoreflow.operators.score import Scorer, ScoringOptions
from scoreflow.operators.validate import NonFinite, Reason
from scoreflow.plans.workspace import BACKLOG_MESSAGES, FINITE_ONLY, Workspace
from scoreflow.sinks.files import AppendTable
from scoreflow.sinks.topics import prediction_messages, preview
from scoreflow.streaming.service import serve


def score_message_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Batch-score the stored text messages, write dead letters and preview the predictions."""
    workspace = Workspace(spark, data_dir, work_dir)
    predictions, dead_letters = workspace.scorer("mood_v1").route(
        workspace.messages("messages")
    )
    workspace.topic("errors").append(dead_letters, Batch.single())
    return preview(predictions)


def score_comment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comments directly from the source table, without a message envelope."""
    workspace = Workspace(spark, data_dir)
    scorer = workspace.scorer("mood_v1", ScoringOptions(wide_ids=True))
    comments = workspace.table("source_comments").withColumnRenamed(
        "created_at", "timestamp"
    )
    return scorer.predictions(scorer.score(comments))


def score_saved_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model package to a directory, reload it by name and score messages with it."""
    workspace = Workspace(spark, data_dir)
    scorer = Scorer(spark, workspace.install(workspace.catalog.load("mood_v2")))
    return flatten(scorer.predict(workspace.messages("messages")))


def score_wide_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages with 64-bit ids enabled. `wide` flags ids that overflow a 32-bit integer."""
    workspace = Workspace(spark, data_dir)
    scorer = workspace.scorer("mood_v1", ScoringOptions(wide_ids=True))
    is_wide_id = F.col("id").try_cast("int").isNull().alias("wide")
    predictions = scorer.predict(workspace.messages("messages"))
    return predictions.select(
        *position(), "id", is_wide_id, "prediction", "prediction_label"
    )


def score_with_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text messages and keep each label's probability, which the service drops."""
    workspace = Workspace(spark, data_dir)
    scorer = workspace.scorer("mood_v1")
    predictions = scorer.predict(workspace.messages("messages"), keep=["probability"])
    probability_cols = [
        F.col("probability")[int(index)].alias(f"p_{label}")
        for index, label in sorted(scorer.package.config.labels.items())
    ]
    return predictions.withColumn(
        "probability", vector_to_array(F.col("probability"))
    ).select(*position(), "id", "prediction_label", *probability_cols)


def score_regression_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a cost estimate for each feature message, and read the JSON messages back."""
    workspace = Workspace(spark, data_dir, work_dir)
    scorer = workspace.scorer("cost_v1", FINITE_ONLY)
    outputs = workspace.outputs()
    batch = Batch.single()
    predictions, dead_letters = scorer.route(workspace.messages("feature_messages"))
    outputs.errors.append(dead_letters, batch)
    outputs.predictions.append(prediction_messages(predictions), batch)
    published = decode_published(
        outputs.predictions.read(spark), scorer.prediction_schema
    )
    payload = F.col(PAYLOAD).cast("string").alias("value")
    return published.select(
        *position(), "id", "prediction", "prediction_label", payload
    )


def account_for_skipped_rows(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Score with a model that silently drops records, and report an outcome for every message."""
    workspace = Workspace(spark, data_dir, max_messages=max_messages)
    catalog = WeightCatalog(
        workspace.catalog.packages, workspace.catalog.weights, skip_unusable=True
    )
    outputs = workspace.outputs()
    scored_table = AppendTable(workspace.path("scored"))
    source = workspace.backlog("feature_messages")
    serve(spark, catalog, outputs.route("tier_v1", source, predictions=scored_table))

    schema = with_position(catalog.config("tier_v1").prediction_schema())
    predictions = scored_table.read(spark, schema).select(
        *POSITION_COLUMNS, "id", F.lit("predicted").alias("outcome"), "prediction_label"
    )
    outcome = F.when(origin("reason") == Reason.SKIPPED, "skipped").otherwise("invalid")
    dead_letters = outputs.errors.read(spark, "reason string")
    decoded = decode_messages(dead_letters, StructType().add("id", "integer"))
    rejected = decoded.select(*position(), "id", outcome.alias("outcome"))
    return predictions.unionByName(rejected, allowMissingColumns=True)


def score_event_thresholds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify events by amount using a saved threshold model that requires no training."""
    workspace = Workspace(spark, data_dir, work_dir)
    config = PackageConfig(
        {"event_type": "STRING", "amount": "DOUBLE"}, {0: "low", 1: "mid", 2: "high"}
    )
    package = ModelPackage(
        "event_thresholds", config, build_threshold_model("amount", [10, 100]), True
    )
    options = ScoringOptions(wide_ids=True, non_finite=NonFinite.REJECT_NAN)
    scorer = Scorer(spark, workspace.install(package), options)

    events = workspace.table("events", spread=False)
    is_timestamp_ntz = isinstance(events.schema["ts"].dataType, TimestampNTZType)
    records = events.select(
        F.col("event_id").alias("id"),
        "event_type",
        F.col("value").alias("amount"),
        (assume_utc(F.col("ts")) if is_timestamp_ntz else F.col("ts")).alias(
            "timestamp"
        ),
    )
    AppendTable(workspace.path("errors"))(
        scorer.validator.refused_records(records), Batch.single()
    )
    return scorer.predictions(scorer.score(records))
