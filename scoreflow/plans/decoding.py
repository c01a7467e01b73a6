"""Jobs that decode and validate a topic without scoring it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.batch import Batch
from scoreflow.operators.decode import (
    PAYLOAD,
    decode_messages,
    flatten,
    origin,
    position,
)
from scoreflow.operators.validate import RecordValidator, decode_valid_records
from scoreflow.plans.workspace import COMMENTS_CONFIG, Workspace
from scoreflow.sinks.files import AppendTable


def decode_text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text message with its parseable fields, timestamp and raw payload."""
    messages = Workspace(spark, data_dir).messages("messages")
    return decode_messages(messages, COMMENTS_CONFIG.record_schema()).select(
        *position(), "id", "clean_text", "timestamp", F.col(PAYLOAD).alias("value")
    )


def decode_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature topic into a table using the schema declared in a package's config."""
    workspace = Workspace(spark, data_dir)
    schema = workspace.catalog.config("tier_v1").record_schema()
    sink = AppendTable(workspace.path("typed"))
    sink(
        decode_messages(workspace.messages("feature_messages"), schema), Batch.single()
    )
    return sink.read(spark)


def keep_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature messages that match a package's schema. Undeclared fields are not checked."""
    workspace = Workspace(spark, data_dir)
    schema = workspace.catalog.config("tier_slim").record_schema()
    return flatten(decode_valid_records(workspace.messages("feature_messages"), schema))


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid text messages and their reasons to an errors topic, then read it back."""
    workspace = Workspace(spark, data_dir)
    schema = COMMENTS_CONFIG.record_schema()
    errors_topic = workspace.topic("errors")
    decoded = decode_messages(workspace.messages("messages"), schema)
    errors_topic.append(RecordValidator(schema).dead_letters(decoded), Batch.single())
    return decode_messages(
        errors_topic.read(spark, "reason string, detail string"), schema
    ).select(
        *position(),
        "id",
        "clean_text",
        "timestamp",
        F.col(PAYLOAD).alias("value"),
        origin("reason"),
        origin("detail").alias("null_fields"),
    )
