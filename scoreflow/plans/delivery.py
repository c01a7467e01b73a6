"""Jobs that run the service with an alternative sink and return the sink's final contents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scoreflow.batch import Sink
from scoreflow.operators.decode import POSITION_COLUMNS, with_position
from scoreflow.plans.workspace import (
    BACKLOG_MESSAGES,
    COMMENTS_CONFIG,
    FINITE_ONLY,
    Workspace,
)
from scoreflow.sinks.database import DatabaseTable, embedded_database
from scoreflow.sinks.files import DailyFolders
from scoreflow.sinks.tables import upsert_table
from scoreflow.streaming.service import serve

JDBC_URL_SETTING = "spark.scoreflow.jdbc.url"
JDBC_TEXT_TYPE_SETTING = "spark.scoreflow.jdbc.textType"


def sink_daily_folders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Write the text topic's predictions to files partitioned by day and label."""
    workspace = Workspace(spark, data_dir, work_dir, max_messages=max_messages)
    sink = DailyFolders(workspace.path("daily"))
    _serve_to_sink(sink, workspace, "messages", "mood_v1")
    schema = COMMENTS_CONFIG.prediction_schema()
    return sink.read(spark, schema).select(
        *POSITION_COLUMNS, "day", *schema.fieldNames()
    )


def sink_upsert_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Upsert the prediction for each ID's latest message into a table."""
    workspace = Workspace(spark, data_dir, work_dir, max_messages=max_messages)
    table = upsert_table(workspace.path("current"))
    _serve_to_sink(table, workspace, "messages", "mood_v1")
    return table.read(spark, with_position(COMMENTS_CONFIG.prediction_schema())).select(
        "id",
        *POSITION_COLUMNS,
        "clean_text",
        "prediction",
        "timestamp",
        "prediction_label",
    )


def sink_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Write the feature topic's predictions to a JDBC table, creating a new one by default.

    Connects to `url`, falling back to the session's `spark.scoreflow.jdbc.url`. If neither is set,
    a single-process session uses the embedded Derby database bundled with Spark.
    """
    workspace = Workspace(spark, data_dir, max_messages=max_messages)
    sink = DatabaseTable(
        url or spark.conf.get(JDBC_URL_SETTING, None) or embedded_database(spark),
        table or f"predictions_{uuid.uuid4().hex[:12]}",
        text_type=spark.conf.get(JDBC_TEXT_TYPE_SETTING, DatabaseTable.text_type),
    )
    _serve_to_sink(sink, workspace, "feature_messages", "tier_v1")
    return sink.read(spark)


def _serve_to_sink(
    sink: Sink, workspace: Workspace, topic_name: str, package_name: str
) -> None:
    source = workspace.backlog(topic_name)
    route = workspace.outputs().route(
        package_name, source, predictions=sink, options=FINITE_ONLY
    )
    serve(workspace.spark, workspace.catalog, route)
