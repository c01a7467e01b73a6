"""Streaming monitors for the text topic. Each drains the backlog and returns its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreflow.plans.workspace import BACKLOG_MESSAGES, COMMENTS_CONFIG, Workspace
from scoreflow.streaming.monitors import (
    AlertRule,
    HourlyLabelCounts,
    RejectBursts,
    RejectRateAlerts,
)


def stream_hourly_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Count predicted labels per event-time hour, including arbitrarily late messages."""
    workspace = Workspace(spark, data_dir, work_dir, max_messages=max_messages)
    monitor = HourlyLabelCounts(workspace.path("hourly_labels"))
    monitor.follow(
        spark, workspace.backlog("messages"), workspace.scorer("mood_v1")
    ).awaitTermination()
    return monitor.read(spark)


def stream_reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = AlertRule(),
    work_dir: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Flag sliding windows whose reject rate breaches the alert threshold."""
    workspace = Workspace(spark, data_dir, work_dir, max_messages=max_messages)
    monitor = RejectRateAlerts(workspace.path("alerts"), rule)
    monitor.follow(
        spark, workspace.backlog("messages"), COMMENTS_CONFIG.record_schema()
    ).awaitTermination()
    return monitor.read(spark)


def stream_reject_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Sessionize rejected messages by producer, so a faulty release appears as one incident."""
    workspace = Workspace(spark, data_dir, work_dir, max_messages=max_messages)
    monitor = RejectBursts(workspace.path("bursts"))
    monitor.follow(
        spark, workspace.backlog("messages"), COMMENTS_CONFIG.record_schema()
    ).awaitTermination()
    return monitor.read(spark)
