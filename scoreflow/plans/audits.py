"""Data quality jobs that audit topics for invalid messages, faulty producers and missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.plans.workspace import COMMENTS_CONFIG, Workspace
from scoreflow.reports import offsets, profiles, quality, rollout


def check_packages_against_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each package's config and count the messages it would accept per input topic."""
    workspace = Workspace(spark, data_dir)
    configs = workspace.catalog.config_texts()
    text_report, feature_report = [
        rollout.check_package_compatibility(
            workspace.messages(source), configs
        ).withColumn("source", F.lit(source))
        for source in ("messages", "feature_messages")
    ]
    report = text_report.unionByName(feature_report)
    return report.select("package_name", "source", "status", "n_messages", "n_valid")


def dead_letter_daily_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by day and inferred reason, as the errors topic stores no reasons."""
    dead_letters = Workspace(spark, data_dir).messages("error_messages")
    return quality.count_daily_reject_reasons(
        dead_letters, COMMENTS_CONFIG.record_schema()
    )


def field_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, wrongly typed and non-finite values for each field of the feature topic."""
    workspace = Workspace(spark, data_dir)
    schema = workspace.catalog.config("tier_v1").record_schema()
    return quality.count_field_states(workspace.messages("feature_messages"), schema)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing payload keys with the fields the package declares."""
    workspace = Workspace(spark, data_dir)
    declared_fields = workspace.catalog.config("mood_v1").record_schema().fieldNames()
    return quality.profile_payload_keys(workspace.messages("messages"), declared_fields)


def producer_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count and reject rate for each producer on the text topic."""
    messages = Workspace(spark, data_dir).messages("messages")
    return quality.reject_rates_by_producer(messages, COMMENTS_CONFIG.record_schema())


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the text topic."""
    return offsets.find_offset_gaps(
        Workspace(spark, data_dir).messages("messages", spread=False)
    )


def approx_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency from the producer to the predictions topic."""
    return profiles.publish_lag(
        Workspace(spark, data_dir).messages("prediction_messages")
    )
