"""Streaming queries that maintain live statistics for an input topic in a stored table.

None of them uses a watermark because producer clocks are unreliable: one far-future timestamp would
cause all later messages to be dropped, and a message that is days late must still count in its hour.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scoreflow.batch import Batch
from scoreflow.functions.times import utc_hour
from scoreflow.operators.decode import build_message_decoder, origin
from scoreflow.operators.score import Scorer
from scoreflow.operators.validate import RecordValidator
from scoreflow.sinks.tables import MergedTable, SnapshotTable
from scoreflow.streaming.subscription import Subscription


def _hour_start() -> Column:
    return utc_hour(F.col("timestamp")).alias("hour_start")


def _sum_counts(counts: DataFrame) -> DataFrame:
    """Sum the columns prefixed with `n_`, grouping by all other columns."""
    count_cols = [name for name in counts.columns if name.startswith("n_")]
    return counts.groupBy(counts.drop(*count_cols).columns).agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )


class HourlyLabelCounts:
    """Counts predictions by UTC hour of the message timestamp and by label.

    Each batch is scored as a static DataFrame, so any model works. Its counts are then merged into
    the stored totals.
    """

    def __init__(self, path: str):
        self._table = MergedTable(path, _sum_counts)

    def follow(
        self, spark: SparkSession, source: Subscription, scorer: Scorer
    ) -> StreamingQuery:
        def update_counts(messages: DataFrame, batch: Batch) -> None:
            by_hour = scorer.predict(messages).groupBy(
                _hour_start(), "prediction_label"
            )
            self._table(by_hour.agg(F.count("*").alias("n_messages")), batch)

        return source.feed(spark, update_counts)

    def read(self, spark: SparkSession) -> DataFrame:
        schema_ddl = "hour_start timestamp, prediction_label string, n_messages bigint"
        return self._table.read(spark, schema_ddl)


@dataclass(frozen=True)
class AlertRule:
    """Flags a window of `window_hours` that reaches both `min_messages` and `min_reject_rate`."""

    window_hours: int = 6
    min_messages: int = 10
    min_reject_rate: float = 0.25


class RejectRateAlerts:
    """Tracks the sliding windows, one per UTC hour, that currently trigger an `AlertRule`.

    Messages are pre-aggregated by hour, so only the hourly counts are expanded into windows.
    """

    def __init__(self, path: str, rule: AlertRule = AlertRule()):
        self._hourly = MergedTable(f"{path}/hours", _sum_counts)
        self._table = SnapshotTable(f"{path}/windows")
        self._rule = rule

    def follow(
        self, spark: SparkSession, source: Subscription, schema: StructType
    ) -> StreamingQuery:
        decode = build_message_decoder(schema)

        def update_alerts(messages: DataFrame, batch: Batch) -> None:
            by_hour = decode(messages.where(F.col("timestamp").isNotNull())).groupBy(
                _hour_start()
            )
            n_rejected = F.count_if(~RecordValidator(schema).accepts).alias(
                "n_rejected"
            )
            self._hourly(
                by_hour.agg(F.count("*").alias("n_messages"), n_rejected), batch
            )
            self._table(self._alerts(self._hourly.read(messages.sparkSession)), batch)

        return source.feed(spark, update_alerts)

    def read(self, spark: SparkSession) -> DataFrame:
        metrics_ddl = "n_messages bigint, n_rejected bigint, reject_rate double"
        return self._table.read(
            spark, f"window_start timestamp, window_end timestamp, {metrics_ddl}"
        )

    def _alerts(self, hourly_df: DataFrame) -> DataFrame:
        sliding_window = F.window(
            "hour_start", f"{self._rule.window_hours} hours", "1 hour"
        )
        windowed_df = hourly_df.groupBy(sliding_window).agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_rejected").alias("n_rejected"),
        )
        return windowed_df.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n_messages",
            "n_rejected",
            (F.col("n_rejected") / F.col("n_messages")).alias("reject_rate"),
        ).where(
            (F.col("n_messages") >= self._rule.min_messages)
            & (F.col("reject_rate") >= self._rule.min_reject_rate)
        )


class RejectBursts:
    """Sessionizes each producer's rejected messages into bursts separated by more than `gap`.

    Without a watermark to close them, Spark's session windows would re-emit every burst on each
    batch. Instead, each batch adds its bursts to a table that merges those within `gap` of each other.
    """

    def __init__(self, path: str, gap: timedelta = timedelta(minutes=30)):
        self._table = MergedTable(path, self._join_touching)
        self._gap_micros = gap // timedelta(microseconds=1)

    def follow(
        self, spark: SparkSession, source: Subscription, schema: StructType
    ) -> StreamingQuery:
        decode = build_message_decoder(schema)

        def update_bursts(messages: DataFrame, batch: Batch) -> None:
            attributable_df = messages.dropna(subset=["msg_key", "timestamp"])
            rejected_df = decode(attributable_df).where(
                ~RecordValidator(schema).accepts
            )
            self._table(
                self._pieces(rejected_df.select(origin("msg_key"), "timestamp")), batch
            )

        return source.feed(spark, update_bursts)

    def read(self, spark: SparkSession) -> DataFrame:
        schema_ddl = (
            "msg_key string, first_at timestamp, last_at timestamp, n_rejected bigint"
        )
        return self._table.read(spark, schema_ddl)

    def _pieces(self, rejected_df: DataFrame) -> DataFrame:
        """Pre-aggregate rejected messages to at most one row per producer and time bucket.

        Buckets are `gap` long, so a producer's rejects within one always belong to the same burst.
        """
        micros = F.unix_micros("timestamp")
        time_bucket = (micros - F.pmod(micros, F.lit(self._gap_micros))).alias("slot")
        partial_bursts_df = rejected_df.groupBy("msg_key", time_bucket).agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.count("*").alias("n_rejected"),
        )
        return partial_bursts_df.drop("slot")

    def _join_touching(self, bursts_df: DataFrame) -> DataFrame:
        producer_window = Window.partitionBy("msg_key").orderBy("first_at")
        previous_end = F.max("last_at").over(
            producer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = (
            F.unix_micros("first_at") - F.unix_micros(previous_end) > self._gap_micros
        )
        return (
            bursts_df.withColumn("begins", is_new_burst)
            .withColumn("burst", F.count_if("begins").over(producer_window))
            .groupBy("msg_key", "burst")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_rejected").alias("n_rejected"),
            )
            .drop("burst")
        )
