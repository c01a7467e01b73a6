"""A Kafka-backed topic, accessed through Spark's connector (`session.KAFKA_CONNECTOR`)."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scoreflow.batch import Batch
from scoreflow.functions.columns import column
from scoreflow.sources.topic import StartingOffsets

_FORMAT = "kafka"
_MIN_MESSAGES_PER_TASK = 1_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Reads skip expired offsets, and writes are at-least-once.

    Large batches are read with one task per core, so that a hot partition does not bottleneck a
    single task. `options`, such as `kafka.*` client settings, are passed through to the connector.
    """

    name: str
    servers: str = "localhost:9092"
    options: Mapping[str, str] = field(default_factory=dict)

    seeks_latest: ClassVar[bool] = True
    limits_intake: ClassVar[bool] = True

    def read(self, spark: SparkSession, metadata_ddl: str = "") -> DataFrame:
        options = {
            **self.source_options(spark, "earliest"),
            "includeHeaders": bool(metadata_ddl),
        }
        return from_kafka_records(
            spark.read.format(_FORMAT).options(**options).load(), metadata_ddl
        )

    def stream(
        self, spark: SparkSession, start: StartingOffsets, max_messages: int | None
    ) -> DataFrame:
        options = self.source_options(spark, start, max_messages)
        return from_kafka_records(
            spark.readStream.format(_FORMAT).options(**options).load()
        )

    def append(self, messages: DataFrame, batch: Batch) -> None:
        writer = to_kafka_records(messages).write.format(_FORMAT).mode("append")
        writer.options(**self.sink_options()).save()

    def source_options(
        self,
        spark: SparkSession,
        start: StartingOffsets,
        max_messages: int | None = None,
    ) -> dict[str, str]:
        if isinstance(start, int):
            raise ValueError(
                "a broker needs a start offset for each partition, not one for all"
            )
        offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": offsets,
            "failOnDataLoss": "false",
        }
        n_tasks = spark.sparkContext.defaultParallelism
        if max_messages is not None:
            options["maxOffsetsPerTrigger"] = str(max_messages)
            n_tasks = min(n_tasks, max(1, max_messages // _MIN_MESSAGES_PER_TASK))
        return {**options, "minPartitions": str(n_tasks), **self.options}

    def sink_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }


def from_kafka_records(records: DataFrame, metadata_ddl: str = "") -> DataFrame:
    """Convert Kafka records to the envelope schema, plus the headers declared in `metadata_ddl`."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        "value",
        "timestamp",
        *map(_from_header, StructType.fromDDL(metadata_ddl) if metadata_ddl else []),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the connector's key, value and headers columns.

    Metadata columns and the source message's position become headers, which consumers can use to
    detect replays. No other columns may be passed to the connector, because it would use one named
    `topic` or `partition` as the write destination.
    """
    key = F.col("msg_key") if "msg_key" in messages.columns else F.lit(None)
    columns = [key.cast("binary").alias("key"), F.col("value").cast("binary")]
    header_names = [
        name
        for name in messages.columns
        if name not in ("msg_key", "value", "timestamp")
    ]
    if header_names:
        headers = F.array(*map(_to_header, header_names))
        columns.append(
            F.filter(headers, lambda header: header.value.isNotNull()).alias("headers")
        )
    return messages.select(*columns)


def _to_header(note: str) -> Column:
    text = column(note).cast("string")
    return F.struct(F.lit(note).alias("key"), text.cast("binary").alias("value"))


def _from_header(note: StructField) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == note.name)
    last_value = F.try_element_at(matching_headers, F.lit(-1))["value"]
    return last_value.cast("string").try_cast(note.dataType).alias(note.name)
