"""The interface shared by all topic implementations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.batch import Batch
from scoreflow.functions.columns import column
from scoreflow.functions.payloads import encode_payload
from scoreflow.operators.decode import ENVELOPE_TYPES

ENVELOPE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ENVELOPE_TYPES.items())

StartingOffsets = Literal["earliest", "latest"] | int | Mapping[int, int]
"""Where a new stream starts: earliest, latest, one offset for all partitions, or one for each."""


class Topic(Protocol):
    """An append-only log of messages."""

    seeks_latest: bool
    """Whether `stream` natively supports starting from the "latest" offsets."""
    limits_intake: bool
    """Whether `stream` strictly enforces `max_messages` and preserves per-partition order."""

    def read(self, spark: SparkSession, metadata_ddl: str = "") -> DataFrame:
        """Read all messages, along with any metadata columns declared in `metadata_ddl`."""

    def stream(
        self, spark: SparkSession, start: StartingOffsets, max_messages: int | None
    ) -> DataFrame:
        """Stream from `start`, with a best-effort limit of `max_messages` per micro-batch."""

    def append(self, messages: DataFrame, batch: Batch) -> None:
        """Append messages. Columns outside the envelope schema are stored as message metadata."""


def publish_records(
    records: DataFrame,
    topic: Topic,
    fields: Sequence[str] | None = None,
    time_column: str | None = None,
) -> None:
    """Publish each record as an unkeyed UTF-8 JSON message, without validation.

    The payload contains `fields`, by default all columns except `time_column`. Timestamps come from
    `time_column` if given, or else the current time; a broker uses its own clock either way.
    """
    fields = fields or [name for name in records.columns if name != time_column]
    messages = records.select(
        encode_payload(fields).alias("value"),
        (column(time_column) if time_column else F.current_timestamp()).alias(
            "timestamp"
        ),
    )
    topic.append(messages, Batch.single())
