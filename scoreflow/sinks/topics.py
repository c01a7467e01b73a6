"""Topic and console sinks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.batch import Batch
from scoreflow.functions.payloads import encode_payload
from scoreflow.operators.decode import flatten, origin, position, record_column_names
from scoreflow.sources.topic import Topic

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class MessageSink:
    """Appends rows that are already in message format, such as dead letters, to a topic.

    Adds `batch_id` and the constants in `tags` to each message as metadata.
    """

    topic: Topic
    tags: Mapping[str, object] = field(default_factory=dict)

    def __call__(self, messages: DataFrame, batch: Batch) -> None:
        metadata = {name: F.lit(value) for name, value in self.tags.items()}
        metadata["batch_id"] = F.lit(batch.number).cast("bigint")
        self.topic.append(messages.withColumns(metadata), batch)


class PredictionSink(MessageSink):
    """Publishes each prediction to a topic as one JSON message."""

    def __call__(self, predictions: DataFrame, batch: Batch) -> None:
        super().__call__(prediction_messages(predictions), batch)


def prediction_messages(predictions: DataFrame) -> DataFrame:
    """Encode predictions as unkeyed messages, timestamped with the publish time.

    The payload contains only the prediction's fields. Lineage is stored in separate columns:
    the source message's topic and position, and `package_name`.
    """
    return predictions.select(
        origin("topic"),
        *position(),
        encode_payload(record_column_names(predictions)).alias("value"),
        F.current_timestamp().alias("timestamp"),
        origin("package_name"),
    )


def preview(rows: DataFrame, batch: Batch | None = None) -> DataFrame:
    """Print the first few rows and return the full flattened DataFrame."""
    rows = flatten(rows, [])
    rows.show(PREVIEW_ROWS)
    return rows
