"""Streaming consumers of a predictions topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from scoreflow.batch import Batch, Sink
from scoreflow.functions.columns import all_of, column
from scoreflow.functions.text import upper_case
from scoreflow.operators.decode import decode_published, origin
from scoreflow.operators.validate import RecordValidator
from scoreflow.session import cached
from scoreflow.sinks.tables import MergedTable
from scoreflow.streaming.subscription import Subscription


def decode_labelled_records(
    messages: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Decode `fields` from each published prediction and add its upper-cased label as `label`.

    Messages missing the label or any of the fields are dropped.
    """
    schema = StructType(list(fields)).add("prediction_label", "string")
    is_complete = all_of(column(name).isNotNull() for name in schema.fieldNames())
    predictions = decode_published(messages, schema).where(is_complete)
    return predictions.withColumn("label", upper_case("prediction_label")).drop(
        "prediction_label"
    )


def consume_labels(
    spark: SparkSession, source: Subscription, fields: Sequence[StructField], sink: Sink
) -> StreamingQuery:
    """Start a stream that applies `decode_labelled_records` to `source` and writes to `sink`."""
    return source.feed(
        spark, lambda rows, batch: sink(decode_labelled_records(rows, fields), batch)
    )


def merge_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate predictions, summing `copies` and keeping the earliest publish time."""
    key_columns = [
        name for name in rows.columns if name not in ("copies", "first_published_at")
    ]
    return rows.groupBy(*map(column, key_columns)).agg(
        F.sum("copies").alias("copies"),
        F.min("first_published_at").alias("first_published_at"),
    )


class PredictionHistory:
    """A typed table of a topic's predictions, deduplicated across replays."""

    def __init__(self, path: str, schema: StructType):
        self._table = MergedTable(path, merge_copies)
        self._schema = schema

    def follow(
        self, spark: SparkSession, source: Subscription, error_sink: Sink
    ) -> StreamingQuery:
        """Start ingesting `source`. Messages missing a schema field are sent to `error_sink`."""
        validator = RecordValidator(self._schema)

        def load_batch(messages: DataFrame, batch: Batch) -> None:
            with cached(decode_published(messages, self._schema)) as decoded:
                error_sink(validator.dead_letters(decoded), batch)
                valid_records = decoded.where(validator.accepts).select(
                    *map(column, self._schema.fieldNames()),
                    F.lit(1).cast("bigint").alias("copies"),
                    origin("timestamp").alias("first_published_at"),
                )
                self._table(valid_records, batch)

        return source.feed(spark, load_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        audit_fields = StructType.fromDDL("copies bigint, first_published_at timestamp")
        return self._table.read(spark, StructType([*self._schema, *audit_fields]))
