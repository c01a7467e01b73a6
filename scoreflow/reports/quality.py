"""Data quality reports for a topic's messages and their producers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from scoreflow.functions.columns import any_of, column, digest, is_finite
from scoreflow.functions.payloads import extract_string_fields, payload_keys
from scoreflow.functions.times import utc_day
from scoreflow.operators.decode import PAYLOAD, decode_messages, origin
from scoreflow.operators.validate import Reason, RecordValidator


def count_daily_reject_reasons(
    dead_letters: DataFrame, schema: StructType
) -> DataFrame:
    """Infer reject reasons for dead letters that have none recorded, and count them per UTC day.

    A payload that passes validation can only have been rejected as part of a failed batch.
    """
    reason = F.coalesce(
        RecordValidator(schema).message_reason, F.lit(Reason.BATCH_FAILURE)
    )
    counts = (
        decode_messages(dead_letters, schema)
        .groupBy(utc_day(F.col("timestamp")).alias("day"), reason.alias("reason"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct(digest(F.col(PAYLOAD))).alias("n_payloads"),
        )
    )
    return counts.withColumn("share", fraction_of_group("day"))


def count_field_states(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count how often each field is 'ok', 'non_finite', 'wrong_type', 'absent' or 'unreadable'.

    Only messages with a null field are reparsed as strings to determine why the field is null.
    """
    has_null_field = any_of(column(field.name).isNull() for field in schema)
    raw_fields = extract_string_fields(
        F.when(has_null_field, F.col(PAYLOAD)), schema.fieldNames()
    )
    decoded = decode_messages(messages, schema).withColumn(PAYLOAD, raw_fields)

    states = [
        _field_state(field, F.col(PAYLOAD)).alias(f"state_{i}")
        for i, field in enumerate(schema)
    ]
    state_counts = decoded.groupBy(*states).count()
    field_states = [
        F.struct(F.lit(field.name).alias("field"), F.col(f"state_{i}").alias("state"))
        for i, field in enumerate(schema)
    ]
    return (
        state_counts.select(F.inline(F.array(*field_states)), "count")
        .groupBy("field", "state")
        .agg(F.sum("count").alias("n_messages"))
        .withColumn("share", fraction_of_group("field"))
    )


def _field_state(field: StructField, raw_fields: Column) -> Column:
    value = column(field.name)
    finite = is_finite(value) if isinstance(field.dataType, DoubleType) else F.lit(True)
    return (
        F.when(value.isNotNull(), F.when(finite, "ok").otherwise("non_finite"))
        .when(raw_fields.isNull(), "unreadable")
        .when(raw_fields[field.name].isNull(), "absent")
        .otherwise("wrong_type")
    )


def profile_payload_keys(
    messages: DataFrame, declared_keys: Sequence[str]
) -> DataFrame:
    """Return message and producer counts and first/last seen times per top-level payload key."""
    keys = messages.select(
        F.explode(payload_keys(F.col("value"))).alias("key_name"),
        "msg_key",
        "timestamp",
    )
    is_declared = F.col("key_name").isin(list(declared_keys)).alias("declared")
    return keys.groupBy("key_name", is_declared).agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("msg_key").alias("n_producers"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def reject_rates_by_producer(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the message count, reject rate and latest reject time for each message key."""
    is_rejected = ~RecordValidator(schema).accepts
    by_producer = decode_messages(messages, schema).groupBy(origin("msg_key"))
    return by_producer.agg(
        F.count("*").alias("n_messages"),
        F.count_if(is_rejected).alias("n_rejected"),
        (F.count_if(is_rejected) / F.count("*")).alias("reject_rate"),
        F.max(F.when(is_rejected, F.col("timestamp"))).alias("last_rejected_at"),
    )


def fraction_of_group(group_column: str) -> Column:
    """Return each row's fraction of its group's total `n_messages` in an aggregated DataFrame."""
    return F.col("n_messages") / F.sum("n_messages").over(
        Window.partitionBy(group_column)
    )
