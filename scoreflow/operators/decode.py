"""Decode raw messages into typed records.

A decoded DataFrame holds the declared fields plus the *origin* columns: all columns of the source
message. These have a private prefix, so they cannot collide with features like `value` or `topic`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from scoreflow.functions.columns import column, quoted
from scoreflow.functions.payloads import CORRUPT_RECORD_COLUMN, parse_payload
from scoreflow.functions.times import parse_iso_timestamp

ENVELOPE_TYPES = {
    "topic": "string",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "msg_key": "string",
    "value": "binary",
    "timestamp": "timestamp",
}
"""Message envelope columns and their types, shared by all topic types."""

POSITION_COLUMNS = ("partition_id", "msg_offset")
"""Composite key that identifies a message within its topic."""

POSITION_SCHEMA = StructType(
    [StructField(name, LongType()) for name in POSITION_COLUMNS]
)

ORIGIN_PREFIX = "_origin_"

PAYLOAD = f"{ORIGIN_PREFIX}value"
"""Origin column holding the raw, unmodified payload."""

CONTENT_HASH = "content_hash"
"""Origin column that identifies a message whose partition or offset is missing."""


def origin(name: str) -> Column:
    """Return column `name` of a decoded row's source message, aliased without the prefix."""
    return F.expr(f"{quoted(ORIGIN_PREFIX + name)} AS {quoted(name)}")


def position() -> list[Column]:
    """Return the `partition_id` and `msg_offset` columns of a decoded row's source message."""
    return [origin(name) for name in POSITION_COLUMNS]


def with_position(fields: Iterable[StructField]) -> StructType:
    """Prepend the position fields to `fields`, matching the schema that `flatten` produces."""
    return StructType([*POSITION_SCHEMA, *fields])


def origin_columns(decoded_df: DataFrame) -> list[str]:
    """Return the quoted origin column names, for preserving them in a `select`."""
    return [
        quoted(name) for name in decoded_df.columns if name.startswith(ORIGIN_PREFIX)
    ]


def record_column_names(decoded_df: DataFrame) -> list[str]:
    """Return the non-origin column names of a decoded or scored DataFrame."""
    return [name for name in decoded_df.columns if not name.startswith(ORIGIN_PREFIX)]


def flatten(
    decoded_df: DataFrame, origin_names: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Select the given origin columns unprefixed, if there are any, then the record columns."""
    leading_columns = map(origin, origin_names) if origin_columns(decoded_df) else []
    return decoded_df.select(
        *leading_columns, *map(quoted, record_column_names(decoded_df))
    )


def decode_messages(df: DataFrame, schema: StructType) -> DataFrame:
    """Decode batch or streaming messages that have `value` (binary or string) and `timestamp`.

    Returns one typed row per message, with the `schema` fields and `timestamp` as record columns.
    """
    return build_message_decoder(schema)(df)


def build_message_decoder(schema: StructType) -> Callable[[DataFrame], DataFrame]:
    """Return `decode_messages` bound to `schema`, building its expressions once for all batches."""
    fields = parse_payload(F.col(PAYLOAD), schema)
    return lambda df: _with_payload_fields(
        _prefix_origin_columns(df).select(origin("timestamp"), "*"), fields
    )


def decode_published(df: DataFrame, schema: StructType) -> DataFrame:
    """Decode each message of a predictions topic into a typed row.

    Unlike in `decode_messages`, `timestamp` comes from the payload, if `schema` declares it.
    The publish time is available as `origin("timestamp")`.
    """
    ts_columns = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    wire_schema = StructType()
    for field in schema:
        wire_schema.add(
            field.name, "string" if field.name in ts_columns else field.dataType
        )
    decoded_df = _with_payload_fields(
        _prefix_origin_columns(df), parse_payload(F.col(PAYLOAD), wire_schema)
    )
    return decoded_df.withColumns(
        {name: parse_iso_timestamp(column(name)) for name in ts_columns}
    )


def _prefix_origin_columns(df: DataFrame) -> DataFrame:
    """Add `ORIGIN_PREFIX` to every message column. Missing envelope columns are set to null."""
    exprs = {
        name: f"CAST(NULL AS {sql_type})" for name, sql_type in ENVELOPE_TYPES.items()
    }
    exprs |= {name: quoted(name) for name in ["value", "timestamp", *df.columns]}
    position_is_null = " OR ".join(
        f"{exprs[name]} IS NULL" for name in POSITION_COLUMNS
    )
    exprs[CONTENT_HASH] = f"if({position_is_null}, xxhash64(value, `timestamp`), NULL)"
    return df.selectExpr(
        *(f"{expr} AS {quoted(ORIGIN_PREFIX + name)}" for name, expr in exprs.items())
    )


def _with_payload_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Prepend the parsed payload fields to the existing columns.

    They come from a generator, which Catalyst does not push filters through. With a plain
    projection, each downstream null check would parse the JSON again.
    """
    return df.select(F.inline(F.array(fields)), "*").drop(CORRUPT_RECORD_COLUMN)
