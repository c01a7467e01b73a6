"""Parse and serialize JSON payloads."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from scoreflow.functions.columns import any_of, quoted

CORRUPT_RECORD_COLUMN = "_faulty_payload"
"""The last field of a parsed struct. Holds the raw payload if there was any parse error."""

# The only strings accepted as numbers, and Spark's string representations of those numbers.
_NON_FINITE = ["NaN", "Infinity", "+Infinity", "+INF", "-Infinity", "-INF"]
_QUOTED_NON_FINITE = ['"NaN"', '"Infinity"', '"-Infinity"']

_READ_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}


def parse_payload(payload: Column, schema: StructType) -> Column:
    """Parse UTF-8 bytes or a string as one JSON object using `schema`. Never fails on bad input.

    A missing, null or mistyped field becomes null without affecting other fields. If the payload
    is not an object, all schema fields are null. Unknown keys and trailing content are ignored,
    and duplicate keys resolve to the last value.

    After a parse error, Spark may return partial results from a malformed object, or a stale value
    for a duplicate key. It also adds quotes to non-finite numbers read as strings. The few payloads
    that may be affected are reparsed to check each field's string value and type.
    """
    field_names = schema.fieldNames()
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]

    def validate_parsed(parsed: Column) -> Column:
        is_partial = parsed[CORRUPT_RECORD_COLUMN].isNotNull() & any_of(
            parsed[name].isNotNull() for name in field_names
        )
        needs_reparse = is_partial | any_of(
            parsed[name].isin(_QUOTED_NON_FINITE) for name in string_fields
        )
        variants = _parse(
            payload, [StructField(name, VariantType()) for name in field_names]
        )
        reparsed = F.struct(
            extract_string_fields(payload, field_names).alias("texts"),
            variants.alias("typed"),
        )
        return F.when(
            needs_reparse,
            _evaluate_once(reparsed, partial(_keep_matching_values, schema, parsed)),
        ).otherwise(parsed)

    return _evaluate_once(_parse(payload, schema), validate_parsed)


def extract_string_fields(payload: Column, field_names: Iterable[str]) -> Column:
    """Extract fields of any type as strings. Return null if the payload is not a JSON object."""
    parsed = _parse(payload, [StructField(name, StringType()) for name in field_names])
    return _evaluate_once(
        parsed, lambda record: F.when(record[CORRUPT_RECORD_COLUMN].isNull(), record)
    )


def payload_keys(payload: Column) -> Column:
    """Return the distinct top-level keys of a payload, or null if it is not a JSON object."""
    entries = F.from_json(payload.cast("string"), "map<string, string>", _READ_OPTIONS)
    return F.array_distinct(F.map_keys(entries))


def encode_payload(column_names: Iterable[str]) -> Column:
    """Serialize columns as a compact UTF-8 JSON object with millisecond-precision UTC times."""
    return F.to_json(F.struct(*map(quoted, column_names)), _WRITE_OPTIONS).cast(
        "binary"
    )


def _parse(payload: Column, fields: Iterable[StructField]) -> Column:
    schema = StructType([*fields, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    options = {**_READ_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    return F.from_json(payload.cast("string"), schema, options)


def _keep_matching_values(schema: StructType, parsed: Column, again: Column) -> Column:
    """Null out values in `parsed` that do not match the reparsed values in `again`."""
    values = []
    for field in schema:
        value = parsed[field.name]
        text = again["texts"][field.name]
        is_quoted = F.schema_of_variant(again["typed"][field.name]).eqNullSafe("STRING")
        unquoted = F.when(
            text.isin(_QUOTED_NON_FINITE) & ~is_quoted, F.btrim(text, F.lit('"'))
        )
        if isinstance(field.dataType, StringType):
            values.append(
                F.when(text == value, F.coalesce(unquoted, value)).alias(field.name)
            )
        else:
            numeric_text = F.when(
                ~is_quoted | text.isin(_NON_FINITE), F.coalesce(unquoted, text)
            )
            values.append(
                F.when(numeric_text.try_cast(field.dataType) == value, value).alias(
                    field.name
                )
            )
    return F.struct(*values, parsed[CORRUPT_RECORD_COLUMN].alias(CORRUPT_RECORD_COLUMN))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced multiple times."""
    return F.transform(F.array(value), func)[0]
