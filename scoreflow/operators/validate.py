"""Validate records before scoring and convert rejected messages to dead letters."""

from __future__ import annotations

from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from scoreflow.functions.columns import all_of, any_of, column, is_finite
from scoreflow.operators.decode import PAYLOAD, decode_messages, origin, position


class Reason:
    """Dead-letter `reason` codes, each annotated with the contents of its `detail` column."""

    NULL_PAYLOAD = "null_payload"  # detail: the null fields
    MALFORMED_JSON = "malformed_json"  # detail: the null fields
    INVALID_FIELDS = "invalid_fields"  # detail: the null fields
    NON_FINITE = "non_finite"  # detail: the rejected fields
    UNKNOWN_LABEL = "unknown_label"  # detail: the prediction
    SKIPPED = "skipped_by_model"  # no detail
    BATCH_FAILURE = "batch_failure"  # detail: the model's error


class NonFinite(Enum):
    """Policy for NaN and infinite DOUBLE features, which null checks do not catch."""

    ACCEPT = "accept"
    REJECT_NAN = "reject-nan"
    REJECT = "reject"


class RecordValidator:
    """Validation rules for one record schema, as column expressions.

    A record is valid if its fields and `timestamp` are all non-null and its DOUBLE values satisfy
    the `non_finite` policy. Empty strings are valid.
    """

    def __init__(self, schema: StructType, non_finite: NonFinite = NonFinite.ACCEPT):
        self._fields = schema.fieldNames()
        self._null = {
            name: column(name).isNull() for name in [*self._fields, "timestamp"]
        }
        self._out_of_range = _out_of_range(schema, non_finite)
        self._incomplete = any_of(self._null.values())
        self.accepts: Column = ~(self._incomplete | any_of(self._out_of_range.values()))

    @cached_property
    def record_reason(self) -> Column:
        """The rejection reason for a typed record, or null if it is valid."""
        return F.when(self._incomplete, Reason.INVALID_FIELDS).when(
            ~self.accepts, Reason.NON_FINITE
        )

    @cached_property
    def message_reason(self) -> Column:
        """The rejection reason for a decoded message, or null if it is valid."""
        return (
            F.when(F.col(PAYLOAD).isNull(), Reason.NULL_PAYLOAD)
            .when(
                all_of(self._null[name] for name in self._fields), Reason.MALFORMED_JSON
            )
            .otherwise(self.record_reason)
        )

    @cached_property
    def faulty_fields(self) -> Column:
        """Comma-separated names of the null fields or, if none, the rejected non-finite fields."""
        return F.when(self._incomplete, _concat_matching_names(self._null)).otherwise(
            _concat_matching_names(self._out_of_range)
        )

    def refused_records(self, records: DataFrame) -> DataFrame:
        """Return the invalid typed records with `reason` and `detail` columns added."""
        error_columns = {"reason": self.record_reason, "detail": self.faulty_fields}
        return records.where(~self.accepts).withColumns(error_columns)

    def dead_letters(self, decoded: DataFrame) -> DataFrame:
        """Return dead letters for the invalid messages in `decoded`."""
        rejected = decoded.where(~self.accepts)
        return as_dead_letters(rejected, self.message_reason, self.faulty_fields)


def decode_valid_records(
    messages: DataFrame, schema: StructType, non_finite: NonFinite = NonFinite.ACCEPT
) -> DataFrame:
    """Decode `messages` and return the valid records."""
    return decode_messages(messages, schema).where(
        RecordValidator(schema, non_finite).accepts
    )


def as_dead_letters(
    decoded: DataFrame,
    reason: Column | str,
    detail: Column | str | None = None,
    keep_key: bool = False,
) -> DataFrame:
    """Format messages as dead letters with the original payload bytes and a rejection reason.

    The schema is the same for every package, so multiple services can share one error sink.
    """
    return decoded.select(
        origin("topic"),
        *position(),
        (origin("msg_key") if keep_key else F.lit(None).cast("string")).alias(
            "msg_key"
        ),
        F.col(PAYLOAD).alias("value"),
        origin("timestamp"),
        F.lit(reason).alias("reason"),
        F.lit(detail).cast("string").alias("detail"),
    )


def _out_of_range(schema: StructType, non_finite: NonFinite) -> dict[str, Column]:
    if non_finite is NonFinite.ACCEPT:
        return {}
    double_fields = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    if non_finite is NonFinite.REJECT_NAN:
        return {name: F.isnan(column(name)) for name in double_fields}
    return {name: ~is_finite(column(name)) for name in double_fields}


def _concat_matching_names(conditions: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
