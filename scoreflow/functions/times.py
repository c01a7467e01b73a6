"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400

# Regex fragments for ISO 8601 timestamps in extended format.
_ISO_DATE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def assume_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    since_epoch = timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_zone = F.when(text.rlike(rf"{_ISO_DATE_TIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"{_ISO_DATE_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    with_seconds = F.regexp_replace(with_zone, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")
