"""Expression helpers for columns whose names come from a package's config."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with the literal name `name`."""
    return F.col(quoted(name))


def sql_double(value: float) -> str:
    """Format `value` as a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(value: Column) -> Column:
    """Check that `value` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 hash of a string or payload, for use as a join or grouping key."""
    return F.unhex(F.sha2(content, 256))
