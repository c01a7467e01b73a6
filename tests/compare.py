"""Helpers for comparing a DataFrame with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, schema: str | None = None) -> list[SimpleNamespace]:
    """Collect the rows with timestamps in UTC. If `schema` is given, assert that it matches."""
    if schema is not None:
        assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == schema
    return [
        SimpleNamespace(**{name: _to_utc(value) for name, value in row.items()})
        for row in df.toArrow().to_pylist()
    ]


def read_error_rows(work_dir: Path) -> list[SimpleNamespace]:
    """Read the rows of a job's errors output."""
    return [
        SimpleNamespace(**row) for row in pq.read_table(work_dir / "errors").to_pylist()
    ]


def assert_rows(df: DataFrame, schema: str | None, expected: Iterable[tuple]) -> None:
    """Assert that the schema and rows match, ignoring row order and floating-point error."""
    assert_same(
        [tuple(vars(row).values()) for row in collect_rows(df, schema)], expected
    )


def assert_same(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cached_rows_read(df: DataFrame) -> int:
    """Return the output row count of the only scan in `df`. Call this after collecting `df`."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [
        repr(_to_utc(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
