"""Helpers that check a DataFrame's size before collecting or broadcasting it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import quoted

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it is too large to broadcast.

    Expects numeric, string or binary columns. The size is computed on the executors before any
    rows are collected.
    """
    varlen_cols = [
        quoted(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    size_exprs = [
        f"count(*) * {8 * len(df.columns)}",
        *(f"sum(octet_length({c}))" for c in varlen_cols),
    ]
    n_rows, *n_bytes = df.selectExpr("count(*)", *size_exprs).first()
    is_small = n_rows <= max_rows and sum(filter(None, n_bytes)) <= MAX_BROADCAST_BYTES
    return df.toArrow() if is_small else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect a small `df` and mark it for broadcast; leave a large one for a shuffle join."""
    table = collect_if_small(df, max_rows)
    if table is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
