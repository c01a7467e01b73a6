"""Exact order statistics that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.storage import checkpoint_to_shared_folder

_TOP_FAN_IN = 256


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in the `place` column.

    Spark keeps only each task's top rows before the shuffle. With very many tasks, that is still
    too much for one reducer, so a partial top-k is first computed per bucket of input partitions.
    """

    def take_top_k(candidates_df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates_df.withColumn("place", rank).where(F.col("place") <= limit)

    salted_df = df.withColumn("_share", F.spark_partition_id() % _TOP_FAN_IN)
    return take_top_k(
        take_top_k(salted_df, group_col, "_share").drop("_share"), group_col
    )


def cumulative_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return `n_equal`, `n_up_to` (inclusive) and `n_group` for each group and distinct value.

    Values are range-partitioned and each partition is summed independently. The partitions are
    checkpointed first, because Spark may choose different range boundaries on recomputation.
    """
    counts_df = df.groupBy(group_col, value_col).agg(F.count("*").alias("n_equal"))
    ranges_df = checkpoint_to_shared_folder(
        counts_df.repartitionByRange(group_col, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    totals_df = ranges_df.groupBy(group_col, "_range").agg(
        F.sum("n_equal").alias("n_range")
    )
    totals_df = totals_df.select(
        group_col,
        "_range",
        (
            F.sum("n_range").over(group_window.orderBy("_range")) - F.col("n_range")
        ).alias("n_before"),
        F.sum("n_range").over(group_window).alias("n_group"),
    )
    range_cumsum = F.sum("n_equal").over(
        Window.partitionBy(group_col, "_range").orderBy(value_col)
    )
    return ranges_df.join(totals_df, [group_col, "_range"]).select(
        group_col,
        value_col,
        "n_equal",
        (F.col("n_before") + range_cumsum).alias("n_up_to"),
        "n_group",
    )
