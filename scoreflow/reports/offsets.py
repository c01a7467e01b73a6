"""Detect missing topic offsets, which a stream skips silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.partitioning import broadcast_if_small

OFFSETS_PER_BLOCK = 1 << 16


def find_offset_gaps(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return each partition's offset gaps, with the timestamps of the messages on either side.

    A partition may hold much of the topic, so this avoids sorting whole partitions. Each block of
    `block_size` offsets is aggregated to its min and max offset to find gaps between blocks. Only
    rows from blocks with internal gaps are shuffled to locate those gaps.
    """
    offset = F.col("msg_offset")
    offsets = messages.select(
        "partition_id",
        (offset - F.pmod(offset, F.lit(block_size))).alias("block"),
        offset.alias("first"),
        F.col("timestamp").alias("first_time"),
    )
    message_ranges = offsets.withColumns(
        {"last": F.col("first"), "last_time": F.col("first_time")}
    )
    block_ranges = offsets.groupBy("partition_id", "block").agg(
        F.min("first").alias("first"),
        F.min_by("first_time", "first").alias("first_time"),
        F.max("first").alias("last"),
        F.max_by("first_time", "first").alias("last_time"),
        F.count("*").alias("n_messages"),
    )
    blocks_with_gaps = block_ranges.where("n_messages != last - first + 1").select(
        "partition_id", "block"
    )
    message_ranges = message_ranges.join(
        broadcast_if_small(blocks_with_gaps), blocks_with_gaps.columns
    )
    gaps_within_blocks = _find_gaps_between_ranges(
        message_ranges, *blocks_with_gaps.columns
    )
    return gaps_within_blocks.unionByName(
        _find_gaps_between_ranges(block_ranges, "partition_id")
    )


def _find_gaps_between_ranges(ranges: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("first")
    previous_offset = F.lag("last").over(window)
    return ranges.select(
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - previous_offset - 1).alias("n_missing"),
        F.lag("last_time").over(window).alias("time_before"),
        F.col("first_time").alias("time_after"),
    ).where(F.col("n_missing") > 0)


def reconcile_offsets(
    predictions: DataFrame, dead_letters: DataFrame, start_offset: int
) -> DataFrame:
    """Count predictions, errors and lost offsets per partition.

    Lost offsets are counted from `start_offset` to the last processed offset.
    """
    processed = predictions.select(
        "partition_id", "msg_offset", F.lit(True).alias("predicted")
    ).union(dead_letters.select("partition_id", "msg_offset", F.lit(False)))
    return processed.groupBy("partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if("predicted").alias("n_predictions"),
        F.count_if(~F.col("predicted")).alias("n_errors"),
        (F.max("msg_offset") - start_offset + 1 - F.count("*")).alias("n_lost"),
    )
