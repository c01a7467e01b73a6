"""Determine which messages to quarantine when the model fails."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.models.tabular import NON_FINITE_ERROR
from scoreflow.operators.decode import origin
from scoreflow.operators.score import Scorer
from scoreflow.operators.validate import NonFinite, RecordValidator
from scoreflow.partitioning import broadcast_if_small
from scoreflow.session import cached, submit

CAUSE_COL = "_cause"

_BLOCK_COL = "_block"
_MAX_CAUSE_LENGTH = 1_000
_FAN_OUT = 4
_CONCURRENT_TRIALS = 32

Trial = Callable[[DataFrame], str | None]
"""Scores decoded messages and returns the failure cause, or None on success."""

FailedBlocks = list[tuple[int, str]]
"""A (block hash, failure cause) pair for each failed block."""


@dataclass(frozen=True)
class Quarantine:
    """Routes a batch that fails scoring to the errors output so that the service keeps running.

    block_size: by default the entire micro-batch is quarantined. If set, the unit of failure is a
        block of this many consecutive offsets in one partition, so a bad message affects only its
        block however large the micro-batch is. A block that spans two batches counts as two
        blocks; `Subscription.ordered_runs` prevents that.
    known_failure: takes the record schema and returns an expression giving the cause for records
        the model is known to fail on, and null otherwise. After a micro-batch fails, it flags those
        blocks in one pass. Any others are found by scoring progressively smaller sets of blocks.
    """

    block_size: int | None = None
    known_failure: Callable[[StructType], Column] | None = None

    def __post_init__(self) -> None:
        if self.block_size is not None and self.block_size < 1:
            raise ValueError("block_size must be at least 1")

    def search(
        self, decoded_df: DataFrame, scorer: Scorer, run_trial: Trial
    ) -> FailedBlocks:
        """Find the failing blocks in a failed batch. The result is bounded by the batch size."""
        candidates_df = scorer.accepted(decoded_df)
        known_blocks = []
        if self.known_failure is not None:
            cause = self.known_failure(scorer.schema)
            failed_blocks_df = self.blocks_of(
                candidates_df.where(cause.isNotNull()), cause
            )
            candidates_df = self.divide(candidates_df, failed_blocks_df)[0]
            known_blocks = list(map(tuple, failed_blocks_df.collect()))
        if run_trial(candidates_df) is None:
            return known_blocks
        return [
            *known_blocks,
            *_isolate_failed_blocks(
                candidates_df.withColumn(_BLOCK_COL, self._block), run_trial
            ),
        ]

    def blocks_of(self, failed_df: DataFrame, cause: Column) -> DataFrame:
        """Return the blocks that contain any row of `failed_df`, with one `cause` per block."""
        by_block = failed_df.groupBy(self._block.alias(_BLOCK_COL))
        return broadcast_if_small(by_block.agg(F.min(cause).alias(CAUSE_COL)))

    @staticmethod
    def table_of(spark: SparkSession, blocks: FailedBlocks) -> DataFrame:
        """Convert the result of `search` to a DataFrame with the same columns as `blocks_of`."""
        block_hashes, causes = zip(*blocks)
        return spark.createDataFrame(
            pa.table({_BLOCK_COL: block_hashes, CAUSE_COL: causes})
        )

    def divide(
        self, df: DataFrame, failed_blocks_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows outside the failed blocks, and those inside with `CAUSE_COL` added."""
        joined_df = (
            df.withColumn(_BLOCK_COL, self._block)
            .join(failed_blocks_df, _BLOCK_COL, "left")
            .drop(_BLOCK_COL)
        )
        is_unaffected = F.col(CAUSE_COL).isNull()
        return joined_df.where(is_unaffected).drop(CAUSE_COL), joined_df.where(
            ~is_unaffected
        )

    @property
    def _block(self) -> Column:
        if self.block_size is None:
            return F.lit(0).cast("bigint")
        offset = origin("msg_offset")
        return F.xxhash64(
            origin("partition_id"), offset - F.pmod(offset, F.lit(self.block_size))
        )


def non_finite_failure(schema: StructType) -> Column:
    """Build the `known_failure` expression for models that cannot score NaN or infinite features."""
    return F.when(~RecordValidator(schema, NonFinite.REJECT).accepts, NON_FINITE_ERROR)


def describe_root_cause(error: Exception) -> str:
    """Return the root cause of a failed Spark job, truncated for storage with each message."""
    if isinstance(error, Py4JJavaError):
        root = error.java_exception
        while root.getCause() is not None:
            root = root.getCause()
        error_text = root.toString()
    else:
        error_text = f"{type(error).__name__}: {error}"
    # If Python code failed, the cause is the first line after the frames of its traceback.
    python_errors = re.findall(
        r"Traceback \(most recent call last\):\n(?: .*\n)+(.*)", error_text
    )
    return (python_errors[-1] if python_errors else error_text.splitlines()[0])[
        :_MAX_CAUSE_LENGTH
    ]


def _isolate_failed_blocks(
    candidates_df: DataFrame, run_trial: Trial
) -> Iterator[tuple[int, str]]:
    """Repeatedly split and rescore failing block ranges, running each level's trials concurrently.

    The candidates are cached in block order. Spark keeps min/max statistics for each cached
    buffer, so a trial scans only the buffers that overlap its range.
    """
    spark = candidates_df.sparkSession
    blocks = sorted(
        block for (block,) in candidates_df.select(_BLOCK_COL).distinct().collect()
    )
    num_partitions = max(
        1, min(len(blocks) // _FAN_OUT**2, spark.sparkContext.defaultParallelism)
    )
    sorted_df = candidates_df.repartitionByRange(
        num_partitions, _BLOCK_COL
    ).sortWithinPartitions(_BLOCK_COL)

    def try_range(block_range: list[int]) -> str | None:
        return run_trial(
            sorted_df.where(F.col(_BLOCK_COL).between(block_range[0], block_range[-1]))
        )

    with cached(sorted_df), ThreadPoolExecutor(_CONCURRENT_TRIALS) as pool:
        failing_ranges = [blocks] if blocks else []
        while failing_ranges:
            subranges = [
                subrange
                for block_range in failing_ranges
                for subrange in _split_blocks(block_range)
            ]
            futures, failing_ranges = [
                submit(pool, spark, try_range, block_range) for block_range in subranges
            ], []
            for block_range, cause in zip(
                subranges, (future.result() for future in futures)
            ):
                if cause is not None and len(block_range) == 1:
                    yield block_range[0], cause
                elif cause is not None:
                    failing_ranges.append(block_range)


def _split_blocks(blocks: list[int]) -> list[list[int]]:
    chunk_size = -(-len(blocks) // _FAN_OUT)
    return [
        blocks[start : start + chunk_size]
        for start in range(0, len(blocks), chunk_size)
    ]
