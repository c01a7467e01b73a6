"""Enforce a stream's batch size limit when the source delivers whole files.

A micro-batch within the limit is processed as one batch, directly from the source. A larger one is
sorted by offset into a buffer next to the checkpoint, then split into batches by row count. Each
batch is checkpointed before it is delivered, so a restart replays only that batch.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.sources.folder import PARQUET_OPTIONS
from scoreflow.storage import StoragePath

_PART, _PLACE = "queue_part", "queue_place"
# `monotonically_increasing_id` stores the row index in its low bits and the partition ID above them.
_ROW_BITS = 33

BatchFinalizer = Callable[[], object]
BatchHandler = Callable[[DataFrame, int], BatchFinalizer]
"""Starts a batch, given its rows and batch number, and returns a callback that delivers it."""


@dataclass(frozen=True)
class _BatchRange:
    """Rows [`start`, `end`) of micro-batch `delivery`, or all of its rows if `end` is None."""

    delivery: int
    number: int
    start: int = 0
    end: int | None = None

    @property
    def is_past_the_queue(self) -> bool:
        return self.start == self.end


class Rebatcher:
    """Splits Spark's micro-batches into consecutively numbered batches of at most `limit` rows."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, limit: int | None, run_offsets: int
    ):
        self._folder = StoragePath(spark, checkpoint) / "intake"
        self._limit = limit
        self._run_offsets = run_offsets
        self._own_note: StoragePath | None = None
        progress_files = [self._folder / name for name in self._folder.names()[-1:]]
        self._last = (
            _BatchRange(**json.loads(progress_files[0].read_text()))
            if progress_files
            else None
        )

    def deliver(
        self,
        messages: DataFrame,
        micro_batch_id: int,
        start_batch: BatchHandler,
        concurrency: int = 1,
    ) -> None:
        """Deliver a micro-batch's pending batches in order, with up to `concurrency` in flight."""
        batch_range = self._last
        if batch_range is None or batch_range.delivery != micro_batch_id:
            batch_number = (
                micro_batch_id
                if batch_range is None
                else batch_range.number + (not batch_range.is_past_the_queue)
            )
            batch_range = _BatchRange(micro_batch_id, batch_number)
            is_single_batch = self._limit is None or messages.count() <= self._limit
        else:
            is_single_batch = batch_range.end is None
        if is_single_batch:
            self._note(batch_range)
            start_batch(messages, batch_range.number)()
        elif not batch_range.is_past_the_queue:
            self._work_off(messages, batch_range, start_batch, concurrency)

    def _work_off(
        self,
        messages: DataFrame,
        batch_range: _BatchRange,
        start_batch: BatchHandler,
        concurrency: int,
    ) -> None:
        buffer = _OrderedMessageBuffer(
            self._folder.parent / f"queues/{batch_range.delivery}",
            messages,
            self._run_offsets,
        )
        batch_range = _BatchRange(
            batch_range.delivery,
            batch_range.number,
            batch_range.start,
            batch_range.end or buffer.cut(0, self._limit),
        )
        self._note(batch_range)

        def start_batches(
            batch_range: _BatchRange,
        ) -> Iterator[tuple[BatchFinalizer, _BatchRange]]:
            while not batch_range.is_past_the_queue:
                finalize = start_batch(
                    buffer.read(batch_range.start, batch_range.end).drop(_PLACE),
                    batch_range.number,
                )
                end = buffer.cut(batch_range.end, self._limit)
                batch_range = _BatchRange(
                    batch_range.delivery, batch_range.number + 1, batch_range.end, end
                )
                yield finalize, batch_range

        pending = start_batches(batch_range)
        in_flight = deque(islice(pending, concurrency))
        while in_flight:
            finalize, next_range = in_flight.popleft()
            finalize()
            self._note(next_range)
            in_flight.extend(islice(pending, 1))
        buffer.discard()

    def _note(self, batch_range: _BatchRange) -> None:
        progress_file = (
            self._folder / f"{batch_range.delivery:010d}-{batch_range.number:010d}.json"
        )
        if progress_file.create_once(
            lambda tmp_path: tmp_path.write_text(json.dumps(asdict(batch_range)))
        ):
            if self._own_note is not None:
                self._own_note.remove()
            self._own_note = progress_file
        self._last = batch_range


class _OrderedMessageBuffer:
    """Stores messages in offset order so that any range of rows can be read independently."""

    def __init__(self, folder: StoragePath, messages: DataFrame, run_offsets: int):
        offset = F.col("msg_offset")
        self._run = [offset - F.pmod(offset, F.lit(run_offsets)), F.col("partition_id")]
        self._keeps_runs = run_offsets > 1
        indexed_df = messages.orderBy(*self._run, offset).withColumns(
            {_PLACE: F.monotonically_increasing_id(), _PART: F.spark_partition_id()}
        )
        writer = indexed_df.sortWithinPartitions(_PART, _PLACE).write.options(
            **PARQUET_OPTIONS
        )
        is_new = folder.create_once(
            lambda tmp_path: writer.partitionBy(_PART).parquet(str(tmp_path))
        )
        self._own_folder = folder if is_new else None

        self._rows = messages.sparkSession.read.schema(indexed_df.schema).parquet(
            str(folder)
        )
        self._parts, row_counts = zip(
            *sorted(self._rows.groupBy(_PART).count().collect())
        )
        *self._first_ranks, self._size = accumulate(row_counts, initial=0)

    def read(self, start: int, end: int) -> DataFrame:
        first_id = self._place(start)
        last_id = self._place(end - 1)
        partition_filter = F.col(_PART).between(
            first_id >> _ROW_BITS, last_id >> _ROW_BITS
        )
        return self._rows.where(
            partition_filter & F.col(_PLACE).between(first_id, last_id)
        ).drop(_PART)

    def cut(self, start: int, limit: int | None) -> int:
        """Return the batch's exclusive end, before the first offset run that does not fit."""
        if limit is None or start + limit >= self._size:
            return self._size
        if not self._keeps_runs:
            return start + limit
        offset_runs = self.read(start, start + limit + 1).groupBy(*self._run)
        boundary_id = (
            offset_runs.agg(F.min(_PLACE).alias("first")).agg(F.max("first")).first()[0]
        )
        partition_id, row_index = divmod(boundary_id, 1 << _ROW_BITS)
        rank = self._first_ranks[self._parts.index(partition_id)] + row_index
        return rank if rank > start else start + limit

    def discard(self) -> None:
        if self._own_folder is not None:
            self._own_folder.remove()

    def _place(self, rank: int) -> int:
        partition_index = bisect_right(self._first_ranks, rank) - 1
        return (
            (self._parts[partition_index] << _ROW_BITS)
            + rank
            - self._first_ranks[partition_index]
        )
