"""Consume a topic in batches, tracking progress in a checkpoint."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreflow.batch import Batch, Sink
from scoreflow.operators.decode import POSITION_COLUMNS
from scoreflow.session import cached, materialize, submit, temporary_settings
from scoreflow.sources.topic import StartingOffsets, Topic
from scoreflow.storage import StoragePath
from scoreflow.streaming.intake import BatchFinalizer, Rebatcher

DEFAULT_MAX_MESSAGES = 1_000

PrepareBatch = Callable[[DataFrame, Batch], BatchFinalizer]
"""Stages a batch without exposing it to readers, and returns a callback that publishes it."""

_FIRST_START_FILE = "first_start.json"

_CACHE_SETTINGS = {
    # Cached payloads are all distinct, so attempting dictionary encoding only adds overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM allocates a dedicated heap region for a buffer of 10,000 payloads. Spark does not track
    # the unused space in that region, and would run out of memory instead of spilling.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}


@dataclass(frozen=True)
class Subscription:
    """A topic and the settings one consumer uses to read it.

    checkpoint: the checkpoint directory. Once it records progress, `start` is ignored.
    start: the starting offsets for the first run.
    max_messages: the maximum messages per batch across all partitions; None for no limit.
    drain: stop after processing the messages available at startup, instead of waiting for more.
    shuffle_partitions: overrides the session setting. For stateful queries, the first run fixes it.
    tasks: repartition each batch into this many tasks, for sources Spark cannot split that finely.
    ordered_runs: by default folders are read file by file, oldest first. If set, all pending files
        are read in offset order instead, and batch boundaries align to runs of this many offsets
        in a partition. Use 1 to allow a boundary at any offset.
    concurrent_batches: the maximum number of batches from a folder's backlog in flight, each in its
        own Spark jobs. They are still published and checkpointed one at a time, in order.
    """

    topic: Topic
    checkpoint: str
    start: StartingOffsets = "latest"
    max_messages: int | None = DEFAULT_MAX_MESSAGES
    drain: bool = False
    shuffle_partitions: int | None = None
    tasks: int | None = None
    ordered_runs: int | None = None
    concurrent_batches: int = 1

    def __post_init__(self) -> None:
        if isinstance(self.start, str) and self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest', 'latest' or offsets, not {self.start!r}"
            )
        for name in ("max_messages", "tasks", "ordered_runs", "concurrent_batches"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    def feed(
        self,
        spark: SparkSession,
        sink: Sink,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        settings: Mapping[str, str] | None = None,
        staging: Callable[[], AbstractContextManager[PrepareBatch]] | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that passes each batch of messages to `sink`.

        `prefilter` filters the stream first and may be stateful. The query's name matches its
        batches' `query_name`, and `settings` apply only to this query. `staging` provides a
        two-phase (prepare, publish) version of `sink`; without it, `concurrent_batches` has no effect.
        """
        rebatcher = Rebatcher(
            spark, self.checkpoint, self.max_messages, self.ordered_runs or 1
        )

        def build_writer(messages: DataFrame) -> DataStreamWriter:
            writer = (prefilter(messages) if prefilter else messages).writeStream
            return writer.option("checkpointLocation", self.checkpoint)

        def process_micro_batch(messages: DataFrame, micro_batch_id: int) -> None:
            concurrency = self.concurrent_batches if staging else 1

            def start_batch(batch_df: DataFrame, batch_number: int) -> BatchFinalizer:
                batch_df = (
                    batch_df.repartition(self.tasks, *POSITION_COLUMNS)
                    if self.tasks
                    else batch_df
                )
                if concurrency == 1:
                    return partial(sink, batch_df, Batch(query_name, batch_number))
                prepare_future = submit(
                    pool,
                    batch_df.sparkSession,
                    prepare,
                    batch_df,
                    Batch(query_name, batch_number),
                )
                return lambda: prepare_future.result()()

            with ExitStack() as stack:
                if prefilter:
                    # The state store must see each micro-batch once, even a replay the sink skips.
                    materialize(stack.enter_context(cached(messages)).select())
                if concurrency > 1:
                    prepare = stack.enter_context(staging())
                    pool = stack.enter_context(ThreadPoolExecutor(concurrency))
                if self.topic.limits_intake:
                    start_batch(messages, micro_batch_id)()
                else:
                    rebatcher.deliver(
                        messages, micro_batch_id, start_batch, concurrency
                    )

        settings = {**_CACHE_SETTINGS, **(settings or {})}
        if self.shuffle_partitions is not None:
            settings.setdefault(
                "spark.sql.shuffle.partitions", str(self.shuffle_partitions)
            )
        read_all_files = self.ordered_runs and not self.topic.limits_intake
        with temporary_settings(spark, settings):
            query_name, starting_offsets = self._first_start(spark, build_writer)
            messages = self.topic.stream(
                spark, starting_offsets, None if read_all_files else self.max_messages
            )
            writer = build_writer(messages).foreachBatch(process_micro_batch)
            if self.drain:
                writer = writer.trigger(availableNow=True)
            return writer.queryName(query_name).start()

    def _first_start(
        self, spark: SparkSession, build_writer: Callable[[DataFrame], DataStreamWriter]
    ) -> tuple[str, StartingOffsets]:
        """Return the query name and starting offsets, which the first run persists for later runs."""
        metadata_file = StoragePath(spark, self.checkpoint) / _FIRST_START_FILE
        if not metadata_file.exists():
            if self.start == "latest" and not self.topic.seeks_latest:
                self._pass_over_backlog(spark, build_writer)
            starting_offsets = (
                dict(self.start) if isinstance(self.start, Mapping) else self.start
            )
            metadata_json = json.dumps(
                {"stream": uuid.uuid4().hex, "start": starting_offsets}
            )
            metadata_file.create_once(
                lambda tmp_path: tmp_path.write_text(metadata_json)
            )
        metadata = json.loads(metadata_file.read_text())
        starting_offsets = metadata["start"]
        if isinstance(starting_offsets, dict):
            starting_offsets = {
                int(partition): offset for partition, offset in starting_offsets.items()
            }
        return metadata["stream"], starting_offsets

    def _pass_over_backlog(
        self, spark: SparkSession, build_writer: Callable[[DataFrame], DataStreamWriter]
    ) -> None:
        """Mark a folder's existing files as processed. The filter prunes them before any is opened."""
        empty_df = self.topic.stream(spark, "earliest", None).where(
            F.col("_metadata.file_size") < 0
        )
        build_writer(empty_df).format("noop").trigger(
            availableNow=True
        ).start().awaitTermination()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
