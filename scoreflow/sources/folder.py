"""A Parquet-backed topic, used to archive or replace a broker topic."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.batch import Batch
from scoreflow.operators.decode import ENVELOPE_TYPES
from scoreflow.partitioning import broadcast_if_small
from scoreflow.sources.topic import ENVELOPE_SCHEMA, StartingOffsets
from scoreflow.storage import StoragePath

PARQUET_OPTIONS = {
    # Scoring is expensive per byte, so use small row groups to split each file across many tasks.
    "parquet.block.size": 4 << 20,
    # Dictionary encoding does not help these high-cardinality columns.
    "parquet.enable.dictionary#value": False,
    "parquet.enable.dictionary#msg_offset": False,
}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files at or under `path`, using the common envelope schema.

    Each batch is written to its own folder at most once, so appends are idempotent. Derived
    messages keep the topic and position of their source message for lineage.

    file_messages: maximum messages per appended file. Streams use it to convert their message
        limit to files per trigger; if unset, they measure the largest file at startup. Larger
        files are split into multiple batches.
    remembered: how long a stream tracks processed file names (`maxFileAge`). A file that arrives
        older than this, relative to the newest file, is ignored.
    """

    path: str
    file_messages: int | None = None
    remembered: timedelta = timedelta(days=30)

    seeks_latest: ClassVar[bool] = False
    limits_intake: ClassVar[bool] = False

    def create(self, spark: SparkSession) -> FolderTopic:
        """Create the topic's folder so that it can be read while still empty."""
        StoragePath(spark, self.path).make_folder()
        return self

    def read(self, spark: SparkSession, metadata_ddl: str = "") -> DataFrame:
        reader = spark.read.schema(
            f"{ENVELOPE_SCHEMA}, {metadata_ddl}" if metadata_ddl else ENVELOPE_SCHEMA
        )
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def read_batch(self, spark: SparkSession, batch: Batch) -> DataFrame:
        """Read the messages of `batch`, or return an empty DataFrame if it was never appended."""
        folder = self._folder_of(spark, batch)
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(
            *([str(folder)] if folder.exists() else [])
        )

    def stream(
        self, spark: SparkSession, start: StartingOffsets, max_messages: int | None
    ) -> DataFrame:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("maxFileAge", f"{self.remembered.total_seconds():.0f}s")
        root = StoragePath(spark, self.path)
        if root.is_file():
            # A single file can only be streamed through a glob pattern.
            messages = reader.parquet(f"{root.parent}/{{{root.name}}}")
        elif max_messages is None:
            messages = reader.parquet(self.path)
        else:
            max_files = max(
                1, max_messages // (self._largest_file(spark) or max_messages)
            )
            messages = reader.option("maxFilesPerTrigger", max_files).parquet(self.path)
        if isinstance(start, str):
            return messages
        return messages.where(F.col("msg_offset") >= _starting_offset(start))

    def append(self, messages: DataFrame, batch: Batch) -> None:
        def write(temp_path: StoragePath) -> None:
            writer = self._enveloped(messages).write.options(**PARQUET_OPTIONS)
            writer.option("maxRecordsPerFile", self.file_messages or 0).parquet(
                str(temp_path)
            )

        self._folder_of(messages.sparkSession, batch).create_once(write)

    @contextmanager
    def staging(self, spark: SparkSession) -> Iterator[FolderTopic]:
        """Yield a staging topic that is hidden from this topic's readers and deleted on exit."""
        folder = StoragePath(spark, self.path) / f"_staging-{uuid.uuid4().hex}"
        try:
            yield replace(self, path=str(folder))
        finally:
            folder.remove()

    def adopt(self, spark: SparkSession, staging: FolderTopic, batch: Batch) -> None:
        """Commit `batch` by moving it from `staging` into this topic, unless it already exists."""
        folder = self._folder_of(spark, batch)
        if not folder.exists():
            staged_folder = staging._folder_of(spark, batch)
            # Streams read files by modification time, and batches may be staged out of order.
            for file in staged_folder.glob("*.parquet"):
                file.touch()
            staged_folder.move_to(folder)

    def _largest_file(self, spark: SparkSession) -> int | None:
        max_rows = F.max("_metadata.row_index") + 1
        return self.file_messages or self.read(spark).agg(max_rows).first()[0]

    def _folder_of(self, spark: SparkSession, batch: Batch) -> StoragePath:
        return StoragePath(spark, f"{self.path}/batch-{batch}")

    def _enveloped(self, messages: DataFrame) -> DataFrame:
        """Cast `messages` to the envelope types, assigning partitions and offsets if missing."""
        if "msg_offset" not in messages.columns:
            messages = self._numbered(messages)
        actual_types = dict(messages.dtypes)
        for name, expected_type in ENVELOPE_TYPES.items():
            if actual_types.get(name, expected_type) != expected_type:
                messages = messages.withColumn(
                    name, F.col(name).try_cast(expected_type)
                )
        return messages

    def _numbered(self, messages: DataFrame) -> DataFrame:
        """Assign the next available offsets. Each task appends to its own topic partition."""
        spark = messages.sparkSession
        root = StoragePath(spark, self.path)
        # The lower 33 bits of this id hold the row index within the Spark partition.
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        with_offsets = messages.withColumns(
            {
                "topic": F.lit(root.name),
                "partition_id": F.spark_partition_id().cast("bigint"),
                "msg_offset": row_index,
            }
        )
        if not root.names():
            return with_offsets
        end_offset = (F.max("msg_offset") + 1).alias("_end")
        end_offsets = self.read(spark).groupBy("partition_id").agg(end_offset)
        return (
            with_offsets.join(broadcast_if_small(end_offsets), "partition_id", "left")
            .withColumn(
                "msg_offset", F.col("msg_offset") + F.coalesce("_end", F.lit(0))
            )
            .drop("_end")
        )


def _starting_offset(start: StartingOffsets) -> Column:
    """Return the starting offset for each message's partition, or 0 if `start` omits it."""
    if isinstance(start, int):
        return F.lit(start)
    offsets_by_partition = F.map_from_arrays(
        F.lit(list(start.keys())).cast("array<bigint>"),
        F.lit(list(start.values())).cast("array<bigint>"),
    )
    return F.coalesce(
        F.try_element_at(offsets_by_partition, F.col("partition_id")), F.lit(0)
    )
