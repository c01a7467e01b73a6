"""Utilities for Hadoop-compatible file systems and the cluster's shared working folder.

Existing data is never overwritten. New folders are written to a hidden temporary path and renamed
into place, so readers never see partial writes. Like Spark's streaming checkpoints, this requires
a file system with atomic renames.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class StoragePath:
    """A file or folder path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> StoragePath:
        qualified_path = self._files.makeQualified(self._path)
        return StoragePath(self._spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> Iterator[StoragePath]:
        """Yield the paths under this folder that match `pattern`, sorted by name."""
        for entry in self._files.globStatus((self / pattern)._path):
            yield StoragePath(self._spark, entry.getPath().toString())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def touch(self) -> None:
        """Set the modification time to now. Use only on files that the caller wrote."""
        self._files.setTimes(self._path, time.time_ns() // 1_000_000, -1)

    def remove(self) -> None:
        """Recursively delete this path. Use only on files or folders that the caller wrote."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        with closing(self._plain_files().open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._plain_files().create(self._path, False)) as stream:
            stream.write(content)

    def create_once(self, write: Callable[[StoragePath], object]) -> bool:
        """Create this path if absent, by calling `write` on a hidden temp path and renaming it.

        Returns whether the path was created. The operation is idempotent and atomic: repeating a
        completed write is a no-op, and a failed write leaves nothing visible to readers.
        """
        if self.exists():
            return False
        temp_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        try:
            write(temp_path)
            temp_path.move_to(self)
        except Exception:
            temp_path.remove()
            raise
        return True

    def _plain_files(self):
        """Return the file system, bypassing local checksums that would reject hand-edited files."""
        is_local = self._files.getUri().getScheme() == "file"
        return self._files.getRawFileSystem() if is_local else self._files


def shared_folder(spark: SparkSession) -> str:
    """Return a working folder that is accessible to all executors.

    Uses `spark.checkpoint.dir` or the SparkContext's checkpoint directory. Only local-mode sessions
    may leave both unset, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _temporary_folder()


@cache
def _temporary_folder() -> str:
    return tempfile.mkdtemp(prefix="scoreflow-")


def unique_folder_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/scoreflow-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet in the shared folder so that it survives executor loss."""
    path = unique_folder_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
