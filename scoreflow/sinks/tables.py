"""Versioned Parquet tables that a stream updates by full replacement or by merging.

Each batch adds one immutable, numbered part, so readers always see a consistent snapshot and
replayed batches can be detected from part names. A table supports one writer at a time, which
removes only its own superseded parts. Parts written by earlier runs are never removed;
`expired_parts` lists the ones that are no longer needed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.batch import Batch
from scoreflow.functions.columns import column
from scoreflow.operators.decode import POSITION_COLUMNS, flatten
from scoreflow.storage import StoragePath

# Readers must finish within this many batches, after which their parts may be removed.
RETAINED_VERSIONS = 10


class _Part(NamedTuple):
    version: int
    batch: Batch

    @classmethod
    def parse(cls, name: str) -> _Part:
        version, batch = name.removeprefix("v").split("-", 1)
        stream, number = batch.rsplit("-", 1)
        return cls(int(version), Batch(stream, int(number)))

    def __str__(self) -> str:
        return f"v{self.version:010d}-{self.batch}"


class SnapshotTable:
    """A table that is fully replaced by each batch."""

    def __init__(self, path: str):
        self.path = path
        self._own_parts: list[_Part] = []

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        root = StoragePath(rows.sparkSession, self.path)
        parts = self._parts(rows.sparkSession)
        if any(
            written.stream == batch.stream and written.number >= batch.number
            for _, written in parts
        ):
            return
        part = _Part(parts[-1].version + 1 if parts else 1, batch)
        content = self._content(flatten(rows), part.version, parts)
        if (root / str(part)).create_once(
            lambda temp_path: content.write.parquet(str(temp_path))
        ):
            self._own_parts.append(part)
        self._remove_superseded(root, part.version)

    def refresh(self, rows: DataFrame) -> None:
        """Write `rows` as a new version, then discard it if the table's contents are unchanged."""
        spark = rows.sparkSession
        previous_checksum = _checksum(self.read(spark)) if self._parts(spark) else None
        self(rows, Batch.single())
        if previous_checksum is not None and previous_checksum == _checksum(
            self.read(spark)
        ):
            (StoragePath(spark, self.path) / str(self._own_parts.pop())).remove()

    def expired_parts(self, spark: SparkSession) -> list[str]:
        """List the part folders that no retained version references and that can be deleted."""
        parts = self._parts(spark)
        in_use = self._recently_used(parts[-1].version) if parts else set()
        return [f"{self.path}/{part}" for part in parts if part.version not in in_use]

    def read(
        self, spark: SparkSession, if_empty: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. Before the first batch, return an empty table with schema `if_empty`."""
        parts = self._parts(spark)
        if not parts and if_empty is not None:
            return spark.createDataFrame([], if_empty)
        if not parts:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        active_versions = self._versions_in(parts[-1].version)
        return self._combine(
            self._scan(spark, parts, active_versions), len(active_versions)
        )

    def _parts(self, spark: SparkSession) -> list[_Part]:
        return [_Part.parse(name) for name in StoragePath(spark, self.path).names()]

    def _versions_in(self, version: int) -> set[int]:
        """Return the versions of the parts that make up the table as of `version`."""
        return {version}

    def _content(self, rows: DataFrame, version: int, parts: list[_Part]) -> DataFrame:
        """Build the contents of part `version` from its batch's rows."""
        return rows

    def _combine(self, rows: DataFrame, n_parts: int) -> DataFrame:
        """Combine the rows read from the parts into the final table."""
        return rows

    def _scan(
        self, spark: SparkSession, parts: list[_Part], versions: set[int]
    ) -> DataFrame:
        by_version = {part.version: part for part in parts}
        return spark.read.parquet(
            *(f"{self.path}/{by_version[version]}" for version in versions)
        )

    def _recently_used(self, version: int) -> set[int]:
        recent_versions = range(max(1, version - RETAINED_VERSIONS), version + 1)
        return set().union(*map(self._versions_in, recent_versions))

    def _remove_superseded(self, root: StoragePath, version: int) -> None:
        """Remove the parts created by this writer that no retained version references."""
        in_use = self._recently_used(version)
        for part in [part for part in self._own_parts if part.version not in in_use]:
            (root / str(part)).remove()
            self._own_parts.remove(part)


class MergedTable(SnapshotTable):
    """A table into which each batch is merged.

    `merge` aggregates rows without changing the schema, e.g. by keeping the latest row per key. It
    must be associative and commutative, so that incremental merges give the same result.

    To avoid a full table rewrite per batch, parts are compacted in tiers: every second batch is
    merged with the previous one, every fourth with the previous three, and so on. After n batches,
    both the rewrites per row and the parts merged on read are bounded by log2(n) + 1.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame]):
        super().__init__(path)
        self._merge = merge

    def _versions_in(self, version: int) -> set[int]:
        # Version 0b1011 consists of the parts 0b1000, 0b1010 and 0b1011.
        return {version >> bit << bit for bit in range(version.bit_length())}

    def _content(self, rows: DataFrame, version: int, parts: list[_Part]) -> DataFrame:
        versions_to_compact = self._versions_in(version - 1) - self._versions_in(
            version
        )
        if versions_to_compact:
            rows = rows.unionByName(
                self._scan(rows.sparkSession, parts, versions_to_compact)
            )
        return self._merge(rows)

    def _combine(self, rows: DataFrame, n_parts: int) -> DataFrame:
        return rows if n_parts == 1 else self._merge(rows)


def _checksum(rows: DataFrame) -> tuple:
    """Compute a checksum of the schema and data that is independent of row order."""
    row_hash = F.xxhash64("*", *(column(name).isNull() for name in rows.columns))
    return (
        rows.dtypes,
        *rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(19, 0)"))).first(),
    )


def latest_per_id(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per id, breaking timestamp ties by highest message position.

    Partial aggregation reduces a skewed id to one row per task before the shuffle.
    """
    sort_keys = ["timestamp", *POSITION_COLUMNS]
    value_columns = [
        name for name in predictions.columns if name not in ["id", *sort_keys]
    ]
    latest = F.max(F.struct(*map(column, [*sort_keys, *value_columns]))).alias("latest")
    deduplicated = predictions.groupBy("id").agg(latest).select("id", "latest.*")
    return deduplicated.select(*map(column, predictions.columns))


def upsert_table(path: str) -> MergedTable:
    """Create a sink that upserts predictions by id, keeping the latest."""
    return MergedTable(path, latest_per_id)
