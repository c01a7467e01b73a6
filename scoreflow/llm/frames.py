"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import scoreflow
from scoreflow.session import temporary_settings
from scoreflow.storage import StoragePath, unique_folder_path

_STEP_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_LIBRARY_ARCHIVE = "scoreflow-library.zip"
_BLOOM_FILTER_WORDS = 1 << 21


class ScratchSpace:
    """Context manager for intermediate tables in the cluster's shared folder, deleted on exit.

    Materialising a table truncates its lineage and lets it survive executor loss.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = StoragePath(spark, unique_folder_path(spark))
        self._tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly write `df` to Parquet and return a DataFrame that reads it back."""
        self._tables += 1
        path = str(self._folder / f"table-{self._tables}")
        with temporary_settings(self._spark, _STEP_SETTINGS):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package as a zip so that executors can import it without installing it."""
    sc = spark.sparkContext
    if any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(scoreflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = StoragePath(spark, unique_folder_path(spark)) / _LIBRARY_ARCHIVE
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(archive_path))


def create_broadcast_lookup(spark: SparkSession, **columns: object) -> DataFrame:
    """Build a lookup table from arrays for a broadcast join. The caller must bound their size."""
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def aggregate_for_skew_join(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate `df` by `keys` so that a later join on them can use skew join optimisation.

    Spark splits skewed partitions only when both sides of a join come directly from a shuffle.
    Grouping by a struct of the keys forces the join to reshuffle this side, at one row per key.
    """
    aggregated = df.groupBy(F.struct(*keys).alias("keys")).agg(*aggregates)
    return aggregated.select("keys.*", *aggregated.columns[1:])


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys` and rows whose `key` definitely is not.

    Only the former need to be joined. The single column of `keys` is hashed into a bitmap that is
    broadcast as at most `_BLOOM_FILTER_WORDS` rows; more keys only raise the false positive rate.
    """

    def get_bit_position(value: Column) -> list[Column]:
        key_hash = F.xxhash64(value)
        word_idx = F.pmod(F.shiftright(key_hash, 6), _BLOOM_FILTER_WORDS)
        return [word_idx.alias("word"), F.pmod(key_hash, 64).cast("int").alias("bit")]

    bitmap = (
        keys.select(get_bit_position(keys[0]))
        .groupBy("word")
        .agg(F.expr("bit_or(1L << bit) AS bits"))
    )
    probes = df.select(F.struct("*").alias("row"), *get_bit_position(key))
    probes = probes.join(F.broadcast(bitmap), "word", "left")
    is_set = F.bit_get("bits", "bit").eqNullSafe(1)
    return probes.where(is_set).select("row.*"), probes.where(~is_set).select("row.*")


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest `sample_key`, a column generated by `uniform`.

    Prefiltering to about twice `limit` rows keeps the input to the final top-k selection
    independent of the number of partitions.
    """
    fraction = (2 * limit + 64) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(limit)


def add_global_rank(
    df: DataFrame, sort_key: Column, scratch: ScratchSpace
) -> DataFrame:
    """Add a consecutive, zero-based `rank` column ordered by `sort_key`.

    The unpartitioned window runs in a single task but reads only one summary row per partition.
    """
    ordered = scratch.keep(
        df.orderBy(sort_key)
        .withColumn("part", F.spark_partition_id())
        .withColumn("rank", F.monotonically_increasing_id())
    )
    partition_stats = ordered.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("rank").alias("first")
    )
    offset = F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.col("first")
    with_offsets = ordered.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    return with_offsets.withColumn("rank", F.col("rank") + F.col("shift")).drop(
        "part", "shift"
    )
