"""Sinks that idempotently append each batch to a file-based table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.batch import Batch
from scoreflow.functions.times import utc_day
from scoreflow.operators.decode import POSITION_COLUMNS, flatten, with_position
from scoreflow.storage import StoragePath


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of typed rows in any Spark file format, with one folder per batch.

    Rows derived from messages start with the source message columns listed in `from_origin`.
    """

    path: str
    file_format: str = "parquet"
    from_origin: tuple[str, ...] = POSITION_COLUMNS

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        writer = flatten(rows, self.from_origin).write.format(self.file_format)
        folder = StoragePath(rows.sparkSession, f"{self.path}/batch-{batch}")
        folder.create_once(lambda temp_path: writer.save(str(temp_path)))

    def read(
        self, spark: SparkSession, if_empty: StructType | str | None = None
    ) -> DataFrame:
        """Read all rows. Before the first batch, return an empty table with schema `if_empty`."""
        if if_empty is not None and not StoragePath(spark, self.path).names():
            return spark.createDataFrame([], if_empty)
        reader = spark.read.format(self.file_format).option("recursiveFileLookup", True)
        return reader.load(self.path)


@dataclass(frozen=True)
class DailyFolders:
    """Writes predictions as Parquet, partitioned by `day=<UTC date>/label=<label>`.

    Each batch is fully written to a hidden staging folder before its files are moved into place.
    The staging folder is kept, so a replay skips the write and only moves files left by a crash.
    Moves block on file system I/O, so up to `concurrent_moves` run in parallel.
    """

    path: str
    concurrent_moves: int = 32

    def __call__(self, predictions: DataFrame, batch: Batch) -> None:
        rows = flatten(predictions).withColumns(
            {
                "day": utc_day(F.col("timestamp")),
                "label": F.url_encode("prediction_label"),
            }
        )
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        writer = rows.hint("rebalance", "day", "label").write.partitionBy(
            "day", "label"
        )
        root = StoragePath(rows.sparkSession, self.path)
        staging = root / f"_batches/{batch}"
        staging.create_once(lambda temp_path: writer.parquet(str(temp_path)))

        def move_to_partition(file: StoragePath) -> None:
            day, label, name = str(file).split("/")[-3:]
            folder = root / f"{day}/{label}"
            folder.make_folder()
            file.move_to(folder / name)

        with ThreadPoolExecutor(self.concurrent_moves) as pool:
            files_per_day = pool.map(
                lambda day: [*staging.glob(f"{day}/label=*/*.parquet")], staging.names()
            )
            list(pool.map(move_to_partition, chain.from_iterable(files_per_day)))

    def read(self, spark: SparkSession, prediction_schema: StructType) -> DataFrame:
        """Read all predictions. Filters on `day` or `label` benefit from partition pruning."""
        schema = (
            with_position(prediction_schema).add("day", "date").add("label", "string")
        )
        return spark.read.schema(schema).parquet(self.path)
