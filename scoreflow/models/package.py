"""Model packages, and a store that saves each in a directory named after the package.

A package directory holds the output of `PipelineModel.save` (`metadata/` and `stages/`) plus a
`config.json`, so any fitted pipeline can be exported without this library.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoreflow.functions.columns import quoted
from scoreflow.models.config import PackageConfig, PackageError
from scoreflow.storage import StoragePath

CONFIG_FILE = "config.json"
# Config snapshot for a package saved as `exhaustive`. Changing `config.json` invalidates the flag.
_EXHAUSTIVE_FILE = "metadata/_exhaustive.json"


@dataclass(frozen=True)
class ModelPackage:
    """A fitted pipeline and the config that defines its input schema and output labels.

    `exhaustive` declares that the model drops no records and that `output_labels` covers every
    prediction. Scoring then skips the check for dropped and unlabelled rows.
    """

    name: str
    config: PackageConfig
    model: PipelineModel
    exhaustive: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the model, preserving the input columns that it does not use.

        Most stages pass those through. If the pipeline selects columns by name, the dropped ones
        are packed into a struct in a passthrough column and restored afterwards, avoiding a join.
        """
        transformed_df = self.model.transform(df)
        dropped = [name for name in df.columns if name not in transformed_df.columns]
        if not dropped:
            return transformed_df
        for passthrough in ("timestamp", "id"):
            with suppress(PySparkException):
                packed_df = df.withColumn(
                    passthrough, F.struct(*map(quoted, [passthrough, *dropped]))
                )
                unpacked = {
                    name: F.col(passthrough).getField(name)
                    for name in [passthrough, *dropped]
                }
                return self.model.transform(packed_df).withColumns(unpacked)
        raise PackageError(
            f"the model of package {self.name!r} must pass on id or timestamp"
        )

    def output_schema(self, spark: SparkSession) -> StructType:
        """Resolve the model's output schema for the declared inputs without running a job.

        Raises `PackageError` if the model rejects the input schema or emits no `prediction`.
        """
        fields = (
            self.config.record_schema()
            .add("timestamp", "timestamp")
            .add("_extra", "binary")
        )
        empty_df = spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(fields))))
        try:
            schema = self.transform(empty_df).schema
        except PySparkException as error:
            raise PackageError(
                f"the model of package {self.name!r} does not accept its input_schema: {error}"
            ) from error
        if "prediction" not in schema.fieldNames():
            raise PackageError(
                f"the model of package {self.name!r} emits no prediction column"
            )
        return schema


class PackageStore(Protocol):
    """Interface for loading a package by name."""

    def load(self, name: str) -> ModelPackage: ...


class ModelDirectory:
    """A directory of packages on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = StoragePath(spark, path)

    def names(self) -> list[str]:
        return self._root.names()

    def load(self, name: str) -> ModelPackage:
        """Load a package by name. Validating the model against its config is left to `Scorer`."""
        folder = self._folder(name)
        if not (folder / CONFIG_FILE).exists():
            raise PackageError(
                f"no package {name!r} with a {CONFIG_FILE} in {self._root}"
            )
        config = PackageConfig.from_json((folder / CONFIG_FILE).read_text())
        snapshot = folder / _EXHAUSTIVE_FILE
        exhaustive = (
            snapshot.exists()
            and PackageConfig.from_json(snapshot.read_text()) == config
        )
        return ModelPackage(name, config, PipelineModel.load(str(folder)), exhaustive)

    def save(self, package: ModelPackage) -> None:
        """Save a package atomically. An existing package is never overwritten."""
        package.output_schema(self._spark)

        def write_package(staging_dir: StoragePath) -> None:
            package.model.save(str(staging_dir))
            (staging_dir / CONFIG_FILE).write_text(package.config.to_json())
            if package.exhaustive:
                (staging_dir / _EXHAUSTIVE_FILE).write_text(package.config.to_json())

        if not self._folder(package.name).create_once(write_package):
            raise PackageError(
                f"package {package.name!r} already exists in {self._root}"
            )

    def _folder(self, name: str) -> StoragePath:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise PackageError(f"{name!r} does not name a folder inside {self._root}")
        return self._root / name
