"""Model packages stored as rows in two tables rather than as directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scoreflow.functions.labels import LabelDictionary
from scoreflow.models.config import PackageConfig, PackageError
from scoreflow.models.package import ModelPackage
from scoreflow.models.tabular import LinearWeights
from scoreflow.models.text import build_linear_text_model

PACKAGES_SCHEMA = "package_name string, kind string, config string"
WEIGHTS_SCHEMA = (
    "package_name string, class_index int, feature string, term string, weight double"
)


class WeightCatalog:
    """Catalog of linear models backed by a config table and a coefficient table.

    A package's `kind` is 'text_classifier', 'classifier' or 'regressor'. The last two fail on a
    NaN or infinite feature. With `skip_unusable` they silently drop such records instead, along
    with records that have an unknown category, like MLlib stages with `handleInvalid="skip"`.
    """

    def __init__(
        self, packages: DataFrame, weights: DataFrame, skip_unusable: bool = False
    ):
        self.packages = packages
        self.weights = weights
        self._skip_unusable = skip_unusable

    @classmethod
    def read(
        cls, spark: SparkSession, packages_path: str, weights_path: str
    ) -> WeightCatalog:
        return cls(
            spark.read.schema(PACKAGES_SCHEMA).parquet(packages_path),
            spark.read.schema(WEIGHTS_SCHEMA).parquet(weights_path),
        )

    def config(self, name: str) -> PackageConfig:
        return PackageConfig.from_json(self._entry(name).config)

    def config_texts(self) -> dict[str, str]:
        """Return the raw, unvalidated config of every package, keyed by package name."""
        return dict(self.packages.select("package_name", "config").collect())

    def terms(self, name: str) -> DataFrame:
        """Return a package's distinct tokens or categories in a `term` column."""
        return (
            self._weights_of(name).where(F.col("term") != "").select("term").distinct()
        )

    def text_weights(self, name: str, config: PackageConfig) -> DataFrame:
        """Return the intercepts and token weights of the text classifier with this `config`."""
        if list(config.input_schema.values()) != ["STRING"]:
            raise PackageError(
                f"text classifier {name!r} must declare one feature, a STRING"
            )
        return self._weights_of(name).where(F.col("feature").isin("", *config.features))

    def load(self, name: str) -> ModelPackage:
        entry = self._entry(name)
        config = PackageConfig.from_json(entry.config)
        if entry.kind == "text_classifier":
            weights = self.text_weights(name, config)
            model = build_linear_text_model(config.features[0], weights)
            exhaustive = _labels_cover_classes(config, model.stages[-1].numClasses)
        elif entry.kind == "classifier":
            weights = LinearWeights.from_frame(config, self._weights_of(name))
            model = weights.classifier(self._skip_unusable)
            exhaustive = not self._skip_unusable and _labels_cover_classes(
                config, weights.n_classes
            )
        elif entry.kind == "regressor":
            weights = LinearWeights.from_frame(config, self._weights_of(name))
            model = weights.regressor(self._skip_unusable)
            exhaustive = not self._skip_unusable and not config.output_labels
        else:
            raise PackageError(
                f"package {name!r} is of the unknown kind {entry.kind!r}"
            )
        return ModelPackage(name, config, model, exhaustive)

    def _entry(self, name: str) -> Row:
        entry = self.packages.where(F.col("package_name") == name).first()
        if entry is None:
            raise PackageError(f"the catalog has no package {name!r}")
        return entry

    def _weights_of(self, name: str) -> DataFrame:
        return self.weights.where(F.col("package_name") == name)


def _labels_cover_classes(config: PackageConfig, n_classes: int) -> bool:
    labels = LabelDictionary(config.labels, DoubleType()).labels
    return not config.labels or all(index in labels for index in range(n_classes))
