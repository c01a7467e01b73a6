"""Pipeline stages for linear models with too many terms to broadcast.

Each joins its input to a table of `term` and one weight column per class. The table is saved with
the pipeline. Spark estimates its size from its files and broadcasts it only if it is small.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import column
from scoreflow.functions.text import tokens
from scoreflow.storage import checkpoint_to_shared_folder

INTERCEPT_TERM = ""
TEXT_KEY = "_text_key"
SCORES = "_scores"

_CATEGORY = "_category"


def weights_by_term(weights: DataFrame, n_classes: int | None = None) -> DataFrame:
    """Pivot (`term`, `class_index`, `weight`) rows to one row per term. Missing weights are 0."""
    n_classes = n_classes or weights.agg(F.max("class_index")).first()[0] + 1
    class_weights = [
        F.sum(F.when(F.col("class_index") == index, F.col("weight")).otherwise(0.0))
        for index in range(n_classes)
    ]
    return weights.groupBy("term").agg(
        *(weight.alias(f"class_{index}") for index, weight in enumerate(class_weights))
    )


class _TableStage(Transformer, HasInputCol, MLReadable, MLWritable):
    def __init__(self, table: DataFrame | None = None, **params: str):
        super().__init__()
        self.table = None if table is None else checkpoint_to_shared_folder(table)
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class CategoryTable(_TableStage, HasOutputCol, HasHandleInvalid):
    """Adds each category's weight array. Unknown ones get null, or are dropped in "skip" mode."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.table.select("term", F.array(*self.table.drop("term").columns))
        weights = weights.toDF(_CATEGORY, self.getOutputCol())
        join_type = "inner" if self.getHandleInvalid() == "skip" else "left"
        joined_df = dataset.join(
            weights, column(self.getInputCol()) == F.col(_CATEGORY), join_type
        )
        return joined_df.drop(_CATEGORY)


class TermTableModel(_TableStage):
    """Scores texts by summing the weights of their tokens."""

    binary = Param(
        Params._dummy(),
        "binary",
        "whether a repeated token counts once",
        TypeConverters.toBoolean,
    )

    def __init__(self, table: DataFrame | None = None, **params: str | bool):
        super().__init__(table, **params)
        self._setDefault(binary=False)

    @property
    def numClasses(self) -> int:
        """Number of classes, named to match MLlib's classifiers."""
        return len(self.table.columns) - 1

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = F.col(SCORES)
        outputs = {
            "rawPrediction": array_to_vector(scores),
            "probability": array_to_vector(_softmax(scores)),
            "prediction": (F.array_position(scores, F.array_max(scores)) - 1).cast(
                "double"
            ),
        }
        return self._with_scores(dataset).withColumns(outputs).drop(SCORES)

    def _with_scores(self, dataset: DataFrame) -> DataFrame:
        terms = self._counted(
            F.array_append(tokens(self.getInputCol()), INTERCEPT_TERM)
        )
        texts_df = (
            self._keyed(dataset).select(TEXT_KEY, column(self.getInputCol())).distinct()
        )
        return self._join_scores(
            dataset, texts_df.select(TEXT_KEY, F.explode(terms).alias("term"))
        )

    def _keyed(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(TEXT_KEY, F.sha2(column(self.getInputCol()), 256))

    def _counted(self, terms: Column) -> Column:
        return F.array_distinct(terms) if self.getOrDefault(self.binary) else terms

    def _join_scores(self, dataset: DataFrame, occurrences_df: DataFrame) -> DataFrame:
        """Add each text's class scores, summed over its (key, `term`) rows in `occurrences_df`.

        Tokens are shuffled with the key in its shorter binary form. Converting it back to hex also
        forces a shuffle directly below the final join, as there is below the join on terms. AQE
        needs those shuffles to split a skewed text or term across several tasks.
        """
        totals = [
            F.coalesce(F.sum(f"class_{i}"), F.lit(0.0)) for i in range(self.numClasses)
        ]
        scores_df = (
            occurrences_df.select(F.unhex(TEXT_KEY).alias("text"), "term")
            .join(self.table, "term", "left")
            .groupBy("text")
            .agg(F.array(*totals).alias(SCORES))
            .select(F.lower(F.hex("text")).alias(TEXT_KEY), SCORES)
        )
        return self._keyed(dataset).join(scores_df, TEXT_KEY, "left").drop(TEXT_KEY)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> TermTableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/data")
        return model


def _softmax(scores: Column) -> Column:
    """Compute softmax, subtracting the maximum score to avoid overflow on long texts."""
    exp_scores = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exp_scores, lambda x: x / total)
