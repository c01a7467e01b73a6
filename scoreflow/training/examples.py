"""Helpers for filtering, splitting and annotating training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from scoreflow.functions.columns import all_of, column, is_finite
from scoreflow.models.config import PackageConfig


def filter_valid_rows(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns."""
    return df.where(
        all_of(
            (
                is_finite(column(name))
                if isinstance(df.schema[name].dataType, FractionalType)
                else column(name).isNotNull()
            )
            for name in column_names
        )
    )


def filter_labelled_rows(df: DataFrame, config: PackageConfig) -> DataFrame:
    """Keep rows with valid features whose `label` is one of the configured classes."""
    classes = list(range(config.n_classes))
    return filter_valid_rows(df, config.features).where(F.col("label").isin(classes))


def train_test_split(df: DataFrame, fold: int = 0) -> tuple[DataFrame, DataFrame]:
    """Split `df` into training and test sets, holding out `fold` for testing."""
    return df.where(F.col("fold") != fold), df.where(F.col("fold") == fold)


def with_label_metadata(df: DataFrame, n_classes: int) -> DataFrame:
    """Set the class count in the `label` metadata so MLlib includes classes with no examples."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    cast_df = df.withColumn("label", F.col("label").cast("double"))
    return cast_df.withMetadata("label", metadata)
