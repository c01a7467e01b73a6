"""Linear models over the categorical and numeric features declared in a package config."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from scoreflow.functions.columns import quoted
from scoreflow.models.config import PackageConfig
from scoreflow.models.tabular import build_sql_stage
from scoreflow.training import MAX_VOCAB_SIZE, UNLIMITED_ITERATIONS
from scoreflow.training.examples import with_label_metadata

_FEATURES_COL = "_features"


def fit_classifier(
    train_df: DataFrame, config: PackageConfig, penalty: float = 1e-3
) -> PipelineModel:
    """Fit a multinomial logistic regression pipeline to predict `label`."""
    regression = LogisticRegression(
        featuresCol=_FEATURES_COL,
        family="multinomial",
        regParam=penalty,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
    )
    pipeline = Pipeline(stages=[*_build_feature_stages(config), regression])
    return pipeline.fit(with_label_metadata(train_df, config.n_classes))


def fit_regressor(
    train_df: DataFrame, config: PackageConfig, target_col: str, penalty: float = 1e-3
) -> PipelineModel:
    """Fit a ridge regression pipeline to predict `target_col`."""
    regression = LinearRegression(
        featuresCol=_FEATURES_COL,
        labelCol=target_col,
        regParam=penalty,
        maxIter=UNLIMITED_ITERATIONS,
    )
    return Pipeline(stages=[*_build_feature_stages(config), regression]).fit(train_df)


def _build_feature_stages(config: PackageConfig) -> list[Estimator | Transformer]:
    """Build stages that assemble numeric and one-hot categorical features into one vector."""
    string_cols = config.strings
    numeric_cols = config.numbers
    if not string_cols:
        return [VectorAssembler(inputCols=numeric_cols, outputCol=_FEATURES_COL)]
    # Unlike StringIndexer with OneHotEncoder, CountVectorizer accepts empty and unseen categories.
    tokens_sql = ", ".join(
        f"concat('{i}:', {quoted(name)})" for i, name in enumerate(string_cols)
    )
    return [
        build_sql_stage(_categories=f"array({tokens_sql})"),
        CountVectorizer(
            inputCol="_categories", outputCol="_one_hot", vocabSize=MAX_VOCAB_SIZE
        ),
        VectorAssembler(inputCols=["_one_hot", *numeric_cols], outputCol=_FEATURES_COL),
    ]
