"""Serve user-defined pipelines built with plain MLlib, with no model-specific service code."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    QuantileDiscretizer,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession

from scoreflow.models.config import PackageConfig
from scoreflow.models.package import ModelPackage
from scoreflow.operators.validate import NonFinite, decode_valid_records
from scoreflow.plans.serving import serve_together
from scoreflow.plans.workspace import BACKLOG_MESSAGES, Workspace
from scoreflow.training import UNLIMITED_ITERATIONS


def score_with_user_model(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Fit an unsupervised pipeline on each input topic, export both and serve them by name.

    One buckets texts by word count and maps its double prediction to a label. The other clusters
    numeric features and uses the integer cluster id as the label. Returns one row per message.
    """
    workspace = Workspace(spark, data_dir, max_messages=max_messages)
    length_stages = [
        RegexTokenizer(inputCol="clean_text", outputCol="words"),
        SQLTransformer(statement="SELECT *, size(words) AS n_words FROM __THIS__"),
        QuantileDiscretizer(numBuckets=3, inputCol="n_words", outputCol="prediction"),
    ]
    config = PackageConfig(
        {"clean_text": "STRING"}, {0: "terse", 1: "plain", 2: "wordy"}
    )
    _fit_and_export_package(workspace, "lengths", "messages", config, length_stages)

    config = PackageConfig({"feature_c": "DOUBLE", "feature_d": "INTEGER"})
    cluster_stages = [
        VectorAssembler(inputCols=config.features, outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="features", withMean=True),
        KMeans(k=3, initMode="random", maxIter=UNLIMITED_ITERATIONS, seed=7),
    ]
    _fit_and_export_package(
        workspace, "clusters", "feature_messages", config, cluster_stages
    )

    packages = {"messages": "lengths", "feature_messages": "clusters"}
    return serve_together(workspace, workspace.models, packages)


def _fit_and_export_package(
    workspace: Workspace,
    name: str,
    topic_name: str,
    config: PackageConfig,
    stages: list[Estimator | Transformer],
) -> None:
    records = decode_valid_records(
        workspace.messages(topic_name), config.record_schema(), NonFinite.REJECT
    )
    model = Pipeline(stages=stages).fit(records.select(*config.features))
    workspace.models.save(ModelPackage(name, config, model))
