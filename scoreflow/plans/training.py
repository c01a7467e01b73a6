"""Jobs that fit a model and export it as the package `name` in `models_dir`.

Returned predictions come from the package after reloading it by name, so they match serving.
The mood model has a weight per token, or uses feature hashing if `n_features` is set.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.models.config import PackageConfig
from scoreflow.models.package import ModelPackage
from scoreflow.operators.score import Scorer
from scoreflow.plans.workspace import BACKLOG_MESSAGES, COMMENTS_CONFIG, Workspace
from scoreflow.reports.evaluation import count_correct
from scoreflow.streaming.service import serve
from scoreflow.training.examples import (
    train_test_split,
    filter_labelled_rows,
    filter_valid_rows,
)
from scoreflow.training.segments import fit_segments
from scoreflow.training.tabular import fit_classifier, fit_regressor
from scoreflow.training.text import TextRegression, fit_naive_bayes

REG_PARAMS = (0.001, 0.01, 0.1)

FEATURES = {
    "feature_a": "STRING",
    "feature_b": "DOUBLE",
    "feature_c": "DOUBLE",
    "feature_d": "INTEGER",
}
TIER_CONFIG = PackageConfig(FEATURES, {0: "low", 1: "mid", 2: "high"})
COST_CONFIG = PackageConfig(FEATURES)
SEGMENT_CONFIG = PackageConfig({"feature_b": "DOUBLE", "feature_c": "DOUBLE"})

# One initial centroid per quadrant of the standardised feature space.
INITIAL_CENTROIDS = ((-1, -1), (-1, 1), (1, -1), (1, 1))


def train_mood_package(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    name: str = "mood",
    n_features: int | None = None,
) -> DataFrame:
    """Fit the logistic regression mood model and score the test set."""
    workspace = Workspace(spark, data_dir, models_dir=models_dir)
    train_df, test_df = train_test_split(
        filter_labelled_rows(workspace.table("labeled_comments"), COMMENTS_CONFIG)
    )
    scorer = _install_and_load_scorer(
        workspace,
        name,
        COMMENTS_CONFIG,
        _build_mood_estimator(n_features).fit(train_df),
    )
    return scorer.apply(test_df).select(
        "example_id", "label", "prediction", "prediction_label"
    )


def train_bayes_package(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    name: str = "mood_bayes",
) -> DataFrame:
    """Fit a naive Bayes mood model as a closed-form baseline and score the test set."""
    workspace = Workspace(spark, data_dir, models_dir=models_dir)
    train_df, test_df = train_test_split(
        filter_labelled_rows(workspace.table("labeled_comments"), COMMENTS_CONFIG)
    )
    model = fit_naive_bayes(train_df, "clean_text", COMMENTS_CONFIG.n_classes)
    scorer = _install_and_load_scorer(workspace, name, COMMENTS_CONFIG, model)
    posterior = F.array_max(vector_to_array(F.col("probability"))).alias("probability")
    return scorer.apply(test_df, keep=["probability"]).select(
        "example_id", "label", "prediction", posterior, "prediction_label"
    )


def train_tier_package(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    name: str = "tier",
) -> DataFrame:
    """Fit a tier classifier on one categorical and three numeric features; score the test set."""
    workspace = Workspace(spark, data_dir, models_dir=models_dir)
    train_df, test_df = train_test_split(
        filter_labelled_rows(workspace.table("labeled_features"), TIER_CONFIG)
    )
    scorer = _install_and_load_scorer(
        workspace, name, TIER_CONFIG, fit_classifier(train_df, TIER_CONFIG)
    )
    return scorer.apply(test_df).select(
        "example_id", "label", "prediction", "prediction_label"
    )


def train_cost_package(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    name: str = "cost",
) -> DataFrame:
    """Fit a regression model for the observed cost and score the test set."""
    workspace = Workspace(spark, data_dir, models_dir=models_dir)
    train_df, test_df = train_test_split(
        filter_valid_rows(workspace.table("labeled_features"), [*FEATURES, "target"])
    )
    scorer = _install_and_load_scorer(
        workspace, name, COST_CONFIG, fit_regressor(train_df, COST_CONFIG, "target")
    )
    return scorer.apply(test_df).select(
        "example_id", "target", "prediction", "prediction_label"
    )


def train_segment_package(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    name: str = "segment",
) -> DataFrame:
    """Cluster records into four segments and return each one's segment and centroid distance."""
    workspace = Workspace(spark, data_dir, models_dir=models_dir)
    records = filter_valid_rows(
        workspace.table("labeled_features"), SEGMENT_CONFIG.features
    )
    model = fit_segments(records, SEGMENT_CONFIG.features, INITIAL_CENTROIDS)
    scorer = _install_and_load_scorer(workspace, name, SEGMENT_CONFIG, model)
    return scorer.apply(records, keep=["distance"]).select(
        "example_id", "prediction", "distance", "prediction_label"
    )


def tune_mood_package(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    name: str = "mood_tuned",
    n_features: int | None = None,
) -> DataFrame:
    """Tune regularisation by cross-validation, then refit on all examples and export the model."""
    workspace = Workspace(spark, data_dir, models_dir=models_dir)
    examples = filter_labelled_rows(
        workspace.table("labeled_comments"), COMMENTS_CONFIG
    )
    best_estimator, report = _build_mood_estimator(n_features).cross_validate(
        examples, REG_PARAMS
    )
    workspace.models.save(
        ModelPackage(
            name, COMMENTS_CONFIG, best_estimator.fit(examples), exhaustive=True
        )
    )
    return report


def retrain_promote_serve(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    name: str = "mood_candidate",
    n_features: int | None = None,
    max_messages: int = BACKLOG_MESSAGES,
) -> DataFrame:
    """Retrain the mood model and serve it only if it outperforms the current one on the test set.

    Returns test results and served message counts for the candidate and current packages.
    """
    workspace = Workspace(
        spark, data_dir, models_dir=models_dir, max_messages=max_messages
    )
    train_df, test_df = train_test_split(
        filter_labelled_rows(workspace.table("labeled_comments"), COMMENTS_CONFIG)
    )
    if "mood_v1" not in workspace.models.names():
        workspace.models.save(workspace.catalog.load("mood_v1"))
    current = Scorer(spark, workspace.models.load("mood_v1"))
    candidate = _install_and_load_scorer(
        workspace,
        name,
        COMMENTS_CONFIG,
        _build_mood_estimator(n_features).fit(train_df),
    )
    n_test, (current_correct, candidate_correct) = count_correct(
        test_df, [current, candidate]
    )
    promoted = candidate_correct > current_correct

    outputs = workspace.outputs()
    best_scorer = candidate if promoted else current
    serve(
        spark,
        workspace.models,
        outputs.route(best_scorer.package.name, workspace.backlog("messages")),
    )

    published = outputs.predictions.read(spark, "package_name string")
    served_counts = dict(published.groupBy("package_name").count().collect())
    report = {
        "role": ["candidate", "current"],
        "n_test": [n_test, n_test],
        "n_correct": [candidate_correct, current_correct],
        "serving": [promoted, not promoted],
        "n_served": [
            served_counts.get(scorer.package.name, 0) for scorer in (candidate, current)
        ],
    }
    return spark.createDataFrame(pa.table(report))


def _build_mood_estimator(n_features: int | None) -> TextRegression:
    return TextRegression(
        "clean_text", COMMENTS_CONFIG.n_classes, n_features=n_features
    )


def _install_and_load_scorer(
    workspace: Workspace, name: str, config: PackageConfig, model: PipelineModel
) -> Scorer:
    """Install the model as exhaustive: these models drop no records and label every class."""
    return Scorer(
        workspace.spark,
        workspace.install(ModelPackage(name, config, model, exhaustive=True)),
    )
