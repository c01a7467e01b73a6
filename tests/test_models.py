"""Tests for configs, package storage, and fitted or weight-based models. All texts are synthetic."""

import json
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from scoreflow import (
    ConfigError,
    ModelDirectory,
    ModelPackage,
    PackageConfig,
    PackageError,
    Scorer,
    WeightCatalog,
)
from scoreflow.models.catalog import PACKAGES_SCHEMA
from scoreflow.models.tabular import NON_FINITE_ERROR, LinearWeights
from scoreflow.models.term_table import TermTableModel
from scoreflow.models.text import build_linear_text_model
from scoreflow.plans.workspace import COMMENTS_CONFIG, FINITE_ONLY, Workspace
from scoreflow.training.segments import fit_segments
from scoreflow.training.tabular import fit_classifier, fit_regressor
from scoreflow.training.text import TextRegression, fit_naive_bayes
from tests.brute_force import softmax
from tests.builders import keyword_package, payload_frame, sql_package
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def work(spark, handmade) -> Workspace:
    return Workspace(spark, handmade.folder)


@pytest.mark.parametrize(
    "text, status, complaint",
    [
        ('{"input_schema": {', "bad_config", "not valid JSON"),
        ('{"output_labels": {}}', "bad_config", "input_schema"),
        ('{"input_schema": {}}', "bad_config", "output_labels"),
        ('{"input_schema": {"a": "LONG"}, "output_labels": {}}', "bad_type", "LONG"),
        (
            '{"input_schema": {"a": "double"}, "output_labels": {}}',
            "bad_type",
            "double",
        ),
        ('{"input_schema": {"ID": "DOUBLE"}, "output_labels": {}}', "name_clash", "ID"),
    ],
)
def test_invalid_config_raises_descriptive_error(text, status, complaint):
    with pytest.raises(ConfigError, match=complaint) as exc_info:
        PackageConfig.from_json(text)
    assert exc_info.value.status == status


def test_plain_mllib_pipeline_loads_as_package(spark, tmp_path):
    examples = [("a", 1.0, 0), ("a", 9.0, 1), ("b", 2.0, 0), ("b", 8.0, 1)]
    stages = [
        StringIndexer(inputCol="kind", outputCol="code", handleInvalid="skip"),
        VectorAssembler(inputCols=["code", "size"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    model = Pipeline(stages=stages).fit(
        spark.createDataFrame(examples, ["kind", "size", "label"])
    )
    model.save(str(tmp_path / "tree"))
    features = {"kind": "STRING", "size": "DOUBLE"}
    labels = {"0": "small", "1": "big"}
    config = json.dumps({"input_schema": features, "output_labels": labels})
    (tmp_path / "tree/config.json").write_text(config)

    messages = payload_frame(
        spark,
        b'{"id": 1, "kind": "a", "size": 7}',
        b'{"id": 2, "kind": "new", "size": 7}',
    )
    package = ModelDirectory(spark, tmp_path.as_uri()).load("tree")
    predictions, dead_letters = Scorer(spark, package).route(messages)
    assert_rows(predictions.select("id", "prediction_label"), None, [(1, "big")])
    assert_rows(
        dead_letters.select("msg_offset", "reason"), None, [(1, "skipped_by_model")]
    )


def test_saved_config_is_editable_but_package_cannot_be_overwritten(spark, tmp_path):
    models = ModelDirectory(spark, str(tmp_path))
    models.save(keyword_package())
    config_path = tmp_path / "keywords/config.json"
    config_path.write_text(
        config_path.read_text().replace("good", "bön"), encoding="utf-8"
    )
    with pytest.raises(PackageError, match="already exists"):
        models.save(keyword_package())
    assert models.names() == ["keywords"]
    assert models.load("keywords").config.labels["0"] == "bön"


@pytest.mark.parametrize("name", ["absent", "../elsewhere", ""])
def test_names_resolve_only_to_packages_inside_the_directory(spark, tmp_path, name):
    with pytest.raises(PackageError):
        ModelDirectory(spark, str(tmp_path)).load(name)


def test_model_must_output_prediction_column(spark):
    with pytest.raises(PackageError, match="no prediction column"):
        Scorer(spark, sql_package("SELECT *, 1 AS score FROM __THIS__"))


@pytest.mark.parametrize("name", ["absent", "cut_off", "no_features", "other_case"])
def test_catalog_rejects_missing_or_invalid_packages(work, name):
    with pytest.raises(PackageError):
        work.catalog.load(name)


def test_tabular_model_breaks_ties_by_lowest_class_and_fails_on_non_finite_values(
    spark,
):
    weights = [
        (0, "", "", -1.0),
        (1, "x", "", 1.0),
        (2, "", "", 1.0),
        (2, "kind", "it's", 9.0),
    ]
    model = LinearWeights(
        PackageConfig({"kind": "STRING", "x": "DOUBLE"}), weights
    ).classifier()
    records = spark.createDataFrame(
        [("", 1.0), ("it's", 2.0), ("IT'S", 3.0)], ["kind", "x"]
    )
    predictions = model.transform(records).select("kind", "prediction")
    assert_rows(predictions, None, [("", 1.0), ("it's", 2.0), ("IT'S", 1.0)])
    with pytest.raises(Exception, match=NON_FINITE_ERROR):
        model.transform(records.withColumn("x", F.col("x") * float("inf"))).collect()


def test_vocabulary_too_large_to_broadcast_gives_same_scores(spark, work, handmade):
    weights = work.catalog.weights.where("package_name = 'mood_v1'")
    model = build_linear_text_model("clean_text", weights, max_broadcast_weights=5)
    package = work.install(ModelPackage("large", COMMENTS_CONFIG, model))
    assert isinstance(package.model.stages[-1], TermTableModel)

    output_cols = ["rawPrediction", "probability"]
    predictions = Scorer(spark, package).predict(
        work.messages("messages"), keep=output_cols
    )
    score_cols = [
        vector_to_array(F.col(name))[index]
        for name in output_cols
        for index in range(3)
    ]
    assert_rows(
        predictions.select("clean_text", "prediction_label", *score_cols),
        None,
        [
            (m.clean_text, m.prediction_label, *m.scores, *softmax(m.scores))
            for m in handmade.predicted()
        ],
    )


@pytest.mark.parametrize("skip_unusable", [False, True])
def test_joined_and_literal_category_weights_give_same_predictions(
    spark, work, skip_unusable
):
    config = work.catalog.config("tier_v1")
    weights = work.catalog.weights

    def compute_predictions(**kwargs):
        linear_weights = LinearWeights.from_frame(
            config, weights.where("package_name = 'tier_v1'"), **kwargs
        )
        package = ModelPackage("tier", config, linear_weights.classifier(skip_unusable))
        scored = Scorer(spark, package, FINITE_ONLY).predict(
            work.messages("feature_messages")
        )
        return scored.select("id", "feature_a", "prediction")

    assert_rows(
        compute_predictions(max_literals=1),
        None,
        map(tuple, compute_predictions().collect()),
    )


def test_package_with_200_000_weights_can_be_saved_and_scored(spark, work):
    config = PackageConfig({"shop": "STRING"})
    packages = spark.createDataFrame(
        [("shops", "regressor", config.to_json())], PACKAGES_SCHEMA
    )
    columns = [
        "'shops' package_name",
        "0 class_index",
        "'shop' feature",
        "string(id) term",
    ]
    catalog = WeightCatalog(
        packages, spark.range(200_000).selectExpr(*columns, "id / 2 weight")
    )
    scorer = Scorer(spark, work.install(catalog.load("shops")))
    messages = payload_frame(
        spark, b'{"id": 1, "shop": 199999}', b'{"id": 2, "shop": "new"}'
    )
    assert_rows(
        scorer.predict(messages)["id", "prediction"], None, [(1, 99_999.5), (2, 0.0)]
    )


def test_saved_package_stays_exhaustive_until_config_is_edited(spark, work, tmp_path):
    models = ModelDirectory(spark, str(tmp_path))
    models.save(work.catalog.load("tier_slim"))
    assert models.load("tier_slim").exhaustive
    config_path = tmp_path / "tier_slim/config.json"
    config_path.write_text(config_path.read_text().replace('"2"', '"9"'))
    assert not models.load("tier_slim").exhaustive


def test_tabular_models_fit_high_cardinality_feature(spark):
    examples = spark.range(60_000).selectExpr(
        "string(id % 5000) AS shop",
        "double(id % 7) AS noise",
        "int(pmod(xxhash64(id % 5000), 3)) AS label",
        "double(pmod(xxhash64(id % 5000), 100)) AS cost",
    )
    config = PackageConfig(
        {"shop": "STRING", "noise": "DOUBLE"}, dict(enumerate("abc"))
    )
    train_df = examples.where("id < 50000")
    test_df = examples.where("id >= 50000")
    assert (
        fit_classifier(train_df, config)
        .transform(test_df)
        .where("prediction != label")
        .isEmpty()
    )
    predictions = fit_regressor(train_df, config, "cost").transform(test_df)
    assert (
        predictions.selectExpr(
            "avg(pow(prediction - cost, 2)) / var_pop(cost)"
        ).first()[0]
        < 0.01
    )


def test_text_regression_has_one_feature_per_token_and_stops_at_tolerance(spark):
    rng = random.Random(1)
    texts = [[int(rng.paretovariate(0.3)) for _ in range(8)] for _ in range(500)]
    rows = [(" ".join(map(str, words)), words[0] % 3) for words in texts]
    examples = spark.createDataFrame(rows, "clean_text string, label int").coalesce(1)
    loose, tight = (
        TextRegression("clean_text", 3, 1e-4, tolerance=tolerance)
        .fit(examples)
        .stages[-1]
        for tolerance in (1e-2, 1e-4)
    )
    assert tight.numFeatures == len({word for words in texts for word in words})
    assert (
        12
        < loose.summary.totalIterations
        < tight.summary.totalIterations
        < tight.getMaxIter()
    )


def test_naive_bayes_posteriors_match_for_joined_and_broadcast_weights(work):
    examples = work.table("labeled_comments").where(
        "label >= 0 AND clean_text IS NOT NULL"
    )

    def compute_posteriors(**kwargs):
        scored = fit_naive_bayes(examples, "clean_text", 3, **kwargs).transform(
            examples
        )
        return scored.select("example_id", vector_to_array(F.col("probability"))[0])

    assert_rows(
        compute_posteriors(max_broadcast_weights=5),
        None,
        map(tuple, compute_posteriors().collect()),
    )


def test_model_includes_classes_without_training_examples(spark):
    examples = spark.createDataFrame(
        [("yes", 0), ("no", 1)] * 5, "clean_text string, label int"
    )
    model = TextRegression("clean_text", 3, n_features=64).fit(examples)
    assert model.stages[-1].numClasses == 3
    uppercase_df = examples.withColumn("clean_text", F.upper("clean_text"))
    assert all(
        row.prediction == row.label for row in model.transform(uppercase_df).collect()
    )


def test_cross_validation_does_not_leak_held_out_fold(spark):
    # Each text occurs in only one fold, so above-chance accuracy would indicate label leakage.
    rows = [(f"word{n}", n % 2, n // 20) for n in range(40)] * 3
    examples = spark.createDataFrame(rows, "clean_text string, label int, fold int")
    best, report = TextRegression("clean_text", 2).cross_validate(
        examples, [0.001, 0.1]
    )
    assert {row.accuracy for row in collect_rows(report)} == {0.5}
    assert best.penalty == 0.1


def test_fit_segments_handles_constant_feature_tie_and_empty_cluster(spark):
    df = spark.createDataFrame(
        [(x, 0.1) for x in (0.0, 0.0, 5.0, 10.0, 10.0)], ["x", "y"]
    )
    model = fit_segments(df, ["x", "y"], [(-1, -1), (-1, 1), (1, -1), (1, 1)])
    assert_rows(
        model.transform(df).select("x", "prediction", "distance").distinct(),
        None,
        [(0.0, 0.0, 1 / 3), (5.0, 0.0, 2 / 3), (10.0, 2.0, 0.0)],
    )
