"""Tests that text regression reaches MLlib's optimum in few passes with little driver traffic."""

import random
import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from scoreflow.models.text import TERM_COUNTS
from scoreflow.plans import training
from scoreflow.training.presence import PresenceTrainer
from scoreflow.training.text import TextRegression


def comments(spark, size):
    """Generate labeled texts from a shared vocabulary, adding unique words to every third text."""
    rng, rows = random.Random(1), []
    for n in range(size):
        words = [int(rng.paretovariate(0.5)) % 60 for _ in range(5)]
        label = words[0] % 3 if rng.random() < 0.8 else rng.randrange(3)
        singleton_words = [f"typo{n}", f"name{n}"][: n % 2 + 1] * (n % 3 == 0)
        rows.append(
            (
                n,
                " ".join(map(str, words + singleton_words)) if n % 50 else "",
                label,
                n % 4,
            )
        )
    schema = "example_id long, clean_text string, label int, fold int"
    return spark.createDataFrame(rows, schema).coalesce(2)


def make_mllib_regression(penalty):
    params = {
        "family": "multinomial",
        "standardization": False,
        "maxIter": 1_000,
        "tol": 1e-7,
    }
    return LogisticRegression(featuresCol=TERM_COUNTS, regParam=penalty, **params)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of values each gradient pass returns to the driver."""
    result_sizes = []
    original_sum_gradients = PresenceTrainer._sum_gradients

    def spy_sum_gradients(*args):
        sums = original_sum_gradients(*args)
        result_sizes.append(sum(map(len, sums.values())))
        return sums

    monkeypatch.setattr(PresenceTrainer, "_sum_gradients", spy_sum_gradients)
    return result_sizes


def test_coefficients_and_intercepts_match_mllib(spark):
    examples = comments(spark, 200)
    *feature_stages, actual = (
        TextRegression("clean_text", 3, tolerance=1e-7).fit(examples).stages
    )
    expected = make_mllib_regression(0.003).fit(
        PipelineModel(feature_stages).transform(examples)
    )
    matrices = actual.coefficientMatrix.toArray(), expected.coefficientMatrix.toArray()
    np.testing.assert_allclose(*matrices, atol=1e-4)
    np.testing.assert_allclose(
        actual.interceptVector, expected.interceptVector, atol=1e-4
    )


def test_rare_words_in_large_dataset_do_not_slow_convergence(spark):
    model = TextRegression("clean_text", 3, 0.1).fit(comments(spark, 20_000))
    assert model.stages[-1].summary.totalIterations < 10


def test_cross_validation_fits_share_gradient_passes(spark, passes):
    examples = comments(spark, 400)
    _, report = TextRegression("clean_text", 3).cross_validate(examples, [0.01, 0.1])
    assert len(passes) < 25
    standalone_model = TextRegression("clean_text", 3, 0.01).fit(
        examples.where("fold != 1")
    )
    n_correct = (
        standalone_model.transform(examples.where("fold = 1"))
        .where("prediction = label")
        .count()
    )
    assert (
        report.where("penalty = 0.01 AND fold = 1").first().accuracy == n_correct / 100
    )


def test_singleton_words_get_weights_without_being_collected_each_pass(spark, passes):
    examples = comments(spark, 3_000)
    *_, model = TextRegression("clean_text", 3).fit(examples).stages
    vocabulary = {word for row in examples.collect() for word in row.clean_text.split()}
    assert model.numFeatures == len(vocabulary) == 60 + 1_480
    assert np.abs(model.coefficientMatrix.toArray()).max(axis=0).min() > 0
    assert set(passes) == {3 * (60 + 1) + 1}


def test_retraining_collects_gradients_only_for_recurring_words(
    spark, handmade, tmp_path, passes
):
    data_dir = tmp_path / "data"
    file_name = "labeled_comments.parquet"
    shutil.copytree(handmade.folder, data_dir, ignore=shutil.ignore_patterns(file_name))
    comments(spark, 3_000).write.parquet(str(data_dir / file_name))
    serving_row = (
        training.retrain_promote_serve(spark, str(data_dir)).where("serving").first()
    )
    assert (serving_row.role, serving_row.n_served) == (
        "candidate",
        len(handmade.predicted()),
    )
    assert 0 < max(passes) <= 3 * (60 + 1) + 1
