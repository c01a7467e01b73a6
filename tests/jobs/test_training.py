"""Test training jobs against exact results where possible, and by held-out accuracy otherwise."""

import math
from collections import Counter
from statistics import fmean, pvariance, stdev

import pytest

from scoreflow import ModelDirectory
from scoreflow.plans import training
from tests.brute_force import group_by, softmax, tokens
from tests.compare import assert_rows, assert_same, collect_rows

CLASSIFICATION_SCHEMA = (
    "example_id bigint, label int, prediction double, prediction_label string"
)
FEATURES = ("feature_a", "feature_b", "feature_c", "feature_d")
MOOD_LABELS = ("good", "neutral", "bad")


def valid_feature_rows(data, columns):
    def is_valid(value):
        return value is not None and (isinstance(value, str) or math.isfinite(value))

    rows = data.rows("labeled_features")
    return [
        row for row in rows if all(is_valid(getattr(row, column)) for column in columns)
    ]


def is_learnable(data, handmade, examples) -> bool:
    """Return whether the data is the noise-free `handmade` set or has 1,000+ training rows."""
    return data is handmade or sum(row.fold != 0 for row in examples) >= 1_000


def held_out_accuracy(predictions_df, examples, labels) -> float:
    rows = collect_rows(predictions_df, CLASSIFICATION_SCHEMA)
    assert_same(
        [(row.example_id, row.label) for row in rows],
        [(row.example_id, row.label) for row in examples if row.fold == 0],
    )
    assert all(row.prediction_label == labels[int(row.prediction)] for row in rows)
    return fmean(row.prediction == row.label for row in rows)


def test_mood_classifier_accuracy(spark, data, handmade):
    examples = data.labelled_comments()
    accuracy = held_out_accuracy(
        training.train_mood_package(spark, data.folder), examples, MOOD_LABELS
    )
    assert accuracy >= 0.65 or not is_learnable(data, handmade, examples)


def test_tier_classifier_accuracy(spark, data, handmade):
    examples = [
        row for row in valid_feature_rows(data, FEATURES) if row.label in (0, 1, 2)
    ]
    predictions_df = training.train_tier_package(spark, data.folder)
    accuracy = held_out_accuracy(predictions_df, examples, ("low", "mid", "high"))
    assert accuracy >= 0.7 or not is_learnable(data, handmade, examples)


def test_cost_regressor_mse(spark, data, handmade):
    examples = valid_feature_rows(data, [*FEATURES, "target"])
    rows = collect_rows(
        training.train_cost_package(spark, data.folder),
        "example_id bigint, target double, prediction double, prediction_label string",
    )
    assert_same(
        [(row.example_id, row.target) for row in rows],
        [(row.example_id, row.target) for row in examples if row.fold == 0],
    )
    assert all(float(row.prediction_label) == row.prediction for row in rows)
    mse = fmean((row.prediction - row.target) ** 2 for row in rows)
    max_mse = 0.2 * pvariance(row.target for row in rows)
    assert mse <= max_mse or not is_learnable(data, handmade, examples)


def test_naive_bayes_matches_reference(spark, data):
    train_rows = [row for row in data.labelled_comments() if row.fold != 0]
    class_counts = Counter(row.label for row in train_rows)
    token_counts = [Counter(), Counter(), Counter()]
    for row in train_rows:
        token_counts[row.label].update(tokens(row.clean_text))
    vocabulary = set().union(*token_counts)
    smoothed_totals = [counts.total() + len(vocabulary) for counts in token_counts]

    def predict(text):
        scores = [
            math.log((class_counts[index] + 1) / (len(train_rows) + 3))
            + sum(
                math.log((token_counts[index][token] + 1) / smoothed_totals[index])
                for token in tokens(text)
                if token in vocabulary
            )
            for index in range(3)
        ]
        best_class = scores.index(max(scores))
        return float(best_class), softmax(scores)[best_class], MOOD_LABELS[best_class]

    held_out = [row for row in data.labelled_comments() if row.fold == 0]
    assert_rows(
        training.train_bayes_package(spark, data.folder),
        "example_id bigint, label int, prediction double, probability double, "
        "prediction_label string",
        [(row.example_id, row.label, *predict(row.clean_text)) for row in held_out],
    )


def test_kmeans_segments_match_reference(spark, data):
    def standardise(values):
        mean, stddev = fmean(values), stdev(values)
        return [(value - mean) / stddev for value in values]

    def assign_cluster(point):
        return min(range(4), key=lambda index: math.dist(point, centroids[index]))

    rows = valid_feature_rows(data, ["feature_b", "feature_c"])
    scaled_columns = [
        standardise([getattr(row, name) for row in rows]) for name in FEATURES[1:3]
    ]
    points = list(zip(*scaled_columns))
    centroids = [(-1, -1), (-1, 1), (1, -1), (1, 1)]
    for _ in range(20):
        for index, members in group_by(points, assign_cluster).items():
            centroids[index] = tuple(map(fmean, zip(*members)))
    segments = [assign_cluster(point) for point in points]
    assert_rows(
        training.train_segment_package(spark, data.folder),
        "example_id bigint, prediction double, distance double, prediction_label string",
        [
            (
                row.example_id,
                float(index),
                math.dist(point, centroids[index]),
                f"{index}.0",
            )
            for row, point, index in zip(rows, points, segments)
        ],
    )


def test_cross_validation_selects_best_penalty(spark, data, handmade, tmp_path):
    rows = collect_rows(
        training.tune_mood_package(spark, data.folder, str(tmp_path), "tuned"),
        "penalty double, fold int, n_train bigint, n_test bigint, accuracy double, "
        "mean_accuracy double, chosen boolean",
    )
    examples = data.labelled_comments()
    fold_sizes = Counter(row.fold for row in examples)
    assert_same(
        [(row.penalty, row.fold, row.n_train, row.n_test) for row in rows],
        [
            (p, fold, len(examples) - n, n)
            for p in (0.001, 0.01, 0.1)
            for fold, n in fold_sizes.items()
        ],
    )
    best = max(rows, key=lambda row: (row.mean_accuracy, row.penalty))
    for penalty, folds in group_by(rows, lambda row: row.penalty).items():
        for row in folds:
            assert row.mean_accuracy == pytest.approx(
                fmean(row.accuracy for row in folds)
            )
            assert row.chosen == (penalty == best.penalty)
    assert best.mean_accuracy >= 0.65 or not is_learnable(data, handmade, examples)
    saved_model = ModelDirectory(spark, str(tmp_path)).load("tuned").model.stages[-1]
    vocabulary = {token for row in examples for token in tokens(row.clean_text)}
    assert (saved_model.getRegParam(), saved_model.numFeatures) == (
        best.penalty,
        len(vocabulary),
    )


def test_promotes_candidate_only_when_more_accurate(spark, data, handmade):
    rows = collect_rows(
        training.retrain_promote_serve(spark, data.folder),
        "role string, n_test bigint, n_correct bigint, serving boolean, n_served bigint",
    )
    candidate, current = sorted(rows, key=lambda row: row.role)
    examples = data.labelled_comments()
    held_out = [data.model("mood_v1").predict(row) for row in examples if row.fold == 0]
    assert (candidate.role, current.role) == ("candidate", "current")
    assert candidate.n_test == current.n_test == len(held_out)
    assert current.n_correct == sum(row.prediction == row.label for row in held_out)
    assert candidate.n_correct >= 0.65 * len(held_out) or not is_learnable(
        data, handmade, examples
    )
    assert (
        candidate.serving
        == (candidate.n_correct > current.n_correct)
        != current.serving
    )
    for row in rows:
        assert row.n_served == (len(data.predicted()) if row.serving else 0)
