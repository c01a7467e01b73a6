import numpy as np
import pyarrow as pa
import pytest

from scoreflow.llm.additive_model import AdditiveModel, BoostingParams
from scoreflow.llm.quality import QualityClassifier
from scoreflow.llm.text_features import FEATURES, extract_features
from tests.llm.corpora import documents, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def accuracy(label_fn, params):
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 5))
    labels = label_fn(features.T).astype(int)
    model = AdditiveModel.fit(features[:3_000], labels[:3_000], params)
    return (
        np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:]),
        model,
    )


def test_main_effect_learns_non_monotonic_function():
    assert accuracy(lambda x: abs(x[2]) < 0.5, BoostingParams(pairs=0))[0] > 0.97


def test_learning_an_interaction_requires_a_pairwise_term():
    def has_opposite_signs(x):
        return x[1] * x[3] < 0

    pairwise_accuracy, model = accuracy(has_opposite_signs, BoostingParams(pairs=1))
    assert pairwise_accuracy > 0.93 and model.terms[-1].features == (1, 3)
    assert accuracy(has_opposite_signs, BoostingParams(pairs=0))[0] < 0.6


def test_extracts_features_from_short_texts():
    rows = extract_features(
        pa.array(["", "The cat sat.\n#1 cat!\nThe cat sat.\nend", "é"])
    )
    actual = dict(zip(FEATURES, rows[1]))
    expected = {
        "log_words": np.log(10),
        "capitalised_word_share": 2 / 9,
        "symbol_word_share": 1 / 9,
        "distinct_word_share": 6 / 9,
        "top_word_share": 2 / 9,
        "distinct_trigram_share": 6 / 7,
        "digit_share": 1 / 37,
        "distinct_line_share": 3 / 4,
        "ended_line_share": 3 / 4,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[0].any() and rows[2, FEATURES.index("non_ascii_share")] == 1


def test_detects_held_out_low_quality_text_even_at_end_of_long_document(spark, prose):
    # Synthetic low-quality text: all caps, a repeated word, and runs of symbols.
    corruptions = [
        str.upper,
        lambda t: "spam " * t.count(" "),
        lambda t: t.replace(" ", "$$ "),
    ]
    texts = [prose.text(prose.randint(20, 300)) for _ in range(600)]
    texts = [
        text if i % 4 else corruptions[i % 3](text) for i, text in enumerate(texts)
    ]
    texts += [None, "", prose.text(300) + " spam" * 500_000]
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    labels += [(0, 0), (0, 1), (None, 1), (1, None), (2, -1), (9_999, 0)]
    df = with_conflicting_columns(documents(spark, texts))
    labels = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    classifier = QualityClassifier.fit(df, labels, max_training_rows=300)

    scores = dict(df.select("doc_id", classifier.score("text")).collect())
    assert all((scores[i] >= 0.7) == (i % 4 > 0) for i in range(400, 600))
    assert 0 <= scores[600] == scores[601] <= 1 and scores[602] < 0.5
    bin_edges, log_odds = classifier.tables()["upper_case_share",]
    assert len(bin_edges[0]) + 1 == len(log_odds) and log_odds[0] > log_odds[-1]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, score):
    df = documents(spark, ["some text", None])
    classifier = QualityClassifier.fit(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert (
        df.select(classifier.score("text")).collect() == [(pytest.approx(score),)] * 2
    )
    assert documents(spark, []).select(classifier.score("text")).collect() == []
