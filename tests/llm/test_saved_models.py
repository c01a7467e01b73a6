"""Tests that models score the same after a save/load round trip and are never overwritten."""

import pytest

from scoreflow.llm.language import LanguageIdentifier
from scoreflow.llm.quality import QualityClassifier
from scoreflow.llm.suffix_tree import GrowthParams, SuffixTree
from tests.llm.corpora import SYLLABLES


@pytest.fixture
def table(spark, prose):
    languages = enumerate([*SYLLABLES] * 30)
    rows = [
        (doc_id, prose.text(40, lang), lang, int(lang == "bb"))
        for doc_id, lang in languages
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )


@pytest.fixture
def reloaded(spark, tmp_path):
    def round_trip(model):
        model_dir = str(tmp_path / "model")
        model.save(spark, model_dir)
        with pytest.raises(Exception, match="already exists"):
            model.save(spark, model_dir)
        return type(model).load(spark, model_dir)

    return round_trip


@pytest.mark.parametrize("examples", [90, 0])
def test_quality_classifier_round_trip(table, reloaded, examples):
    model = QualityClassifier.fit(table, table.limit(examples))
    scores = table.select(model.score("text"), reloaded(model).score("text")).collect()
    assert all(before == after for before, after in scores)
    assert (len(set(scores)) > 1) == (examples > 0)


@pytest.mark.parametrize("examples", [90, 0])
def test_language_identifier_round_trip(table, reloaded, examples):
    model = LanguageIdentifier.fit(table.limit(examples))
    results = table.select(
        model.identify("text"), reloaded(model).identify("text")
    ).collect()
    assert all(before == after for before, after in results)
    assert {after.language for _, after in results} == (
        set(SYLLABLES) if examples else {"und"}
    )


def test_suffix_tree_round_trip(table, reloaded):
    model = SuffixTree.fit(table, GrowthParams(max_depth=1))
    before, after = (
        sorted(tree.score(table).collect()) for tree in (model, reloaded(model))
    )
    assert after == [pytest.approx(tuple(row), rel=1e-12) for row in before]
