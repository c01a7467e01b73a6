import base64
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreflow.llm.language import MAX_NGRAM_ORDER, LanguageIdentifier, distinct_ngrams
from scoreflow.llm.stages import keep_known_languages
from tests.llm.corpora import SYLLABLES, documents, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"


def ngrams(text):
    data = re.sub("[^a-z\x80-\U0010ffff]+", " ", f" {text.casefold()} ").encode()
    byte_ngrams = {
        data[i : i + n]
        for n in range(1, MAX_NGRAM_ORDER + 1)
        for i in range(len(data) - n + 1)
    }
    return {int.from_bytes(ngram, "big") for ngram in byte_ngrams - {b" "}}


def identify(spark, identifier, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", identifier.identify("text")
    )
    return [result for _, result in sorted(predictions_df.collect())]


@given(st.lists(st.text("abAéЖ語 \0\n.1", max_size=20), max_size=5))
def test_ngrams_match_reference_implementation(texts):
    actual = distinct_ngrams(pa.array(texts, pa.string()))
    assert [sorted(actual[i]) for i in range(len(texts))] == [
        sorted(ngrams(t)) for t in texts
    ]


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, prose
):
    examples = [(prose.text(12, language), language) for language in [*SYLLABLES] * 10]
    identifier = LanguageIdentifier.fit(
        spark.createDataFrame(examples, LABELLED_SCHEMA), ridge=0.05
    )
    texts = [
        f"{prose.text(3, a)} {prose.text(2, b)}" for a in SYLLABLES for b in SYLLABLES
    ]

    def kernel(rows):
        sets = [ngrams(text) for text, _ in examples]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in rows]
        )

    targets = [
        [1 if language == other else -1 for other in SYLLABLES]
        for _, language in examples
    ]
    gram = kernel(ngrams(text) for text, _ in examples) + 0.05 * 30 * np.eye(30)
    odds = np.exp(
        identifier.sharpness
        * kernel(map(ngrams, texts))
        @ np.linalg.solve(gram, targets)
    )
    expected = [
        ([*SYLLABLES][row.argmax()], pytest.approx(row.max() / row.sum()))
        for row in odds
    ]
    assert identify(spark, identifier, texts) == expected


def test_identifies_held_out_and_edge_case_texts_despite_class_imbalance(spark, prose):
    languages = ["aa"] * 900 + ["bb"] * 60 + ["cc"] * 8
    examples = [
        (prose.text(prose.randint(5, 80), language), language) for language in languages
    ]
    examples += [examples[-1]] * 500 + [
        (None, "dd"),
        ("123", "dd"),
        (prose.text(9), None),
    ]
    df = with_conflicting_columns(spark.createDataFrame(examples, LABELLED_SCHEMA))
    identifier = LanguageIdentifier.fit(df, max_training_rows=150, landmarks=45)
    assert identifier.languages == [*SYLLABLES]

    labels = [*SYLLABLES] * 40
    rows = identify(
        spark, identifier, [prose.text(8, language).upper() for language in labels]
    )
    assert [row.language for row in rows] == labels and all(
        0.5 < row.score <= 1 for row in rows
    )

    padded_text = "1234 " * 200_000 + prose.text(50, "bb")
    *undetermined, unknown, padded = identify(
        spark, identifier, [None, "", "12 ?!", "語語", padded_text]
    )
    assert undetermined == [("und", 0)] * 3
    assert unknown == ("aa", pytest.approx(1 / 3)) and padded.language == "bb"


def test_texts_in_unknown_languages_are_dropped(spark, prose):
    known = [
        (prose.text(prose.randint(20, 80), lang), lang) for lang in [*SYLLABLES] * 40
    ]
    known += [
        (prose.text(n_words, lang), None)
        for lang in SYLLABLES
        for n_words in (3, 30, 5_000)
    ]
    # Synthetic samples: Finnish, Indonesian and Polish sentences, random letters and base64.
    unknown = [
        "Eilen illalla kävelimme järven rannalla ja katselimme kuinka aurinko laski.",
        "Kemarin sore kami berjalan di tepi danau dan melihat matahari terbenam.",
        "Wczoraj wieczorem spacerowaliśmy nad jeziorem i patrzyliśmy na zachód słońca.",
        "".join(prose.choices(string.ascii_lowercase + "    ", k=500)),
        base64.b64encode(prose.randbytes(300)).decode(),
    ]
    df = spark.createDataFrame(
        [*known, *((text, None) for text in unknown)], LABELLED_SCHEMA
    )
    assert set(keep_known_languages(spark, df, "").collect()) == set(known)


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify(spark, identifier, ["words"]) == [("und", 0)]
    assert identify(spark, identifier, []) == []
