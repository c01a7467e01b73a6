from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreflow.llm.mixing import CorpusSpec, Mix, cyclic_weights
from tests.llm.corpora import with_conflicting_columns

SIZED_CORPUS = CorpusSpec(size_column="tokens")
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture
def table(spark, prose):
    """Return a skewed corpus: one source with two thirds of the rows, two medium and one tiny."""
    sources = ["web"] * 2_000 + ["books"] * 500 + [None] * 480 + ["Zines"] * 20
    rows = [
        (i, name, prose.randint(0, 200), prose.random())
        for i, name in enumerate(sources)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, source string, tokens long, merit double"
    )


def test_weights_are_assigned_to_sources_in_code_point_order(spark):
    names = ["B", "a", "é", "\uffff", "😀", None]
    df = spark.createDataFrame([(name,) for name in names[::-1] * 2], "source string")
    assert dict(cyclic_weights(df, [1, 2, 3]).collect()) == dict(
        zip(names, [1, 2, 3] * 2)
    )


def test_targets_are_capped_redistributed_and_met(table):
    def collect_mix(df):
        mix = Mix.solve(df, cyclic_weights(df, [1, 2, 3]), corpus=SIZED_CORPUS)
        return sorted(mix.copies(df).collect())

    rows = collect_mix(table)
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    rest = sizes.total() - 3 * sizes["Zines"]
    targets = {
        "Zines": 3 * sizes["Zines"],
        "books": rest / 3,
        "web": rest / 2,
        None: rest / 6,
    }
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.rate == pytest.approx(row.target / row.source_size)
        assert abs(row.copies - row.rate) < 1
    assert sampled_sizes == pytest.approx(targets, abs=3)
    assert rows == collect_mix(table.repartition(5))


def test_mean_constraint_applies_exponential_tilting_to_rates(spark, table):
    weights_df = spark.createDataFrame(
        [("web", 1.0), ("books", 1.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    mix = Mix.solve(
        table, weights_df, means=[(F.col("merit"), 0.68)], corpus=SIZED_CORPUS
    )
    pdf = mix.copies(table).fillna("none").toPandas()
    assert np.average(pdf.merit, weights=pdf.tokens * pdf.rate) == pytest.approx(0.68)
    assert abs(np.average(pdf.merit, weights=pdf.tokens * pdf.copies) - 0.68) <= 0.015
    assert pdf.rate.max() == 3 and not pdf.copies[pdf.source == "Zines"].any()

    # Rates of this form that satisfy the constraints are the maximum-entropy solution.
    for _, group in pdf[pdf.source != "Zines"].groupby("source"):
        assert (group.tokens * group.rate).sum() == pytest.approx(pdf.tokens.sum() / 3)
        tilted = group.rate.min() * np.exp(
            mix.slopes[0] * (group.merit - group.merit.min())
        )
        assert np.allclose(group.rate, np.minimum(tilted, 3))


def test_targets_are_met_with_null_or_duplicate_ids(spark, prose):
    keys = [(None, "a")] * 300 + [(7, "b")] * 300
    rows = [(*key, prose.text(prose.randint(1, 40))) for key in keys]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    copies_df = Mix.solve(df, cyclic_weights(df, [1, 2])).copies(df)
    totals = (
        copies_df.groupBy("target")
        .agg(F.sum(F.col("size") * F.col("copies")))
        .collect()
    )
    assert len(totals) == 2 and all(
        abs(actual - target) <= 3 for target, actual in totals
    )


def test_short_documents_offset_rounding_error_from_long_document(spark):
    sizes = [500, *[10] * 150]
    rows = [
        (1_000 * n + i, str(n), size) for n in range(40) for i, size in enumerate(sizes)
    ]
    df = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    mixed_df = Mix.solve(
        df, cyclic_weights(df, [1]), budget=0.5, corpus=SIZED_CORPUS
    ).apply(df)
    assert [size for _, size in mixed_df.groupBy("source").sum("tokens").collect()] == [
        1_000
    ] * 40


def test_infeasible_mean_constraint_raises(table):
    with pytest.raises(ValueError, match="cannot be met"):
        Mix.solve(
            table,
            cyclic_weights(table, [1]),
            means=[(F.col("merit"), 2)],
            corpus=SIZED_CORPUS,
        )


def test_edge_case_rows_are_replicated_unchanged(spark):
    rows = [(1, "a", "w " * 300_000), (2, "a", "w\n" * 300_000), (3, "wordless", "")]
    rows += [(4, None, "x y"), (4, None, "x y"), (None, None, "z"), (5, None, None)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )
    mixed_df = Mix.solve(df, cyclic_weights(df, [1])).apply(df)
    assert mixed_df.columns == df.columns
    counts = Counter(
        (row.doc_id, row.copies) for row in mixed_df.drop("text").collect()
    )
    assert counts == {
        (i, "mine"): n for i, n in {1: 1, 2: 1, 4: 6, None: 3, 5: 3}.items()
    }

    empty_df = df.limit(0)
    assert Mix.solve(empty_df, cyclic_weights(empty_df, [1])).apply(empty_df).isEmpty()
