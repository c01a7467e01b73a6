"""Tests for the built-in jobs, run against a sample data folder."""

import zlib
from collections import Counter, defaultdict
from math import log10
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest
from scoreflow.llm import queries
from tests.llm.corpora import split_words


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def corpus(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


@pytest.fixture
def run(spark, folder, corpus):
    def run_job(job):
        rows = sorted(job(spark, str(folder)).collect())
        assert [row.doc_id for row in rows] == sorted(corpus)
        return rows

    return run_job


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.archive_pages, "page_records"),
        (queries.similar_documents, "shingle_classes"),
        (queries.similar_embeddings, "cosine_classes"),
    ],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    with duckdb.connect() as connection:
        for name in ("pages", "documents", "embeddings"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = connection.sql(queries.read_sql(sql))
        result_df = job(spark, str(folder)).select(expected.columns)
        assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_quality_accuracy_on_held_out_documents(run, folder):
    labels = pq.read_table(folder / "labels.parquet").to_pydict()
    quality = dict(zip(labels["doc_id"], labels["quality"]))
    rows = run(queries.document_quality)
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and quality.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) > 0.9


def test_language_accuracy_on_held_out_documents(run, corpus):
    rows = run(queries.document_languages)
    assert all(
        row.held_out == (fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        mean(
            row.lang_pred == corpus[row.doc_id]["lang"] for row in rows if row.held_out
        )
        > 0.98
    )


def test_likelihood_reports_unigram_baseline_and_beats_it_on_held_out_texts(
    run, corpus
):
    tokens = {
        doc_id: [*split_words(row["text"]), " "] for doc_id, row in corpus.items()
    }
    counts = Counter(
        token for doc_id in tokens if fold(doc_id, 10) for token in tokens[doc_id]
    )
    total = counts.total()
    denominator = total + 0.1 * (len(counts) + 1)
    rows = run(queries.document_likelihood)
    for row in rows:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        base = pytest.approx(
            sum(log10((n + 0.1) / denominator) for n in train_counts), rel=1e-11
        )
        assert row[1:6] == (
            not fold(row.doc_id, 10),
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
            base,
        )
    assert mean(row.score > row.base_score for row in rows if row.held_out) > 0.8


def test_benchmark_leaks_counts_items_in_each_document(run, corpus, folder):
    items = [
        text.casefold()
        for text in pq.read_table(folder / "benchmark.parquet")[1].to_pylist()
    ]
    rows = run(queries.benchmark_leaks)
    for row in rows:
        assert row.n_items == sum(
            item in corpus[row.doc_id]["text"].casefold() for item in items
        )
    assert any(row.contaminated for row in rows)


def test_only_pii_is_replaced(run, corpus):
    rows = run(queries.pseudonymised_documents)
    for row in rows:
        original = corpus[row.doc_id]["text"]
        assert len(row.text) == len(original) and (row.text != original) == (
            row.n_replaced > 0
        )
        pii = {
            word
            for word in original.split()
            if "@" in word or sum(map(str.isdigit, word)) > 3
        }
        assert not pii & set(row.text.split()) and bool(pii) >= ("@" in row.text)
    assert 0 < mean(row.n_replaced > 0 for row in rows) < 0.2


def test_shards_are_balanced_with_contiguous_slots(run, corpus):
    shards = defaultdict(list)
    for row in run(queries.document_shards):
        content = corpus[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        shards[row.shard].append(row)
    loads = [sum(row.size for row in shards[shard]) for shard in range(40)]
    assert max(loads) < 1.02 * min(loads)
    assert all(
        sorted(row.slot for row in rows) == [*range(len(rows))]
        for rows in shards.values()
    )


def test_source_mix_meets_targets_within_tolerance(run, corpus):
    targets, sampled_sizes, total = {}, Counter(), 0
    for row in run(queries.source_mix):
        assert (
            row.size == len(split_words(corpus[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        targets[corpus[row.doc_id]["source"]] = row.target
        sampled_sizes[corpus[row.doc_id]["source"]] += row.taken
        total += row.size
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(targets))}
    unit = total / sum(weights.values())
    assert targets == pytest.approx(
        {source: unit * weight for source, weight in weights.items()}
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
