"""Predefined corpus jobs over a data directory. Each job takes (spark, data_dir).

The directory holds the Parquet tables `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality), `pages` (page_id, url, html), `benchmark` (item_id, text) and `embeddings` (vec_id,
embedding, label). The `.sql` files are DuckDB reference queries used to validate some results.
"""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.capture_index import merge_runs
from scoreflow.llm.decontamination import find_leaks
from scoreflow.llm.embeddings import find_embedding_duplicates
from scoreflow.llm.jaccard import jaccard_join
from scoreflow.llm.language import LanguageIdentifier
from scoreflow.llm.mixing import Mix, cyclic_weights
from scoreflow.llm.pii import pseudonymise
from scoreflow.llm.quality import QualityClassifier
from scoreflow.llm.sharding import link_exact_duplicates, shard_documents
from scoreflow.llm.stages import SHARDS, SOURCE_WEIGHTS, read_table, record_size
from scoreflow.llm.suffix_tree import SuffixTree
from scoreflow.llm.warc import read_capture_runs, write_archives
from scoreflow.storage import unique_folder_path

log = logging.getLogger(__name__)

MIN_QUALITY = 0.7
KEY_SETTING = "spark.scoreflow.surrogates.secret"

# For demos only: this key is public, so anyone can recompute its surrogates.
_DEMO_KEY = "trial"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on the labels of those not `held_out`.

    Returns doc_id, held_out, `score` from 0 to 1, and `predicted` (1 if score >= `MIN_QUALITY`).
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    score = QualityClassifier.fit(documents, labels).score("text")
    scores = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and merge their captures into one index.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (the response a revisit
    points to), url_key, rank (position in the index) and capture_number (within the URL's history).
    """
    pages = read_table(spark, data_dir, "pages")
    index = merge_runs(
        read_capture_runs(
            write_archives(pages, archive_dir or unique_folder_path(spark))
        )
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "rank", "capture_number")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree trained on those not `held_out`.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, and the text's log10 probability
    under the unigram model (`base_score`) and under the tree (`score`).
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    tree = SuffixTree.fit(documents.where(~held_out))
    return tree.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, training on those not `held_out`.

    Returns doc_id, held_out, `lang_pred` ('und' for a text without letters) and its `score`.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    prediction = LanguageIdentifier.fit(documents.where(~held_out)).identify("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for benchmark items, allowing edits to up to 20% of an item's words.

    Returns doc_id, `contaminated`, `n_items` found, and the `closest_item` with its `distance`.
    """
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.get("leaks", 0)["item_id"].alias("closest_item"),
        F.get("leaks", 0)["distance"].alias("distance"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document, using the key configured in `KEY_SETTING`.

    Returns doc_id, the new `text` and `n_replaced`.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so the surrogates are made with a public key", KEY_SETTING
        )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rewritten = pseudonymise(documents, (key or _DEMO_KEY).encode())
    return rewritten.select("doc_id", "text", F.size("replaced").alias("n_replaced"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into `SHARDS` shards of similar byte size, co-locating exact duplicates.

    Returns doc_id, size, text_crc32, `law` (the balancing metric, 'bytes'), shard and slot.
    `grown_shard` is null because changing the shard count requires a new plan.
    """
    documents = read_table(spark, data_dir, "documents")
    records = documents.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = shard_documents(
        records, link_exact_duplicates(documents), SHARDS, F.col("size")
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.9 on three-word shingles.

    Returns doc_id, n_shingles, component_id and n_links.
    """
    clusters = jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix documents so that per-source word counts follow `SOURCE_WEIGHTS`, assigned cyclically.

    Returns doc_id, `size` in words, the source's `source_size` and `target`, `taken` (the words the
    document contributes), the sampling `rate`, and `copies` (the rounded rate).
    """
    documents = read_table(spark, data_dir, "documents")
    mixed = Mix.solve(documents, cyclic_weights(documents, SOURCE_WEIGHTS)).copies(
        documents
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.98 within each label.

    Returns vec_id, n_links, component_id and `kept`, which flags one representative per cluster.
    """
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.98, group_column="label"
    )


def read_sql(name: str) -> str:
    """Return the contents of the packaged `<name>.sql` file."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _assign_fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds
