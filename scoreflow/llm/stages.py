"""Corpus preparation stages, each with the signature (spark, documents, data_dir).

Each stage returns the retained documents with all input columns unchanged, regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.decontamination import find_leaks
from scoreflow.llm.frames import distribute_library
from scoreflow.llm.jaccard import drop_near_duplicates
from scoreflow.llm.language import LanguageIdentifier
from scoreflow.llm.mixing import Mix, cyclic_weights
from scoreflow.llm.sharding import (
    link_exact_duplicates,
    order_by_shard_and_slot,
    shard_documents,
)

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

MIN_LANGUAGE_EVIDENCE = 0.05
"""Minimum language confidence, scaled from 0 (uniform probability) to 1 (certainty)."""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Distribute the library to the executors and read a Parquet table from `data_dir`."""
    distribute_library(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def record_size() -> Column:
    """Return a document's size in a shard in bytes, including per-record overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents recognised by a language identifier trained on the corpus's `lang` labels.

    Drops texts that are null, contain no letters, score equally for all languages, or have less
    than half the typical known n-gram ratio of their most likely language. A document's own label
    is ignored when filtering, even if null or wrong. If no document has a label, all are kept.
    """
    distribute_library(spark)
    identifier = LanguageIdentifier.fit(documents)
    if not identifier.languages:
        return documents
    uniform_probability = 1 / len(identifier.languages)
    min_probability = uniform_probability + MIN_LANGUAGE_EVIDENCE * (
        1 - uniform_probability
    )
    return documents.where(identifier.recognises("text", min_probability))


def deduplicate_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Keeps one row per duplicate id. Rows with a null id or no words are always kept.
    """
    distribute_library(spark)
    return drop_near_duplicates(documents, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing an item from the `benchmark` table. Null and empty texts are kept."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    annotated_rows = find_leaks(rows, read_table(spark, data_dir, "benchmark"))
    return annotated_rows.where(F.size("leaks") == 0).select("row.*")


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times so that word counts per source follow `SOURCE_WEIGHTS`.

    Weights are assigned to sources round-robin, and copies keep their id. Null is treated as its
    own source, and texts with no words are resampled at their source's rate.
    """
    return Mix.solve(documents, cyclic_weights(documents, SOURCE_WEIGHTS)).apply(
        documents
    )


def assign_shards(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Partition rows into `SHARDS` shards, adding `shard` and `slot` columns and sorting by them.

    Existing columns with these names are replaced. Shards are roughly equal in bytes. Where balance
    allows, identical texts are co-located, as are small groups of rows with the same or a null id.
    """
    return order_by_shard_and_slot(
        shard_documents(
            documents, link_exact_duplicates(documents), SHARDS, record_size()
        )
    )
