"""Deduplicate messages that a producer sent more than once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import digest
from scoreflow.operators.decode import origin
from scoreflow.operators.score import Scorer

# Deduplication state is unbounded, so keep it on disk and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_FINGERPRINT_COL = "_fingerprint"


def drop_retries(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Deduplicate valid messages by key, timestamp and payload.

    In a stream, duplicates are detected however far apart they arrive: there is no watermark, and
    the state holds a SHA-256 per valid message. Invalid messages are all kept and bypass both the
    shuffle and the state store. Only raw messages are shuffled, to avoid transferring text twice.
    """
    decoded_df = scorer.decode(messages)
    raw_cols = list(map(origin, messages.columns))
    # JSON is self-delimiting, so the key and timestamp cannot be confused with the payload.
    metadata_json = F.to_json(
        F.struct("msg_key", F.unix_micros("timestamp").alias("at"))
    )
    hash_input = F.concat(metadata_json.cast("binary"), F.col("value").cast("binary"))
    valid_df = (
        scorer.accepted(decoded_df)
        .select(raw_cols)
        .withColumn(_FINGERPRINT_COL, digest(hash_input))
    )
    deduplicated_df = (
        _deduplicate_arrow_batches(valid_df)
        .dropDuplicates([_FINGERPRINT_COL])
        .drop(_FINGERPRINT_COL)
    )
    return deduplicated_df.union(
        decoded_df.where(~scorer.validator.accepts).select(raw_cols)
    )


def _deduplicate_arrow_batches(fingerprinted_df: DataFrame) -> DataFrame:
    """Keep one row per fingerprint in each Arrow batch.

    Streaming `dropDuplicates` does no map-side deduplication, so a producer stuck in a retry loop
    would otherwise skew the shuffle by sending all its duplicates to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch[_FINGERPRINT_COL]
            yield batch.take(pc.index_in(pc.unique(fingerprints), fingerprints))

    return fingerprinted_df.mapInArrow(deduplicate, fingerprinted_df.schema)
