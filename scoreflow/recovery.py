"""Replay and repair dead letters, and rescore published predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.batch import Batch
from scoreflow.functions.columns import all_of, column, digest
from scoreflow.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    encode_payload,
    extract_string_fields,
    parse_payload,
)
from scoreflow.operators.decode import (
    ORIGIN_PREFIX,
    PAYLOAD,
    POSITION_COLUMNS,
    decode_messages,
    decode_published,
    origin,
    position,
)
from scoreflow.operators.score import Scorer
from scoreflow.sinks.topics import MessageSink, PredictionSink
from scoreflow.sources.topic import Topic
from scoreflow.storage import checkpoint_to_shared_folder

_PUBLISHED_COL = "_published"


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return the earliest message per payload, with its `digest` and number of `copies`."""
    earliest = F.min(
        F.struct("timestamp", *POSITION_COLUMNS, "topic", "msg_key", "value")
    ).alias("first")
    by_payload = messages.where(F.col("value").isNotNull()).groupBy(_payload_digest())
    return by_payload.agg(earliest, F.count("*").alias("copies")).select(
        "first.*", "digest", "copies"
    )


def _payload_digest() -> Column:
    return digest(F.col("value")).alias("digest")


def replay(
    dead_letters: DataFrame,
    published: DataFrame,
    scorer: Scorer,
    output_topic: Topic,
    error_topic: Topic,
) -> DataFrame:
    """Publish a prediction for each valid payload in `dead_letters` that does not have one yet.

    A payload counts as published if a labelled message with the same id and features exists in
    `published`, or in `output_topic` from an earlier replay. Payloads that still cannot be scored
    are written to `error_topic` unless already present, so the replay is idempotent.

    Returns a row per distinct payload: its first position, `copies`, `id`, `outcome` ('replayed',
    'already_published' or 'still_invalid') and, if replayed, `prediction_label`.
    """
    spark = dead_letters.sparkSession
    all_published = published.select("value", "timestamp").unionByName(
        output_topic.read(spark).select("value", "timestamp")
    )
    payloads = checkpoint_to_shared_folder(
        _mark_published(
            scorer.decode(deduplicate_payloads(dead_letters)), all_published, scorer
        )
    )
    pending = payloads.where(~F.col(_PUBLISHED_COL)).drop(_PUBLISHED_COL)
    result = scorer.split(pending, scorer.score(pending))

    batch = Batch.single()
    existing_errors = error_topic.read(spark).select(_payload_digest())
    new_errors = result.dead_letters.select("*", _payload_digest()).join(
        existing_errors, "digest", "left_anti"
    )
    MessageSink(error_topic)(new_errors.drop("digest"), batch)
    PredictionSink(output_topic)(result.predictions, batch)

    labels = result.predictions.select(
        origin("digest").alias("replayed"), "prediction_label"
    )
    outcome = (
        F.when(F.col(_PUBLISHED_COL), "already_published")
        .when(F.col("replayed").isNotNull(), "replayed")
        .otherwise("still_invalid")
    )
    return (
        payloads.select(
            *position(), origin("copies"), origin("digest"), "id", _PUBLISHED_COL
        )
        .join(labels, F.col("digest") == F.col("replayed"), "left")
        .select(
            *POSITION_COLUMNS,
            "copies",
            "id",
            outcome.alias("outcome"),
            "prediction_label",
        )
    )


def _mark_published(
    decoded: DataFrame, published: DataFrame, scorer: Scorer
) -> DataFrame:
    """Flag published records, joining on a digest to avoid shuffling the large side's text."""
    fields = scorer.schema.fieldNames()
    published_keys = (
        _decode_labelled_messages(published, scorer.schema)
        .select(
            digest(encode_payload(fields)).alias("_record"),
            F.lit(True).alias(_PUBLISHED_COL),
        )
        .distinct()
    )
    # Incomplete records would share a join key and cause skew, so use their payload digest instead.
    join_key = F.when(_all_not_null(fields), digest(encode_payload(fields))).otherwise(
        origin("digest")
    )
    joined = decoded.withColumn("_record", join_key).join(
        published_keys, "_record", "left"
    )
    return joined.withColumn(_PUBLISHED_COL, F.col(_PUBLISHED_COL).isNotNull()).drop(
        "_record"
    )


def repair(
    dead_letters: DataFrame, schema: StructType, text_field: str, aliases: Sequence[str]
) -> DataFrame:
    """Leniently reparse messages that decode with a null in any field of `schema`.

    `id` may be a 64-bit integer or a string of digits. `text_field` falls back to `aliases`; the
    first non-null value is used, and `origin("text_key")` records its key. Returns a decoded
    DataFrame in which unrecoverable fields remain null.
    """
    text_keys = [text_field, *aliases]
    incomplete = decode_messages(dead_letters, schema).where(
        ~_all_not_null(schema.fieldNames())
    )

    # JSON keys are case-sensitive but column names are not, so name the columns by index.
    text_cols = [f"_text_{index}" for index in range(len(text_keys))]
    string_fields = F.inline(
        F.array(extract_string_fields(F.col(PAYLOAD), ["id", *text_keys]))
    )
    reparsed = incomplete.select(
        "*", string_fields.alias("_id_text", *text_cols, CORRUPT_RECORD_COLUMN)
    )

    numeric_id = parse_payload(F.col(PAYLOAD), StructType().add("id", "long"))["id"]
    quoted_id = F.when(
        F.col("_id_text").rlike(r"^[0-9]+\z"), F.col("_id_text").try_cast("bigint")
    )
    matched_keys = [
        F.when(F.col(text_col).isNotNull(), key)
        for text_col, key in zip(text_cols, text_keys)
    ]
    repaired_cols = {
        "id": F.coalesce(F.col("id").cast("bigint"), quoted_id, numeric_id),
        text_field: F.coalesce(*text_cols),
        f"{ORIGIN_PREFIX}text_key": F.coalesce(*matched_keys),
    }
    return reparsed.withColumns(repaired_cols).drop(
        "_id_text", *text_cols, CORRUPT_RECORD_COLUMN
    )


def rescore(published: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore the records in published predictions and flag label differences in `changed`."""
    records = _decode_labelled_messages(published, scorer.schema).withColumnRenamed(
        "prediction_label", "old_label"
    )
    changed = ~F.col("prediction_label").eqNullSafe(F.col("old_label"))
    return scorer.apply(records).select(
        *position(),
        "id",
        "old_label",
        "prediction",
        "prediction_label",
        changed.alias("changed"),
    )


def _decode_labelled_messages(published: DataFrame, schema: StructType) -> DataFrame:
    """Decode published messages, keeping those with a label and every field of `schema`."""
    labelled_schema = StructType(list(schema)).add("prediction_label", "string")
    return decode_published(published, labelled_schema).where(
        _all_not_null(labelled_schema.fieldNames())
    )


def _all_not_null(names: Sequence[str]) -> Column:
    return all_of(column(name).isNotNull() for name in names)
