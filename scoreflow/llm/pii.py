"""Replace PII and secrets with surrogates that are consistent across a corpus.

A keyed surrogate candidate is generated for each distinct entity. A candidate is rejected if it
matches a real value in the corpus, is already assigned, or loses a tie-break to another entity with
the same candidate. Rejected entities are retried. The resulting mapping is one-to-one, so distinct
entities stay distinct and each entity always gets the same surrogate. Only documents that mention
an entity are shuffled for the join.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import quoted
from scoreflow.llm.entities import GIVEN_NAMES, EntityDetector
from scoreflow.llm.frames import ScratchSpace
from scoreflow.llm.surrogates import SurrogateGenerator, match_formatting
from scoreflow.llm.words import map_texts
from scoreflow.storage import checkpoint_to_shared_folder

MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"
_MENTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "value": pa.string(),
        }
    )
)


def find_mentions(
    text: Column | str, detector: EntityDetector = EntityDetector()
) -> Column:
    """Return the entity mentions in each full text, in order, as `MENTIONS_SCHEMA`.

    Offsets are in characters. Null text has no mentions.
    """
    return map_texts(
        lambda texts: pa.array(detector.find(texts), _MENTIONS_ARROW_TYPE),
        text,
        MENTIONS_SCHEMA,
    )


def pseudonymise(
    documents: DataFrame,
    key: bytes,
    *,
    detector: EntityDetector = EntityDetector(),
    text_column: str = "text",
) -> DataFrame:
    """Replace every entity in each full text with a surrogate derived from the secret `key`.

    Entities are names, email addresses, phone, card, account and social security numbers, IP
    addresses, passwords and access tokens. All variants of an entity get the same surrogate, with
    each mention's case and formatting preserved. No surrogate matches a real value in the corpus,
    except that known given names are substituted for one another.

    Returns every row with its text rewritten and a `replaced` column listing the kind of each
    mention, overwriting any existing column of that name. Everything else is unchanged, including
    null and empty texts, and duplicate rows remain identical. The result is deterministic for a
    given corpus and key. Tables mapping real values to surrogates are deleted before returning.
    """
    if not key:
        raise ValueError("the key must not be empty")
    annotated = documents.select(
        F.struct("*").alias("row"),
        find_mentions(quoted(text_column), detector).alias("mentions"),
    )
    text = F.col("row")[text_column]

    with ScratchSpace(documents.sparkSession) as scratch:
        affected = annotated.where(F.size("mentions") > 0)
        affected = scratch.keep(
            affected.withColumn("number", F.monotonically_increasing_id())
        )
        mentions = affected.select("number", F.inline("mentions"))
        mapping = _build_surrogate_mapping(
            mentions, SurrogateGenerator(key, detector.genders), scratch
        )
        edit = F.struct("start", "end", "kind", "surrogate")
        edits = mentions.join(mapping, ["kind", "value"]).groupBy("number")
        edits = edits.agg(F.sort_array(F.collect_list(edit)).alias("edits"))
        new_text = F.arrow_udf(_apply_edits, "string")(F.make_valid_utf8(text), "edits")
        rewritten = affected.join(edits, "number").select(
            F.col("row").withField(quoted(text_column), new_text).alias("row"),
            F.col("edits.kind").alias("replaced"),
        )
        rewritten = checkpoint_to_shared_folder(rewritten)

    unaffected = annotated.where(F.size("mentions") == 0).select(
        "row", F.array().cast("array<string>")
    )
    passthrough = [
        F.col("row")[name].alias(name) for name in documents.drop("replaced").columns
    ]
    return rewritten.union(unaffected).select(*passthrough, "replaced")


def _build_surrogate_mapping(
    mentions: DataFrame, generator: SurrogateGenerator, scratch: ScratchSpace
) -> DataFrame:
    """Return (kind, surrogate, value) for every entity. Surrogates are unique within each kind."""

    def generate_candidate(attempt: int) -> Column:
        def propose(kinds: pa.Array, values: pa.Array) -> pa.Array:
            entities = zip(kinds.to_pylist(), values.to_pylist())
            return pa.array(
                [generator.propose(*entity, attempt) for entity in entities],
                pa.string(),
            )

        return F.arrow_udf(propose, "string")("kind", "value")

    pending = scratch.keep(mentions.select("kind", "value").distinct())
    reserved = pending.where(~F.col("kind").isin(*GIVEN_NAMES)).toDF(
        "kind", "surrogate"
    )
    mappings: list[DataFrame] = []
    while not mappings or not pending.isEmpty():
        candidates = scratch.keep(
            pending.withColumn("surrogate", generate_candidate(len(mappings)))
        )
        available = candidates.where("surrogate != value").join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned = scratch.keep(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        mappings.append(assigned)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = candidates.select("kind", "value").join(
            assigned, ["kind", "value"], "left_anti"
        )
    return reduce(DataFrame.union, mappings)


def _apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
    def rewrite(text: str, edits: list[dict]) -> str:
        segments, offset = [], 0
        for edit in edits:
            mention = text[edit["start"] : edit["end"]]
            segments += text[offset : edit["start"]], match_formatting(
                mention, edit["kind"], edit["surrogate"]
            )
            offset = edit["end"]
        return "".join(segments) + text[offset:]

    pairs = zip(texts, edit_lists)
    return pa.array(
        (rewrite(text.as_py(), edits.as_py()) for text, edits in pairs), pa.string()
    )
