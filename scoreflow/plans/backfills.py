"""Backfill jobs that reprocess dead letters and published predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreflow.batch import Batch
from scoreflow.operators.decode import origin, position
from scoreflow.operators.score import ScoringOptions
from scoreflow.plans.workspace import Workspace
from scoreflow.recovery import repair, replay, rescore
from scoreflow.sinks.tables import SnapshotTable

# Known aliases that producers have used for `clean_text`.
ALTERNATE_TEXT_KEYS = ("cleanText", "Clean_Text", "text")


def replay_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay valid payloads that were dead-lettered by batch failures, scoring each once."""
    workspace = Workspace(spark, data_dir, work_dir)
    outputs = workspace.outputs()
    return replay(
        workspace.messages("error_messages"),
        workspace.messages("prediction_messages"),
        workspace.scorer("mood_v1"),
        outputs.predictions,
        outputs.errors,
    )


def repair_dead_letters(
    spark: SparkSession,
    data_dir: str,
    alternate_keys: Sequence[str] = ALTERNATE_TEXT_KEYS,
    work_dir: str | None = None,
) -> DataFrame:
    """Repair and score messages rejected only for a renamed text key or a quoted or 64-bit ID."""
    workspace = Workspace(spark, data_dir, work_dir)
    scorer = workspace.scorer("mood_v1", ScoringOptions(wide_ids=True))
    serving_schema = scorer.package.config.record_schema()
    repaired = repair(
        workspace.messages("error_messages"),
        serving_schema,
        "clean_text",
        alternate_keys,
    )
    predictions, dead_letters = scorer.split(repaired, scorer.score(repaired))
    workspace.topic("errors").append(dead_letters, Batch.single())
    return predictions.select(
        *position(),
        "id",
        "clean_text",
        origin("text_key"),
        "prediction",
        "prediction_label",
    )


def rescore_published_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rescore published texts with a newer package, overwriting the output table on each run."""
    workspace = Workspace(spark, data_dir, work_dir)
    table = SnapshotTable(workspace.path("rescored"))
    table.refresh(
        rescore(workspace.messages("prediction_messages"), workspace.scorer("mood_v2"))
    )
    return table.read(spark)
