"""Test job reruns in the same working directory and with different input batching."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoreflow.plans import backfills, delivery, monitoring
from tests.compare import assert_rows, collect_rows


def as_tuples(df) -> list[tuple]:
    return [tuple(vars(row).values()) for row in collect_rows(df)]


@pytest.mark.parametrize(
    "job",
    [
        delivery.sink_upsert_table,
        monitoring.stream_reject_bursts,
        monitoring.stream_reject_rate_alerts,
    ],
)
def test_incremental_runs_match_single_run(spark, handmade, tmp_path, job):
    data_dir = tmp_path / "data"
    shutil.copytree(handmade.folder, data_dir, ignore=shutil.ignore_patterns("[03].*"))
    job(spark, str(data_dir), work_dir=str(tmp_path / "work"))
    for late_file in Path(handmade.folder).glob("messages.parquet/[03].*"):
        shutil.copy(late_file, data_dir / "messages.parquet")
    resumed_df = job(spark, str(data_dir), work_dir=str(tmp_path / "work"))
    assert_rows(resumed_df, None, as_tuples(job(spark, handmade.folder)))


@pytest.mark.parametrize("job", [monitoring.stream_hourly_labels])
def test_batch_size_does_not_affect_results(spark, handmade, job):
    small_batch_df = job(spark, handmade.folder, max_messages=70)
    assert_rows(small_batch_df, None, as_tuples(job(spark, handmade.folder)))


def test_second_replay_skips_published_messages(spark, handmade, tmp_path):
    for expected in (True, False):
        rows = collect_rows(
            backfills.replay_dead_letters(spark, handmade.folder, str(tmp_path))
        )
        assert any(row.outcome == "replayed" for row in rows) == expected


def test_rescoring_overwrites_previous_output(spark, handmade, tmp_path):
    def rescore():
        return backfills.rescore_published_predictions(
            spark, handmade.folder, str(tmp_path)
        )

    first_run_rows = as_tuples(rescore())
    assert_rows(rescore(), None, first_run_rows)
    assert pq.read_table(tmp_path / "rescored").num_rows == len(first_run_rows)
