"""Tests for sinks across multiple batches, replays and crashes. All payloads are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from scoreflow import (
    AppendTable,
    Batch,
    DailyFolders,
    MergedTable,
    Scorer,
    SnapshotTable,
    upsert_table,
)
from scoreflow.sinks import tables
from scoreflow.storage import StoragePath
from tests.builders import keyword_package, message, message_frame
from tests.compare import assert_rows, collect_rows
from tests.handmade import comment_payload


@pytest.fixture
def scorer(spark) -> Scorer:
    return Scorer(spark, keyword_package({"0": "", "1": "so/so ★", "2": "007"}))


@pytest.fixture
def predict(spark, scorer):
    """Return a function that scores (offset, id, text, minutes) tuples."""

    def score_rows(*rows):
        messages = [
            message(offset, comment_payload(record_id, text), minutes)
            for offset, record_id, text, minutes in rows
        ]
        return scorer.predict(message_frame(spark, messages))

    return score_rows


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_append_table_writes_are_idempotent(spark, tmp_path, predict, file_format):
    table = AppendTable(str(tmp_path), file_format)
    for batch_id in (0, 1, 1):
        table(predict((batch_id, 7, "line\nbreak", 0)), Batch("s", batch_id))
    stored = table.read(spark).select("msg_offset", "clean_text")
    assert_rows(stored, None, [(0, "line\nbreak"), (1, "line\nbreak")])


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    df = spark.range(0, 10, 1, 2).selectExpr(
        "if(id < 9, id, raise_error('crash')) AS n"
    )
    with pytest.raises(Exception, match="crash"):
        AppendTable(str(tmp_path))(df, Batch("s", 0))
    assert StoragePath(spark, str(tmp_path)).names() == []


def test_daily_partitions_handle_crashes_late_rows_and_edge_case_labels(
    spark, tmp_path, scorer, predict, monkeypatch
):
    sink = DailyFolders(str(tmp_path))
    original_move_to = StoragePath.move_to
    first_batch_df = predict((0, 1, "nice", 0), (1, 1, "hate", 0), (2, 1, "", 180))

    def fail_on_second_day(path, target):
        if "day=2025-03-02" in str(target):
            raise OSError("crash")
        original_move_to(path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", fail_on_second_day)
        sink(first_batch_df, Batch("s", 0))
    sink(first_batch_df, Batch("s", 0))
    sink(predict((3, 1, "hate", -5)), Batch("s", 1))
    sink(first_batch_df, Batch("s", 0))

    stored = collect_rows(sink.read(spark, scorer.prediction_schema))
    assert sorted(
        (row.msg_offset, row.day.day, row.prediction_label) for row in stored
    ) == [
        (0, 1, ""),
        (1, 1, "007"),
        (2, 2, "so/so ★"),
        (3, 1, "007"),
    ]
    assert len(list(tmp_path.glob("day=*/label=*"))) == 3


@pytest.mark.parametrize("seed", [1, 2])
def test_upserts_are_independent_of_batch_boundaries(spark, tmp_path, predict, seed):
    rng = random.Random(seed)
    rows = [
        (offset, rng.randrange(6), "text", rng.randrange(3)) for offset in range(35)
    ]
    rng.shuffle(rows)
    for batch_id in range(7):
        for _ in range(2):
            upsert_table(str(tmp_path))(
                predict(*rows[batch_id::7]), Batch("s", batch_id)
            )
    sorted_rows = sorted(rows, key=lambda row: (row[3], row[0]))
    latest_offsets = {record_id: offset for offset, record_id, _, _ in sorted_rows}
    assert_rows(
        upsert_table(str(tmp_path)).read(spark)["id", "msg_offset"],
        None,
        latest_offsets.items(),
    )


def test_merged_table_compacts_and_deletes_only_its_own_parts(
    spark, tmp_path, monkeypatch
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    monkeypatch.setattr(tables, "RETAINED_VERSIONS", 1)
    MergedTable(str(tmp_path), sum_ids)(spark.range(100, 101), Batch("earlier-run", 5))
    table = MergedTable(str(tmp_path), sum_ids)
    for batch_id in range(10):
        table(spark.range(batch_id, batch_id + 1), Batch("s", batch_id))
        assert table.read(spark).first().id == 100 + sum(range(batch_id + 1))
    table(spark.range(3, 4), Batch("s", 3))
    assert table.read(spark).first().id == 145
    assert sorted(int(part.name[1:11]) for part in tmp_path.glob("v*")) == [
        1,
        8,
        10,
        11,
    ]
    assert table.expired_parts(spark) == [
        str(part) for part in tmp_path.glob("*earlier-run*")
    ]


def test_snapshot_table_is_overwritten_by_each_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(str(tmp_path)).read(spark)
    for row_count in (3, 2, 0):
        SnapshotTable(str(tmp_path))(spark.range(row_count), Batch.single())
        assert SnapshotTable(str(tmp_path)).read(spark).count() == row_count
