"""Tests for recovery, ranking and size-based execution strategies. All payloads are synthetic."""

import json
import math
import random
from types import SimpleNamespace

import pytest

from scoreflow import Scorer
from scoreflow.operators.ranking import top_per_group
from scoreflow.partitioning import broadcast_if_small
from scoreflow.recovery import replay
from scoreflow.reports.drift import exact_deciles
from scoreflow.reports.offsets import find_offset_gaps
from scoreflow.session import temporary_settings
from scoreflow.storage import unique_folder_path, shared_folder
from tests.builders import keyword_package, message, message_frame, payload_frame
from tests.compare import assert_rows, collect_rows, physical_plan
from tests.handmade import comment_payload


def test_replay_is_idempotent(spark, rig):
    dead_letters = payload_frame(
        spark, *[comment_payload(1, "nice"), comment_payload(2, "hate"), b"{", None] * 2
    )
    payload = json.dumps(
        {"id": 2, "clean_text": "hate", "prediction_label": "bad"}
    ).encode()
    published = payload_frame(spark, payload, payload)
    scorer = Scorer(spark, keyword_package())
    for expected_outcome in ("replayed", "already_published"):
        report = replay(dead_letters, published, scorer, rig.predictions, rig.errors)
        assert_rows(
            report.select("msg_offset", "copies", "outcome"),
            None,
            [
                (0, 2, expected_outcome),
                (1, 2, "already_published"),
                (2, 2, "still_invalid"),
            ],
        )
        assert (rig.published(), rig.rejected()) == (
            [(0, "good")],
            [(2, "malformed_json")],
        )


@pytest.mark.parametrize("block_offsets", [1, 7, 1_000])
def test_offset_gaps_are_independent_of_block_size(spark, block_offsets):
    offsets = sorted(random.Random(3).sample(range(90), 50)) + [500]
    messages = message_frame(
        spark, [message(offset, None, offset) for offset in offsets]
    )
    assert_rows(
        find_offset_gaps(messages, block_offsets),
        None,
        [
            (
                0,
                a + 1,
                b - 1,
                b - a - 1,
                *(message(0, None, minutes)["timestamp"] for minutes in (a, b)),
            )
            for a, b in zip(offsets, offsets[1:])
            if b > a + 1
        ],
    )


def test_top_per_group_applies_partial_limit_before_each_shuffle(spark):
    df = spark.range(0, 3_000, 1, 12).selectExpr(
        "least(id % 10, 2) g", "id * 7919 % 3001 v"
    )
    top_df = top_per_group(df, "g", ["v"], 3)
    assert physical_plan(top_df).count("row_number(), 3, Partial") == 2
    values = [
        sorted(row.v for row in collect_rows(df) if row.g == group)
        for group in range(3)
    ]
    assert_rows(
        top_df, None, [(g, values[g][n], n + 1) for g in range(3) for n in range(3)]
    )


def test_deciles_are_exact_across_ranges_ties_and_missing_values(spark):
    rng = random.Random(4)
    columns = {
        "spread": [rng.gauss(0, 1) for _ in range(203)],
        "tied": [rng.choice([-0.0, 0.0, 0.0, 1.0, rng.random()]) for _ in range(203)],
        "few": [2.0, 1.0, math.inf, math.nan] + [None] * 199,
        "none": [None] * 203,
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = spark.createDataFrame(list(zip(*columns.values())), schema)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deciles = exact_deciles(df, list(columns))
    for name, values in columns.items():
        finite = sorted(
            value for value in values if value is not None and math.isfinite(value)
        )
        edges = [
            finite[math.ceil(k * len(finite) / 10) - 1] for k in range(1, 10) if finite
        ]
        bins = [sum(edge < value for edge in edges) for value in finite]
        assert deciles[name] == (
            edges,
            [bins.count(bin_index) for bin_index in range(10)],
        )


@pytest.mark.parametrize(
    "max_rows, join", [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, max_rows, join):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(1_000).join(
            broadcast_if_small(spark.range(100), max_rows), "id"
        )
        assert join in physical_plan(joined) and joined.count() == 100


def test_broadcast_if_small_skips_large_rows_without_collecting_them(
    spark, monkeypatch
):
    df = spark.range(70).selectExpr("repeat('x', 1000000 + int(id)) AS text")
    monkeypatch.setattr(type(df), "toArrow", None)
    assert broadcast_if_small(df) is df


def test_temporary_paths_use_session_checkpoint_dir(spark):
    assert unique_folder_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
