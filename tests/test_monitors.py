"""Tests for stateful streams across micro-batches and restarts. All payloads are synthetic."""

import json
from datetime import timedelta

from scoreflow import MessageSink, ModelPackage, Scorer
from scoreflow.models.text import build_linear_text_model
from scoreflow.plans.workspace import COMMENTS_CONFIG
from scoreflow.streaming.consumers import PredictionHistory
from scoreflow.streaming.monitors import (
    AlertRule,
    HourlyLabelCounts,
    RejectBursts,
    RejectRateAlerts,
)
from tests.builders import keyword_package, message
from tests.compare import assert_rows
from tests.handmade import START, comment_payload

NICE = comment_payload(1, "nice")
BROKEN = b"{oops}"


def at(minutes: float):
    return START + timedelta(minutes=minutes)


def test_hourly_counts_include_late_messages_after_future_timestamp(spark, rig):
    counts = HourlyLabelCounts(str(rig.folder / "counts"))
    scorer = Scorer(spark, keyword_package())
    rig.arrive(message(0, NICE, 0), message(1, NICE, 600_000), message(2, BROKEN, 0))
    rig.arrive(message(3, NICE, 60))
    counts.follow(spark, rig.subscription(), scorer).awaitTermination()
    rig.arrive(message(4, NICE, 59.999))
    counts.follow(spark, rig.subscription(), scorer).awaitTermination()
    expected = [(at(0), "good", 2), (at(60), "good", 1), (at(600_000), "good", 1)]
    assert_rows(counts.read(spark), None, expected)


def test_hourly_counts_support_model_with_joined_weights(spark, rig):
    rows = [("nice", 0, 1.0), ("hate", 2, 1.0)]
    weights = spark.createDataFrame(rows, "term string, class_index int, weight double")
    model = build_linear_text_model("clean_text", weights, max_broadcast_weights=1)
    scorer = Scorer(spark, ModelPackage("large", COMMENTS_CONFIG, model))
    counts = HourlyLabelCounts(str(rig.folder / "counts"))
    rig.send(NICE, comment_payload(2, "hate"))
    rig.send(NICE)
    counts.follow(spark, rig.subscription(), scorer).awaitTermination()
    assert_rows(counts.read(spark), None, [(at(0), "good", 2), (at(0), "bad", 1)])


def test_replayed_batch_is_counted_once(spark, rig):
    counts = HourlyLabelCounts(str(rig.folder / "counts"))
    scorer = Scorer(spark, keyword_package())
    for _ in range(2):
        rig.send(NICE)
        counts.follow(spark, rig.subscription(), scorer).awaitTermination()
        rig.lose_last_commit()
    assert_rows(counts.read(spark), None, [(at(0), "good", 2)])


def test_alert_clears_when_window_reject_rate_drops_below_threshold(spark, rig):
    alerts = RejectRateAlerts(str(rig.folder / "alerts"), AlertRule(2, 2, 0.5))
    rig.arrive(message(0, BROKEN, 0), message(1, BROKEN, None))
    rig.arrive(message(2, NICE, 1))
    alerts.follow(
        spark, rig.subscription(), COMMENTS_CONFIG.record_schema()
    ).awaitTermination()
    earlier_alert = (at(-60), at(60), 2, 1, 0.5)
    later_alert = (at(0), at(120), 2, 1, 0.5)
    assert_rows(alerts.read(spark), None, [earlier_alert, later_alert])

    rig.arrive(message(3, NICE, 60))
    alerts.follow(
        spark, rig.subscription(), COMMENTS_CONFIG.record_schema()
    ).awaitTermination()
    assert_rows(alerts.read(spark), None, [earlier_alert])


def test_late_reject_merges_adjacent_bursts(spark, rig):
    def run_burst_monitor():
        bursts = RejectBursts(str(rig.folder / "bursts"))
        bursts.follow(
            spark, rig.subscription(), COMMENTS_CONFIG.record_schema()
        ).awaitTermination()
        return bursts.read(spark)

    rig.arrive(*(message(n, BROKEN, 25 * n) for n in range(5)), message(5, NICE, 130))
    rig.arrive(message(6, BROKEN, 160), message(7, BROKEN, 130, key="other"))
    other_burst = ("other", at(130), at(130), 1)
    assert_rows(
        run_burst_monitor(),
        None,
        [("key", at(0), at(100), 5), ("key", at(160), at(160), 1), other_burst],
    )
    rig.arrive(message(8, BROKEN, 130), message(9, BROKEN, 1), message(10, BROKEN, 160))
    assert_rows(run_burst_monitor(), None, [("key", at(0), at(160), 9), other_burst])


def test_history_counts_duplicates_across_batches_and_restarts(spark, rig):
    fields = {
        "id": 1,
        "clean_text": "a",
        "prediction": 0.0,
        "timestamp": START.isoformat(),
    }
    payload = json.dumps(fields | {"prediction_label": "good"}).encode()
    history = PredictionHistory(
        str(rig.folder / "history"), COMMENTS_CONFIG.prediction_schema()
    )
    rig.arrive(message(0, payload, 9), message(1, json.dumps(fields).encode()))
    rig.arrive(message(2, payload, 8, partition=1))
    history.follow(
        spark, rig.subscription(), MessageSink(rig.errors)
    ).awaitTermination()
    rig.arrive(message(3, payload, 7), message(4, payload, 99))
    history.follow(
        spark, rig.subscription(), MessageSink(rig.errors)
    ).awaitTermination()
    assert_rows(history.read(spark), None, [(1, "a", 0.0, START, "good", 4, at(7))])
    assert [(row.msg_offset, row.detail) for row in rig.dead_letters()] == [
        (1, "prediction_label")
    ]
