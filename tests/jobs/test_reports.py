"""Test the audit, monitoring and model health jobs against Python reference implementations."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import mean

from scoreflow.plans import audits, monitoring
from tests.brute_force import truncate_to_millis, group_by, parse_timestamp, tokens
from tests.compare import assert_rows, collect_rows

NUMERIC_FEATURES = ("feature_b", "feature_c", "feature_d")
MOOD_LABELS = ("good", "neutral", "bad")


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def truncate_to_hour(m):
    return m.timestamp.replace(minute=0, second=0, microsecond=0)


def assert_quantile(estimate, values, quantile, tolerance):
    values = sorted(values)
    ranks = range(bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1)
    assert any(
        abs(rank - quantile * len(values)) <= tolerance * len(values) + 1
        for rank in ranks
    )


def test_check_packages_against_topics(spark, data):
    def validate_config(config_json):
        try:
            config = json.loads(config_json)
            features = config["input_schema"].items()
            _ = config["output_labels"].items()
        except (ValueError, KeyError, TypeError, AttributeError):
            return "bad_config", None
        if any(dtype not in ("STRING", "INTEGER", "DOUBLE") for _, dtype in features):
            return "bad_type", None
        if {"id", "timestamp", "prediction", "prediction_label"} & {
            n.lower() for n, _ in features
        }:
            return "name_clash", None
        return "ok", {"id": "INTEGER", **dict(features)}

    expected = []
    for package in data.rows("model_packages"):
        status, fields = validate_config(package.config)
        for source in ("messages", "feature_messages"):
            n_valid = fields and sum(m.valid for m in data.decoded(source, fields))
            expected.append(
                (package.package_name, source, status, len(data.rows(source)), n_valid)
            )
    assert_rows(
        audits.check_packages_against_topics(spark, data.folder),
        "package_name string, source string, status string, n_messages bigint, n_valid bigint",
        expected,
    )


def test_dead_letter_reasons(spark, data):
    def get_error_reason(m):
        if m.value is None:
            return "null_payload"
        n_null = [m.id, m.clean_text].count(None)
        return ("batch_failure", "invalid_fields", "malformed_json")[n_null]

    messages = data.decoded("error_messages")
    daily_counts = Counter(m.day for m in messages)
    assert_rows(
        audits.dead_letter_daily_reasons(spark, data.folder),
        "day date, reason string, n_messages bigint, n_payloads bigint, share double",
        [
            (
                day,
                reason,
                len(rows),
                len({m.value for m in rows} - {None}),
                len(rows) / daily_counts[day],
            )
            for (day, reason), rows in group_by(
                messages, lambda m: (m.day, get_error_reason(m))
            ).items()
        ],
    )


def test_field_failure_profile(spark, data):
    def get_field_state(m, field):
        value = getattr(m, field)
        if m.entries is None:
            return "unreadable"
        if value is None:
            return "absent" if m.entries.get(field) is None else "wrong_type"
        return (
            "non_finite"
            if isinstance(value, float) and not math.isfinite(value)
            else "ok"
        )

    fields = data.model("tier_v1").fields
    messages = data.decoded("feature_messages", fields)
    counts = Counter(
        (field, get_field_state(m, field)) for m in messages for field in fields
    )
    assert_rows(
        audits.field_failure_profile(spark, data.folder),
        "field string, state string, n_messages bigint, share double",
        [(*key, count, count / len(messages)) for key, count in counts.items()],
    )


def test_payload_key_statistics(spark, data):
    occurrences = [
        (key, m) for m in data.decoded("messages") for key in m.entries or {}
    ]
    expected = []
    for key, rows in group_by(occurrences, lambda occurrence: occurrence[0]).items():
        producers = {m.msg_key for _, m in rows} - {None}
        timestamps = {m.timestamp for _, m in rows} - {None}
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        expected.append(
            (key, key in ("id", "clean_text"), len(rows), len(producers), *time_range)
        )
    assert_rows(
        audits.payload_key_census(spark, data.folder),
        "key_name string, declared boolean, n_messages bigint, n_producers bigint, "
        "first_seen timestamp, last_seen timestamp",
        expected,
    )


def test_producer_reject_rates(spark, data):
    expected = []
    for key, rows in group_by(data.decoded("messages"), lambda m: m.msg_key).items():
        rejected = [m for m in rows if not m.valid]
        last_rejected_at = max({m.timestamp for m in rejected} - {None}, default=None)
        expected.append(
            (key, len(rows), len(rejected), len(rejected) / len(rows), last_rejected_at)
        )
    assert_rows(
        audits.producer_reject_rates(spark, data.folder),
        "msg_key string, n_messages bigint, n_rejected bigint, reject_rate double, "
        "last_rejected_at timestamp",
        expected,
    )


def test_lost_offset_ranges(spark, data):
    messages = sorted(data.decoded("messages"), key=lambda m: m.at)
    assert_rows(
        audits.lost_offset_ranges(spark, data.folder),
        "partition_id bigint, first_missing bigint, last_missing bigint, n_missing bigint, "
        "time_before timestamp, time_after timestamp",
        [
            (
                a.partition_id,
                a.msg_offset + 1,
                b.msg_offset - 1,
                b.msg_offset - a.msg_offset - 1,
            )
            + (a.timestamp, b.timestamp)
            for a, b in zip(messages, messages[1:])
            if a.partition_id == b.partition_id and b.msg_offset > a.msg_offset + 1
        ],
    )


def test_publish_lag(spark, data):
    rows = collect_rows(
        audits.approx_publish_lag(spark, data.folder),
        "day date, n_messages bigint, p50_ms bigint, p95_ms bigint, p99_ms bigint, max_ms bigint",
    )
    lags = {}
    for m in data.decoded("prediction_messages"):
        if event_time := parse_timestamp((m.entries or {}).get("timestamp")):
            lag = truncate_to_millis(m.timestamp) - truncate_to_millis(event_time)
            lags.setdefault(m.day, []).append(lag // timedelta(milliseconds=1))
    assert sorted(row.day for row in rows) == sorted(lags)
    for row in rows:
        assert (row.n_messages, row.max_ms) == (len(lags[row.day]), max(lags[row.day]))
        for estimate, quantile in [
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ]:
            assert_quantile(estimate, lags[row.day], quantile, 0.002)


def test_hourly_labels(spark, data):
    counts = Counter(
        (truncate_to_hour(m), m.prediction_label) for m in data.predicted()
    )
    assert_rows(
        monitoring.stream_hourly_labels(spark, data.folder),
        "hour_start timestamp, prediction_label string, n_messages bigint",
        [(*key, count) for key, count in counts.items()],
    )


def test_reject_rate_alerts(spark, data):
    totals, rejects = Counter(), Counter()
    for m in data.decoded("messages"):
        for hours in range(6 if m.timestamp else 0):
            totals[truncate_to_hour(m) - timedelta(hours=hours)] += 1
            rejects[truncate_to_hour(m) - timedelta(hours=hours)] += not m.valid
    assert_rows(
        monitoring.stream_reject_rate_alerts(spark, data.folder),
        "window_start timestamp, window_end timestamp, n_messages bigint, n_rejected bigint, "
        "reject_rate double",
        [
            (
                start,
                start + timedelta(hours=6),
                total,
                rejects[start],
                rejects[start] / total,
            )
            for start, total in totals.items()
            if total >= 10 and 4 * rejects[start] >= total
        ],
    )


def test_reject_bursts(spark, data):
    rejects = [
        (m.msg_key, m.timestamp) for m in data.decoded("messages") if not m.complete
    ]
    bursts = []
    for key, timestamp in sorted(reject for reject in rejects if None not in reject):
        if (
            bursts
            and bursts[-1][0] == key
            and timestamp - bursts[-1][2] <= timedelta(minutes=30)
        ):
            bursts[-1] = (key, bursts[-1][1], timestamp, bursts[-1][3] + 1)
        else:
            bursts.append((key, timestamp, timestamp, 1))
    assert_rows(
        monitoring.stream_reject_bursts(spark, data.folder),
        "msg_key string, first_at timestamp, last_at timestamp, n_rejected bigint",
        bursts,
    )
