"""Test decoding, scoring, labelling and backfill jobs against Python reference implementations."""

import json
import math
import re
from collections import Counter
from datetime import timezone
from types import SimpleNamespace

from scoreflow.plans import backfills, decoding, labelling, scoring
from tests.brute_force import TEXT_FIELDS, group_by, iso_millis, softmax, typed
from tests.compare import assert_rows, assert_same, collect_rows, read_error_rows

POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"
RESULT_SCHEMA = "prediction double, timestamp timestamp, prediction_label string"
LABELLED_SCHEMA = (
    f"{POSITION_SCHEMA}, id int, prediction double, prediction_label string"
)
PUBLISHED_FIELDS = {**TEXT_FIELDS, "prediction_label": "STRING"}


def assert_dead_letters(work_dir, messages) -> None:
    """Assert that the error output contains exactly these messages, with identical payloads."""
    actual = [
        (row.partition_id, row.msg_offset, row.value)
        for row in read_error_rows(work_dir)
    ]
    assert_same(actual, [(*m.at, m.value) for m in messages])


def cost_band(amount: float) -> int:
    return (amount >= 10) + (amount >= 100)


def test_decode_text_messages(spark, data):
    assert_rows(
        decoding.decode_text_messages(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, clean_text string, timestamp timestamp, value binary",
        [
            (*m.at, m.id, m.clean_text, m.timestamp, m.value)
            for m in data.decoded("messages")
        ],
    )


def test_decode_declared_types(spark, data):
    assert_rows(
        decoding.decode_declared_types(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, feature_a string, feature_b double, feature_c double, feature_d int, "
        "timestamp timestamp",
        [
            (
                *m.at,
                m.id,
                m.feature_a,
                m.feature_b,
                m.feature_c,
                m.feature_d,
                m.timestamp,
            )
            for m in data.decoded("feature_messages", data.model("tier_v1").fields)
        ],
    )


def test_validates_only_declared_fields(spark, data):
    fields = {"id": "INTEGER", "feature_c": "DOUBLE", "feature_b": "DOUBLE"}
    valid = [m for m in data.decoded("feature_messages", fields) if m.valid]
    assert_rows(
        decoding.keep_valid_messages(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, feature_c double, feature_b double, timestamp timestamp",
        [(*m.at, m.id, m.feature_c, m.feature_b, m.timestamp) for m in valid],
    )


def test_dead_letters_include_raw_payload_and_error_reason(spark, data):
    def get_error_details(m):
        nulls = [
            name
            for name in ("id", "clean_text", "timestamp")
            if getattr(m, name) is None
        ]
        reason = (
            "malformed_json" if nulls[:2] == ["id", "clean_text"] else "invalid_fields"
        )
        return "null_payload" if m.value is None else reason, ",".join(nulls)

    invalid = [m for m in data.decoded("messages") if not m.valid]
    assert_rows(
        decoding.write_dead_letters(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, clean_text string, timestamp timestamp, value binary, "
        "reason string, null_fields string",
        [
            (*m.at, m.id, m.clean_text, m.timestamp, m.value, *get_error_details(m))
            for m in invalid
        ],
    )


def test_score_message_table(spark, data, capsys, tmp_path):
    assert_rows(
        scoring.score_message_table(spark, data.folder, str(tmp_path)),
        f"id int, clean_text string, {RESULT_SCHEMA}",
        [
            (m.id, m.clean_text, m.prediction, m.timestamp, m.prediction_label)
            for m in data.predicted()
        ],
    )
    assert len(re.findall(r"(good|neutral|bad)\|\n", capsys.readouterr().out)) == 20
    assert_dead_letters(tmp_path, [m for m in data.decoded("messages") if not m.valid])


def test_score_comment_table(spark, data):
    complete = [c for c in data.rows("source_comments") if None not in vars(c).values()]
    assert_rows(
        scoring.score_comment_table(spark, data.folder),
        f"id bigint, clean_text string, {RESULT_SCHEMA}",
        [
            (c.id, c.clean_text, c.prediction, c.created_at, c.prediction_label)
            for c in map(data.model("mood_v1").predict, complete)
        ],
    )


def test_score_saved_package(spark, data):
    assert_rows(
        scoring.score_saved_package(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, clean_text string, {RESULT_SCHEMA}",
        [
            (*m.at, m.id, m.clean_text, m.prediction, m.timestamp, m.prediction_label)
            for m in data.predicted("messages", "mood_v2")
        ],
    )


def test_scoring_supports_64_bit_ids(spark, data):
    valid = [
        m for m in data.decoded("messages", {**TEXT_FIELDS, "id": "LONG"}) if m.valid
    ]
    assert_rows(
        scoring.score_wide_ids(spark, data.folder),
        f"{POSITION_SCHEMA}, id bigint, wide boolean, prediction double, prediction_label string",
        [
            (
                *m.at,
                m.id,
                not -(2**31) <= m.id < 2**31,
                m.prediction,
                m.prediction_label,
            )
            for m in map(data.model("mood_v1").predict, valid)
        ],
    )


def test_score_with_probabilities(spark, data):
    assert_rows(
        scoring.score_with_probabilities(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, prediction_label string, p_good double, p_neutral double, p_bad double",
        [
            (*m.at, m.id, m.prediction_label, *softmax(m.scores))
            for m in data.predicted()
        ],
    )


def test_regression_messages_round_trip_exactly(spark, data, tmp_path):
    published_df = scoring.score_regression_messages(spark, data.folder, str(tmp_path))
    assert_dead_letters(
        tmp_path, [m for m in data.served("feature_messages", "cost_v1") if not m.ok]
    )
    rows = collect_rows(published_df, f"{LABELLED_SCHEMA}, value string")
    expected = {m.at: m for m in data.predicted("feature_messages", "cost_v1")}
    assert_same(
        [(row.partition_id, row.msg_offset, row.id, row.prediction) for row in rows],
        [(*m.at, m.id, m.prediction) for m in expected.values()],
    )
    for row in rows:
        m = expected[row.partition_id, row.msg_offset]
        assert float(row.prediction_label) == row.prediction
        assert list(json.loads(row.value).items()) == [
            *((name, getattr(m, name)) for name in data.model("cost_v1").fields),
            ("prediction", row.prediction),
            ("timestamp", iso_millis(m.timestamp)),
            ("prediction_label", row.prediction_label),
        ]


def test_reports_rows_skipped_by_model(spark, data):
    def get_outcome(m):
        if m.ok and m.feature_a in data.model("tier_v1").terms:
            return "predicted", m.prediction_label
        return "skipped" if m.valid else "invalid", None

    assert_rows(
        scoring.account_for_skipped_rows(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, outcome string, prediction_label string",
        [
            (*m.at, m.id, *get_outcome(m))
            for m in data.served("feature_messages", "tier_v1")
        ],
    )


def test_event_thresholds(spark, data, tmp_path):
    events = [
        e for e in data.rows("events") if None not in (e.event_type, e.value, e.ts)
    ]
    assert_rows(
        scoring.score_event_thresholds(spark, data.folder, str(tmp_path)),
        f"id bigint, event_type string, amount double, {RESULT_SCHEMA}",
        [
            (e.event_id, e.event_type, e.value, float(cost_band(e.value)))
            + (
                e.ts.replace(tzinfo=timezone.utc),
                ("low", "mid", "high")[cost_band(e.value)],
            )
            for e in events
            if not math.isnan(e.value)
        ],
    )
    scored = Counter(e.event_id for e in events if not math.isnan(e.value))
    rejected = Counter(row.id for row in read_error_rows(tmp_path) if row.reason)
    assert scored + rejected == Counter(e.event_id for e in data.rows("events"))


def test_incomplete_label_mapping(spark, data):
    assert_rows(
        labelling.label_with_dictionary(spark, data.folder),
        f"{LABELLED_SCHEMA}, reason string",
        [
            (*m.at, m.id, m.prediction, m.prediction_label)
            + ("unknown_label" if m.prediction_label is None else None,)
            for m in data.predicted("messages", "mood_stars")
        ],
    )


def test_identity_labels(spark, data):
    predictions = data.predicted("messages", "mood_plain")
    assert_rows(
        labelling.label_with_identity(spark, data.folder),
        LABELLED_SCHEMA,
        [(*m.at, m.id, m.prediction, f"{m.prediction:.1f}") for m in predictions],
    )


def test_label_with_custom_rule(spark, data):
    costs = data.predicted("feature_messages", "cost_v1")
    assert_rows(
        labelling.label_with_custom_rule(spark, data.folder),
        LABELLED_SCHEMA,
        [
            (*m.at, m.id, m.prediction, ("low", "mid", "high")[cost_band(m.prediction)])
            for m in costs
        ],
    )


def test_label_with_row_function(spark, data):
    def get_bucket_label(cost: float):
        return None if cost < 0 else str(int(cost) - int(cost) % 5)

    costs = data.predicted("feature_messages", "cost_v1")
    assert_rows(
        labelling.label_with_row_function(spark, data.folder),
        LABELLED_SCHEMA,
        [(*m.at, m.id, m.prediction, get_bucket_label(m.prediction)) for m in costs],
    )


def test_replay_dead_letters(spark, data):
    labelled = [
        m for m in data.decoded("prediction_messages", PUBLISHED_FIELDS) if m.complete
    ]
    published_keys = {(m.id, m.clean_text) for m in labelled}

    def get_outcome(m):
        if not m.complete:
            return "still_invalid", None
        if (m.id, m.clean_text) in published_keys:
            return "already_published", None
        return "replayed", data.model("mood_v1").predict(m).prediction_label

    expected = []
    for payload, duplicates in group_by(
        data.decoded("error_messages"), lambda m: m.value
    ).items():
        earliest = min(duplicates, key=lambda m: (m.timestamp, m.at))
        if payload is not None:
            expected.append(
                (*earliest.at, len(duplicates), earliest.id, *get_outcome(earliest))
            )
    assert_rows(
        backfills.replay_dead_letters(spark, data.folder),
        f"{POSITION_SCHEMA}, copies bigint, id int, outcome string, prediction_label string",
        expected,
    )


def test_repair_dead_letters(spark, data, tmp_path):
    expected = []
    for m in data.decoded("error_messages"):
        if m.entries is None or m.complete:
            continue
        raw_id = m.entries.get("id")
        is_digits = isinstance(raw_id, str) and re.fullmatch("[0-9]+", raw_id)
        parsed_id = typed(int(raw_id) if is_digits else raw_id, "LONG")
        text_keys = ("clean_text", "cleanText", "Clean_Text", "text")
        key = next((key for key in text_keys if m.entries.get(key) is not None), None)
        if parsed_id is not None and key is not None:
            text = typed(m.entries[key], "STRING")
            scored = data.model("mood_v1").predict(SimpleNamespace(clean_text=text))
            expected.append(
                (
                    *m.at,
                    parsed_id,
                    text,
                    key,
                    scored.prediction,
                    scored.prediction_label,
                )
            )
    assert_rows(
        backfills.repair_dead_letters(spark, data.folder, work_dir=str(tmp_path)),
        f"{POSITION_SCHEMA}, id bigint, clean_text string, text_key string, "
        "prediction double, prediction_label string",
        expected,
    )
    repaired_positions = {row[:2] for row in expected}
    invalid = [m for m in data.decoded("error_messages") if not m.complete]
    assert_dead_letters(
        tmp_path, [m for m in invalid if m.at not in repaired_positions]
    )


def test_rescore_published_predictions(spark, data):
    expected = []
    for m in data.decoded("prediction_messages", PUBLISHED_FIELDS):
        if m.complete:
            rescored = data.model("mood_v2").predict(m)
            old_label = m.prediction_label
            result = (
                rescored.prediction,
                rescored.prediction_label,
                rescored.prediction_label != old_label,
            )
            expected.append((*m.at, m.id, old_label, *result))
    assert_rows(
        backfills.rescore_published_predictions(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, old_label string, prediction double, prediction_label string, "
        "changed boolean",
        expected,
    )
