"""Test the serving, drill, delivery and messaging jobs against Python reference implementations."""

from scoreflow.plans import delivery, drills, messaging, user_models
from tests.brute_force import (
    TEXT_FIELDS,
    group_by,
    parse_timestamp,
    parse_json_object,
    tokens,
)
from tests.compare import assert_rows, assert_same, collect_rows

POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"
FEATURES_SCHEMA = (
    "id int, feature_a string, feature_b double, feature_c double, feature_d int"
)
RESULT_SCHEMA = "prediction double, timestamp timestamp, prediction_label string"
SHARED_OUTPUT_SCHEMA = f"source string, {POSITION_SCHEMA}, topic string, id int, prediction double, prediction_label string"


def features(m):
    return m.id, m.feature_a, m.feature_b, m.feature_c, m.feature_d


def second_half(data, table="messages") -> set:
    """Return the (partition, offset) pairs above the midpoint of each partition's offset range."""
    positions = set()
    for partition, rows in group_by(data.rows(table), lambda m: m.partition_id).items():
        offsets = [m.msg_offset for m in rows]
        midpoint = (min(offsets) + max(offsets)) / 2
        positions |= {(partition, offset) for offset in offsets if offset > midpoint}
    return positions


def test_upgraded_package_reprocesses_interrupted_batch(spark, data):
    upgraded_positions = second_half(data, "feature_messages")
    assert_rows(
        drills.serve_upgrade_mid_batch(spark, data.folder),
        f"{POSITION_SCHEMA}, topic string, id int, package_name string, prediction_label string, "
        "raw_value binary",
        [
            (
                *m.at,
                m.output,
                m.published_id,
                package if m.ok else None,
                m.prediction_label,
                m.raw_value,
            )
            for package in ("tier_slim", "tier_v1")
            for m in data.served("feature_messages", package)
            if (m.at in upgraded_positions) == (package == "tier_v1")
        ],
    )


def test_serves_user_defined_models(spark, data):
    rows = collect_rows(
        user_models.score_with_user_model(spark, data.folder), SHARED_OUTPUT_SCHEMA
    )
    schemas = {
        "messages": TEXT_FIELDS,
        "feature_messages": {
            "id": "INTEGER",
            "feature_c": "DOUBLE",
            "feature_d": "INTEGER",
        },
    }
    messages = {
        (name, *m.at): m for name in schemas for m in data.decoded(name, schemas[name])
    }
    served = {(row.source, row.partition_id, row.msg_offset): row for row in rows}
    assert len(rows) == len(messages)
    assert {key for key, row in served.items() if row.topic == "predictions"} == {
        key for key, m in messages.items() if m.valid and m.finite
    }

    predicted = group_by(
        [key for key in served if served[key].id is not None], lambda key: key[0]
    )
    keys_by_length = sorted(
        predicted["messages"], key=lambda key: len(tokens(messages[key].clean_text))
    )
    length_labels = [served[key].prediction_label for key in keys_by_length]
    assert length_labels == sorted(length_labels, key=["terse", "plain", "wordy"].index)
    assert length_labels[0] != length_labels[-1]
    cluster_assignments = {
        (
            (messages[key].feature_c, messages[key].feature_d),
            served[key].prediction_label,
        )
        for key in predicted["feature_messages"]
    }
    assert len(cluster_assignments) == len(dict(cluster_assignments))
    assert {label for _, label in cluster_assignments} == {"0", "1", "2"}


def test_first_start_from_latest_offset_skips_backlog(spark, data):
    new_positions = second_half(data)
    served = [m for m in data.served("messages", "mood_v1") if m.at in new_positions]
    assert_rows(
        drills.serve_from_latest(spark, data.folder),
        f"{POSITION_SCHEMA}, topic string, id int, prediction_label string",
        [(*m.at, m.output, m.published_id, m.prediction_label) for m in served],
    )


def test_resume_after_stop(spark, data):
    new_positions = second_half(data)
    served = data.served("messages", "mood_v1")
    assert_rows(
        drills.serve_resume_after_stop(spark, data.folder),
        f"{POSITION_SCHEMA}, run int, topic string, prediction_label string",
        [
            (*m.at, 2 if m.at in new_positions else 1, m.output, m.prediction_label)
            for m in served
        ],
    )


def test_package_upgrade(spark, data):
    upgraded_positions = second_half(data)
    assert_rows(
        drills.serve_package_upgrade(spark, data.folder),
        f"{POSITION_SCHEMA}, id int, package_name string, prediction double, prediction_label string",
        [
            (*m.at, m.id, package, m.prediction, m.prediction_label)
            for package in ("mood_v1", "mood_v2")
            for m in data.predicted("messages", package)
            if (m.at in upgraded_positions) == (package == "mood_v2")
        ],
    )


def test_recovers_from_failed_write(spark, data, caplog):
    served = data.served("messages", "mood_v1")
    assert_rows(
        drills.serve_recover_failed_write(spark, data.folder),
        f"{POSITION_SCHEMA}, topic string, prediction_label string, raw_value binary",
        [(*m.at, m.output, m.prediction_label, m.raw_value) for m in served],
    )
    assert "the output is down during batch 1" in caplog.text


def test_date_partitioned_sink(spark, data):
    assert_rows(
        delivery.sink_daily_folders(spark, data.folder),
        f"{POSITION_SCHEMA}, day date, id int, clean_text string, {RESULT_SCHEMA}",
        [
            (
                *m.at,
                m.day,
                m.id,
                m.clean_text,
                m.prediction,
                m.timestamp,
                m.prediction_label,
            )
            for m in data.predicted()
        ],
    )


def test_upsert_table(spark, data):
    predictions_by_id = group_by(data.predicted(), lambda m: m.id)
    latest = [
        max(rows, key=lambda m: (m.timestamp, m.at))
        for rows in predictions_by_id.values()
    ]
    assert_rows(
        delivery.sink_upsert_table(spark, data.folder),
        f"id int, {POSITION_SCHEMA}, clean_text string, {RESULT_SCHEMA}",
        [
            (m.id, *m.at, m.clean_text, m.prediction, m.timestamp, m.prediction_label)
            for m in latest
        ],
    )


def test_database_sink(spark, data):
    assert_rows(
        delivery.sink_to_database(spark, data.folder),
        f"{POSITION_SCHEMA}, {FEATURES_SCHEMA}, {RESULT_SCHEMA}",
        [
            (*m.at, *features(m), m.prediction, m.timestamp, m.prediction_label)
            for m in data.predicted("feature_messages", "tier_v1")
        ],
    )


def test_publish_comments(spark, data):
    rows = collect_rows(
        messaging.publish_comments(spark, data.folder),
        "value string, id bigint, clean_text string, timestamp timestamp",
    )
    assert_same(
        [(row.id, row.clean_text, row.timestamp) for row in rows],
        [(c.id, c.clean_text, c.created_at) for c in data.rows("source_comments")],
    )
    for row in rows:
        fields = [("id", row.id), ("clean_text", row.clean_text)]
        assert list(parse_json_object(row.value.encode()).items()) == [
            field for field in fields if field[1] is not None
        ]


def test_consume_predictions(spark, data):
    fields = {"clean_text": "STRING", "prediction_label": "STRING"}
    published = [m for m in data.decoded("prediction_messages", fields) if m.complete]
    assert_rows(
        messaging.consume_predictions(spark, data.folder),
        f"{POSITION_SCHEMA}, clean_text string, label string",
        [(*m.at, m.clean_text, m.prediction_label.upper()) for m in published],
    )


def test_publish_score_consume(spark, data):
    complete = [c for c in data.rows("source_comments") if None not in vars(c).values()]
    scored = [
        data.model("mood_v1").predict(c) for c in complete if -(2**31) <= c.id < 2**31
    ]
    assert_rows(
        messaging.publish_score_consume(spark, data.folder),
        "id int, clean_text string, label string",
        [(c.id, c.clean_text, c.prediction_label.upper()) for c in scored],
    )


def test_load_deduplicates_published_predictions(spark, data):
    def get_dedup_key(m):
        event_time = parse_timestamp((m.entries or {}).get("timestamp"))
        return m.id, m.clean_text, m.prediction, event_time, m.prediction_label

    fields = {**TEXT_FIELDS, "prediction": "DOUBLE", "prediction_label": "STRING"}
    messages_by_key = group_by(
        data.decoded("prediction_messages", fields), get_dedup_key
    )
    assert_rows(
        messaging.load_published_predictions(spark, data.folder),
        f"id int, clean_text string, {RESULT_SCHEMA}, copies bigint, first_published_at timestamp",
        [
            (*key, len(duplicates), min(m.timestamp for m in duplicates))
            for key, duplicates in messages_by_key.items()
            if None not in key
        ],
    )
