"""Tests for file-based and Kafka topics. Kafka tests check connector options and columns without a broker."""

import json
import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from scoreflow import KafkaTopic, Subscription, publish_records
from scoreflow.session import temporary_settings
from scoreflow.sources.kafka import from_kafka_records, to_kafka_records
from tests.brute_force import group_by
from tests.builders import message, payload_frame
from tests.compare import assert_rows, collect_rows
from tests.handmade import START


def collect_batches(spark, subscription: Subscription) -> list[list]:
    batches = []
    subscription.feed(
        spark, lambda df, batch: batches.append(collect_rows(df))
    ).awaitTermination()
    return batches


def test_subscription_defaults_and_validation():
    subscription = Subscription(KafkaTopic("messages"), "checkpoint")
    assert (subscription.start, subscription.max_messages) == ("latest", 1_000)
    for invalid_options in ({"start": "newest"}, {"max_messages": 0}):
        with pytest.raises(ValueError):
            replace(subscription, **invalid_options)


def test_ordered_backlog_fills_batches_with_sparse_out_of_order_offsets(spark, rig):
    partition_offsets = [(0, 1_000 * n) for n in range(45)] + [
        (3, 2),
        (3, 99),
        (3, 1_000),
        (3, 1_001),
    ]
    random.Random(1).shuffle(partition_offsets)
    for file_index in range(3):
        rig.arrive(
            *(
                message(offset, b"", partition=p)
                for p, offset in partition_offsets[file_index::3]
            )
        )

    batches = collect_batches(spark, rig.subscription(max_messages=13, ordered_runs=1))
    assert list(map(len, batches)) == [13, 13, 13, 10]
    consumed = [
        (m.partition_id, m.msg_offset, n)
        for n, batch in enumerate(batches)
        for m in batch
    ]
    assert sorted(row[:2] for row in consumed) == sorted(partition_offsets)
    for rows in group_by(sorted(consumed), lambda row: row[0]).values():
        assert rows == sorted(rows, key=lambda row: row[2])
    assert not list((rig.folder / "checkpoint/queues").iterdir())


def test_batches_split_at_offset_run_boundaries_unless_run_exceeds_limit(spark, rig):
    offsets = [0, 1, 2, 10, 11, 20, 21, 22, 23, *range(30, 38), 40]
    rig.arrive(*(message(offset, b"") for offset in offsets))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        batches = collect_batches(
            spark, rig.subscription(max_messages=6, ordered_runs=10)
        )
    batch_offsets = [sorted(m.msg_offset for m in batch) for batch in batches]
    assert batch_offsets == [offsets[:5], offsets[5:9], offsets[9:15], offsets[15:]]


def test_batching_combines_small_files_and_splits_large_files(spark, rig):
    for message_count in (3, 1, 2):
        rig.send(*[b""] * message_count)
    for limit, expected_sizes in [(7, [4, 2]), (2, [2, 1, 1, 2])]:
        checkpoint = str(rig.folder / f"checkpoint-{limit}")
        subscription = rig.subscription(
            topic=rig.input, max_messages=limit, checkpoint=checkpoint
        )
        assert list(map(len, collect_batches(spark, subscription))) == expected_sizes


def test_large_file_added_after_query_start_respects_default_batch_limit(spark, rig):
    batch_sizes = {}
    subscription = Subscription(rig.input, str(rig.folder / "checkpoint"))
    query = subscription.feed(
        spark, lambda df, batch: batch_sizes.update({batch.number: df.count()})
    )
    try:
        for message_count in (2_500, 5):
            rig.send(*[b""] * message_count)
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == {0: 1_000, 1: 1_000, 2: 500, 3: 5}


def test_restart_replays_only_uncommitted_batch_of_split_file(spark, rig):
    received_batches = []

    def sink(df, batch):
        received_batches.append(
            (batch.number, sorted(m.msg_offset for m in collect_rows(df)))
        )
        if len(received_batches) == 2:
            raise OSError("crash")

    rig.send(*[b""] * 8)
    with pytest.raises(StreamingQueryException):
        rig.subscription(max_messages=2).feed(spark, sink).awaitTermination()
    rig.subscription(max_messages=3).feed(spark, sink).awaitTermination()
    rig.lose_last_commit()
    rig.send(b"")
    rig.subscription(max_messages=3).feed(spark, sink).awaitTermination()
    assert received_batches == [
        (0, [0, 1]),
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [4, 5, 6]),
        (3, [7]),
        (4, [8]),
    ]


def test_batches_are_repartitioned_to_configured_task_count(spark, rig):
    rig.send(b"old")
    assert collect_batches(spark, rig.subscription(start="latest", tasks=3)) == []
    rig.send(b"new")
    received_batches = []
    rig.subscription(tasks=3).feed(
        spark,
        lambda df, batch: received_batches.append(
            (df.rdd.getNumPartitions(), df.first().value)
        ),
    ).awaitTermination()
    assert received_batches == [(3, b"new")]


def test_published_records_get_consecutive_offsets(spark, rig):
    for start_id, num_partitions in [(0, 2), (10, 3)]:
        publish_records(
            spark.range(start_id, start_id + 10, 1, num_partitions), rig.input
        )
    messages = collect_rows(rig.input.read(spark))
    assert sorted(json.loads(m.value)["id"] for m in messages) == list(range(20))
    assert all(
        m.topic == "input" and m.msg_key is None and m.timestamp for m in messages
    )
    for rows in group_by(messages, lambda m: m.partition_id).values():
        assert sorted(m.msg_offset for m in rows) == list(range(len(rows)))


def test_kafka_source_and_sink_options(spark):
    topic = KafkaTopic(
        "in", "a:1,b:2", {"kafka.client.id": "me", "minPartitions": "64"}
    )
    client_options = {"kafka.bootstrap.servers": "a:1,b:2", "kafka.client.id": "me"}
    assert topic.sink_options() == client_options | {"topic": "in"}
    assert topic.source_options(spark, "latest", 1_000) == client_options | {
        "subscribe": "in",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert topic.source_options(spark, {0: 5})["startingOffsets"] == '{"in": {"0": 5}}'
    with pytest.raises(ValueError):
        topic.source_options(spark, 5)


def test_metadata_columns_round_trip_as_kafka_headers(spark):
    # Synthetic payload that is not valid UTF-8.
    header_exprs = [
        "'malformed_json' AS reason",
        "string(null) AS detail",
        "4L AS batch_id",
    ]
    kafka_df = to_kafka_records(
        payload_frame(spark, b"\xff").selectExpr("*", *header_exprs)
    )
    assert kafka_df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    broker_exprs = [
        "'errors' topic",
        "2 partition",
        "9L offset",
        f"timestamp'{START}' timestamp",
    ]
    assert_rows(
        from_kafka_records(
            kafka_df.selectExpr("*", *broker_exprs),
            "reason string, detail string, batch_id bigint",
        ),
        "topic string, partition_id bigint, msg_offset bigint, msg_key string, value binary, "
        "timestamp timestamp, reason string, detail string, batch_id bigint",
        [("errors", 2, 9, "key", b"\xff", START, "malformed_json", None, 4)],
    )
