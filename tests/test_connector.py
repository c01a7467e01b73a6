"""Tests for the service on Kafka topics, using a fake Spark connector.

The fake returns two synthetic records and captures its read options and written messages.
"""

import json
import uuid

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from scoreflow import (
    KafkaTopic,
    MessageSink,
    PredictionSink,
    Route,
    Subscription,
    start_service,
)
from tests.builders import InMemoryPackageStore, keyword_package
from tests.handmade import START, comment_payload

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def stand_in(capture_dir, records: list[tuple]) -> type[DataSource]:
    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

    class Writer(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            for row in rows:
                headers = {
                    header.key: bytes(header.value).decode() for header in row.headers
                }
                message = {
                    "key": row.key,
                    "value": bytes(row.value).decode(),
                    "headers": headers,
                }
                (capture_dir / f"{self.topic}.{uuid.uuid4()}").write_text(
                    json.dumps(message)
                )
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def simpleStreamReader(self, schema):
            (capture_dir / "subscription.json").write_text(
                json.dumps(dict(self.options))
            )
            return Reader()

        def writer(self, schema, overwrite):
            return Writer(self.options["topic"])

    return Connector


def test_service_reads_and_writes_kafka_topics(spark, tmp_path, monkeypatch):
    def read_captured(name: str) -> dict:
        (file,) = tmp_path.glob(f"{name}.*")
        return json.loads(file.read_text())

    payloads = [comment_payload(7, "nice"), b"{oops}"]
    records = [
        (b"key", value, "in", 3, 40 + n, START, 0) for n, value in enumerate(payloads)
    ]
    spark.dataSource.register(stand_in(tmp_path, records))
    monkeypatch.setattr("scoreflow.sources.kafka._FORMAT", "stand_in")
    source = Subscription(KafkaTopic("in"), str(tmp_path / "checkpoint"))
    sinks = PredictionSink(KafkaTopic("out")), MessageSink(KafkaTopic("errors"))
    (query,) = start_service(
        spark,
        InMemoryPackageStore(keyword_package()),
        Route("keywords", source, *sinks),
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert read_captured("subscription")["subscribe"] == "in"
    common_headers = {"topic": "in", "partition_id": "3", "batch_id": "0"}
    assert read_captured("out") == {
        "key": None,
        "value": '{"id":7,"clean_text":"nice","prediction":0.0,'
        '"timestamp":"2025-03-01T22:00:00.000Z","prediction_label":"good"}',
        "headers": common_headers | {"msg_offset": "40", "package_name": "keywords"},
    }
    error_headers = {
        "msg_offset": "41",
        "reason": "malformed_json",
        "detail": "id,clean_text",
    }
    assert read_captured("errors") == {
        "key": None,
        "value": "{oops}",
        "headers": common_headers | error_headers,
    }
