"""Small model packages and topics for unit tests. All texts and malformed payloads are synthetic."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from scoreflow import (
    FolderTopic,
    MessageSink,
    ModelPackage,
    PackageConfig,
    PredictionSink,
    Route,
    Subscription,
    serve,
)
from tests.brute_force import parse_json_object
from tests.compare import collect_rows
from tests.handmade import TIMESTAMP_TYPE, MOOD_LABELS, START, TEXT_FEATURES

KEYWORD_RULE = (
    "double(CASE WHEN clean_text LIKE '%hate%' THEN 2 WHEN clean_text LIKE '%nice%' THEN 0 "
    "WHEN clean_text = 'poison' THEN raise_error('the model choked') ELSE 1 END)"
)
MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "msg_key": pa.string(),
        "value": pa.binary(),
        "timestamp": TIMESTAMP_TYPE,
    }
)


def sql_package(
    statement: str, features=TEXT_FEATURES, labels=MOOD_LABELS, name="keywords"
) -> ModelPackage:
    model = PipelineModel([SQLTransformer(statement=statement)])
    return ModelPackage(name, PackageConfig(features, labels), model)


def keyword_package(labels=MOOD_LABELS) -> ModelPackage:
    """Build a package that predicts sentiment from keywords and raises on the text 'poison'."""
    return sql_package(
        f"SELECT *, {KEYWORD_RULE} AS prediction FROM __THIS__", labels=labels
    )


def message(
    offset: int, value: bytes | None, minutes=0.0, key="key", partition=0
) -> dict:
    timestamp = None if minutes is None else START + timedelta(minutes=minutes)
    return dict(
        zip(MESSAGE_SCHEMA.names, ["input", partition, offset, key, value, timestamp])
    )


def message_frame(spark, messages: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(messages, MESSAGE_SCHEMA))


def payload_frame(spark, *payloads: bytes | None):
    return message_frame(
        spark, [message(offset, value) for offset, value in enumerate(payloads)]
    )


class InMemoryPackageStore(dict):
    """An in-memory package store, keyed by package name."""

    def __init__(self, *packages: ModelPackage):
        super().__init__({package.name: package for package in packages})

    def load(self, name: str) -> ModelPackage:
        return self[name]


class ServiceHarness:
    """Test harness for a scoring service with file-based input, prediction and error topics."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.input, self.predictions, self.errors = (
            FolderTopic(str(folder / name)).create(spark)
            for name in ("input", "predictions", "errors")
        )
        self._n_files = self._n_messages = 0

    def arrive(self, *messages: dict) -> None:
        """Write the messages to one input file, which `subscription` reads as one micro-batch."""
        self._n_files += 1
        self._n_messages += len(messages)
        staging_path = self.folder / "draft.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(messages), MESSAGE_SCHEMA), staging_path
        )
        os.utime(staging_path, (self._n_files, self._n_files))
        staging_path.rename(f"{self.input.path}/{self._n_files}.parquet")

    def send(self, *payloads: bytes | None) -> None:
        """Write the payloads to one input file at the next offsets."""
        self.arrive(
            *(message(self._n_messages + n, value) for n, value in enumerate(payloads))
        )

    def lose_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the last batch's writes."""
        commits_dir = self.folder / "checkpoint/commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def subscription(self, **overrides) -> Subscription:
        topic = replace(self.input, file_messages=1_000)
        default = Subscription(
            topic, str(self.folder / "checkpoint"), "earliest", drain=True
        )
        return replace(default, **overrides)

    def route(self, **overrides) -> Route:
        sinks = PredictionSink(self.predictions), MessageSink(self.errors)
        return replace(Route("keywords", self.subscription(), *sinks), **overrides)

    def serve(self, *packages: ModelPackage, **overrides) -> None:
        serve(
            self.spark,
            InMemoryPackageStore(keyword_package(), *packages),
            self.route(**overrides),
        )

    def published(self) -> list[tuple[int, str]]:
        """Return the (offset, label) of each prediction, sorted by offset."""
        rows = collect_rows(self.predictions.read(self.spark))
        return sorted(
            (row.msg_offset, parse_json_object(row.value)["prediction_label"])
            for row in rows
        )

    def dead_letters(self) -> list:
        rows = collect_rows(
            self.errors.read(self.spark, "reason string, detail string")
        )
        return sorted(rows, key=lambda row: row.msg_offset)

    def rejected(self) -> list[tuple[int, str]]:
        """Return the (offset, reason) of each dead letter, sorted by offset."""
        return [(row.msg_offset, row.reason) for row in self.dead_letters()]
