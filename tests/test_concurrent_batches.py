"""Tests for concurrent scoring of micro-batches. All payloads are synthetic."""

import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scoreflow import FolderTopic
from tests.builders import keyword_package

NICE = b'{"id": 1, "clean_text": "nice"}'
POISON = b'{"id": 2, "clean_text": "poison"}'


def serve_in_pairs(rig, **overrides):
    source = rig.subscription(max_messages=2, ordered_runs=1, concurrent_batches=3)
    rig.serve(replace(keyword_package(), exhaustive=True), source=source, **overrides)


def test_concurrent_batches_are_published_and_checkpointed_in_order(rig, monkeypatch):
    original_append = FolderTopic.append
    original_adopt = FolderTopic.adopt
    barrier = threading.Barrier(3, timeout=120)
    adopt_calls = []

    def append_after_barrier(topic, messages, batch):
        barrier.wait()
        original_append(topic, messages, batch)

    def spy_adopt(topic, spark, staging, batch):
        [checkpoint_file] = (rig.folder / "checkpoint/intake").glob("*.json")
        adopt_calls.append((batch.number, int(checkpoint_file.stem[-10:])))
        original_adopt(topic, spark, staging, batch)

    monkeypatch.setattr(FolderTopic, "append", append_after_barrier)
    monkeypatch.setattr(FolderTopic, "adopt", spy_adopt)
    rig.send(*[NICE, b"{"] * 6)
    serve_in_pairs(rig, quarantine=None)
    assert adopt_calls == [(n // 2, n // 2) for n in range(12)]
    assert rig.published() == [(n, "good") for n in range(0, 12, 2)]
    assert rig.rejected() == [(n, "malformed_json") for n in range(1, 12, 2)]
    mtimes = [
        file.stat().st_mtime
        for file in sorted(Path(rig.predictions.path).glob("*/part-*"))
    ]
    assert len(mtimes) == 6 and mtimes == sorted(mtimes)


def test_failed_batch_blocks_later_batches_until_restart(rig):
    rig.send(NICE, NICE, NICE, POISON, NICE, NICE, NICE)
    with pytest.raises(StreamingQueryException):
        serve_in_pairs(rig, quarantine=None)
    assert rig.published() == [(0, "good"), (1, "good")]
    assert len(list(Path(rig.predictions.path).iterdir())) == 1
    serve_in_pairs(rig)
    assert rig.published() == [(n, "good") for n in (0, 1, 4, 5, 6)]
    assert rig.rejected() == [(2, "batch_failure"), (3, "batch_failure")]


def test_crash_between_sink_commits_causes_no_loss_or_duplicates(rig, monkeypatch):
    original_adopt = FolderTopic.adopt

    def failing_adopt(topic, spark, staging, batch):
        if topic == rig.errors and batch.number == 1:
            raise OSError("crash")
        original_adopt(topic, spark, staging, batch)

    rig.send(*[NICE, b"{"] * 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderTopic, "adopt", failing_adopt)
        serve_in_pairs(rig, quarantine=None)
    serve_in_pairs(rig, quarantine=None)
    assert rig.published() == [(n, "good") for n in (0, 2, 4)]
    assert rig.rejected() == [(n, "malformed_json") for n in (1, 3, 5)]
