"""Batch identifiers that let sinks detect replays and write idempotently."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame


class Batch(NamedTuple):
    """A batch ID made up of a stream name and a batch number.

    The stream name is tied to the checkpoint and is stable across restarts, so a replayed batch
    keeps its ID and batch 0 of a different stream is never mistaken for a replay.
    """

    stream: str
    number: int

    @classmethod
    def single(cls) -> Batch:
        """Create a unique batch ID for a non-streaming write."""
        return cls(uuid.uuid4().hex, 0)

    def rest(self) -> Batch:
        """Return the ID used when another package takes over the remainder of this batch."""
        return Batch(f"{self.stream}.rest", self.number)

    @property
    def query_name(self) -> str:
        return self.stream.partition(".")[0]

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:010d}"


Sink = Callable[[DataFrame, Batch], object]
"""A callable that writes one batch. It may be called more than once for the same batch."""
