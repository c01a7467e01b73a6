"""A write-ahead log of each batch's routing decision, which makes replays deterministic.

The service can stop between a batch's two writes. If the replay then used a different package, or
hit a failure that the first attempt did not, a message could be routed to a different output and
end up lost or duplicated.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from scoreflow.batch import Batch
from scoreflow.storage import StoragePath
from scoreflow.streaming.quarantine import FailedBlocks


@dataclass(frozen=True)
class BatchDecision:
    """The package used to score a batch and, if its model failed, the reason and failed blocks."""

    package: str
    failure: str | None = None
    blocks: FailedBlocks = field(default_factory=list)


class DecisionLog:
    """Stores the decision for the in-progress batch in the stream's checkpoint folder."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._folder = StoragePath(spark, checkpoint) / "decisions"
        self._last_written: StoragePath | None = None

    def recorded(self, batch: Batch) -> BatchDecision | None:
        """Return the decision recorded by an earlier attempt at `batch`, if any."""
        path = self._folder / f"{batch}.json"
        return BatchDecision(**json.loads(path.read_text())) if path.exists() else None

    def record(self, batch: Batch, decision: BatchDecision) -> BatchDecision:
        path = self._folder / f"{batch}.json"
        path.create_once(
            lambda temp_path: temp_path.write_text(json.dumps(asdict(decision)))
        )
        # The previous batch completed before this one started, so its entry can be deleted.
        if self._last_written is not None:
            self._last_written.remove()
        self._last_written = path
        return decision
