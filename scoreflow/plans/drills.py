"""Rehearsals of a service's life cycle on a recorded topic: first start, restart, upgrade, outage.

Each lets the recording arrive in a fresh topic, interrupts the service along the way and returns
what the outputs hold in the end, which shows whether a message was lost or served twice.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import replace
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.batch import Batch
from scoreflow.operators.decode import POSITION_COLUMNS
from scoreflow.partitioning import broadcast_if_small
from scoreflow.plans.workspace import BACKLOG_MESSAGES, FINITE_ONLY, Workspace
from scoreflow.streaming.quarantine import describe_root_cause
from scoreflow.streaming.service import Route, serve
from scoreflow.streaming.subscription import Subscription

log = logging.getLogger(__name__)


class RehearsedOutage(OSError):
    """The failure of an output that a drill has taken down on purpose."""


class _TwoPhaseTopic:
    """A topic that receives a recording in two halves, split at each partition's middle offset."""

    def __init__(self, work: Workspace, recording: str):
        self._topic = work.input_topic(recording)
        self.subscription: Subscription = work.backlog(self._topic)
        low = F.min("msg_offset")
        high = F.max("msg_offset")
        middles = (
            work.messages(recording, spread=False)
            .groupBy("partition_id")
            .agg((low + F.shiftright(high - low, 1)).alias("middle"))
        )
        self._messages = work.messages(recording).join(
            broadcast_if_small(middles), "partition_id"
        )

    def first_half(self) -> None:
        self._arrive(self._messages.where(F.col("msg_offset") <= F.col("middle")))

    def second_half(self) -> None:
        self._arrive(self._messages.where(F.col("msg_offset") > F.col("middle")))

    def _arrive(self, messages: DataFrame) -> None:
        self._topic.append(messages.drop("middle"), Batch.single())


def serve_from_latest(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Start a new service at 'latest' on a topic with a backlog.

    The first run only records where the backlog ends. The next serves all that has arrived since.
    """
    work = Workspace(spark, data_dir, max_messages=max_messages)
    outputs = work.outputs()
    arrivals = _TwoPhaseTopic(work, "messages")
    route = outputs.route("mood_v1", replace(arrivals.subscription, start="latest"))
    arrivals.first_half()
    serve(spark, work.catalog, route)
    arrivals.second_half()
    serve(spark, work.catalog, route)
    served = outputs.read_both("id int, prediction_label string")
    return served.select(*POSITION_COLUMNS, "topic", "id", "prediction_label")


def serve_resume_after_stop(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Stop the service, let more messages arrive and start it again.

    The second run is told to start at 'latest', but its checkpoint knows better, so the messages
    in between are served. Returns the run that served each message.
    """
    work = Workspace(spark, data_dir, max_messages=max_messages)
    outputs = work.outputs()
    arrivals = _TwoPhaseTopic(work, "messages")
    arrivals.first_half()
    serve(
        spark, work.catalog, outputs.route("mood_v1", arrivals.subscription, {"run": 1})
    )
    arrivals.second_half()
    restarted = replace(arrivals.subscription, start="latest")
    serve(spark, work.catalog, outputs.route("mood_v1", restarted, {"run": 2}))
    served = outputs.read_both("prediction_label string", notes="run int")
    return served.select(*POSITION_COLUMNS, "run", "topic", "prediction_label")


def serve_package_upgrade(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Roll out a new model by restarting from the same checkpoint under another package name."""
    work = Workspace(spark, data_dir, max_messages=max_messages)
    outputs = work.outputs()
    arrivals = _TwoPhaseTopic(work, "messages")
    arrivals.first_half()
    serve(spark, work.catalog, outputs.route("mood_v1", arrivals.subscription))
    arrivals.second_half()
    serve(spark, work.catalog, outputs.route("mood_v2", arrivals.subscription))
    fields = "id int, prediction double, prediction_label string"
    published = outputs.read_predictions(fields, notes="package_name string")
    return published.select(
        *POSITION_COLUMNS, "id", "package_name", "prediction", "prediction_label"
    )


def serve_recover_failed_write(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Lose the predictions output in the second of at least three batches, then restart.

    By then that batch's dead letters are written. The service stops, and the restart replays the
    batch, after which every message is in exactly one output once.
    """
    work = Workspace(spark, data_dir, max_messages=max_messages)
    outputs = work.outputs()
    messages = work.messages("messages", spread=False)
    # Two batches of this size cannot hold the recording.
    work.max_messages = max(1, min((messages.count() - 1) // 2, max_messages))
    topic = work.input_topic("messages")
    topic.append(messages, Batch.single())

    route = outputs.route("mood_v1", work.backlog(topic))
    _serve_until_outage(work, route, sound_batches=1)
    serve(spark, work.catalog, route)
    served = outputs.read_both("prediction_label string")
    return served.select(*POSITION_COLUMNS, "topic", "prediction_label", "raw_value")


def serve_upgrade_mid_batch(
    spark: SparkSession, data_dir: str, max_messages: int = BACKLOG_MESSAGES
) -> DataFrame:
    """Stop between the two writes of a batch, and restart with a package that accepts less.

    The new package takes the batch over: it serves all of it that the old one has not yet set
    aside, and so rejects some messages that the old one would have scored.
    """
    work = Workspace(spark, data_dir, max_messages=max_messages)
    outputs = work.outputs()
    arrivals = _TwoPhaseTopic(work, "feature_messages")
    route = outputs.route("tier_slim", arrivals.subscription, options=FINITE_ONLY)
    arrivals.first_half()
    serve(spark, work.catalog, route)
    arrivals.second_half()
    _serve_until_outage(work, route, sound_batches=0)
    serve(spark, work.catalog, replace(route, package="tier_v1", take_over=True))
    served = outputs.read_both(
        "id int, prediction_label string", notes="package_name string"
    )
    return served.select(
        *POSITION_COLUMNS,
        "topic",
        "id",
        "package_name",
        "prediction_label",
        "raw_value",
    )


def _serve_until_outage(work: Workspace, route: Route, sound_batches: int) -> None:
    """Serve so many batches, and then lose the predictions output once the errors are written."""
    errors_done = threading.Semaphore(0)
    turns = count()

    def errors(rows: DataFrame, batch: Batch) -> None:
        try:
            route.errors(rows, batch)
        finally:
            errors_done.release()

    def predictions(rows: DataFrame, batch: Batch) -> None:
        errors_done.acquire()
        if next(turns) == sound_batches:
            raise RehearsedOutage(f"the output is down during batch {batch.number}")
        route.predictions(rows, batch)

    try:
        serve(
            work.spark,
            work.catalog,
            replace(route, predictions=predictions, errors=errors),
        )
    except StreamingQueryException as stopped:
        if RehearsedOutage.__name__ not in str(stopped):
            raise
        log.warning(
            "restarting the service, which stopped on %s", describe_root_cause(stopped)
        )
