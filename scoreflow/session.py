"""Helpers for creating a Spark session and using an existing one without lasting side effects."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, Future
from contextlib import ExitStack, contextmanager

import pyspark
from pyspark.sql import DataFrame, SparkSession

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Prevents one thread from saving another thread's temporary settings as the values to restore.
_SETTINGS_LOCK = threading.RLock()


def start_session(
    app_name: str = "scoreflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for the CLI. Library results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a `with` block. Streams started inside it keep the overrides."""
    with _SETTINGS_LOCK, ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> None:
    """Force full evaluation of `frame` with a no-op write, populating any cache or state."""
    frame.write.format("noop").mode("append").save()


def submit(
    pool: Executor, spark: SparkSession, task: Callable, *args: object
) -> Future:
    """Run `task(*args)` on another thread, with `spark` active and this thread's job properties.

    The task's jobs are cancelled with the caller's, and can resolve the session's data sources.
    """

    def run() -> object:
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return task(*args)

    return pool.submit(pyspark.inheritable_thread_target(spark)(run))
