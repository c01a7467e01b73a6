"""Input tables and output locations for a job."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.models.catalog import WeightCatalog
from scoreflow.models.config import PackageConfig
from scoreflow.models.package import ModelDirectory, ModelPackage
from scoreflow.operators.decode import (
    ENVELOPE_TYPES,
    POSITION_COLUMNS,
    decode_published,
    flatten,
)
from scoreflow.operators.score import Scorer, ScoringOptions
from scoreflow.operators.validate import NonFinite
from scoreflow.sinks.topics import MessageSink, PredictionSink
from scoreflow.sources.folder import FolderTopic
from scoreflow.sources.topic import StartingOffsets
from scoreflow.storage import unique_folder_path
from scoreflow.streaming.service import Route
from scoreflow.streaming.subscription import Subscription

log = logging.getLogger(__name__)

COMMENTS_CONFIG = PackageConfig(
    {"clean_text": "STRING"}, {0: "good", 1: "neutral", 2: "bad"}
)
"""Feature schema and mood labels for comments."""

FINITE_ONLY = ScoringOptions(non_finite=NonFinite.REJECT)

BACKLOG_MESSAGES = 8_000_000
"""Default micro-batch size limit. Executors can comfortably cache a million messages per core."""

TASKS_SETTING = "spark.scoreflow.scoringTasks"
"""If set, repartition input into this many partitions. Useful for files with too few row groups."""


class Workspace:
    """Provides a job's input tables in `data_dir` and its output locations in `work_dir`.

    `work_dir` defaults to a new subdirectory of the shared folder. Passing a previous run's
    directory resumes from its checkpoints and outputs. Model packages are also saved there unless
    `models_dir` is set. Streams read up to `max_messages` per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        models_dir: str | None = None,
        max_messages: int = BACKLOG_MESSAGES,
    ):
        self.spark = spark
        self.max_messages = max_messages
        self._tasks = int(spark.conf.get(TASKS_SETTING, "0")) or None
        self._data_dir = str(data_dir).rstrip("/")
        self._work_dir = work_dir
        self._models_dir = models_dir

    def table(self, name: str, spread: bool = True) -> DataFrame:
        """Read an input table. `spread` repartitions it per `TASKS_SETTING`, for heavy workloads."""
        df = self.spark.read.parquet(self._input_path(name))
        return df.repartition(self._tasks) if spread and self._tasks else df

    def recording(self, name: str) -> FolderTopic:
        """Expose a stored message table as a topic without copying it."""
        return FolderTopic(self._input_path(name))

    def messages(self, name: str, spread: bool = True) -> DataFrame:
        df = self.recording(name).read(self.spark)
        return (
            df.repartition(self._tasks, *POSITION_COLUMNS)
            if spread and self._tasks
            else df
        )

    @cached_property
    def catalog(self) -> WeightCatalog:
        paths = map(self._input_path, ["model_packages", "model_weights"])
        return WeightCatalog.read(self.spark, *paths)

    def scorer(
        self, package: str, options: ScoringOptions = ScoringOptions()
    ) -> Scorer:
        return Scorer(self.spark, self.catalog.load(package), options)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def topic(self, name: str) -> FolderTopic:
        """Return a topic in the job's working directory, creating an empty one if needed."""
        return FolderTopic(self.path(name)).create(self.spark)

    def input_topic(self, name: str) -> FolderTopic:
        """Return a streaming input topic, with files sized so a micro-batch reads one per core."""
        n_cores = self.spark.sparkContext.defaultParallelism
        return replace(
            self.topic(name), file_messages=max(1, self.max_messages // n_cores)
        )

    @cached_property
    def models(self) -> ModelDirectory:
        return ModelDirectory(self.spark, self._models_dir or self.path("models"))

    def install(self, package: ModelPackage) -> ModelPackage:
        """Save a package and reload it by name, as the service would load it."""
        self.models.save(package)
        return self.models.load(package.name)

    def backlog(
        self,
        topic: FolderTopic | str,
        start: StartingOffsets = "earliest",
        ordered_runs: int | None = None,
    ) -> Subscription:
        """Return a subscription that drains a topic or a stored message table, then stops."""
        if isinstance(topic, str):
            topic = self.recording(topic)
        return Subscription(
            topic,
            checkpoint=self.path(f"checkpoints/{topic.path.rsplit('/', 1)[-1]}"),
            start=start,
            max_messages=self.max_messages,
            drain=True,
            tasks=self._tasks,
            ordered_runs=ordered_runs,
        )

    def outputs(self, predictions: str = "predictions") -> OutputTopics:
        return OutputTopics(self.spark, self.topic(predictions), self.topic("errors"))

    @cached_property
    def _folder(self) -> str:
        folder = self._work_dir or unique_folder_path(self.spark)
        log.info("writing to %s", folder)
        return folder

    def _input_path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"


class OutputTopics:
    """The predictions topic and the errors topic of a service."""

    def __init__(
        self, spark: SparkSession, predictions: FolderTopic, errors: FolderTopic
    ):
        self._spark = spark
        self.predictions = predictions
        self.errors = errors

    def route(
        self,
        package: str,
        source: Subscription,
        tags: dict | None = None,
        **overrides: object,
    ) -> Route:
        """Build a route to these topics with field `overrides`. `tags` are added to each message.

        A model failure stops the route, because backlog batches are too large to quarantine.
        """
        sinks = PredictionSink(self.predictions, tags or {}), MessageSink(
            self.errors, tags or {}
        )
        return replace(Route(package, source, *sinks, quarantine=None), **overrides)

    def read_predictions(self, fields: str | StructType, notes: str = "") -> DataFrame:
        """Read each published prediction's position, metadata (`notes`) and JSON `fields`."""
        schema = StructType.fromDDL(fields) if isinstance(fields, str) else fields
        messages = self.predictions.read(self._spark, notes)
        metadata_cols = [
            name for name in messages.columns if name not in ENVELOPE_TYPES
        ]
        return flatten(
            decode_published(messages, schema), [*POSITION_COLUMNS, *metadata_cols]
        )

    def read_both(self, fields: str | StructType, notes: str = "") -> DataFrame:
        """Union `read_predictions` with the dead letters, including `msg_key` and `raw_value`.

        The `topic` column identifies which output each row came from.
        """
        predictions = self.read_predictions(fields, notes).withColumn(
            "topic", F.lit("predictions")
        )
        errors = (
            self.errors.read(self._spark, notes)
            .drop("timestamp")
            .withColumn("topic", F.lit("errors"))
            .withColumnRenamed("value", "raw_value")
        )
        return predictions.unionByName(errors, allowMissingColumns=True)
