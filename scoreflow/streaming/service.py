"""Streaming service that scores messages and writes predictions and dead letters."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreflow.batch import Batch, Sink
from scoreflow.models.package import PackageStore
from scoreflow.operators.decode import POSITION_COLUMNS
from scoreflow.operators.score import (
    ScoringAudit,
    ModelFailure,
    ScoringResult,
    Scorer,
    ScoringOptions,
    missing_label_error,
)
from scoreflow.operators.validate import Reason, as_dead_letters
from scoreflow.session import cached, materialize, submit
from scoreflow.sinks.topics import MessageSink, PredictionSink
from scoreflow.sources.folder import FolderTopic
from scoreflow.streaming import retries
from scoreflow.streaming.decisions import BatchDecision, DecisionLog
from scoreflow.streaming.intake import BatchFinalizer
from scoreflow.streaming.quarantine import CAUSE_COL, Quarantine, describe_root_cause
from scoreflow.streaming.subscription import PrepareBatch, Subscription, await_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Route:
    """An input topic, the model package that scores it, and its two output sinks.

    predictions, errors: sinks that are called concurrently for every batch.
    quarantine: the policy for model failures. If None, a failure stops the service.
    drop_retries: deduplicate producer retries so that each valid message is scored only once.
    take_over: how to recover a batch that another package left partially written. By default the
        original package completes it. If True, `package` scores the messages not yet in either
        output, and the original package is never loaded. Both outputs must then be folder topics.
    """

    package: str
    source: Subscription
    predictions: Sink
    errors: Sink
    options: ScoringOptions = ScoringOptions()
    quarantine: Quarantine | None = Quarantine()
    drop_retries: bool = False
    take_over: bool = False

    def __post_init__(self) -> None:
        topics = [
            getattr(sink, "topic", None) for sink in (self.predictions, self.errors)
        ]
        if self.take_over and not all(
            isinstance(topic, FolderTopic) for topic in topics
        ):
            raise ValueError(
                "taking over a batch needs two folder topics as the outputs"
            )


def serve(spark: SparkSession, packages: PackageStore, *routes: Route) -> None:
    """Serve `routes` concurrently until they have drained their topics or one of them fails."""
    await_all(start_service(spark, packages, *routes))


def start_service(
    spark: SparkSession, packages: PackageStore, *routes: Route
) -> list[StreamingQuery]:
    """Load and validate all packages, then start a streaming query for each route."""
    servers = [_RouteServer(spark, packages, route) for route in routes]
    with ExitStack() as on_failure:
        queries = []
        for server in servers:
            queries.append(server.start())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


class _RouteServer:
    """Scores the batches of one route and writes them to its sinks.

    A batch is fully scored before anything is written, which separates model failures from sink
    failures. A model failure triggers quarantine with nothing published. A sink failure stops the
    stream, so the batch is replayed after a restart rather than lost.
    """

    def __init__(self, spark: SparkSession, packages: PackageStore, route: Route):
        self._spark = spark
        self._packages = packages
        self._route = route
        self._scorer = self._load(route.package)
        self._decisions = DecisionLog(spark, route.source.checkpoint)

    def start(self) -> StreamingQuery:
        log.info(
            "serving %s with %s",
            self._scorer.schema.simpleString(),
            self._route.package,
        )
        sinks = self._route.predictions, self._route.errors
        staging = self._staging if all(map(_appends_to_folder, sinks)) else None
        start_query = partial(
            self._route.source.feed, self._spark, self._serve, staging=staging
        )
        if not self._route.drop_retries:
            return start_query()
        return start_query(
            partial(retries.drop_retries, scorer=self._scorer), retries.STATE_SETTINGS
        )

    def _load(self, package: str) -> Scorer:
        # Check for missing labels after scoring, which finds all affected blocks in one pass.
        options = replace(self._route.options, strict_labels=False)
        return Scorer(self._spark, self._packages.load(package), options)

    def _serve(self, messages: DataFrame, batch: Batch) -> None:
        decision = self._decisions.recorded(batch)
        scorer = self._scorer
        if decision is not None:
            package_changed = decision.package != self._route.package
            if (package_changed and self._route.take_over) or self._decisions.recorded(
                batch.rest()
            ):
                return self._serve(self._unwritten(messages, batch), batch.rest())
            if package_changed:
                scorer = self._load(decision.package)
        with ExitStack() as caches:
            scoring_batch = _ScoringBatch(
                scorer, caches.enter_context(cached(scorer.decode(messages))), caches
            )
            decision = decision or self._decisions.record(
                batch, self._decide(scoring_batch, batch)
            )
            self._deliver(scoring_batch.outcome(decision, self._route), batch)

    @contextmanager
    def _staging(self) -> Iterator[PrepareBatch]:
        """Yield a two-phase version of `_serve`. Unpublished output is discarded on exit."""
        predictions_topic = self._route.predictions.topic
        errors_topic = self._route.errors.topic
        with predictions_topic.staging(
            self._spark
        ) as predictions_staging, errors_topic.staging(self._spark) as errors_staging:
            yield partial(self._prepare, [predictions_staging, errors_staging])

    def _prepare(
        self, staging_topics: list[FolderTopic], messages: DataFrame, batch: Batch
    ) -> BatchFinalizer:
        """Score a batch into `staging_topics`, or defer it to publish time if partially written."""
        if self._decisions.recorded(batch) is not None:
            return partial(self._serve, messages, batch)
        scorer = self._scorer
        sinks = (self._route.predictions, self._route.errors)
        with ExitStack() as caches:
            if self._route.quarantine is None and scorer.package.exhaustive:
                # Any failure stops the stream with nothing published, so no trial run is needed.
                decision, result = BatchDecision(self._route.package), scorer.route(
                    messages
                )
            else:
                decoded_df = caches.enter_context(cached(scorer.decode(messages)))
                scoring_batch = _ScoringBatch(scorer, decoded_df, caches)
                decision = self._decide(scoring_batch, batch)
                result = scoring_batch.outcome(decision, self._route)
            for sink, staging_topic, output_df in zip(sinks, staging_topics, result):
                replace(sink, topic=staging_topic)(output_df, batch)

        def publish() -> None:
            self._decisions.record(batch, decision)
            for sink, staging_topic in zip(sinks, staging_topics):
                sink.topic.adopt(self._spark, staging_topic, batch)

        return publish

    def _unwritten(self, messages: DataFrame, batch: Batch) -> DataFrame:
        """Return the messages in `batch` that have not been written to either output."""
        for sink in self._route.predictions, self._route.errors:
            written_df = sink.topic.read_batch(messages.sparkSession, batch)
            messages = messages.join(written_df, list(POSITION_COLUMNS), "left_anti")
        return messages

    def _deliver(self, result: ScoringResult, batch: Batch) -> None:
        """Write both outputs concurrently. If one fails, the other still runs to completion."""
        predictions_df, dead_letters_df = result
        with ThreadPoolExecutor(1) as pool:
            session = dead_letters_df.sparkSession
            errors_future = submit(
                pool, session, self._route.errors, dead_letters_df, batch
            )
            self._route.predictions(predictions_df, batch)
            errors_future.result()

    def _decide(self, scoring_batch: _ScoringBatch, batch: Batch) -> BatchDecision:
        def score(candidates_df: DataFrame) -> None:
            scored_df = self._scorer.score(candidates_df)
            materialize(scored_df)
            self._scorer.audit(candidates_df, scored_df)

        def run_trial(candidates_df: DataFrame) -> str | None:
            return self._failure_of(partial(score, candidates_df), batch)

        failure = self._failure_of(lambda: scoring_batch.audit, batch)
        if failure is None:
            return BatchDecision(self._route.package)
        log.error("scoring failed on batch %s: %s", batch, failure)
        # Executor loss can also fail a job, so only quarantine data that fails again on retry.
        if self._route.quarantine.block_size is None:
            return BatchDecision(self._route.package, run_trial(scoring_batch.decoded))
        failed_blocks = self._route.quarantine.search(
            scoring_batch.decoded, self._scorer, run_trial
        )
        return BatchDecision(self._route.package, failure, failed_blocks)

    def _failure_of(self, score_fn: Callable[[], object], batch: Batch) -> str | None:
        """Run `score_fn` and return the failure cause, or None on success.

        Re-raise if quarantine is off or the query has stopped: a cancelled job is not a model failure.
        """
        try:
            score_fn()
        except Exception as error:
            active_query_names = [
                query.name for query in self._spark.streams.active if query.isActive
            ]
            if (
                self._route.quarantine is None
                or batch.query_name not in active_query_names
            ):
                raise
            return describe_root_cause(error)
        return None


@dataclass
class _ScoringBatch:
    """A batch of decoded messages, scored at most once and shared by both outputs."""

    scorer: Scorer
    decoded: DataFrame
    caches: ExitStack

    @cached_property
    def scored(self) -> DataFrame:
        return self.caches.enter_context(cached(self.scorer.score(self.decoded)))

    @cached_property
    def audit(self) -> ScoringAudit:
        """Score every message and return the audit, propagating any model error."""
        if self.scorer.package.exhaustive:
            materialize(self.scored.select())
        return self.scorer.audit(self.decoded, self.scored)

    def outcome(self, decision: BatchDecision, route: Route) -> ScoringResult:
        quarantine = route.quarantine or Quarantine()
        if decision.failure is not None and quarantine.block_size is None:
            failed_df = _to_quarantine_records(self.decoded, F.lit(decision.failure))
            return ScoringResult(self.scorer.no_predictions(self.decoded), failed_df)

        remaining_batch, failed_dfs = self, []
        if decision.blocks:
            failed_blocks_df = quarantine.table_of(
                self.decoded.sparkSession, decision.blocks
            )
            remaining_df, failed_df = quarantine.divide(self.decoded, failed_blocks_df)
            remaining_batch, failed_dfs = _ScoringBatch(
                self.scorer, remaining_df, self.caches
            ), [failed_df]
        decoded_df = remaining_batch.decoded
        scored_df = remaining_batch.scored
        audit = remaining_batch.audit

        if route.options.strict_labels and audit.has_unlabelled:
            unlabelled_df = self.scorer.unlabelled(scored_df)
            if route.quarantine is None:
                raise ModelFailure(
                    unlabelled_df.select(missing_label_error()).first()[0]
                )
            failed_blocks_df = quarantine.blocks_of(
                unlabelled_df, missing_label_error()
            )
            decoded_df, failed_df = quarantine.divide(decoded_df, failed_blocks_df)
            scored_df, _ = quarantine.divide(scored_df, failed_blocks_df)
            failed_dfs.append(failed_df)
            audit = audit._replace(has_unlabelled=False)

        predictions_df, rejected_df = self.scorer.split(decoded_df, scored_df, audit)
        quarantined_dfs = (
            _to_quarantine_records(failed_df, F.col(CAUSE_COL))
            for failed_df in failed_dfs
        )
        return ScoringResult(
            predictions_df, reduce(DataFrame.unionByName, quarantined_dfs, rejected_df)
        )


def _appends_to_folder(sink: Sink) -> bool:
    """Return whether `sink` only appends to a folder.

    Custom classes are excluded because they may have side effects that cannot be staged.
    """
    return (
        type(sink) in (MessageSink, PredictionSink) and type(sink.topic) is FolderTopic
    )


def _to_quarantine_records(decoded_df: DataFrame, cause: Column) -> DataFrame:
    """Convert failed messages to dead letters, keeping their keys so they can be resent unchanged."""
    return as_dead_letters(decoded_df, Reason.BATCH_FAILURE, cause, keep_key=True)
