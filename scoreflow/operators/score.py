"""Decoding, validation, prediction and labelling steps shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.columns import quoted
from scoreflow.functions.labels import LabelDictionary, LabelRule
from scoreflow.functions.payloads import CORRUPT_RECORD_COLUMN
from scoreflow.models.config import PackageError
from scoreflow.models.package import ModelPackage
from scoreflow.operators.decode import (
    CONTENT_HASH,
    ORIGIN_PREFIX,
    PAYLOAD,
    build_message_decoder,
    origin,
    origin_columns,
    position,
)
from scoreflow.operators.validate import (
    NonFinite,
    Reason,
    RecordValidator,
    as_dead_letters,
)
from scoreflow.storage import checkpoint_to_shared_folder


@dataclass(frozen=True)
class ScoringOptions:
    """Options for scoring with a model package.

    wide_ids: read `id` as a 64-bit integer instead of a 32-bit one.
    non_finite: whether to reject NaN and infinite features before scoring.
    label_rule: a custom rule that overrides the package's label dictionary.
    strict_labels: fail on a prediction missing from the dictionary instead of rejecting its row.
    """

    wide_ids: bool = False
    non_finite: NonFinite = NonFinite.ACCEPT
    label_rule: LabelRule | None = None
    strict_labels: bool = False


class ModelFailure(RuntimeError):
    """Raised when a model's output cannot be published."""


class ScoringAudit(NamedTuple):
    """Whether any valid message has no label or was dropped by the model."""

    has_unlabelled: bool = False
    has_dropped: bool = False


class ScoringResult(NamedTuple):
    """Predictions and dead letters. Each input message appears in exactly one of the two."""

    predictions: DataFrame
    dead_letters: DataFrame


class Scorer:
    """Scores records or raw messages with one model package.

    The constructor validates the package and builds the column expressions once for reuse across
    batches. All steps are narrow transformations that stay in the JVM, although the model itself
    may shuffle or run outside it.
    """

    def __init__(
        self,
        spark: SparkSession,
        package: ModelPackage,
        options: ScoringOptions = ScoringOptions(),
    ):
        self.package = package
        self.schema = package.config.record_schema(options.wide_ids)
        for name in package.config.features:
            if name.lower().startswith((ORIGIN_PREFIX, CORRUPT_RECORD_COLUMN)):
                raise PackageError(f"the feature name {name!r} is reserved")
        self._decoder = build_message_decoder(self.schema)
        self.validator = RecordValidator(self.schema, options.non_finite)
        prediction_type = package.output_schema(spark)["prediction"].dataType
        self.prediction_schema = package.config.prediction_schema(
            options.wide_ids, prediction_type
        )
        dictionary = LabelDictionary(package.config.labels, prediction_type)
        self._label, self._has_label = _build_label_columns(dictionary, options)

    def decode(self, messages: DataFrame) -> DataFrame:
        return self._decoder(messages)

    def accepted(self, records: DataFrame) -> DataFrame:
        return records.where(self.validator.accepts)

    def apply(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Add `prediction` and `prediction_label` to validated records.

        Other model output columns are dropped unless listed in `keep`.
        """
        # explode() stops filters on the label from being pushed down below the model, which would
        # evaluate the model twice.
        predicted = self.package.transform(records).select(
            *map(quoted, [*records.columns, *keep]),
            F.explode(F.array("prediction")).alias("prediction"),
        )
        return predicted.withColumn("prediction_label", self._label)

    def score(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Validate typed records that have an `id` and a `timestamp`, and score the valid ones."""
        scored = self.apply(self.accepted(records), keep)
        if PAYLOAD not in records.columns:
            return scored
        # Only unlabelled messages need their payload downstream.
        return scored.withColumn(PAYLOAD, F.when(~self._has_label, F.col(PAYLOAD)))

    def predictions(self, scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the output columns from the labelled rows of `scored`.

        Rows from messages keep their origin columns, with `package_name` replacing the payload.
        """
        fields = map(quoted, [*self.prediction_schema.fieldNames(), *keep])
        labelled = scored.where(self._has_label).select(
            *fields, *origin_columns(scored)
        )
        if PAYLOAD not in scored.columns:
            return labelled
        package_name = F.lit(self.package.name)
        return labelled.drop(PAYLOAD).withColumn(
            f"{ORIGIN_PREFIX}package_name", package_name
        )

    def no_predictions(self, decoded: DataFrame) -> DataFrame:
        """Return an empty predictions DataFrame without invoking the model."""
        null_columns = {
            name: F.lit(None).cast(self.prediction_schema[name].dataType)
            for name in ("prediction", "prediction_label")
        }
        return self.predictions(decoded.limit(0).withColumns(null_columns))

    def predict(self, messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return predictions for a batch or streaming DataFrame of raw messages."""
        return self.predictions(self.score(self.decode(messages), keep), keep)

    def route(self, messages: DataFrame) -> ScoringResult:
        """Score a batch DataFrame of raw messages and return predictions and dead letters.

        Each message is scored only once. To ensure this, results are checkpointed to the shared
        folder and audited there, unless the package is `exhaustive`. Dead letters come from a
        separate scan of the input, which is cheaper than caching a large table.
        """
        decoded = self.decode(messages)
        scored = self.score(decoded)
        return self.split(
            decoded,
            scored if self.package.exhaustive else checkpoint_to_shared_folder(scored),
        )

    def split(
        self, decoded: DataFrame, scored: DataFrame, audit: ScoringAudit | None = None
    ) -> ScoringResult:
        """Split `decoded` into predictions and dead letters, given `scored = score(decoded)`."""
        audit = audit or self.audit(decoded, scored)
        dead_letters = self.validator.dead_letters(decoded)
        if audit.has_unlabelled:
            rejected = as_dead_letters(
                self.unlabelled(scored), Reason.UNKNOWN_LABEL, F.col("prediction")
            )
            dead_letters = dead_letters.unionByName(rejected)
        if audit.has_dropped:
            rejected = as_dead_letters(self._dropped(decoded, scored), Reason.SKIPPED)
            dead_letters = dead_letters.unionByName(rejected)
        return ScoringResult(self.predictions(scored), dead_letters)

    def unlabelled(self, scored: DataFrame) -> DataFrame:
        return scored.where(~self._has_label)

    def audit(self, decoded: DataFrame, scored: DataFrame) -> ScoringAudit:
        """Reconcile the model's input and output rows, unless the package is `exhaustive`.

        Row counts and checksums are compared first, which usually avoids shuffling by message.
        Raises `ModelFailure` if the model returns a message more than once.
        """
        if self.package.exhaustive:
            return ScoringAudit()
        input_rows = self.accepted(decoded).select(
            self._identity, F.lit(1), F.lit(True)
        )
        output_rows = scored.select(self._identity, F.lit(-1), self._has_label)
        signed_rows = input_rows.union(output_rows).toDF("message", "sign", "labelled")
        count_diff, checksum_diff, n_unlabelled = signed_rows.selectExpr(
            "sum(sign)",
            "sum(CAST(xxhash64(message) AS decimal(19, 0)) * sign)",
            "count_if(NOT labelled)",
        ).first()
        if count_diff or checksum_diff:
            diffs_by_message = signed_rows.groupBy("message").agg(
                F.sum("sign").alias("balance")
            )
            if not diffs_by_message.where("balance < 0").isEmpty():
                raise ModelFailure(
                    f"package {self.package.name!r} returned a message twice"
                )
        return ScoringAudit(n_unlabelled > 0, bool(count_diff))

    @property
    def _identity(self) -> Column:
        """Identify a message by position, or by content hash if it has none. IDs are not unique."""
        return F.struct(origin("topic"), *position(), origin(CONTENT_HASH)).alias(
            "message"
        )

    def _dropped(self, decoded: DataFrame, scored: DataFrame) -> DataFrame:
        """Return the valid messages missing from the model's output."""
        candidates = self.accepted(decoded).select(
            self._identity, *origin_columns(decoded)
        )
        return candidates.join(scored.select(self._identity), "message", "left_anti")


def missing_label_error() -> Column:
    """Build the error message for a row whose `prediction` has no label."""
    return F.concat_ws(
        " ", F.lit("no label for prediction"), F.col("prediction").cast("string")
    )


def _build_label_columns(
    dictionary: LabelDictionary, options: ScoringOptions
) -> tuple[Column, Column]:
    """Build the string label for `prediction` and the predicate that selects publishable rows."""
    prediction = F.col("prediction")
    if options.label_rule is not None:
        return options.label_rule(prediction).cast("string"), F.lit(True)
    label = dictionary(prediction).cast("string")
    has_label = dictionary.covers(prediction)
    if not options.strict_labels:
        return label, has_label
    return F.when(has_label, label).otherwise(
        F.raise_error(missing_label_error())
    ), F.lit(True)
