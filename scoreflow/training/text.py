"""Text classifiers: logistic regression with cross-validation, and naive Bayes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from statistics import mean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.text import tokens
from scoreflow.models.common_terms import CommonTermsModel
from scoreflow.models.term_table import INTERCEPT_TERM
from scoreflow.models.text import (
    TERM_COUNTS,
    TOKENS,
    build_linear_text_model,
    build_softmax_classifier,
    build_count_vectorizer,
    build_tokenizer,
)
from scoreflow.partitioning import MAX_BROADCAST_ROWS, collect_if_small
from scoreflow.session import cached
from scoreflow.storage import checkpoint_to_shared_folder
from scoreflow.training import UNLIMITED_ITERATIONS
from scoreflow.training.presence import PresenceTrainer, FitSpec
from scoreflow.training.spread import DistributedTrainer


class FitSummary(NamedTuple):
    """Iteration count and loss history, with the field names of MLlib's training summaries."""

    totalIterations: int
    objectiveHistory: list[float]


class FittedRegression(LogisticRegressionModel):
    """A `LogisticRegressionModel` with a training `summary`. It is saved as the base class."""

    summary: FitSummary | None = None


@dataclass(frozen=True)
class TextRegression:
    """Multinomial logistic regression on binary token features, with an L2 `penalty`.

    Each term is a separate feature, unless terms are hashed into `n_features` buckets. Training
    stops when the loss changes by less than `tolerance`.

    Two thresholds control where the weights are stored, without affecting their values. Above
    `max_driver_weights`, training keeps the weights on the executors. Above `max_broadcast_terms`,
    the model stores them in a table instead of MLlib's built-in stages, and uses a join to look up
    rare terms: those that account for at most 1 / `max_broadcast_terms` of the training tokens.
    """

    text_column: str
    n_classes: int
    penalty: float = 0.003
    n_features: int | None = None
    tolerance: float = 1e-4
    max_driver_weights: int = MAX_BROADCAST_ROWS
    max_broadcast_terms: int = MAX_BROADCAST_ROWS

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit a pipeline that predicts `label` from the text column of `train_df`."""
        with cached(self._term_counts(train_df)) as counts_df:
            vectoriser = self._vectoriser(counts_df)
            with self._table(
                vectoriser, train_df.withColumn("fold", F.lit(0))
            ) as trainer:
                weights, intercepts, losses = trainer.fit(self.penalty, self.tolerance)
            if vectoriser is None:
                stages = self._stages_from_table(weights, intercepts, counts_df)
            else:
                stages = [vectoriser, self._classifier(weights.T, intercepts)]
        stages[-1].summary = FitSummary(len(losses) - 1, losses)
        return PipelineModel([build_tokenizer(self.text_column), *stages])

    def cross_validate(
        self, train_df: DataFrame, penalties: Sequence[float], parallel_fits: int = 8
    ) -> tuple[TextRegression, DataFrame]:
        """Select the best of `penalties` by k-fold cross-validation on the `fold` column.

        Returns the estimator with the best mean accuracy (ties go to the larger penalty) and a
        report with one row per penalty and fold. The texts are vectorised only once. This causes no
        data leakage, because a term that appears only in the held-out fold keeps a weight of zero.
        """
        spark = train_df.sparkSession
        with cached(self._term_counts(train_df)) as counts_df:
            vectoriser = self._vectoriser(counts_df)
        with self._table(vectoriser, train_df) as trainer:
            sizes = trainer.fold_sizes
            if len(sizes) < 2:
                raise ValueError(
                    "cross-validation needs examples in at least two folds"
                )
            trials = [
                FitSpec(penalty, fold)
                for penalty in penalties
                for fold in sorted(sizes)
            ]
            n_correct = trainer.count_correct(trials, self.tolerance, parallel_fits)

        # Use exact fractions so that floating-point summation order cannot affect tie-breaking.
        mean_accuracy = {
            p: mean(Fraction(n_correct[p, fold], sizes[fold]) for fold in sizes)
            for p in penalties
        }
        best_penalty = max(
            penalties, key=lambda penalty: (mean_accuracy[penalty], penalty)
        )
        report_rows = [
            {
                "penalty": float(penalty),
                "fold": fold,
                "n_train": sum(sizes.values()) - sizes[fold],
                "n_test": sizes[fold],
                "accuracy": n_correct[penalty, fold] / sizes[fold],
                "mean_accuracy": float(mean_accuracy[penalty]),
                "chosen": penalty == best_penalty,
            }
            for penalty, fold in trials
        ]
        report_df = spark.createDataFrame(pa.Table.from_pylist(report_rows))
        return replace(self, penalty=best_penalty), report_df.withColumn(
            "fold", F.col("fold").cast("int")
        )

    def _term_counts(self, train_df: DataFrame) -> DataFrame:
        terms_df = train_df.select(F.explode(tokens(self.text_column)).alias("term"))
        return terms_df.groupBy("term").count()

    def _vectoriser(self, counts_df: DataFrame) -> Transformer | None:
        """Build the vectoriser stage, or return None if the vocabulary exceeds the driver limit."""
        if self.n_features is not None:
            params = {"inputCol": TOKENS, "outputCol": TERM_COUNTS, "binary": True}
            return HashingTF(numFeatures=self.n_features, **params)
        vocabulary = collect_if_small(
            counts_df, self.max_driver_weights // self.n_classes
        )
        if vocabulary is None:
            return None
        terms = vocabulary.sort_by([("count", "descending"), ("term", "ascending")])[
            "term"
        ]
        return build_count_vectorizer(
            counts_df.sparkSession, terms.to_pylist()
        ).setBinary(True)

    @contextmanager
    def _table(
        self, vectoriser: Transformer | None, train_df: DataFrame
    ) -> Iterator[PresenceTrainer | DistributedTrainer]:
        if vectoriser is None:
            terms = F.array_distinct(tokens(self.text_column)).alias("terms")
            yield DistributedTrainer(
                train_df.select(terms, "label", "fold"), self.n_classes
            )
            return
        vectors_df = vectoriser.transform(
            build_tokenizer(self.text_column).transform(train_df)
        )
        # Read the length from the JVM array to avoid copying the vocabulary into Python.
        n_features = self.n_features or len(vectoriser._java_obj.vocabulary())
        feature_indices = F.unwrap_udt(TERM_COUNTS)["indices"].alias("columns")
        with cached(vectors_df.select(feature_indices, "label", "fold")) as features_df:
            yield PresenceTrainer(features_df, n_features, self.n_classes)

    def _stages_from_table(
        self, weights_df: DataFrame, intercepts: np.ndarray, counts_df: DataFrame
    ) -> list[Transformer]:
        """Build the scoring stages from a DataFrame with `term` and `weights` columns."""
        spark = weights_df.sparkSession
        class_columns = [
            F.col("weights")[i].alias(f"class_{i}") for i in range(self.n_classes)
        ]
        table = collect_if_small(
            weights_df.select("term", *class_columns), self.max_broadcast_terms
        )
        if table is None:
            # Fewer than `max_broadcast_terms` terms can exceed this relative frequency threshold.
            frequency = F.col("count") / counts_df.agg(F.sum("count")).first()[0]
            is_common = (frequency * self.max_broadcast_terms > 1).alias("common")
            flagged_df = weights_df.join(counts_df, "term").select(
                "term", "weights", is_common
            )
            intercept_row = INTERCEPT_TERM, intercepts.tolist(), True
            intercept_df = spark.range(1).select(*map(F.lit, intercept_row))
            term_weights_df = flagged_df.union(intercept_df).select(
                "term", *class_columns, "common"
            )
            return [
                CommonTermsModel(
                    term_weights_df, inputCol=self.text_column, binary=True
                )
            ]
        terms, *weights_by_class = table.sort_by("term").columns
        vectoriser = build_count_vectorizer(spark, terms.to_pylist()).setBinary(True)
        return [
            vectoriser,
            self._classifier(np.column_stack(weights_by_class), intercepts),
        ]

    def _classifier(
        self, weights: np.ndarray, intercepts: np.ndarray
    ) -> FittedRegression:
        return build_softmax_classifier(weights, intercepts, FittedRegression)._set(
            family="multinomial",
            regParam=self.penalty,
            standardization=False,
            maxIter=UNLIMITED_ITERATIONS,
            tol=self.tolerance,
        )


def fit_naive_bayes(
    train_df: DataFrame,
    text_column: str,
    n_classes: int,
    max_broadcast_weights: int = MAX_BROADCAST_ROWS,
) -> PipelineModel:
    """Fit multinomial naive Bayes with add-one smoothing on the full vocabulary of `train_df`.

    MLlib's `NaiveBayes` needs the whole vocabulary in one vector, but the vocabulary grows with the
    data. Instead, terms are counted in a DataFrame and their log probabilities become the weights
    of a linear text model.
    """
    # Append the intercept term once per text, so its counts are the number of examples per class.
    terms = F.explode(F.array_append(tokens(text_column), INTERCEPT_TERM)).alias("term")
    class_columns = [f"class_{index}" for index in range(n_classes)]
    counts_df = checkpoint_to_shared_folder(
        train_df.select("label", terms)
        .groupBy("term")
        .agg(
            *(
                F.count_if(F.col("label") == i).alias(name)
                for i, name in enumerate(class_columns)
            )
        )
    )
    is_token = F.col("term") != INTERCEPT_TERM
    n_terms, n_examples, *n_tokens = counts_df.agg(
        F.count_if(is_token),
        F.sum(F.when(~is_token, sum(map(F.col, class_columns)))),
        *(F.sum(F.when(is_token, F.col(name)).otherwise(0)) for name in class_columns),
    ).first()
    if not n_examples:
        raise ValueError("naive Bayes needs at least one example")

    log_probs = [
        F.log(
            (F.col(name) + 1)
            / F.when(is_token, n + n_terms).otherwise(n_examples + n_classes)
        )
        for name, n in zip(class_columns, n_tokens)
    ]
    weights_by_class = F.posexplode(F.array(*log_probs)).alias("class_index", "weight")
    return build_linear_text_model(
        text_column, counts_df.select("term", weights_by_class), max_broadcast_weights
    )
