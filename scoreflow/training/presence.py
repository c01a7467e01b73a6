"""L2-regularised softmax regression for high-dimensional, sparse binary features.

MLlib scales each column by its standard deviation, so the penalty on rare features gets steeper
with the row count and larger tables need more passes. This module scales each column by its
curvature, including the penalty, which keeps the number of passes stable. Each pass returns one
gradient per fit, aggregated on the executors, excluding singleton columns (those in only one row).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.training import softmax_loss
from scoreflow.training.lbfgs import minimise
from scoreflow.training.softmax_loss import RowBatch, column_scales

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(softmax_loss)

# Gradients are aggregated in slices of this many values, so no task has to reduce a full gradient.
_SLICE = 1 << 14


class FitSpec(NamedTuple):
    """Settings for one fit: the L2 `penalty` and the `held_out` fold to exclude from training."""

    penalty: float
    held_out: int | None = None


def count_classes(rows: DataFrame, n_classes: int) -> dict[int, np.ndarray]:
    """Count the rows per `label` in each `fold`."""
    sizes: dict[int, np.ndarray] = {}
    for fold, label, n in rows.groupBy("fold", "label").count().collect():
        if fold is None or label not in range(n_classes):
            raise ValueError(
                f"every example needs a fold and a label below {n_classes}"
            )
        sizes.setdefault(fold, np.zeros(n_classes))[int(label)] = n
    if not sizes:
        raise ValueError("a regression needs at least one example")
    return sizes


def prior(class_sizes: np.ndarray) -> np.ndarray:
    """Return the initial intercepts: smoothed log class counts, centred on zero."""
    return np.log1p(class_sizes) - np.log1p(class_sizes).mean()


def min_shared_count(penalties: Sequence[float]) -> int:
    """Return the minimum number of rows a column must occur in to be treated as shared.

    Without a penalty, singleton weights have no finite optimum, so all columns count as shared.
    """
    if min(penalties) < 0:
        raise ValueError("a penalty must not be negative")
    return 2 if min(penalties) > 0 else 1


class PresenceTrainer:
    """Fits models to cached `rows` with distinct `columns`, a `label` and an integer `fold`."""

    def __init__(self, rows: DataFrame, n_columns: int, n_classes: int):
        self._rows, self._n_classes = rows, n_classes
        self._class_sizes = count_classes(rows, n_classes)
        self.fold_sizes = {
            fold: int(sizes.sum()) for fold, sizes in self._class_sizes.items()
        }

        counts = rows.select(F.explode("columns").alias("column"), "fold").groupBy(
            "column", "fold"
        )
        total = F.sum("count").over(Window.partitionBy("column"))
        self._counts = counts.count().withColumn("total", total)
        self._n_columns = n_columns

    def fit(
        self, penalty: float, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray, list[float]]:
        """Fit a model and return its class-by-column weights, intercepts and loss history."""
        shared = self._shared_columns([penalty])
        [(weights, losses)] = self._descend([FitSpec(penalty)], shared, tolerance)
        l2_strength = penalty * sum(self.fold_sizes.values())
        names = ["column", *(f"class_{index}" for index in range(self._n_classes))]

        def solve_singletons(
            batches: Iterator[RowBatch], weights: np.ndarray
        ) -> Iterator[dict]:
            for batch in batches:
                yield dict(
                    zip(
                        names,
                        [batch.own_columns, *batch.own_weights(weights, l2_strength)],
                    )
                )

        schema = ", ".join(["column int", *(f"{name} double" for name in names[1:])])
        with self._pass(solve_singletons, schema, shared, weights) as df:
            columns, *singleton_weights = (
                column.to_numpy() for column in df.toArrow().columns
            )
        matrix = np.zeros((self._n_classes, self._n_columns))
        matrix[:, shared.columns], matrix[:, columns] = (
            weights[:, :-1],
            singleton_weights,
        )
        return matrix, weights[:, -1], losses

    def count_correct(
        self, specs: Sequence[FitSpec], tolerance: float, parallel_fits: int
    ) -> dict[FitSpec, int]:
        """Count correct held-out predictions per spec, training `parallel_fits` models per pass."""
        shared = self._shared_columns([spec.penalty for spec in specs])

        def score_batches(batches: Iterator[RowBatch], models: list) -> Iterator[dict]:
            for batch in batches:
                for fit_id, (weights, fold) in enumerate(models):
                    is_correct = batch.margins(weights).argmax(0) == batch.labels
                    yield {
                        "fit": [fit_id],
                        "n": [is_correct[batch.folds == fold].sum()],
                    }

        def evaluate(group: Sequence[FitSpec]) -> list[tuple[FitSpec, int]]:
            fits = self._descend(group, shared, tolerance)
            models = [
                (weights, spec.held_out) for spec, (weights, _) in zip(group, fits)
            ]
            with self._pass(score_batches, "fit long, n long", shared, models) as df:
                return [
                    (group[fit_id], n)
                    for fit_id, n in df.groupBy("fit").sum("n").collect()
                ]

        starts = range(0, len(specs), parallel_fits)
        return dict(
            chain.from_iterable(evaluate(specs[i : i + parallel_fits]) for i in starts)
        )

    def _shared_columns(self, penalties: Sequence[float]) -> _SharedColumns:
        counts = self._counts.where(F.col("total") >= min_shared_count(penalties))
        return _SharedColumns(counts.drop("total").toArrow(), self._n_columns)

    def _descend(
        self, specs: Sequence[FitSpec], shared: _SharedColumns, tolerance: float
    ) -> list[tuple[np.ndarray, list[float]]]:
        """Return each spec's fitted shared weights and losses. Active fits share each pass."""
        problems = [
            _PreconditionedProblem(spec, shared, self._class_sizes) for spec in specs
        ]
        optimisers = [minimise(problem.start, tolerance) for problem in problems]
        points = dict(enumerate(map(next, optimisers)))
        results = {}
        while points:
            models = {
                fit_id: problems[fit_id].model(point)
                for fit_id, point in points.items()
            }
            for fit_id, sums in self._sum_gradients(shared, models).items():
                problem, (weights, *_) = problems[fit_id], models[fit_id]
                try:
                    points[fit_id] = optimisers[fit_id].send(
                        problem.objective(weights, sums)
                    )
                except StopIteration as stop:
                    point, losses = stop.value
                    results[fit_id] = problem.weights(point), losses
                    del points[fit_id]
        return [results[fit_id] for fit_id in range(len(specs))]

    def _sum_gradients(
        self, shared: _SharedColumns, models: dict
    ) -> dict[int, np.ndarray]:
        """Return each model's flattened gradient followed by its loss, summed over the rows."""

        def compute_gradients(
            batches: Iterator[RowBatch], models: dict
        ) -> Iterator[dict]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for fit_id, (weights, *settings) in models.items():
                    if fit_id not in sums:
                        sums[fit_id] = np.zeros(weights.size + 1)
                    gradient = sums[fit_id][:-1].reshape(weights.shape)
                    sums[fit_id][-1] += batch.add_gradient(gradient, weights, *settings)
            for fit_id, values in sums.items():
                starts = list(range(0, len(values), _SLICE))
                slices = [values[start : start + _SLICE].tobytes() for start in starts]
                yield {"fit": [fit_id] * len(starts), "start": starts, "sums": slices}

        def sum_slices(slices: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(values.as_py()) for values in slices["sums"])
            return slices[:1].set_column(2, "sums", [[total.tobytes()]])

        schema = "fit long, start long, sums binary"
        with self._pass(compute_gradients, schema, shared, models) as df:
            slices = (
                df.groupBy("fit", "start").applyInArrow(sum_slices, schema).toArrow()
            )
        slices = slices.sort_by("start").to_pylist()
        return {
            fit_id: np.frombuffer(
                b"".join(row["sums"] for row in slices if row["fit"] == fit_id)
            )
            for fit_id in models
        }

    @contextmanager
    def _pass(
        self, func: Callable, schema: str, shared: _SharedColumns, models: object
    ) -> Iterator[DataFrame]:
        """Broadcast `models` and yield the result of applying `func` to each partition."""
        broadcast = self._rows.sparkSession.sparkContext.broadcast(
            (shared.places, models)
        )

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index_map, models = broadcast.value
            return map(
                pa.record_batch, func((RowBatch(b, index_map) for b in batches), models)
            )

        try:
            yield self._rows.mapInArrow(map_partition, schema)
        finally:
            broadcast.destroy()


class _SharedColumns:
    """Maps shared `columns` to weight indices, given a table of counts by column and fold."""

    def __init__(self, counts: pa.Table, n_columns: int):
        columns, self._folds, self._counts = (
            column.to_numpy() for column in counts.columns
        )
        self.columns, self._counted = np.unique(columns, return_inverse=True)
        self.places = np.full(n_columns, -1, np.int32)
        self.places[self.columns] = np.arange(len(self.columns))

    def counts(self, held_out: int | None) -> np.ndarray:
        train_counts = self._counts * (self._folds != held_out)
        return np.bincount(self._counted, train_counts, len(self.columns))


class _PreconditionedProblem:
    """A fit's objective, with columns centred and scaled to roughly equal curvature."""

    def __init__(
        self, spec: FitSpec, shared: _SharedColumns, class_sizes: dict[int, np.ndarray]
    ):
        sizes = sum(
            sizes for fold, sizes in class_sizes.items() if fold != spec.held_out
        )
        self._trial, self._n_rows = spec, sizes.sum()
        self._means = shared.counts(spec.held_out) / self._n_rows
        self._scales = np.append(
            column_scales(self._means, self._n_rows, spec.penalty), 1
        )
        self.start = np.zeros((len(sizes), len(self._scales)))
        self.start[:, -1] = prior(sizes)

    def weights(self, point: np.ndarray) -> np.ndarray:
        weights = point / self._scales
        weights[:, -1] -= weights[:, :-1] @ self._means
        return weights

    def model(self, point: np.ndarray) -> tuple[np.ndarray, float, int | None]:
        """Return the model arguments for `RowBatch.add_gradient` at `point`."""
        return (
            self.weights(point),
            self._trial.penalty * self._n_rows,
            self._trial.held_out,
        )

    def objective(
        self, weights: np.ndarray, sums: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the regularised mean loss and its gradient in preconditioned coordinates."""
        penalty = self._trial.penalty
        feature_weights = weights[:, :-1]
        gradient = sums[:-1].reshape(weights.shape) / self._n_rows
        gradient[:, :-1] += penalty * feature_weights - gradient[:, -1:] * self._means
        loss = sums[-1] / self._n_rows + penalty / 2 * np.square(feature_weights).sum()
        return float(loss), gradient / self._scales
