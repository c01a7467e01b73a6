"""Distributed version of the `presence` regression for vocabularies too large for the driver.

Terms, weights and gradients stay in DataFrames. Every point the optimiser evaluates is a linear
combination of previous gradients, so the driver needs only their dot products: a few values per
pass, regardless of vocabulary size. Each pass's gradient is persisted until the fit completes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
from numpy.polynomial import Polynomial
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.session import cached
from scoreflow.storage import (
    StoragePath,
    unique_folder_path,
    checkpoint_to_shared_folder,
)
from scoreflow.training import blocks
from scoreflow.training.blocks import TOTALS, Block, FitState, Slice
from scoreflow.training.lbfgs import minimise
from scoreflow.training.presence import FitSpec, count_classes, min_shared_count, prior

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(blocks)

# Approximate number of tokens per block, and of (term, block) pairs per slice.
_BLOCK_SIZE = 1 << 20
_SLICE_SIZE = 1 << 16
# Target rows per file or task. Each block or slice is a single row of several megabytes.
_LARGE_ROWS = 4

_WEIGHTS_SCHEMA = "slice long, block long, columns binary, values binary"
_BLOCK_GRADIENTS_SCHEMA = "slice long, block long, values binary"
_GRADIENTS_SCHEMA = "slice long, fit long, values binary, sums array<double>"
_TERM_WEIGHTS_SCHEMA = "term string, weights array<double>"


class DistributedTrainer:
    """Fits models to `rows` with distinct `terms`, a `label` and an integer `fold`."""

    def __init__(self, rows: DataFrame, n_classes: int):
        self._class_sizes = count_classes(rows, n_classes)
        self._rows = rows.select(
            "terms", F.col("label").cast("int"), F.col("fold").cast("long")
        )
        self.fold_sizes = {
            fold: int(sizes.sum()) for fold, sizes in self._class_sizes.items()
        }

    def fit(
        self, penalty: float, tolerance: float
    ) -> tuple[DataFrame, np.ndarray, list[float]]:
        """Fit a model and return per-class `weights` by `term`, intercepts and loss history."""
        with self._grid([penalty]) as grid, self._descent(
            grid, [FitSpec(penalty)], tolerance
        ) as result:
            history, states, losses = result
            shared_df = grid.in_slices(
                Slice.term_weights, _TERM_WEIGHTS_SCHEMA, history, states, "terms"
            )
            singleton_df = grid.in_blocks(
                Block.term_weights, _TERM_WEIGHTS_SCHEMA, history, states, "terms"
            )
            return (
                checkpoint_to_shared_folder(shared_df.union(singleton_df)),
                states[0].intercepts,
                losses[0],
            )

    def count_correct(
        self, specs: Sequence[FitSpec], tolerance: float, parallel_fits: int
    ) -> dict[FitSpec, int]:
        """Count correct held-out predictions per spec, training `parallel_fits` models per pass."""
        correct = {}
        with self._grid([spec.penalty for spec in specs]) as grid:
            for start in range(0, len(specs), parallel_fits):
                group = specs[start : start + parallel_fits]
                with self._descent(grid, group, tolerance) as (history, states, _):
                    counts_df = grid.in_blocks(
                        Block.hits, "fit long, n long", history, states
                    )
                    correct |= {
                        group[i]: n
                        for i, n in counts_df.groupBy("fit").sum("n").collect()
                    }
        return correct

    @contextmanager
    def _grid(self, penalties: Sequence[float]) -> Iterator[_BlockGrid]:
        """Build the blocks and slices, writing both out so that their IDs survive executor loss."""
        spark = self._rows.sparkSession
        folds = sorted(self.fold_sizes)
        min_count = min_shared_count(penalties)
        make_slice = blocks.make_slice

        def materialise(df: DataFrame, key: str) -> DataFrame:
            df.write.option("maxRecordsPerFile", _LARGE_ROWS).parquet(str(folder / key))
            df = spark.read.schema(df.schema).parquet(str(folder / key))
            n_rows = df.count()
            n_tasks = min(
                n_rows,
                max(n_rows // _LARGE_ROWS, spark.sparkContext.defaultParallelism),
            )
            partitioned_df = df.repartition(n_tasks or 1, key).sortWithinPartitions(key)
            return cache_stack.enter_context(cached(partitioned_df))

        with self._scratch() as folder, ExitStack() as cache_stack:
            pack = partial(blocks.pack, size=_BLOCK_SIZE)
            blocks_df = self._rows.mapInArrow(pack, "rows binary, terms array<string>")
            blocks_df = materialise(
                blocks_df.withColumn("block", F.monotonically_increasing_id()), "block"
            )
            n_slices = (
                blocks_df.agg(F.sum(F.size("terms"))).first()[0] // _SLICE_SIZE + 1
            )
            term_counts_df = blocks_df.mapInArrow(
                partial(blocks.count_terms, folds=folds),
                "block long, column int, term string, counts array<long>",
            ).withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(n_slices)))
            slices_df = term_counts_df.groupBy("slice").applyInArrow(
                lambda rows: make_slice(rows, min_count),
                "slice long, terms array<string>, "
                "counts binary, blocks binary, columns binary, places binary",
            )
            yield _BlockGrid(blocks_df, materialise(slices_df, "slice"), folds)

    @contextmanager
    def _descent(
        self, grid: _BlockGrid, specs: Sequence[FitSpec], tolerance: float
    ) -> Iterator[tuple[DataFrame, dict[int, FitState], dict[int, list[float]]]]:
        """Fit `specs` in shared passes and yield the gradient history, final states and losses."""
        subspaces = [_Subspace(spec, self._class_sizes) for spec in specs]
        optimisers = [
            minimise(subspace.start, tolerance, subspace.dot) for subspace in subspaces
        ]
        active = dict(enumerate(map(next, optimisers)))
        final_states = {}
        losses = {}
        reader = self._rows.sparkSession.read.schema(f"{_GRADIENTS_SCHEMA}, step int")
        with self._scratch() as folder:
            history, step = reader.parquet(str(folder)), 0
            while active:
                states = {i: subspaces[i].point(vector) for i, vector in active.items()}
                partials = grid.in_blocks(
                    Block.gradients, _BLOCK_GRADIENTS_SCHEMA, history, states
                )
                inputs_df = history.unionByName(partials, allowMissingColumns=True)
                gradients_df = grid.in_slices(
                    Slice.gradients, _GRADIENTS_SCHEMA, inputs_df, states
                )
                gradients_df.withColumn("step", F.lit(step)).write.parquet(
                    str(folder), "append"
                )
                persisted_df = reader.parquet(str(folder))
                history = persisted_df.where(F.col("slice") != TOTALS)
                sums = _aggregate_slice_sums(persisted_df.where(F.col("step") == step))
                for fit_id in states:
                    objective = subspaces[fit_id].extend(
                        sums[fit_id, True], sums.get((fit_id, False))
                    )
                    try:
                        active[fit_id] = optimisers[fit_id].send(objective)
                    except StopIteration as stop:
                        vector, losses[fit_id] = stop.value
                        final_states[fit_id] = subspaces[fit_id].point(vector)
                        del active[fit_id]
                step += 1
            yield history, final_states, losses

    @contextmanager
    def _scratch(self) -> Iterator[StoragePath]:
        """Create a temporary folder shared by the executors and remove it on exit."""
        folder = StoragePath(
            self._rows.sparkSession, unique_folder_path(self._rows.sparkSession)
        )
        folder.make_folder()
        try:
            yield folder
        finally:
            folder.remove()


class _BlockGrid:
    """Cached blocks and slices. Only the weights and gradients they exchange are shuffled."""

    def __init__(
        self, blocks_df: DataFrame, slices_df: DataFrame, folds: Sequence[int]
    ):
        self._blocks = blocks_df
        self._slices = slices_df
        self._folds = folds

    def in_slices(
        self,
        func: Callable,
        schema: str,
        inputs_df: DataFrame,
        states: dict,
        *extra_columns: str,
    ) -> DataFrame:
        """Apply `func` to each `Slice`, cogrouped with its gradients from `inputs_df`."""
        folds = self._folds
        rows = self._slices.select(
            "slice", "counts", "blocks", "columns", "places", *extra_columns
        )
        filtered = inputs_df.where(
            F.col("fit").isNull() | F.col("fit").isin(*states)
        ).drop("sums")
        grouped = rows.groupBy("slice").cogroup(filtered.groupBy("slice"))
        return grouped.applyInArrow(
            lambda row, inputs: func(Slice(row, inputs, states, folds)), schema
        )

    def in_blocks(
        self,
        func: Callable,
        schema: str,
        history: DataFrame,
        states: dict,
        *extra_columns: str,
    ) -> DataFrame:
        """Apply `func` to each `Block`, cogrouped with its weights for the given `states`."""
        weights_df = self.in_slices(
            Slice.weights_for_blocks, _WEIGHTS_SCHEMA, history, states
        )
        rows = self._blocks.select("block", "rows", *extra_columns)
        grouped = rows.groupBy("block").cogroup(weights_df.groupBy("block"))
        return grouped.applyInArrow(
            lambda row, inputs: func(Block(row, inputs, states)), schema
        )


class _Subspace:
    """Represents a fit's vectors as coefficients over a basis, in the coordinates of `presence`.

    The basis consists of each class's intercept, each class's scaled means and the stored
    gradients. Coefficients are stored as polynomials so vectors of different lengths can be added.
    """

    def __init__(self, spec: FitSpec, class_sizes: dict[int, np.ndarray]):
        sizes = sum(
            sizes for fold, sizes in class_sizes.items() if fold != spec.held_out
        )
        self._trial = spec
        self._n_rows = sizes.sum()
        self._n_classes = len(sizes)
        self._products = np.diag(np.repeat([1.0, 0.0], len(sizes)))
        self.start = Polynomial(prior(sizes))

    def dot(self, left: Polynomial, right: Polynomial) -> float:
        return self._shares(left) @ self._products @ self._shares(right)

    def point(self, vector: Polynomial) -> FitState:
        n, coefs = self._n_classes, self._shares(vector)
        intercepts = coefs[:n] - self._products[n : 2 * n] @ coefs
        return FitState(*self._trial, self._n_rows, intercepts, coefs[n:])

    def extend(
        self, totals: list[float], sums: list[float] | None
    ) -> tuple[float, Polynomial]:
        """Add a pass's gradient to the basis and return the loss and the centred gradient.

        `sums` is None if there are no shared terms.
        """
        n, squared_weights = self._n_classes, 0.0
        self._products = np.pad(self._products, (0, 1))
        if sums:
            squared_weights, squared_means, *dot_products = sums
            self._products[n : 2 * n, n : 2 * n] = squared_means * np.eye(n)
            self._products[-1, n:] = self._products[n:, -1] = dot_products
        loss = totals[0] / self._n_rows
        residuals = np.array(totals[1:]) / self._n_rows
        gradient = Polynomial([*residuals, *-residuals]) + Polynomial.basis(
            len(self._products) - 1
        )
        return float(loss + self._trial.penalty / 2 * squared_weights), gradient

    def _shares(self, vector: Polynomial) -> np.ndarray:
        return np.pad(vector.coef, (0, len(self._products) - len(vector)))


def _aggregate_slice_sums(
    gradients_df: DataFrame,
) -> dict[tuple[int, bool], list[float]]:
    """Add `sums` element-wise across slices, keyed by fit ID and whether the slice is `TOTALS`."""
    is_total_col = (F.col("slice") == TOTALS).alias("totals")
    df = gradients_df.select("fit", is_total_col, F.posexplode("sums"))
    sums: dict[tuple[int, bool], list[float]] = {}
    for fit_id, is_total, _, value in sorted(
        df.groupBy("fit", "totals", "pos").sum("col").collect()
    ):
        sums.setdefault((fit_id, is_total), []).append(value)
    return sums
