"""Executor-side computations for softmax regression with distributed weights.

Rows are packed into *blocks*, each with a local term index. Shared terms are partitioned into
*slices*. A slice sends each block the weights it needs and receives their gradients in return.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreflow.training.softmax_loss import RowBatch, column_scales

_ROW_SCHEMA = pa.schema(
    {"columns": pa.list_(pa.int32()), "label": pa.int32(), "fold": pa.int64()}
)
# Sentinel ID of a slice with no terms that aggregates block losses and intercept gradients.
TOTALS = -1


class FitState(NamedTuple):
    """State of a fit. `shares` holds coefficients for per-class column means, then gradients."""

    penalty: float
    held_out: int | None
    n_rows: float
    intercepts: np.ndarray
    shares: np.ndarray


def pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Pack rows (distinct `terms`, `label`, `fold`) into blocks of about `size` terms plus rows."""

    def build_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        terms = rows["terms"].flatten().dictionary_encode()
        columns = pa.ListArray.from_arrays(rows["terms"].offsets, terms.indices)
        packed = pa.record_batch(
            [columns, rows["label"], rows["fold"]], _ROW_SCHEMA
        ).serialize()
        return pa.record_batch(
            {
                "rows": [packed.to_pybytes()],
                "terms": _to_single_list_array(terms.dictionary),
            }
        )

    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += len(batch) + len(batch["terms"].flatten())
        if buffer_size >= size:
            yield build_block(
                pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]
            )
            buffer, buffer_size = [], 0
    if buffer_size:
        yield build_block(
            pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]
        )


def count_terms(
    blocks: Iterator[pa.RecordBatch], folds: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and term, with its document frequency per fold in `counts`."""
    for block in (batch[i : i + 1] for batch in blocks for i in range(len(batch))):
        rows, terms = _deserialize_rows(block), block["terms"][0].values
        by_fold = (
            rows["columns"].filter(pc.equal(rows["fold"], fold)).flatten()
            for fold in folds
        )
        counts = np.array(
            [np.bincount(columns, minlength=len(terms)) for columns in by_fold]
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(terms)),
                "column": np.arange(len(terms), dtype=np.int32),
                "term": terms,
                "counts": _to_column_lists(counts),
            }
        )


def make_slice(counted: pa.Table, min_count: int) -> pa.Table:
    """Build a slice row with the terms in at least `min_count` rows and their block locations.

    Returns an empty table if no term meets the threshold.
    """
    counted = counted.sort_by([("block", "ascending"), ("column", "ascending")])
    terms = counted["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    by_fold = pc.list_flatten(counted["counts"]).to_numpy().reshape(len(counted), -1).T
    counts = np.array([np.bincount(term_ids, fold_counts) for fold_counts in by_fold])
    is_shared = counts.sum(0) >= min_count
    shared_mask = is_shared[term_ids]
    arrays = {
        "counts": counts[:, is_shared],
        "blocks": counted["block"].to_numpy()[shared_mask],
        "columns": counted["column"].to_numpy()[shared_mask],
        "places": (np.cumsum(is_shared, dtype=np.int32) - 1)[term_ids[shared_mask]],
    }
    row = {
        "slice": counted["slice"][:1],
        "terms": _to_single_list_array(terms.dictionary.filter(is_shared)),
    }
    row |= {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(row).filter([is_shared.any()])


class Block:
    """A `block` of rows and the weights it has `received` for `states`, keyed by fit ID."""

    def __init__(
        self, block: pa.Table, received: pa.Table, states: dict[int, FitState]
    ):
        self._block, self._points = block, states
        parts = received.sort_by("slice").to_pylist()
        columns = [np.frombuffer(part["columns"], np.int32) for part in parts]
        self._slices = [part["slice"] for part in parts]
        self._ends = np.cumsum([len(part) for part in columns], dtype=int)
        rows = _deserialize_rows(block)
        index_map = np.full(
            rows["columns"].flatten().to_numpy().max(initial=0) + 1, -1, np.int32
        )
        for part, end in zip(columns, self._ends):
            index_map[part] = np.arange(end - len(part), end)
        self._rows = RowBatch(rows, index_map)
        intercepts = np.array([state.intercepts for state in states.values()])
        weights = [
            np.frombuffer(part["values"]).reshape(*intercepts.shape, -1)
            for part in parts
        ]
        self._weights = np.concatenate([*weights, intercepts[..., None]], axis=-1)

    def gradients(self) -> pa.Table:
        """Compute the gradient of this block's loss with respect to each slice's weights."""
        gradients = np.zeros(self._weights.shape)
        losses = [
            self._rows.add_gradient(
                gradient, weights, state.penalty * state.n_rows, state.held_out
            )
            for gradient, weights, state in zip(
                gradients, self._weights, self._points.values()
            )
        ]
        *parts, intercept_gradients = np.split(gradients, self._ends, axis=-1)
        parts.append(np.column_stack([losses, intercept_gradients[..., 0]]))
        return pa.table(
            {
                "slice": [*self._slices, TOTALS],
                "block": pa.repeat(self._block["block"][0], len(parts)),
                "values": [part.tobytes() for part in parts],
            }
        )

    def hits(self) -> pa.Table:
        """Count each fit's correct predictions on its held-out fold."""
        rows = self._rows
        correct_counts = [
            (rows.margins(weights).argmax(0) == rows.labels)[
                rows.folds == state.held_out
            ].sum()
            for weights, state in zip(self._weights, self._points.values())
        ]
        return pa.table({"fit": list(self._points), "n": correct_counts})

    def term_weights(self) -> pa.Table:
        """Return the weights of singleton terms, which are in no slice. Requires a single fit."""
        [state], [weights] = self._points.values(), self._weights
        singleton_weights = self._rows.own_weights(
            weights, state.penalty * state.n_rows
        )
        terms = self._block["terms"][0].values.take(self._rows.own_columns)
        return pa.table({"term": terms, "weights": _to_column_lists(singleton_weights)})


class Slice:
    """A slice's `row` and its `received` data: gradient history and partial block gradients."""

    def __init__(
        self,
        row: pa.Table,
        received: pa.Table,
        states: dict[int, FitState],
        folds: Sequence[int],
    ):
        self._row = row
        self._points = states
        self._folds = np.array(folds)
        self._received = received

    def weights_for_blocks(self) -> pa.Table:
        """Return one row per block with its terms' weights and block-local column indices."""
        weights = np.array([self._locate(fit)[-1] for fit in self._points])
        columns = self._array("columns", np.int32)
        term_indices = self._array("places", np.int32)
        blocks, starts = np.unique(self._array("blocks", np.int64), return_index=True)
        spans = list(map(slice, starts, [*starts[1:], None]))
        return pa.table(
            {
                "slice": pa.repeat(self._row["slice"][0], len(blocks)),
                "block": blocks,
                "columns": _to_binary_array(columns[span] for span in spans),
                "values": _to_binary_array(
                    weights[..., term_indices[span]] for span in spans
                ),
            }
        )

    def gradients(self) -> pa.Table:
        """Return each fit's scaled, uncentred gradient and this slice's partial `sums`.

        `sums` holds the squared norms of the weights and scaled means, then the gradient's dot
        products with those means, previous gradients and itself. `TOTALS` just sums its inputs.
        """
        partials = self._received.filter(pc.field("block").is_valid()).sort_by("block")
        parts = [np.frombuffer(values.as_py()) for values in partials["values"]]
        if self._row.num_rows == 0:
            results = [
                (np.empty(0), sums)
                for sums in sum(parts).reshape(len(self._points), -1)
            ]
        else:
            shape = np.shape([state.intercepts for state in self._points.values()])
            parts = np.concatenate(
                [part.reshape(*shape, -1) for part in parts], axis=-1
            )
            results = list(map(self._gradient, self._points, parts))
        return pa.table(
            {
                "slice": pa.repeat(partials["slice"][0], len(results)),
                "fit": list(self._points),
                "values": _to_binary_array(gradient for gradient, _ in results),
                "sums": [sums for _, sums in results],
            }
        )

    def term_weights(self) -> pa.Table:
        """Return the weights of this slice's terms. Requires a single fit."""
        [fit], terms = self._points, self._row["terms"][0].values
        return pa.table(
            {"term": terms, "weights": _to_column_lists(self._locate(fit)[-1])}
        )

    def _gradient(self, fit: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state = self._points[fit]
        term_indices = self._array("places", np.int32)
        scales, means, history, weights = self._locate(fit)
        total = np.array(
            [np.bincount(term_indices, part, len(scales)) for part in parts]
        )
        gradient = (total / state.n_rows + state.penalty * weights) / scales
        squared_norms = np.square(weights).sum(), np.square(means).sum()
        dot_products = [(gradient * other).sum() for other in [*history, gradient]]
        return gradient, np.concatenate(
            [squared_norms, (gradient * means).sum(1), dot_products]
        )

    def _locate(
        self, fit: int
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """Reconstruct a fit's column scales, scaled means, gradient history and weights."""
        state = self._points[fit]
        counts = self._array("counts", float).reshape(len(self._folds), -1)
        means = counts[self._folds != state.held_out].sum(0) / state.n_rows
        scales = column_scales(means, state.n_rows, state.penalty)
        mean_coefs, gradient_coefs = np.split(state.shares, [len(state.intercepts)])
        scaled = np.outer(mean_coefs, means / scales)
        steps = self._received.filter(pc.field("fit") == fit).sort_by("step")
        history = [
            np.frombuffer(step.as_py()).reshape(scaled.shape)
            for step in steps["values"]
        ]
        for coef, gradient in zip(gradient_coefs, history):
            scaled += coef * gradient
        return scales, means / scales, history, scaled / scales

    def _array(self, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(self._row[name][0].as_py(), kind)


def _deserialize_rows(block: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(block["rows"][0].as_py(), _ROW_SCHEMA)


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _to_binary_array(arrays: Iterator[np.ndarray]) -> pa.Array:
    return pa.array([values.tobytes() for values in arrays], pa.binary())


def _to_column_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())
