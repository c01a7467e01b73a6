"""A generalized additive model with pairwise interactions (Lou et al., 2012 and 2013).

A row's log-odds are a sum of table lookups: one table per feature and one per selected feature
pair. The tables are trained by cyclic gradient boosting of shallow trees, and can be inspected
and plotted directly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of small leaves.
_L2_REGULARIZATION = 1.0
_EARLY_STOPPING_ROUNDS = 5
_MIN_IMPROVEMENT = 1e-5
_VALIDATION_FRACTION = 0.15
_MIN_VALIDATION_ROWS = 50


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Training uses early stopping on a random validation split."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    learning_rate: float = 0.05
    max_rounds: int = 500


@dataclass
class Term:
    """A log-odds lookup table over one or two `features`, with each axis binned at `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros([len(edges) + 1 for edges in self.edges])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(self, cells: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Return the gradient and Hessian sums per cell, stacked along the first axis."""
        sums = [np.bincount(cells, weights, self.table.size) for weights in grad_hess]
        return np.reshape(sums, (2, *self.table.shape))


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        If label 0 or 1 is absent, return an intercept-only model with the smoothed base rate.
        """
        num_positives = labels.sum()
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        if num_positives in (0, len(labels)):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        main_effects = [
            Term((feature,), (_compute_bin_edges(values, params.bins),))
            for feature, values in enumerate(rows.T)
        ]
        _boost(main_effects, rows, labels, log_odds, params)
        interactions = _select_interaction_terms(
            rows, _compute_gradients_and_hessians(log_odds, labels), params
        )
        _boost(interactions, rows, labels, log_odds, params)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _logistic(log_odds)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probabilities = _logistic(log_odds)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile and equal-width bin edges, snapped to midpoints between observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, num_bins * 3 // 4 + 1), method="lower"
    )
    candidates = np.concatenate(
        [quantiles, np.linspace(distinct[0], distinct[-1], num_bins // 4)]
    )
    upper_indices = np.unique(np.searchsorted(distinct, candidates, side="right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting with one tree per term per round. Update `terms` and `log_odds` in place."""
    validation_mask = (
        np.random.default_rng(0).random(len(labels)) < _VALIDATION_FRACTION
    )
    train_mask = ~validation_mask
    if validation_mask.sum() < _MIN_VALIDATION_ROWS:
        validation_mask = train_mask = np.ones(len(labels), bool)
    cells_by_term = [term.cells(rows) for term in terms]
    losses: list[float] = []
    for _ in range(params.max_rounds):
        for term, cells in zip(terms, cells_by_term):
            histogram = term.histogram(
                cells, _compute_gradients_and_hessians(log_odds, labels) * train_mask
            )
            step = params.learning_rate * _grow_tree(histogram, depth=2)
            term.table += step
            log_odds += step.ravel()[cells]
        losses.append(
            np.mean((np.logaddexp(0, log_odds) - labels * log_odds)[validation_mask])
        )
        if (
            len(losses) > _EARLY_STOPPING_ROUNDS
            and losses[-1 - _EARLY_STOPPING_ROUNDS] - losses[-1] < _MIN_IMPROVEMENT
        ):
            return


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _find_best_split(histogram: np.ndarray) -> tuple[float, list[tuple[slice, ...]]]:
    """Return the best gain from one split per feature, and the resulting halves or quadrants."""
    region_sums = [histogram]
    for axis in range(1, histogram.ndim):
        region_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums += [sums.take([-1], axis) - sums for sums in region_sums]
    gains = sum(map(_leaf_gain, region_sums))
    regions: list[tuple[slice, ...]] = [()]
    for split_bin in np.unravel_index(gains.argmax(), gains.shape):
        halves = slice(split_bin + 1), slice(split_bin + 1, None)
        regions = [(*region, half) for region in regions for half in halves]
    return gains.max(), regions


def _grow_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree with at most `2**depth` leaves and return the Newton step for each cell."""
    step = np.zeros(histogram.shape[1:])
    if depth <= 0 or step.size <= 1:
        return step + histogram[0].sum() / (histogram[1].sum() + _L2_REGULARIZATION)
    for region in _find_best_split(histogram)[1]:
        step[region] = _grow_tree(histogram[(slice(None), *region)], depth - step.ndim)
    return step


def _select_interaction_terms(
    rows: np.ndarray, grad_hess: np.ndarray, params: BoostingParams
) -> list[Term]:
    """Return zero-initialized terms for the feature pairs with the highest four-way split gain."""
    edges = [_compute_bin_edges(values, params.pair_bins) for values in rows.T]
    candidates = [
        Term((a, b), (edges[a], edges[b]))
        for a, b in combinations(range(len(edges)), 2)
    ]
    candidates.sort(
        key=lambda term: -_find_best_split(term.histogram(term.cells(rows), grad_hess))[
            0
        ]
    )
    return candidates[: params.pairs]
