"""Executor-side softmax loss and gradient for one batch of rows with binary features.

A column is *shared* if it occurs in several rows, and a *singleton* otherwise. Given the shared
weights, a row's optimal singleton weights depend only on that row, so they are solved locally.

A `weights` matrix has one row per class and one column per shared feature, with the intercept last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Approximate second derivative of a row's loss with respect to one of its margins.
_CURVATURE = 0.25


def column_scales(means: np.ndarray, n_rows: float, penalty: float) -> np.ndarray:
    """Return weight scaling factors that equalise curvature across columns with these `means`."""
    return np.sqrt(np.maximum(means * (1 - means), 1 / n_rows) + penalty / _CURVATURE)


class RowBatch:
    """A batch of rows with `columns`, `label` and `fold`.

    `places` maps each shared column to its weight index, and each singleton column to -1.
    """

    def __init__(self, batch: pa.RecordBatch, places: np.ndarray):
        self.labels = batch["label"].to_numpy()
        self.folds = batch["fold"].to_numpy()
        columns = batch["columns"].flatten().to_numpy()
        row_ids = np.repeat(
            np.arange(len(batch)), batch["columns"].value_lengths().to_numpy()
        )
        is_shared = places[columns] >= 0
        self._rows = row_ids[is_shared]
        self._places = places[columns[is_shared]].astype(np.intp)
        self._own_rows = row_ids[~is_shared]
        self.own_columns = columns[~is_shared]
        self._n_own = np.bincount(self._own_rows, minlength=len(batch))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the per-class scores for each row, excluding singleton columns."""
        sums = [
            np.bincount(self._rows, row[self._places], len(self.labels))
            for row in weights
        ]
        return np.array(sums) + weights[:, -1:]

    def add_gradient(
        self,
        gradient: np.ndarray,
        weights: np.ndarray,
        l2_strength: float,
        held_out: int | None,
    ) -> float:
        """Accumulate `gradient` in place over rows outside fold `held_out` and return their loss.

        The loss includes half the squared singleton weights multiplied by `l2_strength`, which is
        the penalty times the total number of training rows.
        """
        losses, residuals = self._errors(weights, l2_strength)
        train_mask = self.folds != held_out
        for class_gradient, residual in zip(gradient, residuals * train_mask):
            np.add.at(class_gradient, self._places, residual[self._rows])
            class_gradient[-1] += residual.sum()
        return losses[train_mask].sum()

    def own_weights(self, weights: np.ndarray, l2_strength: float) -> np.ndarray:
        """Return the optimal weights for the singleton columns in `own_columns`."""
        return -self._errors(weights, l2_strength)[1][:, self._own_rows] / l2_strength

    def _errors(
        self, weights: np.ndarray, l2_strength: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's loss and residuals at its optimal singleton weights.

        Residuals are the predicted probabilities minus the one-hot label.
        """
        margins = self.margins(weights)
        one_hot = np.arange(len(weights))[:, None] == self.labels
        singleton_rows = np.flatnonzero(self._n_own)
        prior_variance = self._n_own[singleton_rows] / l2_strength
        shift = _solve_margin_shift(
            margins[:, singleton_rows], one_hot[:, singleton_rows], prior_variance
        )
        margins[:, singleton_rows] += shift
        log_probs = _log_softmax(margins)
        losses = -(log_probs * one_hot).sum(0)
        losses[singleton_rows] += (shift**2).sum(0) / (2 * prior_variance)
        return losses, np.exp(log_probs) - one_hot


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    margins = margins - margins.max(0)
    return margins - np.log(np.exp(margins).sum(0))


def _solve_margin_shift(
    margins: np.ndarray, one_hot: np.ndarray, prior_variance: np.ndarray
) -> np.ndarray:
    """Minimise each row's loss plus ||shift||^2 / (2 * `prior_variance`) using Newton's method.

    A step with range s is damped to range log(1 + s), so the softmax loss cannot increase.
    """
    shift = np.zeros(margins.shape)
    while True:
        probs = np.exp(_log_softmax(margins + shift))
        grad = shift + prior_variance * (probs - one_hot)
        diagonal = 1 + prior_variance * probs
        ratio = probs / diagonal
        step = grad / diagonal + prior_variance * ratio * (ratio * grad).sum(
            0
        ) / ratio.sum(0)
        step_range = np.ptp(step, axis=0) + np.finfo(float).tiny
        shift -= step * (np.log1p(step_range) / step_range)
        # Rounding error in the gradient grows with the prior variance, so the tolerance does too.
        if not (step_range > 1e-8 + 1e-14 * prior_variance).any():
            return shift
