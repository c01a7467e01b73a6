"""Generator-based L-BFGS, so that several optimisers can share one pass over the data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator

import numpy as np

Search = Generator[np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, list[float]]]
"""Yields points, receives each loss and gradient, and returns the best point and loss history."""

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_SUFFICIENT_DECREASE = 1e-4
_EPSILON = 1e-8
_MIN_STEP_SIZE = 1e-10


def minimise(point: np.ndarray, tolerance: float, dot: Callable = np.vdot) -> Search:
    """Minimise a smooth convex loss, starting from `point`.

    As in MLlib, optimisation stops when the gradient norm, or the improvement over the last
    `_CONVERGENCE_WINDOW` iterations, is at most `tolerance` times the loss. Points need not be
    arrays, provided that `dot` computes their inner product.
    """
    loss, gradient = yield point
    losses = [loss]
    history = deque(maxlen=_HISTORY_SIZE)
    while dot(gradient, gradient) > max(tolerance * loss, _EPSILON) ** 2:
        step = -_newton_step(gradient, history, dot)
        new_loss, new_gradient = yield point + step
        while not new_loss <= loss + _SUFFICIENT_DECREASE * dot(gradient, step):
            step /= 4
            if not dot(step, step) > _MIN_STEP_SIZE**2:
                return point, losses
            new_loss, new_gradient = yield point + step
        gradient_delta = new_gradient - gradient
        if (curvature := dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        point = point + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
        if losses[-_CONVERGENCE_WINDOW:][0] - loss <= tolerance * loss:
            break
    return point, losses


def _newton_step(gradient: np.ndarray, history: deque, dot: Callable) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian using the two-loop recursion."""
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(dot(step, result) / curvature)
        result -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        result *= curvature / dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        result += (alphas.pop() - dot(gradient_delta, result) / curvature) * step
    return result
