"""Gradient-based optimisation for small models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-12


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth, positive loss with L-BFGS until the relative improvement is at most ``tolerance``.

    ``objective`` must return the loss and its gradient.
    """
    x, history = x0, deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(x)
    while True:
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x

        step = 1.0
        while not (trial := objective(x + step * direction))[
            0
        ] <= loss + 1e-4 * step * (gradient @ direction):
            step /= 2
            if step < _MIN_STEP_SIZE:
                return x
        x = x + step * direction
        if loss - trial[0] <= tolerance * loss:
            return x
        if direction @ (trial[1] - gradient) > 0:
            history.append((step * direction, trial[1] - gradient))
        loss, gradient = trial
