"""Forward pass, backpropagation and optimizer updates for a feed-forward network on one minibatch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabfold.operators.matrices import register_module_by_value

register_module_by_value(__name__)

# Each layer's weight matrix followed by its bias vector.
Weights = list[np.ndarray]

# Skipping inactive units only pays off if a layer has at least this many units and inputs, and few enough are active.
_WIDE_LAYER_THRESHOLD = 256
_MAX_ACTIVE_FRACTION = 0.85


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * z))


class Loss(NamedTuple):
    """A loss function of output z and target y, and its derivative with respect to z."""

    value: Callable[[np.ndarray, np.ndarray], np.ndarray]
    derivative: Callable[[np.ndarray, np.ndarray], np.ndarray]


# For cross-entropy, z is the logit. The hinge loss minimizes z for label 1 and penalizes z < 1 for label 0.
LOSSES = {
    "mse": Loss(lambda z, y: (z - y) ** 2, lambda z, y: 2 * (z - y)),
    "mae": Loss(lambda z, y: np.abs(z - y), lambda z, y: np.sign(z - y)),
    "bce": Loss(lambda z, y: np.logaddexp(0, z) - y * z, lambda z, y: sigmoid(z) - y),
    "hinge": Loss(
        lambda z, y: y * z + (1 - y) * np.maximum(1 - z, 0),
        lambda z, y: y - (1 - y) * (z < 1),
    ),
}


def apply_swap_noise(
    x: np.ndarray, swap_fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the minibatch with ``swap_fraction`` of each column's values replaced by values from other rows."""
    num_swaps = round(swap_fraction * len(x))
    if not num_swaps:
        return x
    order = rng.random(x.shape).argsort(axis=0)
    columns = np.arange(x.shape[1])
    noisy = x.copy()
    noisy[order[:num_swaps], columns] = x[order[-num_swaps:], columns]
    return noisy


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices. Outer products use ``dot``, because ``@`` bypasses BLAS for them and is much slower."""
    return np.dot(left, right) if len(right) == 1 else left @ right


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    """Compute ``sum(axis=0)`` in the same summation order, avoiding its per-row overhead on tall, narrow matrices."""
    return np.einsum("ij->j", matrix) if matrix.shape[1] > 1 else matrix.sum(axis=0)


def _find_active_units(outputs: np.ndarray) -> np.ndarray | None:
    """Return the indices of ReLU units that are nonzero for any minibatch row, or None if none or nearly all are."""
    active = np.flatnonzero(outputs.max(axis=0))
    return (
        active if 0 < len(active) <= _MAX_ACTIVE_FRACTION * outputs.shape[1] else None
    )


def _scatter_into_zeros(
    part: np.ndarray, indices: np.ndarray, width: int, axis: int
) -> np.ndarray:
    """Scatter the slices of ``part`` to ``indices`` in a zero-filled array of size ``width`` along ``axis``."""
    source_indices = np.full(width, len(indices))
    source_indices[indices] = np.arange(len(indices))
    return np.insert(part, len(indices), 0, axis).take(source_indices, axis)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with ReLU hidden layers (leaky if ``slope`` is nonzero) and a linear output layer.

    If ``shared`` is set, each input feature passes through the hidden layers independently with shared weights, and
    only the output layer combines the features.
    """

    hidden: tuple[int, ...]
    slope: float = 0.0
    shared: bool = False

    def initial_weights(self, num_inputs: int, num_outputs: int, seed: int) -> Weights:
        """Create Glorot-uniform weight matrices and zero biases."""
        rng = np.random.default_rng(seed)
        sizes = [1 if self.shared else num_inputs, *self.hidden]
        shapes = [
            *zip(sizes, sizes[1:]),
            (sizes[-1] * (num_inputs if self.shared else 1), num_outputs),
        ]
        matrices = (
            rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)) for shape in shapes
        )
        return [
            param.astype(np.float32)
            for matrix in matrices
            for param in (matrix, np.zeros(matrix.shape[1]))
        ]

    def activations(self, weights: Weights, x: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return the input, each hidden layer's activations and the output."""
        values = [x.reshape(-1, 1) if self.shared else x]
        for matrix, bias in zip(weights[:-2:2], weights[1::2]):
            z = _product(values[-1], matrix)
            z += bias
            values.append(
                np.maximum(z, self.slope * z if self.slope else np.zeros_like(z), out=z)
            )
        return [
            *values,
            values[-1].reshape(len(x), len(weights[-2])) @ weights[-2] + weights[-1],
        ]

    def gradients(
        self, weights: Weights, activations: list[np.ndarray], error: np.ndarray
    ) -> Weights:
        """Compute the weight gradients by backpropagating ``error``, the loss gradient with respect to the output.

        Many units of a wide last hidden layer are inactive for every row. Their gradients are zero and are skipped.
        """
        wide = (
            len(self.hidden) > 1
            and min(self.hidden[-2:]) >= _WIDE_LAYER_THRESHOLD
            and not (self.slope or self.shared)
        )
        if not wide or (active := _find_active_units(activations[-2])) is None:
            return self._backward(weights, activations, error)
        # Map the layer's incoming weights, bias and outgoing weights to the axis that indexes its units.
        axes = {len(weights) - 4: 1, len(weights) - 3: 0, len(weights) - 2: 0}
        pruned = [
            param.take(active, axes[i]) if i in axes else param
            for i, param in enumerate(weights)
        ]
        grads = self._backward(
            pruned,
            [*activations[:-2], activations[-2].take(active, 1), activations[-1]],
            error,
        )
        return [
            _scatter_into_zeros(g, active, self.hidden[-1], axes[i]) if i in axes else g
            for i, g in enumerate(grads)
        ]

    def _backward(
        self, weights: Weights, activations: list[np.ndarray], error: np.ndarray
    ) -> Weights:
        grads = []
        for layer in reversed(range(len(self.hidden) + 1)):
            layer_input = activations[layer]
            grads = [
                layer_input.reshape(len(error), -1).T @ error,
                _column_sums(error),
                *grads,
            ]
            if layer:
                error = _product(error, weights[2 * layer].T).reshape(layer_input.shape)
                error *= (
                    np.maximum(layer_input > 0, np.float32(self.slope))
                    if self.slope
                    else layer_input > 0
                )
        return grads


class Optimizer:
    """An SGD or Adam (Kingma and Ba, 2015) optimizer with weight decay.

    Operates on a copy of ``state``, which stacks each weight array with its two moment estimates after ``steps`` steps.
    All arrays are views of one flat buffer, so the number of operations per step is independent of the layer count.
    """

    def __init__(
        self,
        state: list[np.ndarray],
        steps: float,
        lr: float,
        weight_decay: float,
        use_adam: bool,
    ):
        self._flat = np.hstack([stacked.reshape(len(stacked), -1) for stacked in state])
        self.steps = steps
        views = np.split(
            self._flat, np.cumsum([stacked[0].size for stacked in state]), axis=1
        )
        self.state = [
            view.reshape(stacked.shape) for view, stacked in zip(views, state)
        ]
        self.weights = [stacked[0] for stacked in self.state]
        self._rate = lr
        self._decay = weight_decay
        self._adam = use_adam

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step, updating the weights in place."""
        self.steps += 1
        params, first_moment, second_moment = self._flat
        direction = np.concatenate(gradients, axis=None) + self._decay * params
        lr = self._rate
        if self._adam:
            first_moment += 0.1 * (direction - first_moment)
            second_moment += 0.001 * (direction * direction - second_moment)
            direction = first_moment / (np.sqrt(second_moment) + 1e-8)
            lr *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        params -= lr * direction
