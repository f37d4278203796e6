"""Tests that backpropagation skips units inactive for the whole batch without changing gradients (synthetic data)."""

import numpy as np
import pytest

from tabfold.learning import layers
from tabfold.learning.layers import Network


@pytest.mark.parametrize(
    ("idle", "computed"), [(0, 300), (10, 300), (120, 180), (299, 1), (300, 300)]
)
def test_backpropagation_skips_inactive_units(monkeypatch, idle, computed):
    network = Network((256, 300))
    x = np.random.default_rng(0).standard_normal((64, 5), np.float32)
    weights = network.initial_weights(5, 5, 0)
    weights[3][:] = np.where(np.random.default_rng(1).permutation(300) < idle, -50, 0.2)
    activations = network.activations(weights, x)
    shapes = []
    error = (activations[-1] - x) / x.size
    monkeypatch.setattr(
        layers,
        "_product",
        lambda left, right: shapes.append(right.shape) or left @ right,
    )
    gradients = network.gradients(weights, activations, error)
    assert shapes == [(5, computed), (computed, 256)]

    for layer in (2, 1, 0):
        layer_input = activations[layer]
        np.testing.assert_allclose(
            gradients[2 * layer],
            layer_input.T @ error,
            rtol=1e-5,
            atol=1e-7,
            strict=True,
        )
        np.testing.assert_allclose(
            gradients[2 * layer + 1],
            error.sum(axis=0),
            rtol=1e-5,
            atol=1e-7,
            strict=True,
        )
        error = error @ weights[2 * layer].T * (layer_input > 0)
