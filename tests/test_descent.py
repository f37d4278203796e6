"""Tests that optimized network arithmetic exactly matches the reference implementations, using synthetic data."""

import numpy as np
import pytest

from tabfold.learning import layers
from tabfold.learning.layers import Optimizer, Network


@pytest.mark.parametrize("width", [1, 2, 16])
def test_matrix_product_and_column_sums_match_numpy(width):
    left, right = (
        np.random.default_rng(0).random(shape, np.float32)
        for shape in ((999, width), (width, 16))
    )
    assert np.array_equal(layers._product(left, right), left @ right)
    assert np.array_equal(layers._column_sums(left), left.sum(axis=0))


@pytest.mark.parametrize("adam", [True, False])
def test_fused_optimizer_step_matches_per_layer_steps(adam):
    gradients, weights = (
        Network((5, 3)).initial_weights(4, 1, seed) for seed in (0, 1)
    )
    state = [np.stack([param, 0 * param, 0 * param]) for param in weights]
    fused_optimizer = Optimizer(state, 0.0, 0.1, 0.01, adam)
    fused_optimizer.step(gradients)
    assert fused_optimizer.state[0].base is fused_optimizer.state[-1].base is not None
    for param_state, gradient, updated_state in zip(
        state, gradients, fused_optimizer.state
    ):
        single_optimizer = Optimizer([param_state], 0.0, 0.1, 0.01, adam)
        single_optimizer.step([gradient])
        assert np.array_equal(single_optimizer.state[0], updated_state)
    assert not np.array_equal(fused_optimizer.weights[0], weights[0])
