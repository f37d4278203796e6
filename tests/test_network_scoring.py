"""Tests that a held-out row is scored only by its own fold's network, using synthetic rows and weights."""

import numpy as np
import pytest

from tabfold.learning.layers import Network, sigmoid
from tabfold.learning.networks import NetworkModels


@pytest.mark.parametrize("shared", [False, True])
def test_rows_are_scored_only_by_requested_fold_networks(spark, shared):
    network = Network((4,), slope=0.2, shared=shared)
    models = NetworkModels(
        network,
        [network.initial_weights(2, 1, seed) for seed in range(3)],
        classify=True,
    )
    only_fold = "IF(id % 2 = 0, NULL, int(id % 3 % 2)) AS only_fold"
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "array(id / 3e3, double(id % 7)) AS features", only_fold
    )
    features, requested_folds = map(np.array, zip(*df.collect()))
    expected = sigmoid(
        np.hstack(
            [network.activations(weights, features)[-1] for weights in models.weights]
        )
    )

    def collect_scores(input_df):
        return np.array(
            [row.fold_predictions for row in models.score(input_df).collect()], float
        )

    fold_mask = np.array(
        [
            [requested in (None, fold) for fold in range(3)]
            for requested in requested_folds
        ]
    )
    np.testing.assert_allclose(
        collect_scores(df), np.where(fold_mask, expected, np.nan), rtol=1e-12
    )
    np.testing.assert_allclose(
        collect_scores(df.drop("only_fold")), expected, rtol=1e-12
    )
