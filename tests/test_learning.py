"""Tests for learners on small synthetic problems with known solutions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabfold.learning.cross_validation import cross_validate, fold_rmses, pooled_rmse
from tabfold.learning.estimators import BoostedTrees, rounds_run
from tabfold.learning.examples import FoldConfig, make_examples
from tabfold.learning.layers import LOSSES, Network, apply_swap_noise
from tests.brute_force import auc
from tests.comparing import assert_same_rows

FEATURE_NAMES = ["a", "b", "gappy"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(700, 3)), columns=FEATURE_NAMES).assign(
        key=[f"k{i}" for i in range(700)]
    )
    pdf["y"] = (2 * pdf.a - pdf.b + rng.normal(0, 0.1, 700)).where(pdf.index < 600)
    pdf.loc[::7, "gappy"], pdf.loc[::11, "gappy"] = np.nan, np.inf
    return spark.createDataFrame(pdf).replace(float("nan"), None).cache()


@pytest.fixture(scope="module")
def examples(table):
    return make_examples(table, "key", FEATURE_NAMES, "y", FoldConfig(3)).standardised()


def test_continuous_label_can_be_stratified_by_condition(table):
    df = make_examples(
        table,
        "key",
        FEATURE_NAMES,
        "y",
        FoldConfig(4, method="stratified", stratum="label < -3"),
    ).labelled
    assert np.ptp(df.where("label < -3").toPandas().fold.value_counts()) <= 1


def test_constant_features_are_dropped(table):
    extended_df = table.selectExpr(
        "*", "1 AS flat", "IF(y IS NULL, 0, a) AS flat_in_test"
    )
    examples = make_examples(extended_df, "key", ["flat", "b", "flat_in_test"], "y")
    assert examples.varying().names == ["b", "flat_in_test"]
    non_constant_df = examples.varying(also_unlabelled=True).rows.select(
        "key", "features"
    )
    assert_same_rows(
        non_constant_df.collect(), table.selectExpr("key", "array(b)").collect()
    )


def test_early_stopping_patience_counts_from_first_minimum():
    errors = [5, 4, 4.5, 3, 3, 3.5, 2]
    assert [rounds_run(errors, patience) for patience in (1, 2, 3)] == [3, 6, None]


def test_early_stopping_with_patience_improves_rmse_and_keeps_best_round(table):
    examples = make_examples(table, "key", FEATURE_NAMES, "y", FoldConfig(2))
    learner = BoostedTrees(
        max_depth=1, min_leaf_rows=40, patience=6, learning_rate=1.0, column_share=0.3
    )
    result = cross_validate(examples, learner)
    no_patience_result = cross_validate(examples, replace(learner, patience=0))
    scores = fold_rmses(result.predictions)
    for fold, (model, curve) in enumerate(
        zip(result.models.models, result.models.curves)
    ):
        assert model.getNumTrees == np.argmin(curve) + 1 == len(curve) - 6
        assert scores[fold] == pytest.approx(min(curve))
    assert pooled_rmse(result) < pooled_rmse(no_patience_result)


def test_fold_assignment_shuffles_wide_rows_once(table, no_broadcast):
    plan = (
        FoldConfig(3)
        .assign(table.selectExpr("key", "y AS label", "a"), "key", 5)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        plan.toString().count("Exchange")
        == plan.toString().count("REPARTITION_BY_NUM")
        == 2
    )


@pytest.mark.parametrize("loss", LOSSES)
@pytest.mark.parametrize(
    "network", [Network((5, 4), slope=0.2), Network((3, 2), shared=True)]
)
def test_gradients_match_finite_differences(network, loss):
    rng, (loss_fn, loss_derivative) = np.random.default_rng(0), LOSSES[loss]
    x, y = rng.normal(size=(6, 3)), rng.random((6, 2))
    weights = [
        param + rng.normal(0, 0.3, param.shape)
        for param in network.initial_weights(3, 2, seed=0)
    ]
    activations = network.activations(weights, x)
    for i, gradient in enumerate(
        network.gradients(weights, activations, loss_derivative(activations[-1], y))
    ):
        step = rng.normal(size=gradient.shape) * 1e-6
        perturbed_weights = (
            [*weights[:i], weights[i] + sign * step, *weights[i + 1 :]]
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            loss_fn(network.activations(params, x)[-1], y).sum()
            for params in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_minibatch_noise_swaps_within_columns():
    x = np.arange(300.0).reshape(100, 3)
    noised = apply_swap_noise(x, 0.15, np.random.default_rng(0))
    assert list((noised != x).sum(axis=0)) == [15] * 3 and (noised % 3 == x % 3).all()
