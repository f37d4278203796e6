"""Check on synthetic error curves that early stopping trains few extra rounds and matches a single long fit."""

from unittest.mock import Mock

import pytest

from tabfold.learning import estimators
from tabfold.learning.estimators import BoostedTrees, rounds_run


def fit_with_error_curve(monkeypatch, curve, **model_kwargs):
    """Fit with ``curve`` as the validation errors; return the best round, reported errors and rounds per fit."""
    estimator, rounds_per_fit = Mock(), []

    def fit(_, params):
        rounds_per_fit.append(params[estimator.maxIter])
        return Mock(
            evaluateEachIteration=Mock(return_value=curve[: rounds_per_fit[-1]])
        )

    estimator.fit = fit
    monkeypatch.setattr(estimators, "_first_trees", lambda _, num_trees: num_trees)
    return (
        *BoostedTrees(classify=True, **model_kwargs)._fit_fold(estimator, Mock()),
        rounds_per_fit,
    )


def make_v_shaped_curve(best_round):
    return [1.0 + abs(round_number - best_round) for round_number in range(1, 10_001)]


@pytest.mark.parametrize("best", [15, 40, 120])
def test_long_patience_window_is_trained_only_once(monkeypatch, best):
    best_round, errors, rounds_per_fit = fit_with_error_curve(
        monkeypatch, make_v_shaped_curve(best), patience=500
    )
    assert (best_round, errors) == (best, make_v_shaped_curve(best)[: best + 500])
    assert sum(rounds_per_fit) < 700


@pytest.mark.parametrize("patience", [1, 6, 500])
@pytest.mark.parametrize("max_trees", [3, 100, 10_000])
@pytest.mark.parametrize("late", [30, 450, 3000])
def test_early_stopping_matches_single_fit_with_late_improvement(
    monkeypatch, patience, max_trees, late
):
    curve = [
        min(early_error + 5, late_error)
        for early_error, late_error in zip(
            make_v_shaped_curve(20), make_v_shaped_curve(late)
        )
    ][:max_trees]
    expected = curve[: rounds_run(curve, patience)]
    best_round, errors, _ = fit_with_error_curve(
        monkeypatch, curve, patience=patience, max_trees=max_trees
    )
    assert (best_round, errors) == (expected.index(min(expected)) + 1, expected)
