"""Tests for sparse factorisation, permutation importance, PCA, neural network tuning and deferred scoring."""

import shutil

import numpy as np
import pandas as pd
import pytest

from tabfold.learning.cross_validation import cross_validate
from tabfold.learning.examples import FoldConfig, make_examples
from tabfold.learning.linear import Ridge
from tabfold.learning.permutation import permutation_importances, with_permuted_features
from tabfold.plans.training.net_search import net_loss_optimiser_search
from tabfold.sources.tables import read_table
from tests import brute_force
from tests.brute_force import auc, read, read_csv_folder, rmse


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic examples whose label depends only on the third of four features."""
    feature_exprs = [f"hash(id, {i}) / pow(2, 30) AS x{i}" for i in range(4)]
    df = spark.range(600).selectExpr("id", *feature_exprs, "int(x2 > 0.5) AS y")
    return make_examples(
        df, "id", [f"x{i}" for i in range(4)], "y", FoldConfig(2, method="hashed")
    )


def test_permutation_importances_match_within_fold_reference(planted):
    cv_result = cross_validate(planted, Ridge())
    importances = (
        permutation_importances(cv_result).toPandas().set_index(["fold", "feature"])
    )
    for fold, fold_pdf in with_permuted_features(planted).toPandas().groupby("fold"):
        original = np.stack(fold_pdf.features)
        permuted = np.stack(fold_pdf.donated)
        assert (original != permuted).all() and (
            np.sort(original, axis=0) == np.sort(permuted, axis=0)
        ).all()
        for feature_idx, name in enumerate(planted.names):
            variants = (
                original,
                np.where(np.arange(4) == feature_idx, permuted, original),
            )
            coefficients, intercept = (
                cv_result.models.coefficients[fold],
                cv_result.models.intercepts[fold],
            )
            errors = [
                rmse(x @ coefficients + intercept, fold_pdf.label) for x in variants
            ]
            assert list(importances.loc[fold, name].iloc[:3]) == pytest.approx(
                [*errors, errors[1] - errors[0]]
            )


def test_network_search_reports_cv_auc_and_submits_best_trial(spark, odd_dir, tmp_path):
    results = net_loss_optimiser_search(
        spark, odd_dir, str(tmp_path), trials=3, max_epochs=2
    ).toPandas()
    results = results.merge(read(odd_dir, "wide_train"))
    assert len(results) == 3 * 160 and list(results.fold) == list(
        brute_force.hash_folds(results.id_code, 2)
    )
    for _, trial in results.groupby("trial"):
        assert np.allclose(
            trial.cv_auc,
            np.mean(
                [auc(fold.score, fold.target) for _, fold in trial.groupby("fold")]
            ),
        )
    assert {*results.cv_auc[results.is_best]} == {results.cv_auc.max()}
    [search_dir] = tmp_path.glob("tuning/*/search_*")
    assert [
        len(read_csv_folder(search_dir / name).dropna())
        for name in ("trials", "submission")
    ] == [3, 71]


def reference_fitted_features(input_dir):
    """Compute the nine mean-encoded features per card, fitted on the training cards and their purchases."""
    train, cards = read(input_dir, "card_train"), pd.concat(
        [read(input_dir, "card_train"), read(input_dir, "card_test")]
    )
    cards = cards.set_index("card_id")
    columns = [
        cards[f"feature_{i}"].map(
            (train.target < -30).groupby(train[f"feature_{i}"]).mean()
        )
        for i in (1, 2, 3)
    ]
    for period in ("hist", "new"):
        purchases = read(input_dir, f"{period}_transactions").replace(
            [np.inf, -np.inf], np.nan
        )
        purchases = purchases.fillna({"category_2": 1.0, "category_3": "A"})
        purchases["amount"] = purchases.purchase_amount.clip(upper=0.8)
        for category in ("category_2", "category_3", "authorized_flag"):
            means = (
                purchases[purchases.card_id.isin(train.card_id)]
                .groupby(category)
                .amount.mean()
            )
            columns.append(
                purchases[category]
                .map(means)
                .groupby(purchases.card_id)
                .mean()
                .reindex(cards.index)
            )
    return pd.concat(columns, axis=1)
