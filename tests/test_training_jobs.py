"""Tests for the training jobs. Linear models are checked exactly, and other models by held-out accuracy."""

import itertools
import logging
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tabfold.learning.scorer import Scorer
from tabfold.plans.features.feature_table import (
    NON_FEATURE_COLUMNS,
    load_or_build_features,
)
from tabfold.plans.features.merchants import card_merchant_profile
from tabfold.plans.profiling.drift import card_feature_drift
from tabfold.plans.runs.catalogue import leaderboard, scan_runs
from tabfold.plans.training import card_models
from tabfold.sources.runs import RunStore, run_name
from tests.brute_force import (
    auc,
    hash_folds,
    read_measurements,
    read,
    read_csv_folder,
    rmse,
    standardised,
    non_constant_columns,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import write_table


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Output directory shared by all card jobs so that they reuse the stored feature table."""
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def narrow_dir(tmp_path_factory):
    """Wide tables with four features, where the label depends only on the first and last."""
    input_dir = tmp_path_factory.mktemp("narrow")
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(1500, 4)).tolist()
    write_table(
        input_dir,
        "wide_train",
        [(f"r{i}", int(x[0] + x[3] > 0), *x) for i, x in enumerate(rows[:1200])],
    )
    write_table(
        input_dir,
        "wide_test",
        [(f"s{i}", None, *x[1:]) for i, x in enumerate(rows[1200:])],
    )
    return str(input_dir)


def labelled(result, data_dir, dataset="card", require_all_rows=True):
    """Validate a run's keys, folds and values, then return its training rows joined with their target."""
    pdf = result.toPandas()
    train = read(data_dir, f"{dataset}_train")
    test = read(data_dir, f"{dataset}_test")
    key = train.columns[0]
    assert sorted(pdf[key][pdf.split == "test"]) == sorted(test[key])
    assert (
        list(pdf.fold.isna()) == list(pdf.split == "test")
        and np.ptp(pdf.fold.value_counts()) <= 1
    )
    assert np.isfinite(pdf.drop(columns=["split", key, "fold"])).all(axis=None)
    labelled_pdf = pdf.merge(train[[key, "target"]], validate="1:1")
    assert len(labelled_pdf) == len(train) or not require_all_rows
    return labelled_pdf


def mean_over_folds(predictions, metric):
    return np.mean([metric(fold) for _, fold in predictions.groupby("fold")])


def test_card_score_run_beats_mean_baseline_and_saves_artifacts(
    spark, data_dir, output
):
    result = card_models.card_score_run(spark, data_dir, output)
    cards = labelled(result, data_dir)
    [score] = cards.cv_score.unique()
    assert score == pytest.approx(
        mean_over_folds(cards, lambda fold: rmse(fold.prediction, fold.target))
    )
    assert score < 0.95 * cards.target.std()

    store = RunStore(spark, output)
    name = run_name(score, "gbt")
    run_dir = Path(store.folder(name))
    oof = read_csv_folder(run_dir / "oof")
    assert_same_rows(
        oof[["card_id", "oof_preds", "target"]].values,
        cards[["card_id", "prediction", "target"]].values,
    )
    scorer = Scorer.load(spark, f"{run_dir}/models")
    rescored = scorer.score(
        load_or_build_features(spark, "absent", output).where("split = 'test'"),
        ["card_id"],
    )
    assert_same_rows(
        rescored.drop("fold_predictions").collect(),
        read_csv_folder(run_dir / "submission").values,
    )
    importances = read_csv_folder(run_dir / "feature_importance")
    assert importances.importance.is_monotonic_decreasing and set(
        importances.feature
    ) == set(scorer.names)
    assert not NON_FEATURE_COLUMNS & set(scorer.names)
    assert all(
        model.getNumTrees < card_models.TREES.max_trees
        for model in scorer.models.models
    )

    [log_entry] = leaderboard(store.log.read()).where(f"datapath = '{name}'").collect()
    assert (log_entry.cv_score, log_entry.num_folds, log_entry.max_depth) == (
        score,
        5,
        card_models.TREES.max_depth,
    )
    [scanned_run] = (
        scan_runs(spark, f"{output}/runs").where(f"datapath = '{name}'").collect()
    )
    assert (scanned_run.score, scanned_run.oof_cards, scanned_run.submitted_cards) == (
        round(score, 6),
        1000,
        600,
    )


@pytest.mark.parametrize(
    "job", [card_models.retrain_from_feature_table, card_models.dense_net_oof_run]
)
def test_runs_with_pooled_rmse_beat_mean_baseline(spark, data_dir, output, job):
    cards = labelled(job(spark, data_dir, output), data_dir)
    assert cards.cv_score.unique() == pytest.approx(
        [rmse(cards.prediction, cards.target)]
    )
    assert cards.cv_score[0] < 0.97 * cards.target.std()


def test_scaled_learner_beats_mean_baseline(spark, data_dir, output):
    cards = labelled(
        card_models.scaled_learner_oof_run(spark, data_dir, output), data_dir
    )
    assert cards.cv_score[0] == pytest.approx(
        mean_over_folds(cards, lambda fold: rmse(fold.prediction, fold.target))
    )
    assert cards.cv_score[0] < 0.97 * cards.target.std()


def test_rejects_unknown_learner_and_missing_label_column(spark, data_dir):
    with pytest.raises(ValueError, match="unknown learner"):
        card_models.retrain_from_feature_table(spark, data_dir, learner="forest")
    with pytest.raises(ValueError, match="outliers"):
        card_models.card_examples(spark.range(1), label="outliers")


def test_named_learner_keeps_defaults_unless_overridden(
    spark, data_dir, output, monkeypatch
):
    monkeypatch.setattr(card_models, "card_examples", lambda *_: None)
    monkeypatch.setattr(
        card_models, "_train_and_save", lambda examples, learner, *_: learner
    )
    selected_learner = card_models.retrain_from_feature_table(
        spark, data_dir, output, learner="gbt", patience=9
    )
    assert selected_learner == replace(card_models.TREES, patience=9)


def test_factorisation_learns_feature_interaction(spark, tmp_path):
    features = list(itertools.product([1, 2], [1, None], [0, 1])) * 30
    targets = [
        1.0 if (feature_1 == 1) == (feature_2 is None) else -1.0
        for feature_1, feature_2, _ in features
    ]
    write_table(
        tmp_path,
        "card_train",
        [(f"c{i}", None, *values, targets[i]) for i, values in enumerate(features)],
    )
    write_table(tmp_path, "card_test", [("unseen code", None, 7, 1, 0)])
    cards = labelled(
        card_models.factorization_oof_run(spark, str(tmp_path)), str(tmp_path)
    )
    assert rmse(cards.prediction, cards.target) < 0.4


def test_features_are_ranked_by_mean_importance(spark, data_dir, output):
    report = card_models.feature_importance_top(spark, data_dir, output).toPandas()
    means = report.groupby("position").importance.mean()
    assert len(report) == 200 and set(report.fold) == {1, 2, 3, 4, 5} and means[1] > 0
    np.testing.assert_allclose(report.mean_importance, means[report.position])
    assert report.sort_values("position").mean_importance.is_monotonic_decreasing


def test_detects_drift_in_card_age(spark, data_dir, output):
    report = card_feature_drift(spark, data_dir, output).toPandas().set_index("feature")
    assert len(report) == 429 and set(report.folds_scored) == {5}
    assert (
        report.roc_auc["elapsed_time"] > 0.56
        and abs(report.roc_auc.median() - 0.5) < 0.02
    )


def test_merchant_models_stop_early_and_include_merchant_profile(
    spark, data_dir, output
):
    result = card_models.merchant_model_run(
        spark, data_dir, output, folds=2, patience=2
    ).toPandas()
    profile = (
        card_merchant_profile(spark, data_dir)
        .where("source = 'hist'")
        .toPandas()
        .set_index("card_id")
    )
    for mode, cards in result.set_index("card_id").groupby("mode"):
        assert len(cards) == 1600 and set(
            (cards.rounds_run - cards.best_round)[cards.split == "train"]
        ) == {2}
        np.testing.assert_array_equal(
            cards.hist_card_id_count, profile.paired_rows.reindex(cards.index)
        )
        actual = np.stack(cards.merchant_values).astype(float)
        expected = profile.iloc[:, 2:].reindex(cards.index)
        if mode == "numerical":
            np.testing.assert_allclose(actual[:, :28], expected, atol=1e-9)
        else:
            np.testing.assert_allclose(
                np.hsplit(actual, 2)[0][:, -18:], expected.iloc[:, -18:], atol=1e-9
            )
        [run_dir] = Path(output).glob(f"runs/*merchants_{mode}")
        errors = read_csv_folder(run_dir / "rounds").groupby("fold").held_out_error
        assert errors.min().mean() == pytest.approx(cards.cv_score.iloc[0])
        saved_models = Scorer.load(spark, f"{run_dir}/models").models.models
        assert [model.getNumTrees for model in saved_models] == list(
            cards.groupby("fold").best_round.max()
        )
        importances = read_csv_folder(run_dir / "feature_importance")
        assert ("new_merchant_org_category_2_3_mean" in set(importances.feature)) == (
            mode == "onehot"
        )


def load_wide_dataset(input_dir):
    raw = read_measurements(input_dir, "train")[
        non_constant_columns(input_dir, "train")
    ]
    return (
        raw,
        standardised(raw),
        read(input_dir, "wide_train").set_index("id_code").target,
    )
