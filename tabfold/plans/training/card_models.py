"""Training jobs for models that predict the card target."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal_array
from tabfold.learning.cross_validation import (
    Learner,
    Metric,
    cross_validate,
    mean_fold_rmse,
    pooled_rmse,
)
from tabfold.learning.epochs import Training
from tabfold.learning.estimators import BoostedTrees, SparkLearner, as_learner
from tabfold.learning.examples import Examples, FoldConfig, make_examples
from tabfold.learning.fold_sets import prepare_fold_sets
from tabfold.learning.layers import Network
from tabfold.learning.linear import Ridge
from tabfold.learning.networks import NetworkLearner
from tabfold.learning.runs import (
    importance_table,
    save_run,
    settings_key,
    write_importances,
)
from tabfold.operators.columns import numeric_columns
from tabfold.operators.encoding import fit_indicators, indicator_columns
from tabfold.operators.reshape import (
    with_columns,
    disable_broadcast,
    pack_columns,
    union_all,
)
from tabfold.plans.features.cards import (
    CARD_CODE_COLUMNS,
    IS_OUTLIER,
    OUTLIER_THRESHOLD,
)
from tabfold.plans.features.feature_table import (
    NON_FEATURE_COLUMNS,
    load_or_build_features,
)
from tabfold.plans.features.merchants import PREFIX as MERCHANT_PREFIX
from tabfold.plans.registry import job
from tabfold.session import concurrently
from tabfold.sources.runs import RunStore
from tabfold.sources.tables import CARD_TABLES, read_cards
from tabfold.sources.versions import job_folder

# Shallow trees with a high learning rate. With Spark's GBT they score better than the longer default schedule of
# BoostedTrees and need far fewer passes over the data (one per level of each tree). Each fit uses validation-based
# early stopping; adding patience improves the score by about 1% but takes several times as many passes.
TREES = BoostedTrees("gbt", max_depth=3, patience=0, learning_rate=0.3)
DEEP_TREES = replace(
    TREES,
    name="deep_gbt",
    max_depth=5,
    min_leaf_rows=40,
    max_trees=20_000,
    learning_rate=0.2,
    column_share=0.8,
)
TREE_LEARNERS = {learner.name: learner for learner in (TREES, DEEP_TREES)}

STRONG_RIDGE = Ridge(penalty=100.0, penalty_per_row=0.1)


def card_examples(
    df: DataFrame,
    folds: FoldConfig = FoldConfig(),
    label: str = "target",
    for_net: bool = False,
) -> Examples:
    """Build examples, excluding keys, labels, raw dates and constant features (also in test, if ``for_net``)."""
    if label not in df.columns:
        raise ValueError(f"the feature table has no column {label!r} to learn")
    return make_examples(
        df, "card_id", numeric_columns(df, NON_FEATURE_COLUMNS), label, folds
    ).varying(for_net)


def _train_and_save(
    examples: Examples,
    learner: Learner,
    metric: Metric,
    folder: str,
    with_models: bool = True,
) -> DataFrame:
    cv_result = cross_validate(examples, learner)
    score = metric(cv_result)
    store = RunStore(examples.rows.sparkSession, folder)
    save_run(
        store,
        cv_result,
        score,
        oof_extras=[f"int({IS_OUTLIER}) AS outliers"],
        with_models=with_models,
    )
    return cv_result.report(score)


@job
def card_score_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    stratified: bool = False,
    onehot: bool = False,
    learner: Learner = TREES,
) -> DataFrame:
    """Run the main pipeline: build features, cross-validate boosted trees, predict the test cards and save the run.

    ``cv_score`` is the mean per-fold RMSE. ``stratified`` gives every fold the same proportion of outliers.
    """
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    fold_config = (
        FoldConfig(folds, method="stratified", stratum=f"label < {OUTLIER_THRESHOLD}")
        if stratified
        else FoldConfig(folds)
    )
    examples = card_examples(
        load_or_build_features(spark, data_dir, folder, onehot), fold_config
    )
    learner = replace(learner, name=f"{learner.name}_onehot") if onehot else learner
    return _train_and_save(examples, learner, mean_fold_rmse, folder)


@job
def retrain_from_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    learner: str = DEEP_TREES.name,
    max_trees: int | None = None,
    patience: int | None = None,
    learning_rate: float | None = None,
) -> DataFrame:
    """Train the named learner on the stored feature table and save the run. ``cv_score`` is the pooled RMSE.

    Hyperparameters left as None fall back to the learner's own values.
    """
    if learner not in TREE_LEARNERS:
        raise ValueError(
            f"unknown learner {learner!r}; choose from {sorted(TREE_LEARNERS)}"
        )
    overrides = {
        "max_trees": max_trees,
        "patience": patience,
        "learning_rate": learning_rate,
    }
    gbt = replace(
        TREE_LEARNERS[learner],
        **{name: value for name, value in overrides.items() if value is not None},
    )
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    examples = card_examples(
        load_or_build_features(spark, data_dir, folder), FoldConfig(folds)
    )
    return _train_and_save(examples, gbt, pooled_rmse, folder)


@job
def merchant_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    patience: int = 500,
    pair_ratio: str = "new/hist",
    learner: BoostedTrees = TREES,
) -> DataFrame:
    """Train the card model with merchant features in numerical and one-hot encodings, saving both runs for comparison.

    ``merchant_values`` holds the merchant features. Each fold trains for ``rounds_run`` boosting rounds, and its model
    is truncated at ``best_round``.
    """
    if patience < 1:
        raise ValueError("the rounds are recorded only with a patience of at least 1")
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)

    def train_with_encoding(mode: str) -> DataFrame:
        features_df = load_or_build_features(
            spark,
            data_dir,
            folder,
            mode == "onehot",
            with_merchants=True,
            pair_ratio=pair_ratio,
        )
        gbt = replace(
            learner, name=f"{learner.name}_merchants_{mode}", patience=patience
        )
        cv_result = cross_validate(card_examples(features_df, FoldConfig(folds)), gbt)
        score = mean_fold_rmse(cv_result)
        save_run(RunStore(spark, folder), cv_result, score)

        merchant_expr = pack_columns(
            name for name in features_df.columns if MERCHANT_PREFIX in name
        )
        details_df = features_df.selectExpr(
            "card_id", "hist_card_id_count", f"{merchant_expr} AS merchant_values"
        )
        best_rounds = literal_array(
            (curve.index(min(curve)) + 1 for curve in cv_result.models.curves), "int"
        )
        rounds_run = literal_array(map(len, cv_result.models.curves), "int")
        return (
            cv_result.report(score)
            .join(disable_broadcast(details_df), "card_id")
            .selectExpr(
                *(f"'{mode}' AS mode", "split", *details_df.columns, "fold"),
                *(
                    f"{best_rounds}[fold] AS best_round",
                    f"{rounds_run}[fold] AS rounds_run",
                    "prediction",
                    "cv_score",
                ),
            )
        )

    return union_all(
        concurrently(
            spark,
            [partial(train_with_encoding, mode) for mode in ("numerical", "onehot")],
        )
    )


@job
def scaled_learner_oof_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    learner: Learner | Estimator = STRONG_RIDGE,
) -> DataFrame:
    """Cross-validate any regressor on card features imputed and scaled per fold, reusing stored fold datasets."""
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    features_df = load_or_build_features(spark, data_dir, folder)
    examples = prepare_fold_sets(
        card_examples(features_df, FoldConfig(folds)), f"{folder}/scaled"
    )
    return _train_and_save(
        examples, as_learner(learner), mean_fold_rmse, folder, with_models=False
    )


@job
def dense_net_oof_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    max_epochs: int = 20,
    patience: int = 30,
) -> DataFrame:
    """Train a dense network per fold on scaled card features, keep the best epoch's weights and save the run."""
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    examples = card_examples(
        load_or_build_features(spark, data_dir, folder), FoldConfig(folds), for_net=True
    )
    training_config = Training(
        learning_rate=0.001, batch_rows=256, max_epochs=max_epochs, patience=patience
    )
    learner = NetworkLearner(Network((256, 256), slope=0.2), training_config)
    scaled_examples = prepare_fold_sets(examples, f"{folder}/net")
    return _train_and_save(
        scaled_examples, learner, pooled_rmse, folder, with_models=False
    )


@job
def factorization_oof_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    max_passes: int = 10_000,
    tolerance: float = 0.005,
) -> DataFrame:
    """Train a factorisation machine on only the three categorical card codes and save the run.

    The codes are one-hot encoded into a single vector that covers null and every value in train or test. A fit
    converges when the relative change in the parameters over one iteration is below ``tolerance``.
    """
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    cards_df = read_cards(spark, data_dir)
    indicators = indicator_columns(
        fit_indicators(cards_df, CARD_CODE_COLUMNS, with_null=True)
    )
    examples = make_examples(
        with_columns(cards_df, indicators),
        "card_id",
        list(indicators),
        "target",
        FoldConfig(folds),
    )
    fm = FMRegressor(
        factorSize=4,
        initStd=0.1,
        stepSize=0.1,
        maxIter=max_passes,
        tol=tolerance,
        seed=0,
    )
    return _train_and_save(examples, SparkLearner(fm, "fm"), pooled_rmse, folder)


@job
def feature_importance_top(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 40,
    learner: BoostedTrees = TREES,
) -> DataFrame:
    """Return the top card features with their normalised split gain per fold, and write all mean importances to CSV."""
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    examples = card_examples(
        load_or_build_features(spark, data_dir, folder, with_test=False)
    )
    importances_df = importance_table(cross_validate(examples, learner))
    write_importances(
        importances_df,
        f"{folder}/feature_importance/{settings_key(learner, examples.folds)}",
    )
    per_fold_df = importances_df.where(f"position <= {top}").selectExpr(
        "*", "posexplode(fold_importances)"
    )
    return per_fold_df.selectExpr(
        "feature", "pos + 1 AS fold", "col AS importance", "mean_importance", "position"
    )
