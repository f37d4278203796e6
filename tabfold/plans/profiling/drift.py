"""Feature drift detection between train and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.hashing import hash_fold
from tabfold.operators.columns import numeric_columns
from tabfold.operators.drift import drift_auc
from tabfold.operators.reshape import with_columns, disable_broadcast, pack_columns
from tabfold.operators.splits import balance_train_test, assign_folds
from tabfold.plans.features.feature_table import load_or_build_features
from tabfold.plans.registry import job
from tabfold.sources.tables import (
    CARD_TABLES,
    measurement_columns,
    read_cards,
    read_wide,
)
from tabfold.sources.versions import job_folder


@job
def origin_balanced_sample(
    spark: SparkSession, data_dir: str, seed: int = 100
) -> DataFrame:
    """Return all test cards and an equal-sized random train sample, labelled by ``origin`` for drift detection."""
    return balance_train_test(
        read_cards(spark, data_dir).drop("target"), "card_id", seed
    )


@job
def binned_drift_auc(
    spark: SparkSession, data_dir: str, folds: int = 5, bins: int = 20
) -> DataFrame:
    """Screen each wide-table column for drift using a deterministic out-of-fold AUC."""
    wide_df = read_wide(spark, data_dir)
    feature_cols = measurement_columns(wide_df)
    labelled_df = with_columns(
        wide_df, {"origin": "split = 'train'", "fold": hash_fold("id_code", folds)}
    )
    return drift_auc(labelled_df, pack_columns(feature_cols), feature_cols, folds, bins)


@job
def card_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    bins: int = 32,
) -> DataFrame:
    """Run univariate adversarial validation on each card feature, using a balanced sample of train and test cards."""
    features_df = load_or_build_features(
        spark, data_dir, job_folder(spark, data_dir, output_dir, CARD_TABLES)
    )
    feature_cols = numeric_columns(features_df, excluded={"target", "outliers"})
    sample_df = balance_train_test(features_df.select("split", "card_id"), "card_id")
    folds_df = assign_folds(sample_df, "card_id", folds, stratify="origin")
    labelled_df = disable_broadcast(
        features_df.selectExpr("card_id", f"{pack_columns(feature_cols)} AS features")
    ).join(folds_df, "card_id")
    return drift_auc(labelled_df, "features", feature_cols, folds, bins)
