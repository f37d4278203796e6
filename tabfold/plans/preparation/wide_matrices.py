"""Imputation, scaling, rank transforms and noise injection for the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal
from tabfold.functions.numeric import finite, is_finite
from tabfold.learning.examples import FoldConfig, make_examples
from tabfold.learning.fold_sets import prepare_fold_sets
from tabfold.operators.columns import (
    summarise_splits,
    non_constant_columns,
    summarise_non_constant_in_both_splits,
)
from tabfold.operators.noise import swap_values
from tabfold.operators.rank_gauss import rank_gauss, sketched_rank_gauss
from tabfold.operators.reshape import align_columns, alias_exprs, unpack_array
from tabfold.operators.scaling import (
    Scale,
    approx_medians,
    fit_median_scalers,
    scale_columns,
)
from tabfold.plans.registry import job
from tabfold.sources.storage import load_or_build_table
from tabfold.sources.tables import (
    WIDE_TABLES,
    measurement_columns,
    read_table,
    read_wide,
)
from tabfold.sources.versions import job_folder

ROW_COLUMNS = ["split", "id_code", "target"]
SCALINGS = ("standard", "rank_gauss")


def wide_job_folder(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    """Return the output folder for this version of the wide tables."""
    return job_folder(spark, data_dir, output_dir, WIDE_TABLES)


@job
def wide_standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Jointly standardise and save train and test. Missing values and columns constant in either split are null."""

    def build() -> DataFrame:
        df = read_wide(spark, data_dir)
        scalers = {
            name: (
                Scale.standard(train + test)
                if train.has_spread_or_gaps and test.has_spread_or_gaps
                else Scale()
            )
            for name, (train, test) in summarise_splits(
                df, measurement_columns(df)
            ).items()
        }
        return scale_columns(df, scalers)

    return load_or_build_table(
        spark, f"{wide_job_folder(spark, data_dir, output_dir)}/standardised", build
    )


@job
def wide_rank_gauss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply exact RankGauss jointly to train and test and save them. Missing values and constant columns are null."""

    def build() -> DataFrame:
        df = read_wide(spark, data_dir)
        non_constant = summarise_non_constant_in_both_splits(
            df, measurement_columns(df)
        )
        return align_columns(
            rank_gauss(df, ROW_COLUMNS, list(non_constant)), df.columns
        )

    return load_or_build_table(
        spark, f"{wide_job_folder(spark, data_dir, output_dir)}/rank_gauss", build
    )


@job
def approx_rank_gauss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply RankGauss to train and test using approximate ranks, for when sorting every column is too expensive."""
    df = read_wide(spark, data_dir).drop("target")
    non_constant = summarise_non_constant_in_both_splits(df, measurement_columns(df))
    return align_columns(
        sketched_rank_gauss(df, ["split", "id_code"], list(non_constant)), df.columns
    )


def load_or_build_network_inputs(
    spark: SparkSession, data_dir: str, folder: str, scaling: str = "standard"
) -> DataFrame:
    """Load or build the neural network input matrix: non-constant columns, imputed and scaled over train and test."""
    if scaling not in SCALINGS:
        raise ValueError(f"unknown scaling {scaling!r}; choose from {SCALINGS}")

    def build() -> DataFrame:
        df = read_wide(spark, data_dir)
        if scaling == "rank_gauss":
            feature_cols = list(
                summarise_non_constant_in_both_splits(df, measurement_columns(df))
            )
            return rank_gauss(df, ROW_COLUMNS, feature_cols).fillna(0.0, feature_cols)
        feature_cols = non_constant_columns(
            df, measurement_columns(df), also_in_test=True
        )
        scalers = {
            name: scaler.or_zero()
            for name, scaler in fit_median_scalers(df, feature_cols).items()
        }
        return scale_columns(df.selectExpr(*ROW_COLUMNS, *feature_cols), scalers)

    return load_or_build_table(spark, f"{folder}/inputs_{scaling}", build)


@job
def impute_scale_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardise train and test, using only train statistics to avoid data leakage."""
    df = read_wide(spark, data_dir)
    return scale_columns(
        df, fit_median_scalers(df.where("split = 'train'"), measurement_columns(df))
    )


@job
def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each train and test row and impute them with approximate train medians."""
    df = read_wide(spark, data_dir)
    medians = approx_medians(df.where("split = 'train'"), measurement_columns(df))
    missing_count_expr = " + ".join(
        ["0", *(f"IF({is_finite(name)}, 0, 1)" for name in medians)]
    )
    impute_exprs = {
        name: f"coalesce({finite(name)}, {literal(median)})"
        for name, median in medians.items()
    }
    return df.selectExpr(
        "split", "id_code", f"{missing_count_expr} AS gaps", *alias_exprs(impute_exprs)
    )


@job
def fold_impute_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Save each fold's training and validation sets and the test set, each imputed and standardised independently."""
    df = read_wide(spark, data_dir)
    feature_cols = measurement_columns(df)
    examples = make_examples(
        df, "id_code", feature_cols, "target", FoldConfig(folds, method="hashed")
    )
    return prepare_fold_sets(
        examples, wide_job_folder(spark, data_dir, output_dir)
    ).rows.selectExpr(
        "model_no AS round_no",
        "CASE WHEN fold IS NULL THEN 'test' WHEN fold = model_no THEN 'valid' ELSE 'fit' END AS role",
        "id_code",
        *unpack_array("features", feature_cols),
    )


@job
def swap_noise(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Build denoising input by replacing 15% of the train values per batch and column with values from other rows."""
    train_df = read_table(spark, data_dir, "wide_train")
    return swap_values(train_df, "id_code", measurement_columns(train_df), seed=seed)
