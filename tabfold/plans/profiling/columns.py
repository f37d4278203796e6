"""Column profiling jobs for the raw tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.columns import flag_constant_columns
from tabfold.operators.histograms import TRANSFORMS, HistogramSpec, compute_histograms
from tabfold.operators.narrowing import downcast_numeric_columns
from tabfold.operators.profile import (
    few_value_counts,
    overview,
    preview,
    approx_profile,
)
from tabfold.operators.reshape import with_columns
from tabfold.plans.registry import job
from tabfold.session import concurrently, create_local_df
from tabfold.sources.storage import write_table
from tabfold.sources.tables import measurement_columns, read_table
from tabfold.sources.versions import job_folder

RAW_TABLES = ("hist_transactions", "merchants", "wide_train")


def _read_all(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in tables}


@job
def column_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Compute each column's missing rate, distinct count and exact statistics, and write a preview of each table."""
    folder = job_folder(spark, data_dir, output_dir, tables)
    dfs = _read_all(spark, data_dir, tables)
    preview_writes = [
        partial(write_table, preview(df), f"{folder}/previews/{name}")
        for name, df in dfs.items()
    ]
    return concurrently(spark, [partial(overview, dfs), *preview_writes])[0]


@job
def approx_column_overview(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("hist_transactions", "wide_train"),
) -> DataFrame:
    """Profile very large tables quickly, using approximate distinct counts and quartiles."""
    return approx_profile(_read_all(spark, data_dir, tables))


@job
def low_cardinality_value_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Return value counts, most frequent first, for string and numeric columns with fewer than 30 distinct values."""
    dfs_without_timestamps = {
        name: df.drop(
            *(column for column, dtype in df.dtypes if dtype.startswith("timestamp"))
        )
        for name, df in _read_all(spark, data_dir, tables).items()
    }
    return few_value_counts(dfs_without_timestamps).where("NOT missing").drop("missing")


@job
def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coarse (10 bins) and fine (sqrt(row count) bins) histograms of each continuous wide-table column."""
    df = read_table(spark, data_dir, "wide_train")
    columns = measurement_columns(df)
    discrete_cols = {
        row.column_name
        for row in few_value_counts({"wide_train": df.selectExpr(*columns)}).collect()
    }
    specs = [HistogramSpec("coarse", 10), HistogramSpec("fine", math.isqrt(df.count()))]
    return compute_histograms(
        df, [name for name in columns if name not in discrete_cols], specs
    ).withColumnRenamed("view", "layout")


@job
def transformed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each wide-table column under five transforms, to help choose one that reduces skewness."""
    df = read_table(spark, data_dir, "wide_train")
    specs = [
        HistogramSpec(name, 10, transform) for name, transform in TRANSFORMS.items()
    ]
    return (
        compute_histograms(df, measurement_columns(df), specs)
        .withColumnRenamed("view", "variant")
        .drop("bins")
    )


@job
def narrow_numeric_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Downcast numeric columns to their smallest types, write each table and report the savings per column."""
    folder = job_folder(spark, data_dir, output_dir, tables)

    def downcast_and_write(name: str) -> list[tuple]:
        downcast_df, report = downcast_numeric_columns(
            read_table(spark, data_dir, name)
        )
        write_table(downcast_df, f"{folder}/narrowed/{name}")
        return [(name, *astuple(entry)) for entry in report]

    reports = concurrently(
        spark, [partial(downcast_and_write, name) for name in tables]
    )
    return create_local_df(
        spark,
        [entry for report in reports for entry in report],
        """table_name string, column_name string, old_type string, new_type string,
           min_value double, max_value double, bytes_before bigint, bytes_after bigint""",
    )


@job
def usable_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usable wide-table features: non-constant in train for trees, and in both train and test for networks."""
    train_flags_df, test_flags_df = (
        flag_constant_columns(read_table(spark, data_dir, f"wide_{split}")).toDF(
            "column_name", f"constant_in_{split}"
        )
        for split in ("train", "test")
    )
    flags_df = train_flags_df.join(test_flags_df, "column_name", "left").selectExpr(
        "column_name",
        "column_name IN ('id_code', 'target') AS excluded",
        "constant_in_train",
        "constant_in_test",
    )
    usable_for_trees = "NOT excluded AND NOT constant_in_train"
    usable_for_nets = f"{usable_for_trees} AND constant_in_test IS FALSE"
    return with_columns(
        flags_df,
        {"usable_for_trees": usable_for_trees, "usable_for_nets": usable_for_nets},
    )
