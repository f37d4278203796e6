"""Schemas and readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tabfold.sources.storage import exists

CARD_COLUMNS = {
    "card_id": "string",
    "first_active_month": "timestamp_ntz",
    "feature_1": "bigint",
    "feature_2": "bigint",
    "feature_3": "bigint",
}
PURCHASE_COLUMNS = {
    "card_id": "string",
    "merchant_id": "string",
    "purchase_date": "timestamp_ntz",
    "purchase_amount": "double",
    "installments": "bigint",
    "month_lag": "bigint",
    "authorized_flag": "string",
    "category_1": "string",
    "category_2": "double",
    "category_3": "string",
    "subsector_id": "bigint",
    "merchant_category_id": "bigint",
}
MERCHANT_COLUMNS = {
    "merchant_id": "string",
    "merchant_group_id": "bigint",
    "merchant_category_id": "bigint",
    "subsector_id": "bigint",
    "state_id": "bigint",
    "category_1": "string",
    "category_2": "double",
    "category_4": "string",
    "most_recent_sales_range": "string",
    "most_recent_purchases_range": "string",
    **{
        f"avg_{metric}_lag{months}": "double"
        for months in (3, 6, 12)
        for metric in ("sales", "purchases")
    },
}
RUN_LOG_COLUMNS = {
    "datapath": "string",
    "clf": "string",
    "cv_score": "double",
    "logged_at": "string",
    "num_folds": "bigint",
    "stratified": "boolean",
    "fold_random_state": "bigint",
    "params": "string",
}
SCHEMAS = {
    "card_train": {**CARD_COLUMNS, "target": "double"},
    "card_test": CARD_COLUMNS,
    "hist_transactions": PURCHASE_COLUMNS,
    "new_transactions": PURCHASE_COLUMNS,
    "merchants": MERCHANT_COLUMNS,
    "txn_csv_lines": {"file_name": "string", "line_no": "bigint", "raw_line": "string"},
    "wide_train": {"id_code": "string", "target": "bigint"},
    "wide_test": {"id_code": "string"},
    "run_oof": {
        "datapath": "string",
        "card_id": "string",
        "oof_preds": "double",
        "oof_preds_with_non_outlier": "double",
    },
    "run_submissions": {"datapath": "string", "card_id": "string", "target": "double"},
    "outlier_scores": {"card_id": "string", "outlier_proba": "double"},
    "run_log": RUN_LOG_COLUMNS,
}

CARD_TABLES = (
    "card_train",
    "card_test",
    "hist_transactions",
    "new_transactions",
    "merchants",
)
WIDE_TABLES = ("wide_train", "wide_test")
RUN_TABLES = ("run_oof", "run_submissions", "outlier_scores", "card_train", "card_test")

# Output subfolder containing the runs. It can be read in place of the run_oof and run_submissions tables.
RUN_FOLDERS = "runs"

# The wide tables also contain any number of double columns named var_0, var_1 and so on.
_MEASUREMENT_PATTERN = re.compile(r"var_(\d+)")


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def measurement_columns(df: DataFrame) -> list[str]:
    """Return the ``var_N`` column names in numeric order."""
    indexed_cols = [
        (int(match[1]), name)
        for name in df.columns
        if (match := _MEASUREMENT_PATTERN.fullmatch(name))
    ]
    return [name for _, name in sorted(indexed_cols)]


def resolve_path(spark: SparkSession, data_dir: str, *entries: str) -> str:
    """Return the path of the first entry found in ``data_dir``, which may be a comma-separated list of folders."""
    folders = (
        [data_dir]
        if "," not in data_dir or exists(spark, data_dir)
        else data_dir.split(",")
    )
    for path in (f"{folder}/{entry}" for folder in folders for entry in entries):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"found no {' or '.join(entries)} in {data_dir}")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, preferring Parquet over CSV within each folder."""
    return resolve_path(spark, data_dir, f"{name}.parquet", f"{name}.csv")


def source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path. Prediction tables may resolve to a runs folder in ``data_dir`` instead."""
    fallbacks = [RUN_FOLDERS] if name in ("run_oof", "run_submissions") else []
    return resolve_path(spark, data_dir, f"{name}.parquet", f"{name}.csv", *fallbacks)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    stream: DataStreamReader | None = None,
) -> DataFrame:
    """Read ``NAME.parquet``, or else ``NAME.csv``, with its declared schema. Pass ``stream`` for a streaming read.

    Columns are matched by name. Missing columns raise an error, because Spark would silently fill them with nulls.
    """
    path = table_path(spark, data_dir, name)
    is_csv = path.endswith(".csv")
    source_df = (
        spark.read.csv(path, header=True) if is_csv else spark.read.parquet(path)
    )
    source_columns = [column.lower() for column in source_df.columns]
    schema = {
        **SCHEMAS[name],
        **dict.fromkeys(measurement_columns(source_df), "double"),
    }
    if missing := [column for column in schema if column not in source_columns]:
        raise ValueError(f"table {name} lacks the columns {missing}")
    if not is_csv:
        return (stream or spark.read).schema(to_ddl(schema)).parquet(path)
    csv_schema = {column: schema.get(column, "string") for column in source_columns}
    reader = (
        (stream or spark.read)
        .schema(to_ddl(csv_schema))
        .options(
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            escape='"',
            positiveInf="inf",
            negativeInf="-inf",
        )
    )
    return reader.csv(path).select(*schema)


def union_train_test(train_df: DataFrame, test_df: DataFrame | None) -> DataFrame:
    """Union the train and test rows, adding a ``split`` column. The label is null for test rows."""
    labelled_df = train_df.selectExpr("'train' AS split", "*")
    if test_df is None:
        return labelled_df
    return labelled_df.unionByName(
        test_df.selectExpr("'test' AS split", "*"), allowMissingColumns=True
    )


def read_cards(spark: SparkSession, data_dir: str, with_test: bool = True) -> DataFrame:
    """Read the train cards and, if ``with_test`` is true, the test cards."""
    test_df = read_table(spark, data_dir, "card_test") if with_test else None
    return union_train_test(read_table(spark, data_dir, "card_train"), test_df)


def read_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test rows of the wide numeric table."""
    return union_train_test(
        *(read_table(spark, data_dir, name) for name in WIDE_TABLES)
    )
