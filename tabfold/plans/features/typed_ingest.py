"""Ingest arbitrary CSV tables using schema inference."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal, quoted
from tabfold.functions.numeric import finite
from tabfold.operators.reshape import agg_exprs, union_all
from tabfold.plans.registry import job
from tabfold.session import concurrently, create_local_df
from tabfold.sources.inferred_csv import read_inferred_csv
from tabfold.sources.storage import list_folder, load_or_build_table
from tabfold.sources.versions import job_folder


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: name, ``position`` and type; row, null and exact distinct counts; finite min and max."""

    def build_stack_entry(position: int, name: str, dtype: str) -> str:
        col = quoted(name)
        number = f"{col} + 0D" if dtype in ("bigint", "double") else "NULL"
        text = "NULL" if dtype == "double" else col
        return f"{position}, double({number}), string({text})"

    columns = [
        (position, name, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    stack_args = ", ".join(build_stack_entry(*column) for column in columns)
    melted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (position, x, text)"
    )
    stats = agg_exprs(
        melted.groupBy("position", "x", "text").count().groupBy("position"),
        {
            "row_count": "sum(count)",
            "null_count": "sum(IF(x IS NULL AND text IS NULL, count, 0))",
            "distinct_count": "count_if(x IS NOT NULL OR text IS NOT NULL)",
            "min_value": f"min({finite('x')})",
            "max_value": f"max({finite('x')})",
        },
    )
    schema_df = create_local_df(
        df.sparkSession, columns, "position int, column_name string, data_type string"
    )
    profile = schema_df.join(stats, "position", "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )
    return profile.selectExpr("column_name", "* EXCEPT (column_name)")


@job
def csv_inferred_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[str] = ("first_active_month",),
) -> DataFrame:
    """Save each ``NAME.csv`` in ``data_dir`` as a table with an inferred schema, and profile the stored columns.

    Each input may be a file or a folder of files with headers. Columns named in ``dates`` are parsed as timestamps.
    """
    table_names = [
        entry.removesuffix(".csv")
        for entry in list_folder(spark, data_dir)
        if entry.endswith(".csv")
    ]
    folder = job_folder(spark, data_dir, output_dir, table_names)
    if not table_names:
        raise FileNotFoundError(f"found no CSV table in {data_dir}")

    def ingest_table(name: str) -> DataFrame:
        read = partial(read_inferred_csv, spark, f"{data_dir}/{name}.csv", dates)
        df = load_or_build_table(spark, f"{folder}/typed/{name}.parquet", read)
        return describe_columns(df).selectExpr(f"{literal(name)} AS table_name", "*")

    return union_all(
        concurrently(spark, [partial(ingest_table, name) for name in table_names])
    )
