"""CSV reader with strict schema inference.

Spark's built-in inference parses ``1d`` as a number, trims whitespace and supports only one null token. This module
applies stricter rules and, like Spark, scans every field of every file.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.functions.literals import quoted
from tabfold.sources.storage import CSV_OPTIONS

NULL_TOKENS = ("", "NA", "NaN")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?inf)\z"
)

# Ordered from narrowest to widest: each type accepts every value that the previous ones do.
_CANDIDATE_TYPES = ("bigint", "double", "string")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    lines = spark.read.text(path).where("contains(value, '\"')")
    return not lines.where(
        "(length(value) - length(replace(value, '\"'))) % 2 = 1"
    ).isEmpty()


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers as string columns, converting ``NULL_TOKENS`` to null.

    Mismatched headers and rows with the wrong number of fields are errors; empty lines are skipped. Large files are
    split across tasks unless a quoted field contains a line break, which makes splitting unsafe.
    """
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": _has_quoted_line_breaks(spark, path),
    }
    raw_df = spark.read.options(**CSV_OPTIONS, **strict_options).csv(path)
    columns = {name: F.col(quoted(name)) for name in raw_df.columns}
    return raw_df.select(
        [
            F.when(~column.isin(*NULL_TOKENS), column).alias(name)
            for name, column in columns.items()
        ]
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) for each string column. All-null columns become double."""

    def narrowest_type_index(column: Column) -> Column:
        is_integer = (
            column.rlike(_INTEGER_PATTERN) & column.try_cast("bigint").isNotNull()
        )
        return (
            F.when(is_integer, 0)
            .when(column.rlike(_DECIMAL_PATTERN), 1)
            .when(column.isNotNull(), 2)
        )

    cells = df.select(
        F.posexplode(F.array(*map(quoted, df.columns)).cast("array<string>"))
    )
    indices = dict(
        cells.groupBy("pos")
        .agg(F.max(narrowest_type_index(F.col("col"))).alias("type"))
        .dropna()
        .collect()
    )
    return {
        name: _CANDIDATE_TYPES[indices.get(position, 1)]
        for position, name in enumerate(df.columns)
    }


def read_inferred_csv(
    spark: SparkSession, path: str, dates: Collection[str] = ()
) -> DataFrame:
    """Read a CSV file or folder with inferred types. Columns in ``dates`` must contain valid dates or timestamps."""
    raw_df = read_csv_as_strings(spark, path)
    types = infer_types(raw_df.drop(*dates))

    def cast_column(name: str) -> Column:
        column = F.col(quoted(name))
        if name in types:
            return column.cast(types[name])
        parse_error = F.raise_error(
            F.concat(F.lit(f"{name} holds a value that is no date: "), column)
        )
        return F.when(
            column.isNotNull(),
            F.coalesce(column.try_cast("timestamp_ntz"), parse_error),
        )

    return raw_df.select([cast_column(name).alias(name) for name in raw_df.columns])
