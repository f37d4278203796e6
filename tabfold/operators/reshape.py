"""Reshape between wide (one column per feature), packed (one array per row) and long (one row per value) formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tabfold.functions.literals import array_of, literal, literal_array, quoted
from tabfold.functions.numeric import finite
from tabfold.sources.storage import reliable_checkpoint


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression to its name, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def agg_exprs(
    grouped: GroupedData | DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Compute named aggregate expressions."""
    return grouped.agg(*map(F.expr, alias_exprs(expressions)))


def with_global_aggregates(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Add table-wide numeric aggregates as constant columns. The input is checkpointed to avoid recomputing it."""
    df = reliable_checkpoint(df)
    stats = agg_exprs(df, aggregates).first().asDict()
    return with_columns(
        df, {name: f"double({literal(value)})" for name, value in stats.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_prefix(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Prefix the names of all non-key columns."""
    return df.toDF(*(name if name in keys else prefix + name for name in df.columns))


def align_columns(
    df: DataFrame, columns: Sequence[str], missing_type: str = "double"
) -> DataFrame:
    """Select exactly ``columns``, in order, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *alias_exprs(
            {
                c: quoted(c) if c in existing_cols else f"CAST(NULL AS {missing_type})"
                for c in columns
            }
        )
    )


def pack_columns(columns: Iterable[str]) -> str:
    """Return an expression that packs the columns into an array of doubles."""
    return array_of(f"double({quoted(name)})" for name in columns)


def pack_finite_columns(columns: Iterable[str]) -> str:
    """Like ``pack_columns``, but replace NaN and infinities with null.

    Spark splits the generated code of a projection containing a lambda into small methods. A plain array of a hundred
    computed elements generates a single method that is too large for the JVM to compile.
    """
    return f"transform({pack_columns(columns)}, entry -> {finite('entry')})"


def unpack_array(array_expr: str, columns: Sequence[str]) -> list[str]:
    """Return select expressions that extract each array element into its own column."""
    return alias_exprs({name: f"{array_expr}[{i}]" for i, name in enumerate(columns)})


def pack_column_groups(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each column group with an array of finite doubles, at the position of the group's leftmost column."""
    group_by_column = {
        column: group for group, columns in column_groups.items() for column in columns
    }
    output_cols = dict.fromkeys(group_by_column.get(name, name) for name in df.columns)
    return df.selectExpr(
        *alias_exprs(
            {
                c: (
                    pack_finite_columns(column_groups[c])
                    if c in column_groups
                    else quoted(c)
                )
                for c in output_cols
            }
        )
    )


def spread(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    array_expr: str,
) -> DataFrame:
    """Pivot an array expression from one row per key and ``pivot_col`` value to one column per value, null if absent.

    ``values`` must list every value that occurs, so the aggregation can be skipped when there is only one.
    """
    long_df = df.selectExpr(*keys, pivot_col, f"{array_expr} AS _array")
    if len(values) == 1:
        return long_df.selectExpr(*keys, f"_array AS {quoted(values[0])}")
    return agg_exprs(
        long_df.groupBy(*keys),
        {x: f"first(_array) FILTER (WHERE {pivot_col} = {literal(x)})" for x in values},
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting long arrays; Spark's size estimate assumes one element per array."""
    return df.hint("merge")


def melt(df: DataFrame, array_expr: str, *id_exprs: str) -> DataFrame:
    """Explode an array expression into one ``column_no, value`` row per element.

    In long format, a single small query plan handles any number of columns.
    """
    return df.selectExpr(*id_exprs, f"posexplode({array_expr}) AS (column_no, value)")


def column_name(columns: Sequence[str]) -> str:
    """Return an expression that maps a melted row's ``column_no`` back to its column name."""
    return f"{literal_array(columns, 'string')}[column_no]"
