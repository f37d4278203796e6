"""Table profiling. All columns of all tables share one query plan; null, NaN and infinities count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampNTZType

from tabfold.functions.literals import literal_array, quoted
from tabfold.functions.numeric import finite, ratio
from tabfold.operators.aggregate import pooled_moments
from tabfold.operators.ranking import quantiles_from_counts
from tabfold.operators.reshape import with_columns, agg_exprs, union_all, unpack_array
from tabfold.session import create_local_df
from tabfold.sources.storage import reliable_checkpoint

LOW_CARDINALITY_THRESHOLD = 30
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_VALUE_COLUMNS = ("value", "whole", "text")
_HAS_VALUE = "(value IS NOT NULL OR whole IS NOT NULL OR text IS NOT NULL)"
_DISTINCT_ESTIMATE = f"hll_sketch_estimate(hll_sketch_agg(IF({_HAS_VALUE}, xxhash64(value, whole, text), NULL), 14))"


def _cell_expr(name: str, data_type: DataType) -> str:
    """Build a column's ``value, whole, text`` expressions.

    Integers and timestamps keep an exact representation, since a double could lose precision.
    """
    col_expr = quoted(name)
    double_expr = "NULL"
    bigint_expr = "NULL"
    string_expr = "NULL"
    if isinstance(data_type, IntegralType):
        double_expr = bigint_expr = col_expr
    elif isinstance(data_type, FractionalType):
        double_expr = f"{finite(col_expr)} + 0D"
    elif isinstance(data_type, TimestampNTZType):
        bigint_expr = (
            f"CAST({col_expr} - TIMESTAMP_NTZ'1970-01-01' AS decimal(18, 6)) * 1000000"
        )
    else:
        string_expr = col_expr
    return f"double({double_expr}), bigint({bigint_expr}), string({string_expr})"


@dataclass(frozen=True)
class _ColumnIndex:
    """A sequential index of selected columns across multiple tables."""

    tables: Mapping[str, DataFrame]
    chosen: Sequence[tuple[str, str]]

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> _ColumnIndex:
        return cls(
            tables,
            [(table, column) for table, df in tables.items() for column in df.columns],
        )

    def cells(self) -> DataFrame:
        melted_dfs = []
        for table, df in self.tables.items():
            columns = [
                (i, column)
                for i, (source_table, column) in enumerate(self.chosen)
                if source_table == table
            ]
            if columns:
                stack_args = ", ".join(
                    f"{i}, {_cell_expr(column, df.schema[column].dataType)}"
                    for i, column in columns
                )
                melted_dfs.append(
                    df.selectExpr(
                        f"stack({len(columns)}, {stack_args}) AS (column_no, {', '.join(_VALUE_COLUMNS)})"
                    )
                )
        return union_all(
            melted_dfs
            or [
                self._table(
                    [], "column_no int, value double, whole bigint, text string"
                )
            ]
        )

    def labelled(self, stats_df: DataFrame, how: str = "left") -> DataFrame:
        label_rows = [(i, *column) for i, column in enumerate(self.chosen)]
        labels_df = self._table(
            label_rows, "column_no int, table_name string, column_name string"
        )
        return labels_df.join(stats_df, "column_no", how)

    def _table(self, rows: list, schema: str) -> DataFrame:
        return create_local_df(
            next(iter(self.tables.values())).sparkSession, rows, schema
        )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows for display alongside a profile."""
    return df.limit(num_rows)


def overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's missing rate, exact distinct count (missing counts as a value) and exact statistics."""
    column_index = _ColumnIndex.of(tables)
    counts_df = reliable_checkpoint(
        agg_exprs(
            column_index.cells().groupBy("column_no", *_VALUE_COLUMNS),
            {"occurrences": "count(1)"},
        )
    )
    summary_df = agg_exprs(
        counts_df.groupBy("column_no"),
        {
            "row_count": "sum(occurrences)",
            "distinct_count": "count(1)",
            "value_count": f"sum(IF({_HAS_VALUE}, occurrences, 0))",
            **pooled_moments("IF(value IS NULL, 0, occurrences)", "value", "0D"),
            "min_value": "min(value)",
            "max_value": "max(value)",
        },
    )
    numeric_df = counts_df.where("value IS NOT NULL").select(
        "column_no", "value", "occurrences"
    )
    stats_df = summary_df.join(
        quantiles_from_counts(numeric_df, ["column_no"], list(QUARTILES.values())),
        "column_no",
        "left",
    )
    return (
        column_index.labelled(stats_df)
        .fillna(0, ["row_count", "distinct_count", "value_count"])
        .selectExpr(
            *("table_name", "column_name", "row_count"),
            f"{ratio('row_count - value_count', 'row_count')} AS missing_rate",
            *("distinct_count", "value_count", "mean", "std", "min_value"),
            *unpack_array("quantiles", list(QUARTILES)),
            "max_value",
        )
    )


def approx_profile(tables: Mapping[str, DataFrame], accuracy: int = 2000) -> DataFrame:
    """Compute each column's exact value and missing counts, and its approximate distinct count and quartiles.

    Runs in one pass and shuffles only sketches.
    """
    column_index = _ColumnIndex.of(tables)
    stats_df = agg_exprs(
        column_index.cells().groupBy("column_no"),
        {
            "value_count": f"count_if({_HAS_VALUE})",
            "missing_count": f"count_if(NOT {_HAS_VALUE})",
            "distinct_estimate": _DISTINCT_ESTIMATE,
            "quantiles": f"approx_percentile(value, {literal_array(QUARTILES.values())}, {accuracy})",
        },
    )
    count_cols = ["value_count", "missing_count", "distinct_estimate"]
    report_df = column_index.labelled(stats_df).fillna(0, count_cols)
    return report_df.selectExpr(
        "table_name",
        "column_name",
        *count_cols,
        *unpack_array("quantiles", list(QUARTILES)),
    )


def few_value_counts(
    tables: Mapping[str, DataFrame], threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Count ``occurrences`` of each value, including missing, in columns with cardinality below ``threshold``.

    A sketch first excludes clearly high-cardinality columns, so keys and continuous values are never shuffled.
    """
    all_columns = _ColumnIndex.of(tables)
    estimates = agg_exprs(
        all_columns.cells().groupBy("column_no"), {"distinct": _DISTINCT_ESTIMATE}
    ).collect()
    candidates = _ColumnIndex(
        tables,
        [
            all_columns.chosen[i]
            for i, cardinality in sorted(estimates)
            if cardinality < 2 * threshold
        ],
    )
    counts_df = agg_exprs(
        candidates.cells().groupBy("column_no", *_VALUE_COLUMNS),
        {"occurrences": "count(1)"},
    )
    low_cardinality_df = with_columns(
        counts_df, {"values": "count(1) OVER (PARTITION BY column_no)"}
    ).where(f"values < {threshold}")
    order_by = f"{_HAS_VALUE} DESC, occurrences DESC, {', '.join(_VALUE_COLUMNS)}"
    ranked_df = with_columns(
        low_cardinality_df,
        {"position": f"row_number() OVER (PARTITION BY column_no ORDER BY {order_by})"},
    )
    return candidates.labelled(ranked_df, "inner").selectExpr(
        *(
            "table_name",
            "column_name",
            "position",
            "text AS text_value",
            "value AS number_value",
            "occurrences",
        ),
        f"NOT {_HAS_VALUE} AS missing",
    )
