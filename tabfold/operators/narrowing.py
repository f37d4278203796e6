"""Downcast numeric columns to the smallest types that fit their value ranges."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabfold.functions.literals import quoted
from tabfold.operators.columns import ColumnSummary, summarise
from tabfold.operators.reshape import with_columns

TYPE_BYTES = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}
_FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class DowncastResult:
    """A column's value range, with its type and size before and after downcasting."""

    column_name: str
    old_type: str
    new_type: str
    min_value: float | None
    max_value: float | None
    bytes_before: int
    bytes_after: int


def _narrowest_type(old_type: str, summary: ColumnSummary) -> str:
    """Return the smallest type whose range strictly contains the column's values."""
    if not summary.finite:
        return old_type
    if old_type in ("float", "double"):
        has_inf = summary.plus_infinite or summary.minus_infinite
        return (
            "float"
            if not has_inf
            and -_FLOAT32_MAX < summary.low
            and summary.high < _FLOAT32_MAX
            else old_type
        )
    for new_type in ("tinyint", "smallint", "int"):
        limit = 2 ** (8 * TYPE_BYTES[new_type] - 1)
        if new_type == old_type or (-limit < summary.low and summary.high < limit - 1):
            return new_type
    return old_type


def downcast_numeric_columns(df: DataFrame) -> tuple[DataFrame, list[DowncastResult]]:
    """Return the downcast DataFrame and a report per numeric column. Casting double to float loses precision."""
    old_types = {name: dtype for name, dtype in df.dtypes if dtype in TYPE_BYTES}
    report = []
    for name, summary in summarise(df, list(old_types)).items():
        old_type = old_types[name]
        new_type = _narrowest_type(old_types[name], summary)
        byte_sizes = (
            summary.rows * TYPE_BYTES[old_type],
            summary.rows * TYPE_BYTES[new_type],
        )
        report.append(
            DowncastResult(
                name, old_type, new_type, summary.low, summary.high, *byte_sizes
            )
        )
    cast_exprs = {
        entry.column_name: f"CAST({quoted(entry.column_name)} AS {entry.new_type})"
        for entry in report
    }
    return with_columns(df, cast_exprs), report
