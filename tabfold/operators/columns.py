"""Single-pass summary statistics for numeric columns, and selection of usable feature columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from tabfold.functions.literals import quoted
from tabfold.functions.numeric import finite
from tabfold.operators.reshape import with_columns, agg_exprs, melt, pack_columns


@dataclass(frozen=True)
class ColumnSummary:
    """Counts of a column's values, with the range, mean and population variance of the finite ones."""

    rows: int = 0
    finite: int = 0
    plus_infinite: int = 0
    minus_infinite: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None

    @classmethod
    def of_copies(cls, value: float, count: int) -> ColumnSummary:
        """Return the summary of a finite value repeated ``count`` times."""
        return cls(count, count, 0, 0, value, value, value, 0.0) if count else cls()

    @property
    def has_spread(self) -> bool:
        """Whether there are at least two distinct finite values."""
        return self.finite > 0 and self.low < self.high

    @property
    def has_spread_or_gaps(self) -> bool:
        """Whether the column is non-constant, treating all null and non-finite values as one value."""
        return self.has_spread or 0 < self.finite < self.rows

    @property
    def varies(self) -> bool:
        """Whether the column is non-constant, treating null and NaN as one value and each infinity as distinct."""
        counts = (self.finite, self.plus_infinite, self.minus_infinite)
        return self.has_spread or any(0 < count < self.rows for count in counts)

    def __add__(self, other: ColumnSummary) -> ColumnSummary:
        """Merge two summaries into the summary of their combined rows."""
        finite_count = self.finite + other.finite
        infinite_counts = (
            self.plus_infinite + other.plus_infinite,
            self.minus_infinite + other.minus_infinite,
        )
        counts = (self.rows + other.rows, finite_count, *infinite_counts)
        if not (self.finite and other.finite):
            source = self if self.finite else other
            return ColumnSummary(
                *counts, source.low, source.high, source.mean, source.variance
            )
        weight = other.finite / finite_count
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.variance
            + weight * other.variance
            + weight * (1 - weight) * delta * delta
        )
        return ColumnSummary(
            *counts,
            min(self.low, other.low),
            max(self.high, other.high),
            self.mean + weight * delta,
            variance,
        )


def summarise_cells(
    cells: DataFrame, by: Sequence[str] = ()
) -> dict[tuple, ColumnSummary]:
    """Summarise melted columns, keyed by the ``by`` values and column number. ``by`` must have low cardinality."""
    stats_df = agg_exprs(
        with_columns(cells, {"x": finite("value")}).groupBy(*by, "column_no"),
        {
            "rows": "count(1)",
            "finite": "count(x)",
            "plus_infinite": "count_if(value = double('inf'))",
            "minus_infinite": "count_if(value = double('-inf'))",
            "low": "min(x)",
            "high": "max(x)",
            "mean": "IF(min(x) = max(x), min(x), avg(x))",
            "variance": "IF(min(x) = max(x), 0, var_pop(x))",
        },
    )
    num_keys = len(by) + 1
    return defaultdict(
        ColumnSummary,
        {
            tuple(row[:num_keys]): ColumnSummary(*row[num_keys:])
            for row in stats_df.collect()
        },
    )


def summarise(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Return the summary of each given column."""
    summaries = summarise_cells(melt(df, pack_columns(columns)))
    return {name: summaries[i,] for i, name in enumerate(columns)}


def summarise_splits(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[ColumnSummary, ColumnSummary]]:
    """Return the train and test summaries of each given column. ``df`` must have a ``split`` column."""
    summaries = summarise_cells(
        melt(df, pack_columns(columns), "split = 'train' AS in_train"), ["in_train"]
    )
    return {
        name: (summaries[True, i], summaries[False, i])
        for i, name in enumerate(columns)
    }


def summarise_non_constant(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    """Return summaries of the columns with at least two distinct finite values."""
    return {
        name: summary
        for name, summary in summarise(df, columns).items()
        if summary.has_spread
    }


def summarise_non_constant_in_both_splits(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    """Return pooled summaries of the columns with at least two distinct finite values in both train and test."""
    splits = summarise_splits(df, columns)
    return {
        name: train + test
        for name, (train, test) in splits.items()
        if train.has_spread and test.has_spread
    }


def numeric_columns(
    df: DataFrame, excluded: Collection[str] = (), excluded_substring: str | None = None
) -> list[str]:
    """Return the numeric and boolean columns that are not excluded by name or substring."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in excluded
        and not (excluded_substring and excluded_substring in field.name)
    ]


def non_constant_columns(
    df: DataFrame, columns: Sequence[str], also_in_test: bool = False
) -> list[str]:
    """Return the given numeric columns that are non-constant in train and, if ``also_in_test`` is set, in test."""
    splits = summarise_splits(
        df if also_in_test else df.where("split = 'train'"), columns
    )
    return [
        name
        for name, (train, test) in splits.items()
        if train.varies and (test.varies or not also_in_test)
    ]


def flag_constant_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name, constant`` for columns of any orderable type, treating null and NaN as one value.

    Uses min, max and counts in a single pass, avoiding a distinct count.
    """
    flags = {}
    for name, dtype in df.dtypes:
        x = (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("double", "float")
            else quoted(name)
        )
        flags[name] = (
            f"count({x}) = 0 OR (count({x}) = count(1) AND min({x}) = max({x}))"
        )
    return agg_exprs(df, flags).unpivot(
        [], [quoted(name) for name in flags], "column_name", "constant"
    )
