"""Missing-value imputation and standardisation, with parameters that are fitted once and can be persisted."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tabfold.functions.literals import literal, literal_array, quoted
from tabfold.functions.numeric import is_finite
from tabfold.operators.columns import ColumnSummary, summarise_cells
from tabfold.operators.rank_counts import counts_near_ranks
from tabfold.operators.ranking import count_middle_values, quantiles_from_counts
from tabfold.operators.reshape import with_columns, agg_exprs, melt, pack_columns
from tabfold.session import concurrently


@dataclass(frozen=True)
class Scale:
    """Parameters for one column: impute non-finite values with ``fill``, then apply ``(x - centre) / spread``.

    If ``fill`` is None, missing values become null. If ``centre`` is None, the whole column becomes null.
    """

    fill: float | None = None
    centre: float | None = None
    spread: float = 1.0

    @classmethod
    def standard(cls, summary: ColumnSummary, fill: float | None = None) -> Scale:
        """Standardise to mean 0 and population variance 1. Constant columns are only centred."""
        return cls(
            fill, summary.mean, math.sqrt(summary.variance) if summary.variance else 1.0
        )

    @classmethod
    def mean_filled(cls, summary: ColumnSummary) -> Scale:
        """Standardise using the finite values and impute with their mean, so missing values scale to 0."""
        return cls.standard(summary, summary.mean).or_zero()

    @classmethod
    def median_filled(cls, summary: ColumnSummary, median: float | None) -> Scale:
        """Impute with the median and standardise using the statistics of the imputed column."""
        if median is None:
            return cls()
        return cls.standard(
            summary + ColumnSummary.of_copies(median, summary.rows - summary.finite),
            median,
        )

    def or_zero(self) -> Scale:
        """Return these parameters, falling back to zero imputation if the fitted column had no finite values."""
        return Scale(0.0, 0.0) if self.centre is None else self


def _scale_expr(x: str, fill: str, centre: str, spread: str) -> str:
    return f"(IF({is_finite(x)}, {x}, {fill}) - {centre}) / {spread}"


def scale_columns(df: DataFrame, scalers: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in ``scalers`` with its scaled values."""
    return with_columns(
        df,
        {
            name: _scale_expr(
                f"double({quoted(name)})",
                literal(scaler.fill),
                literal(scaler.centre),
                literal(scaler.spread),
            )
            for name, scaler in scalers.items()
        },
    )


def scale_array(array_expr: str, scalers: Sequence[Scale]) -> str:
    """Return an expression that scales an array element-wise. The generated code does not grow with array length."""
    fill, centre, spread = (
        f"{literal_array(getattr(scaler, attr) for scaler in scalers)}[i]"
        for attr in ("fill", "centre", "spread")
    )
    return (
        f"transform({array_expr}, (x, i) -> {_scale_expr('x', fill, centre, spread)})"
    )


def fit_median_scalers_melted(
    cells: DataFrame, num_columns: int, subsets: Sequence[Sequence[int]]
) -> list[list[Scale]]:
    """Fit exact median imputation and standard scaling to melted columns, for several row subsets at once.

    Each subset is a list of ``part`` values. Each cell is processed once, however many subsets contain it.
    """
    return _fit_median_scalers(
        cells, partial(count_middle_values, cells), num_columns, subsets
    )


def fit_median_scalers_from_arrays(
    df: DataFrame, num_columns: int, subsets: Sequence[Sequence[int]]
) -> list[list[Scale]]:
    """Like ``fit_median_scalers_melted``, but for materialised ``part, entries`` rows.

    Sketching hundreds of columns across several parts would make Spark sort every cell, so counts are computed
    directly on the arrays.
    """

    def count_near_medians() -> DataFrame:
        counts_df = counts_near_ranks(
            df, num_columns, subsets, lambda total: [(total - 1) // 2, total // 2]
        )
        grouped = counts_df.where("value IS NOT NULL").groupBy(
            "column_no", "part", "value"
        )
        return agg_exprs(grouped, {"occurrences": "sum(occurrences)"})

    return _fit_median_scalers(
        melt(df, "entries", "part"), count_near_medians, num_columns, subsets
    )


def _fit_median_scalers(
    cells: DataFrame,
    count_near_medians: Callable[[], DataFrame],
    num_columns: int,
    subsets: Sequence[Sequence[int]],
) -> list[list[Scale]]:
    def fit_medians() -> dict[tuple[int, int], float]:
        subset_id_exprs = ", ".join(
            f"IF(part IN ({', '.join(map(str, parts))}), {i}, NULL)"
            for i, parts in enumerate(subsets)
        )
        exploded_df = count_near_medians().selectExpr(
            "*", f"explode(array_compact(array({subset_id_exprs}))) AS set_no"
        )
        medians_df = quantiles_from_counts(
            exploded_df.drop("part"), ["set_no", "column_no"], [0.5]
        )
        return {
            (row.set_no, row.column_no): row.quantiles[0]
            for row in medians_df.collect()
        }

    summaries, medians = concurrently(
        cells.sparkSession, [partial(summarise_cells, cells, ["part"]), fit_medians]
    )
    return [
        [
            Scale.median_filled(
                sum((summaries[part, i] for part in parts), ColumnSummary()),
                medians.get((subset_id, i)),
            )
            for i in range(num_columns)
        ]
        for subset_id, parts in enumerate(subsets)
    ]


def fit_median_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit exact median imputation and standard scaling to the given columns."""
    [scalers] = fit_median_scalers_melted(
        melt(df, pack_columns(columns), "0 AS part"), len(columns), [[0]]
    )
    return dict(zip(columns, scalers))


def approx_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2000
) -> dict[str, float | None]:
    """Estimate the median of each column's finite values in one pass, with relative rank error up to ``1 / accuracy``."""
    cells = melt(df, pack_columns(columns)).where(is_finite("value"))
    medians_df = agg_exprs(
        cells.groupBy("column_no"),
        {"median": f"approx_percentile(value, 0.5, {accuracy})"},
    )
    medians = dict(medians_df.collect())
    return {name: medians.get(i) for i, name in enumerate(columns)}
