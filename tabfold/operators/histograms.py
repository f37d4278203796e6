"""Compute equal-width histograms for many expressions at once, returned as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabfold.functions.literals import array_of, literal_array
from tabfold.functions.numeric import is_finite
from tabfold.operators.reshape import agg_exprs, melt
from tabfold.session import create_local_df

# Named transforms for reducing a column's skewness.
TRANSFORMS = {
    "plain": "{x}",
    "sqrt": "sqrt({x})",
    "sqrt_log": "sqrt(ln({x}))",
    "log_log": "ln(ln({x}))",
    "exp_exp": "pow(exp(exp({x})), 4)",
}


@dataclass(frozen=True)
class HistogramSpec:
    """A named histogram configuration: a bin count and a SQL transform of the column value ``{x}``."""

    name: str
    bins: int
    transform: str = "{x}"


def compute_histograms(
    df: DataFrame, columns: Sequence[str], specs: Sequence[HistogramSpec]
) -> DataFrame:
    """Return ``column_name, view, bin, bins, range_min, range_max, occurrences`` rows, including empty bins.

    Values that are non-finite before or after the transform are dropped, as are histograms with fewer than two
    distinct values. One pass computes all ranges and a second counts all bins.
    """
    transformed = array_of(spec.transform.replace("{x}", "value") for spec in specs)
    values_df = (
        melt(df, array_of(columns))
        .where(is_finite("value"))
        .selectExpr("column_no", f"posexplode({transformed}) AS (view_no, y)")
        .where(is_finite("y"))
        .selectExpr(f"column_no * {len(specs)} + view_no AS chart", "y")
    )
    ranges_df = agg_exprs(
        values_df.groupBy("chart"), {"low": "min(y)", "high": "max(y)"}
    ).where("low < high")
    ranges = {row.chart: (row.low, row.high) for row in ranges_df.collect()}
    charts = [
        (chart_id, name, spec.name, spec.bins, *ranges.get(chart_id, (None, None)))
        for chart_id, (name, spec) in enumerate(
            (name, spec) for name in columns for spec in specs
        )
    ]
    num_bins, low, high = (
        f"{literal_array(chart[field] for chart in charts)}[chart]"
        for field in (3, 4, 5)
    )
    bin_index = f"floor((y - {low}) / ({high} - {low}) * {num_bins})"
    binned_df = values_df.selectExpr(
        "chart", f"int(least({bin_index}, {num_bins} - 1)) AS bin"
    )
    bin_counts = agg_exprs(
        binned_df.groupBy("chart", "bin"), {"occurrences": "count(1)"}
    )

    schema = "chart int, column_name string, view string, bins int, range_min double, range_max double"
    charts_df = create_local_df(
        df.sparkSession, [chart for chart in charts if chart[0] in ranges], schema
    )
    return (
        charts_df.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin")
        .join(bin_counts, ["chart", "bin"], "left")
        .fillna(0, "occurrences")
        .select(
            "column_name",
            "view",
            "bin",
            "bins",
            "range_min",
            "range_max",
            "occurrences",
        )
    )
