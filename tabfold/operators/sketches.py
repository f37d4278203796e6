"""Fixed-size column summaries that can be persisted and merged later under any grouping.

Counts, min/max and moments are exact. Distinct counts use HyperLogLog (about 1% error), and quantiles use a KLL sketch
(about 0.15% rank error). Both are Spark built-ins, so no rows are serialised to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from tabfold.functions.literals import literal, quoted
from tabfold.functions.numeric import finite
from tabfold.operators.aggregate import pooled_moments
from tabfold.operators.reshape import agg_exprs
from tabfold.session import create_local_df

_HLL_LG_CONFIG_K = 14
_QUANTILE_SKETCH_SIZE = 2048

_CELL_SCHEMA = "column_name string, counted int, identity bigint, number double"
_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _cell_expr(field: StructField) -> str:
    # Adding zero normalises -0.0 to 0.0, so they count as one value.
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    col_expr = (
        f"({finite(quoted(field.name))} + 0D)" if is_float else quoted(field.name)
    )
    numeric_expr = col_expr if isinstance(field.dataType, NumericType) else "NULL"
    return f"{literal(field.name)}, 1, IF({col_expr} IS NULL, NULL, xxhash64({col_expr})), double({numeric_expr})"


def sketch_columns(df: DataFrame) -> DataFrame:
    """Compute one summary per column in one pass, even for empty input. Null, NaN and infinities count as missing."""
    cells = df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(map(_cell_expr, df.schema))})"
    )
    placeholders_df = create_local_df(
        df.sparkSession, [(name, 0, None, None) for name in df.columns], _CELL_SCHEMA
    )
    return agg_exprs(
        placeholders_df.coalesce(1).union(cells).groupBy("column_name"),
        {
            "value_count": "count(identity)",
            "missing_count": "sum(counted) - count(identity)",
            "min_value": "min(number)",
            "max_value": "max(number)",
            "mean": "IF(min(number) = max(number), min(number), avg(number))",
            "variance": "IF(min(number) = max(number), 0, var_pop(number))",
            "distinct_sketch": f"hll_sketch_agg(identity, {_HLL_LG_CONFIG_K})",
            "quantile_sketch": f"kll_sketch_agg_double(number, {_QUANTILE_SKETCH_SIZE})",
        },
    )


def profile_from_sketches(
    summaries_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Merge each column's summaries, grouped by ``groups``, and return its statistics.

    Min/max, ``mean``, sample ``std`` and quartiles are null for columns that are non-numeric or have no values.
    """
    merged_df = agg_exprs(
        summaries_df.groupBy(*groups, "column_name"),
        {
            "value_count": "sum(value_count)",
            "missing_count": "sum(missing_count)",
            "distinct_estimate": "least(hll_sketch_estimate(hll_union_agg(distinct_sketch)), sum(value_count))",
            "min_value": "min(min_value)",
            "max_value": "max(max_value)",
            **pooled_moments("value_count", "mean", "variance"),
            "quantile_sketch": f"kll_merge_agg_double(quantile_sketch, {_QUANTILE_SKETCH_SIZE})",
        },
    )
    quartile_exprs = (
        f"IF(min_value IS NULL, NULL, kll_sketch_get_quantile_double(quantile_sketch, {probability}D)) AS {name}"
        for name, probability in _QUARTILES.items()
    )
    return merged_df.selectExpr("* EXCEPT (quantile_sketch)", *quartile_exprs)
