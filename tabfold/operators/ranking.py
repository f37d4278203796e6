"""Exact row positions, ranks and quantiles for tables too large to sort in a single task.

Rows are range-partitioned, each partition is processed independently, and only per-partition totals are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfold.functions.literals import array_of, literal, literal_array
from tabfold.functions.numeric import is_finite
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.operators.skew import Lookup
from tabfold.sources.storage import reliable_checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33

# At this accuracy, a sketch's rank error is at most 1/400 of the row count.
_SKETCH_ACCURACY = 400


def with_position(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` column and return the DataFrame with its row count.

    The ``order_by`` expressions must together uniquely identify each row.
    """
    sorted_df = reliable_checkpoint(
        df.orderBy(*map(F.expr, order_by)).selectExpr(
            "*", "monotonically_increasing_id() AS _place"
        )
    )
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    position = f"{literal_array(offsets, 'bigint')}[{partition_id}] + (_place & {2**_ROW_BITS - 1})"
    return with_columns(sorted_df, {"position": position}).drop("_place"), offsets[-1]


def running_totals(
    counts_df: DataFrame, groups: Sequence[str], order_by: str, weight: str
) -> DataFrame:
    """Add ``below``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    ``counts_df`` must have at most a few rows per group and ``order_by`` value, so ties cannot skew a partition. Group
    columns must be non-null. A group may span any number of partitions; the window across them sees one row for each.
    """
    partitioned_df = counts_df.repartitionByRange(*groups, order_by).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    checkpointed_df = reliable_checkpoint(partitioned_df)
    group_keys = ", ".join(groups)
    offsets_df = agg_exprs(
        checkpointed_df.groupBy(*groups, "_range"), {"_weight": f"sum({weight})"}
    ).selectExpr(
        *groups,
        "_range",
        f"sum(_weight) OVER (PARTITION BY {group_keys} ORDER BY _range) - _weight AS _start",
        f"sum(_weight) OVER (PARTITION BY {group_keys}) AS total",
    )
    local_cumsum = f"sum({weight}) OVER (PARTITION BY {group_keys}, _range ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    joined_df = checkpointed_df.join(
        offsets_df.hint("shuffle_hash"), [*groups, "_range"]
    )
    return with_columns(
        joined_df, {"below": f"_start + {local_cumsum} - ({weight})"}
    ).drop("_range", "_start")


def count_finite_values(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count ``occurrences`` of each finite ``value`` per group."""
    return agg_exprs(
        cells.where(is_finite("value")).groupBy(*groups, "value"),
        {"occurrences": "count(1)"},
    )


def average_ranks(cells: DataFrame) -> Lookup:
    """Rank the finite values of melted columns, returning ``column_no, value, rank, unit_rank`` per distinct value.

    Ranks start at 1 and ties get their average rank. ``unit_rank`` is the rank min-max scaled to [0, 1], and is null
    for a constant column.
    """
    cumulative_df = running_totals(
        count_finite_values(cells, ["column_no"]), ["column_no"], "value", "occurrences"
    )
    ranks = Lookup.of(
        cumulative_df.selectExpr(
            "column_no", "value", "below + (occurrences + 1) / 2 AS rank"
        )
    )
    bounds_df = agg_exprs(
        ranks.table.groupBy("column_no"),
        {"low": "min(rank)", "span": "max(rank) - min(rank)"},
    )
    bounds = {row.column_no: row for row in bounds_df.collect()}
    column_indices = range(max(bounds, default=0) + 1)
    min_ranks, rank_spans = (
        literal_array(bounds[i][stat] if i in bounds else None for i in column_indices)
        for stat in ("low", "span")
    )
    return ranks.select(
        "*",
        f"try_divide(rank - {min_ranks}[column_no], {rank_spans}[column_no]) AS unit_rank",
    )


def quantiles_from_counts(
    counts_df: DataFrame, groups: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact, linearly interpolated ``quantiles`` per group from the ``occurrences`` of each ``value``."""

    def value_at(position: str) -> str:
        return f"max(IF(below <= {position}, value, NULL))"

    def quantile_expr(probability: float) -> str:
        position = f"{literal(probability)} * (total - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        fraction = f"max({position} - floor({position}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    cumulative_df = running_totals(counts_df, groups, "value", "occurrences")
    return agg_exprs(
        cumulative_df.groupBy(*groups),
        {"quantiles": array_of(map(quantile_expr, probabilities))},
    )


def count_middle_values(cells: DataFrame) -> DataFrame:
    """Compute counts per ``column_no, part, value`` that preserve the exact median of any union of parts.

    A sketch finds tight bounds around each part's middle values, and the median of a union lies between the medians of
    its parts. Clipping values to the overall bounds leaves these medians unchanged and lets nearly all values be
    aggregated map-side, which keeps the shuffle small.
    """
    finite_df = cells.where(is_finite("value"))
    margin = 2 / _SKETCH_ACCURACY
    approx_bounds = f"approx_percentile(value, {literal_array([0.5 - margin, 0.5 + margin])}, {_SKETCH_ACCURACY})"
    bounds_expr = f"IF(count(1) >= {2 * _SKETCH_ACCURACY}, {approx_bounds}, array(min(value), max(value)))"
    part_bounds_df = agg_exprs(
        finite_df.groupBy("column_no", "part"), {"ends": bounds_expr}
    )
    bounds = Lookup.of(
        agg_exprs(
            part_bounds_df.groupBy("column_no"),
            {"low": "min(ends[0])", "high": "max(ends[1])"},
        )
    )
    clipped_df = with_columns(
        bounds.attach_to(finite_df, ["column_no"]),
        {"value": "least(greatest(value, low), high)"},
    )
    return count_finite_values(clipped_df, ["column_no", "part"])
