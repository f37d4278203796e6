"""Grouped aggregations driven by a specification of columns and statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.functions.literals import quoted
from tabfold.operators.python_statistics import (
    PythonStatistic,
    aggregate_python_statistics,
)
from tabfold.operators.reshape import agg_exprs, alias_exprs
from tabfold.operators.skew import Lookup
from tabfold.sources.storage import read_json, write_json


@dataclass(frozen=True)
class Statistic:
    """A named SQL aggregate template, with ``{x}`` as the column placeholder.

    With ``over_counts``, its input is one row per distinct value in the group, with the frequency in ``occurrences``.
    """

    name: str
    template: str
    over_counts: bool = False

    def of(self, expression: str) -> str:
        """Return the SQL for this aggregate applied to ``expression``."""
        return self.template.replace("{x}", expression)


# Check for constant values explicitly: merging partial moments can give a tiny nonzero variance when it should be 0.
STATISTICS = {
    statistic.name: statistic
    for statistic in (
        Statistic("size", "count(1)"),
        Statistic("count", "count({x})"),
        Statistic("sum", "coalesce(sum({x}), 0)"),
        Statistic("mean", "avg({x})"),
        Statistic("min", "min({x})"),
        Statistic("max", "max({x})"),
        Statistic("std", "stddev_samp({x})"),
        Statistic(
            "var", "IF(count({x}) > 1 AND min({x}) = max({x}), 0D, var_samp({x}))"
        ),
        Statistic(
            "skew",
            """CASE WHEN count({x}) < 3 THEN NULL WHEN min({x}) = max({x}) THEN 0D
                    ELSE skewness({x}) * sqrt(count({x}) * (count({x}) - 1D)) / (count({x}) - 2) END""",
        ),
        Statistic("nunique", "count({x})", over_counts=True),
        Statistic(
            "mode",
            "(min(struct(-occurrences AS rarity, {x} AS value)) FILTER (WHERE {x} IS NOT NULL)).value",
            over_counts=True,
        ),
        Statistic(
            "mode_count",
            "coalesce(max(occurrences) FILTER (WHERE {x} IS NOT NULL), 0)",
            over_counts=True,
        ),
    )
}

# Distinct count for a column known to be in 0..63, such as an hour. Uses a bitmask to avoid a second shuffle.
SMALL_NUNIQUE = Statistic(
    "nunique", "bigint(coalesce(bit_count(bit_or(shiftleft(1L, {x}))), 0))"
)

StatisticLike = str | Statistic | PythonStatistic | Callable[[Column], Column]


class AggSpec(Mapping[str, tuple[StatisticLike, ...]]):
    """Maps columns to the statistics to compute for them; outputs are named ``column_statistic``.

    An entry is the name of a built-in statistic, a ``Statistic``, a ``PythonStatistic`` or a named function from
    ``Column`` to an aggregate ``Column``. ``spec | {...}`` overrides a column's statistics with those on the right;
    ``spec + other`` merges the statistics of both.
    """

    def __init__(self, entries: Mapping[str, Sequence[StatisticLike]]):
        self._entries = {
            column: tuple(map(self._resolve, statistics))
            for column, statistics in entries.items()
        }
        if len(set(self.outputs)) < len(self.outputs):
            raise ValueError("two statistics would get the same output name")

    @staticmethod
    def _resolve(entry: StatisticLike) -> StatisticLike:
        if isinstance(entry, str) and entry not in STATISTICS:
            raise ValueError(
                f"unknown statistic {entry!r}; choose from {sorted(STATISTICS)} or pass a function"
            )
        return STATISTICS[entry] if isinstance(entry, str) else entry

    def __getitem__(self, column: str) -> tuple[StatisticLike, ...]:
        return self._entries[column]

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def __or__(self, overrides: Mapping[str, Sequence[StatisticLike]]) -> AggSpec:
        return AggSpec({**self, **overrides})

    def __add__(self, other: AggSpec) -> AggSpec:
        return AggSpec(
            {
                x: tuple(dict.fromkeys(self.get(x, ()) + other.get(x, ())))
                for x in {**self, **other}
            }
        )

    def statistic_names(self, column: str) -> list[str]:
        """Return the names of the statistics computed for ``column``."""
        return [stat.__name__ if callable(stat) else stat.name for stat in self[column]]

    def each_output(self) -> Iterator[tuple[str, str, StatisticLike]]:
        """Yield ``(output name, input column, statistic)`` for each output, in order."""
        for column, statistics in self.items():
            for name, stat in zip(self.statistic_names(column), statistics):
                yield f"{column}_{name}", column, stat

    @property
    def outputs(self) -> list[str]:
        """The output column names, in order."""
        return [output for output, _, _ in self.each_output()]


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count ``occurrences`` of each column's values per key. Each row sets one column and leaves the rest null."""
    stack_args = ", ".join(
        other if other == column else "NULL" for column in columns for other in columns
    )
    stacked_df = df.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS ({', '.join(columns)})"
    )
    return agg_exprs(stacked_df.groupBy(*keys, *columns), {"occurrences": "count(1)"})


def _prepare_value_counts(
    df: DataFrame, keys: Sequence[str], outputs: Mapping[str, tuple]
) -> tuple[DataFrame, dict]:
    """Return value counts for an ``output: (column, statistic)`` mapping, and the mapping with its columns aliased."""
    aliases = {column: f"_value{i}" for i, (column, _) in enumerate(outputs.values())}
    projected_df = df.selectExpr(
        *keys, *(f"{column} AS {alias}" for column, alias in aliases.items())
    )
    aliased_outputs = {
        output: (aliases[column], stat) for output, (column, stat) in outputs.items()
    }
    return value_counts(projected_df, keys, list(aliases.values())), aliased_outputs


def aggregate(df: DataFrame, keys: Sequence[str], spec: AggSpec) -> DataFrame:
    """Compute the statistics in ``spec``, returning one row per key. Null keys are grouped like any other value.

    Statistics ignore nulls. Every stage pre-aggregates before the shuffle and keeps fixed-size state per group, so
    one hot key costs no more than many small ones. With multiple distinct counts Spark would copy the whole row for
    each, so these, modes and Python statistics are computed from a separate, narrow table of value counts instead.
    """
    direct_aggs = []
    count_stats = {}
    python_stats = {}
    for output, column, stat in spec.each_output():
        if callable(stat):
            direct_aggs.append(stat(F.col(quoted(column))).alias(output))
        elif isinstance(stat, PythonStatistic):
            python_stats[output] = (quoted(column), stat)
        elif stat.over_counts:
            count_stats[output] = (quoted(column), stat)
        else:
            direct_aggs.append(F.expr(f"{stat.of(quoted(column))} AS {quoted(output)}"))
    if [stat for _, stat in count_stats.values()] == [STATISTICS["nunique"]]:
        output, (column, _) = count_stats.popitem()
        direct_aggs.append(F.expr(f"count(DISTINCT {column}) AS {quoted(output)}"))

    agg_dfs = [df.groupBy(*keys).agg(*direct_aggs)] if direct_aggs else []
    if count_stats:
        counts, aliased_outputs = _prepare_value_counts(df, keys, count_stats)
        statistics = {
            output: stat.of(alias) for output, (alias, stat) in aliased_outputs.items()
        }
        agg_dfs.append(agg_exprs(counts.groupBy(*keys), statistics))
    if python_stats:
        counts, aliased_outputs = _prepare_value_counts(df, keys, python_stats)
        agg_dfs.append(aggregate_python_statistics(counts, keys, aliased_outputs))

    def join_null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
        key_aliases = {key: f"_{key}" for key in keys}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ] or F.lit(True)
        return left.join(right.withColumnsRenamed(key_aliases), join_condition).drop(
            *key_aliases.values()
        )

    return reduce(join_null_safe, agg_dfs).selectExpr(*keys, *map(quoted, spec.outputs))


def aggregate_melted(
    melted_df: DataFrame,
    keys: Sequence[str],
    statistics: Mapping[str, str],
    output: str,
) -> DataFrame:
    """Compute the same statistics for every melted column per key, accessible as ``output[column_no].statistic``.

    Hundreds of aggregate columns are too wide for Spark's code generation; in long format only a few are needed.
    """
    per_column = agg_exprs(melted_df.groupBy(*keys, "column_no"), statistics)
    array_expr = f"sort_array(collect_list(struct(column_no, {', '.join(statistics)})))"
    return agg_exprs(per_column.groupBy(*keys), {output: array_expr})


@dataclass(frozen=True)
class CategoryStatistics:
    """A lookup of table-wide statistics for one column, grouped by each of several category columns.

    A window would shuffle each category into one task. Instead, one scan computes all statistics to be joined back.
    """

    lookup: Lookup
    categories: Sequence[str]
    within: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_col: str,
        statistics: Sequence[str],
        categories: Sequence[str],
        within: Sequence[str] = (),
    ) -> CategoryStatistics:
        """Compute the statistics, separately for each value of the ``within`` columns."""
        grouped = df.groupingSets(
            [[*within, category] for category in categories], *within, *categories
        )
        stats_df = agg_exprs(
            grouped, {name: STATISTICS[name].of(value_col) for name in statistics}
        )
        return cls(Lookup.of(stats_df), categories, within)

    def save(self, path: str) -> None:
        """Write the statistics to a new directory."""
        stats_df = self.lookup.table
        write_json(
            stats_df.sparkSession,
            f"{path}/keys.json",
            {"categories": self.categories, "within": self.within},
        )
        stats_df.write.parquet(f"{path}/statistics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryStatistics:
        """Load statistics written by ``save``."""
        return cls(
            Lookup.of(spark.read.parquet(f"{path}/statistics")),
            **read_json(spark, f"{path}/keys.json"),
        )

    def attach_to(self, df: DataFrame, prefix: str) -> DataFrame:
        """Join the statistics as ``PREFIX_category_statistic`` columns, which are null where the category is null."""
        statistics = [
            name
            for name in self.lookup.table.columns
            if name not in (*self.within, *self.categories)
        ]
        for category in self.categories:
            join_keys = [*self.within, category]
            outputs = alias_exprs(
                {f"{prefix}_{category}_{name}": name for name in statistics}
            )
            df = (
                self.lookup.where(f"{category} IS NOT NULL")
                .select(*join_keys, *outputs)
                .attach_to(df, join_keys)
            )
        return df


def pooled_moments(count: str, mean: str, variance: str) -> dict[str, str]:
    """Return SQL aggregates for the pooled ``mean`` and sample ``std`` of pre-aggregated groups.

    Each row holds one group's count, mean and population variance. The between-group sum of squares uses covariances,
    which Spark accumulates stably; raw sums of squares would suffer catastrophic cancellation.
    """
    total = f"sum({count})"
    pooled_mean = f"try_divide(sum({count} * {mean}), {total})"
    ss_between = f"count({mean}) * (covar_pop({count} * {mean}, {mean}) - {pooled_mean} * covar_pop({count}, {mean}))"
    ss_total = f"sum({count} * {variance}) + IF(min({mean}) = max({mean}), 0, greatest({ss_between}, 0))"
    return {
        "mean": pooled_mean,
        "std": f"IF({total} > 1, sqrt(try_divide({ss_total}, {total} - 1)), NULL)",
    }
