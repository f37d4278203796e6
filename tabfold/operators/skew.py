"""Skew-aware joins and per-key aggregations that keep tasks balanced when one key dominates the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfold.functions.literals import quoted
from tabfold.session import shuffle_partitions
from tabfold.sources.storage import reliable_checkpoint

_SAMPLE_SHARE = 0.01
_MIN_SAMPLED_ROWS = 50
_SALT = "_salt"

# Per-key plans hold kilobytes of aggregation state per input row, so size tasks by row count rather than bytes.
_ROWS_PER_TASK = 150_000


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _sample_key_counts(
    rows: DataFrame, keys: Sequence[str], top_n: int
) -> tuple[dict[int, int], int]:
    """Return sampled row counts by key hash for the ``top_n`` most frequent keys, and the total sample size."""
    sampled = (
        rows.select(*keys)
        .sample(_SAMPLE_SHARE, seed=0)
        .selectExpr(f"{_key_hash(keys)} AS key")
    )
    top_keys = (
        sampled.rollup("key")
        .count()
        .where(f"count >= {_MIN_SAMPLED_ROWS}")
        .orderBy(F.desc("count"))
    )
    counts = dict(top_keys.take(top_n + 1))
    total = counts.pop(None, 0)
    return counts, total


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_partitions: int | None = None
) -> dict[int, int]:
    """Map the hash of each key too large for one shuffle partition to the number of tasks it needs.

    The number of hot keys never exceeds the partition count. Detection uses a sample, which affects only partitioning.
    """
    num_partitions = max(shuffle_partitions(rows.sparkSession), min_partitions or 0)
    counts, total = _sample_key_counts(rows, keys, num_partitions)
    tasks_per_key = {
        key: math.ceil(count * num_partitions / total) for key, count in counts.items()
    }
    return {key: num_tasks for key, num_tasks in tasks_per_key.items() if num_tasks > 1}


def _is_hot(keys: Sequence[str], hot_keys: Collection[int]) -> str:
    return (
        f"({_key_hash(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)}))"
    )


def _salt_count_expr(keys: Sequence[str], hot_keys: dict[int, int]) -> str:
    map_entries = ", ".join(
        f"{key_hash}L, {num_tasks}" for key_hash, num_tasks in hot_keys.items()
    )
    return f"IF({_is_hot(keys, hot_keys)}, map({map_entries})[{_key_hash(keys)}], 1)"


def _repartition_by_key(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def _reusable_shuffle(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Drop null keys and repartition by key, using one shuffle that all downstream branches share.

    Spark reuses only identical exchanges, and column pruning would make each branch's exchange different. Packing the
    non-key columns into an array prevents that pruning.
    """
    value_columns = ", ".join(quoted(name) for name in rows.columns if name != key)
    packed = rows.where(f"{key} IS NOT NULL").selectExpr(
        key, f"array(struct({value_columns})) AS _row"
    )
    return (
        _repartition_by_key(packed, key, tasks)
        .selectExpr(key, "inline(_row)")
        .selectExpr(*map(quoted, rows.columns))
    )


@dataclass(frozen=True)
class HotKeySplitter:
    """Runs a plan separately on hot and regular keys. The plan must never combine rows with different keys.

    A regular key has a few rows spread across input partitions. Map-side aggregation would save nothing and shuffle
    a wide buffer per row, so the raw rows are shuffled once and the rest of the plan is partition-local. Hot keys are
    partially aggregated in their input partitions first, so no single task receives all of their rows.

    ``tasks`` is the partition count for regular keys. It scales with the table to bound per-task memory. It is None
    if the table fits in one task, which leaves partitioning to adaptive query execution (AQE).
    """

    key: str
    hot: frozenset[int]
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> HotKeySplitter:
        """Estimate the hot keys and task count from a sample, which affects only partitioning."""
        spark = rows.sparkSession
        num_partitions = shuffle_partitions(spark)
        cores = spark.sparkContext.defaultParallelism
        counts, total = _sample_key_counts(rows, [key], num_partitions)
        min_tasks = math.ceil(total / _SAMPLE_SHARE / _ROWS_PER_TASK) if total else 0
        if min_tasks > num_partitions == len(counts):
            counts, _ = _sample_key_counts(rows, [key], min_tasks)
        hot_keys = frozenset(
            key_hash
            for key_hash, count in counts.items()
            if count * max(num_partitions, min_tasks) > total
        )
        return cls(
            key,
            hot_keys,
            math.ceil(min_tasks / cores) * cores if min_tasks > 1 else None,
        )

    def run(
        self,
        plan: Callable[..., DataFrame],
        *tables: DataFrame,
        branching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the same rows as ``plan(*tables)``, processing hot and regular keys separately.

        Pass the table that multiple branches of the plan read as ``branching``. Those branches then share one shuffle
        of its regular-key rows and one checkpoint of its hot-key rows.
        """
        is_hot = _is_hot([self.key], self.hot) if self.hot else "FALSE"

        def prepare_regular_rows(table: DataFrame) -> DataFrame:
            rows = table.where(f"NOT {is_hot}")
            return (_reusable_shuffle if table is branching else _repartition_by_key)(
                rows, self.key, self.tasks
            )

        def prepare_hot_rows(table: DataFrame) -> DataFrame:
            return (
                reliable_checkpoint(table.where(is_hot))
                if table is branching
                else table.where(is_hot)
            )

        result = plan(*map(prepare_regular_rows, tables))
        return (
            result.union(plan(*map(prepare_hot_rows, tables))) if self.hot else result
        )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: dict[int, int],
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left or semi shuffle join, salting each hot key of ``rows`` across multiple tasks.

    Only the hot-key rows of ``other`` are replicated. The salt comes from the input partition ID, so duplicate rows
    are spread out too. The join uses ``tasks`` partitions if that exceeds the session's shuffle partition count.
    """
    if hot_keys:
        salt_count = _salt_count_expr(keys, hot_keys)
        rows = rows.selectExpr("*", f"spark_partition_id() % {salt_count} AS {_SALT}")
        other = other.selectExpr(
            "*", f"explode(sequence(0, {salt_count} - 1)) AS {_SALT}"
        )
        keys = [*keys, _SALT]
    if tasks and tasks > shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(tasks, *keys)
        other = other.repartition(tasks, *keys)
    return rows.join(other, list(keys), how).drop(_SALT)


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a table of flat columns against the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    spark = table.sparkSession
    varlen_types = ("string", "binary")
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in table.dtypes
        if dtype in varlen_types
    ]
    row_bytes = " + ".join([f"{8 * len(table.columns)}L", *length_exprs])
    total_bytes = table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return (
        total_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table to join to a much larger table, with a flag for whether it is small enough to broadcast."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Checkpoint the table and check whether it can be broadcast."""
        table = reliable_checkpoint(table)
        return cls(table, fits_broadcast(table))

    def where(self, condition: str) -> Lookup:
        """Filter the lookup without re-estimating its size."""
        return Lookup(self.table.where(condition), self.small)

    def select(self, *expressions: str) -> Lookup:
        """Project the lookup without re-estimating its size. Intended for a few key and numeric columns."""
        return Lookup(self.table.selectExpr(*expressions), self.small)

    def attach_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        sampled: DataFrame | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Use a broadcast join if the lookup is small, otherwise a salted join with at least ``tasks`` partitions.

        Hot keys are detected in ``sampled`` if given: a table that is cheaper to scan than ``rows``, or a stream's
        historical data. Without it, skew in a stream is left to adaptive query execution.
        """
        if self.small:
            return rows.join(F.broadcast(self.table), list(keys), how)
        sampled = rows if sampled is None else sampled
        hot_keys = {} if sampled.isStreaming else find_hot_keys(sampled, keys, tasks)
        return salted_join(rows, self.table.hint("merge"), keys, how, hot_keys, tasks)
