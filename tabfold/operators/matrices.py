"""Linear algebra on array columns: NumPy processes one Arrow batch at a time, and Spark combines the results."""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")
Block = dict[str, np.ndarray]

# Maximum number of partial results combined by a single task or by the driver.
_FAN_IN = 16


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length arrays. Nulls become NaN."""
    if not (pa.types.is_list(column.type) or pa.types.is_large_list(column.type)):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield each non-empty batch as a dict of NumPy arrays keyed by column name."""
    return (
        {name: _to_numpy(batch[name]) for name in batch.schema.names}
        for batch in batches
        if batch.num_rows
    )


def map_rows(
    array_expr: str,
    func: Callable[..., np.ndarray],
    element_type: str = "double",
    beside: Sequence[str] = (),
) -> Column:
    """Build an array column by applying ``func`` to each batch of input arrays as a matrix.

    ``func`` must return a matrix with the same number of rows. The values of each expression in ``beside`` are passed
    as additional arguments.
    """
    dtype = {"double": np.float64, "float": np.float32}[element_type]

    def apply(*columns: pa.Array) -> pa.Array:
        result = np.ascontiguousarray(func(*map(_to_numpy, columns)), dtype=dtype)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(result.ravel(), from_pandas=True)
        )

    return F.arrow_udf(apply, f"array<{element_type}>")(
        *map(F.expr, [array_expr, *beside])
    )


def reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[Block]], T],
    combine: Callable[[T, T], T],
    num_partitions: int | None = None,
) -> T | None:
    """Summarise each partition from its column blocks, then tree-reduce the summaries.

    A summary is plain, fixed-size data, such as a Gram matrix or a list of weights. Returns None if there are no
    partitions. Pass an approximate ``num_partitions`` for shuffled input, since counting its partitions would run the
    shuffle twice.
    """

    def serialise_summary(summary: T) -> pa.RecordBatch:
        return pa.record_batch(
            {"summary": pa.array([pickle.dumps(summary)], pa.binary())}
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialise_summary(summarise(iter_blocks(batches)))

    def reduce_summaries(group: pa.Table) -> T:
        sorted_indices = np.argsort(group["part"].to_numpy())
        return reduce(
            combine,
            (pickle.loads(group["summary"][i].as_buffer()) for i in sorted_indices),
        )

    def combine_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(serialise_summary(reduce_summaries(group))).append_column(
            "part", [[key[0]]]
        )

    num_partitions = num_partitions or df.rdd.getNumPartitions()
    summaries_df = df.mapInArrow(summarise_partition, "summary binary")
    summaries_df = summaries_df.selectExpr(
        "summary", "bigint(spark_partition_id()) AS part"
    )
    while num_partitions > _FAN_IN:
        grouped = summaries_df.selectExpr("*", f"part div {_FAN_IN} AS parent").groupBy(
            "parent"
        )
        summaries_df = grouped.applyInArrow(
            combine_group, "summary binary, part bigint"
        )
        num_partitions = math.ceil(num_partitions / _FAN_IN)
    collected = summaries_df.toArrow()
    return reduce_summaries(collected) if len(collected) else None


def find_constant_indices(df: DataFrame, array_col: str) -> set[int]:
    """Return the indices at which an array column is constant across all rows.

    Null and NaN count as the same value. Returns an empty set for empty input.
    """

    def summarise_matrix(matrix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (
                matrix[0].copy(),
                ((matrix != matrix[0]) & ~(np.isnan(matrix) & np.isnan(matrix[0]))).any(
                    axis=0
                ),
            )
        ]

    def merge_summaries(left: list, right: list) -> list:
        if not (left and right):
            return left or right
        [(first_row, varying_mask)] = summarise_matrix(
            np.array([left[0][0], right[0][0]])
        )
        return [(first_row, varying_mask | left[0][1] | right[0][1])]

    def summarise(blocks: Iterator[Block]) -> list:
        return reduce(
            merge_summaries,
            (summarise_matrix(block[array_col]) for block in blocks),
            [],
        )

    summary = reduce_partitions(df.select(array_col), summarise, merge_summaries)
    return set(np.flatnonzero(~summary[0][1]).tolist()) if summary else set()
