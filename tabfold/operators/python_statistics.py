"""Custom Python aggregations that never load a whole group into one task.

Spark counts each key's distinct values and range-partitions the counts by key and value, so a skewed key is spread
across many tasks. Each sorted run of a key's values is reduced to a partial state, and the states are merged in
ascending order. Runs are disjoint, so even a mode, an entropy or a longest gap needs only a fixed-size state.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabfold.functions.literals import quoted
from tabfold.operators.matrices import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class PythonStatistic:
    """A three-step column aggregation. Nulls are ignored, and the result is null for a key with only nulls.

    ``summarise(values, counts)`` builds a partial state from NumPy arrays of ascending distinct values and their counts.
    ``merge(lower, upper)`` merges the states of two runs, where every value of the first is less than any of the second.
    ``finish(state)`` returns the final result, of SQL type ``result_type``.
    """

    name: str
    summarise: Callable[[np.ndarray, np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], object] = lambda state: state
    result_type: str = "double"


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. Null equals null, and NaN equals NaN."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_start)


def aggregate_python_statistics(
    counts_df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, tuple[str, PythonStatistic]],
) -> DataFrame:
    """Compute each ``output: (column, statistic)`` from the result of ``value_counts``, returning one row per key."""
    keys, key_schema = list(keys), [
        counts_df.select(key).schema.toNullable().toDDL() for key in keys
    ]
    arrow_types = {
        output: to_arrow_type(DataType.fromDDL(statistic.result_type))
        for output, (_, statistic) in outputs.items()
    }

    def build_partial_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = _group_starts(batch, keys)
            group_states = [{} for _ in starts]
            for output, (column, statistic) in outputs.items():
                valid_indices = np.flatnonzero(
                    batch[column].is_valid().to_numpy(zero_copy_only=False)
                )
                values = (
                    batch[column].take(valid_indices).to_numpy(zero_copy_only=False)
                )
                occurrences = batch["occurrences"].to_numpy()[valid_indices]
                for states, (start, stop) in zip(
                    group_states,
                    pairwise(
                        [*np.searchsorted(valid_indices, starts), len(valid_indices)]
                    ),
                ):
                    if start < stop:
                        states[output] = statistic.summarise(
                            values[start:stop], occurrences[start:stop]
                        )
            pickled_states = pa.array(map(cloudpickle.dumps, group_states), pa.binary())
            yield pa.record_batch(
                {
                    **{key: batch[key].take(starts) for key in keys},
                    "_states": pickled_states,
                }
            )

    def merge_states(pickled_states: Sequence[bytes]) -> dict:
        states = {}
        for payload in pickled_states:
            for output, state in pickle.loads(payload).items():
                states[output] = (
                    outputs[output][1].merge(states[output], state)
                    if output in states
                    else state
                )
        return states

    def build_result_batch(
        batch: pa.RecordBatch, starts: np.ndarray, group_states: list[dict]
    ) -> pa.RecordBatch:
        results = {
            name: pa.array(
                [
                    statistic.finish(states[name]) if name in states else None
                    for states in group_states
                ],
                arrow_types[name],
            )
            for name, (_, statistic) in outputs.items()
        }
        return pa.record_batch(
            {**{key: batch[key].take(starts) for key in keys}, **results}
        )

    def finalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A batch's last key may continue in the next batch, so carry its merged state over as a single row.
        carryover = []
        for input_batch in batches:
            batch = pa.concat_batches([*carryover, input_batch])
            starts, pickled_states = (
                _group_starts(batch, keys),
                batch["_states"].to_pylist(),
            )
            group_states = [
                merge_states(pickled_states[start:stop])
                for start, stop in pairwise([*starts, len(pickled_states)])
            ]
            yield build_result_batch(batch, starts[:-1], group_states[:-1])
            last_states = pa.array(
                [cloudpickle.dumps(group_states[-1])], batch["_states"].type
            )
            carryover = [
                pa.record_batch(
                    [*(batch[key][-1:] for key in keys), last_states], batch.schema
                )
            ]
        for batch in carryover:
            yield build_result_batch(
                batch, np.arange(1), [merge_states(batch["_states"].to_pylist())]
            )

    sort_cols = [*keys, *dict.fromkeys(column for column, _ in outputs.values())]
    sorted_df = (
        counts_df.select(*sort_cols, "occurrences")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    states_df = sorted_df.mapInArrow(
        build_partial_states, ", ".join([*key_schema, "_states binary"])
    )
    indexed_df = states_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    shuffled_df = (
        indexed_df.repartition(*keys) if keys else indexed_df.repartition(1)
    ).sortWithinPartitions(*keys, "_place")
    result_schema = [
        f"{quoted(output)} {statistic.result_type}"
        for output, (_, statistic) in outputs.items()
    ]
    return shuffled_df.drop("_place").mapInArrow(
        finalise_partition, ", ".join([*key_schema, *result_schema])
    )
