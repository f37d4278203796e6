"""Custom Python card statistics that run alongside the built-in ones. The three defined here also serve as examples."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.aggregate import AggSpec, aggregate
from tabfold.operators.matrices import register_module_by_value
from tabfold.operators.python_statistics import PythonStatistic
from tabfold.plans.features.purchase_rows import clean_purchases, read_all_purchases
from tabfold.plans.registry import job

register_module_by_value(__name__)

# State: (most frequent value, its count). Values are sorted ascending, so ties resolve to the smallest.
MODE = PythonStatistic(
    "mode",
    summarise=lambda values, counts: (
        values[counts.argmax()].item(),
        int(counts.max()),
    ),
    merge=lambda left, right: right if right[1] > left[1] else left,
    finish=lambda state: state[0],
)

# State: (row count, sum of n * ln(n) over the value counts).
ENTROPY = PythonStatistic(
    "entropy",
    summarise=lambda values, counts: (
        int(counts.sum()),
        float(counts @ np.log(counts)),
    ),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda state: max(math.log(state[0]) - state[1] / state[0], 0.0),
)


def _summarise_day_gaps(
    moments: np.ndarray, counts: np.ndarray
) -> tuple[int, int, int]:
    days = moments.astype("datetime64[D]").astype(np.int64)
    return int(days[0]), int(days[-1]), int(np.diff(days).max(initial=0))


# State: (first day, last day, longest gap in days between consecutive values).
LONGEST_GAP = PythonStatistic(
    "longest_gap",
    summarise=_summarise_day_gaps,
    merge=lambda left, right: (
        left[0],
        right[1],
        max(left[2], right[0] - left[1], right[2]),
    ),
    finish=lambda state: state[2] or None,
    result_type="bigint",
)

CUSTOM_STATISTICS_SPEC = AggSpec(
    {
        "card_id": ["size"],
        "purchase_amount": ["mean", "var", MODE],
        "merchant_id": [ENTROPY],
        "purchase_date": [LONGEST_GAP],
    }
)


@job
def card_caller_statistics(
    spark: SparkSession, data_dir: str, spec: AggSpec = CUSTOM_STATISTICS_SPEC
) -> DataFrame:
    """Aggregate cleaned purchases by period and card using built-in and user-defined Python statistics.

    The default Python statistics are the amount mode, merchant entropy and longest gap in days between purchases.
    """
    return aggregate(
        clean_purchases(read_all_purchases(spark, data_dir)),
        ["source", "card_id"],
        spec,
    )
