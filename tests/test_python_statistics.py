"""Tests for Python-defined statistics combined with built-in aggregations, using synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from tabfold.operators.aggregate import AggSpec, aggregate
from tabfold.operators.python_statistics import PythonStatistic
from tabfold.plans.features.caller_statistics import ENTROPY, LONGEST_GAP, MODE
from tests.comparing import assert_same_rows

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_parts(spark):
    for conf_key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(conf_key, value)
    yield
    for conf_key in SMALL_BATCH_CONF:
        spark.conf.unset(conf_key)


@pytest.fixture
def rows(spark):
    """Return a DataFrame where key 0 has a third of the rows, key 1 is replaced by null, and x is null for key 2."""
    key_expr = "IF(id % 3 = 0, 0, nullif(id % 40, 1))"
    x_expr = "IF(key <=> 2, NULL, pmod(hash(id), 500) / 4)"
    ts_expr = "timestampadd(HOUR, pmod(hash(id, 1), 9000), TIMESTAMP_NTZ '1969-06-01')"
    return spark.range(0, 3000, 1, 5).selectExpr(
        f"{key_expr} AS key", f"{x_expr} AS x", f"{ts_expr} AS moment"
    )


def test_mixed_python_and_builtin_statistics_match_pandas(rows, small_parts):
    def compute_expected_row(key, group):
        x = group.x.dropna()
        proportions = group.x.value_counts(normalize=True)
        x_stats = (
            [x.mean(), x.mode()[0], -(proportions * np.log(proportions)).sum()]
            if len(x)
            else [None] * 3
        )
        max_gap_days = group.moment.dt.normalize().sort_values().diff().max().days
        return None if pd.isna(key) else int(key), *x_stats, x.nunique(), max_gap_days

    spec = AggSpec({"x": ["mean", MODE, ENTROPY, "nunique"], "moment": [LONGEST_GAP]})
    expected = [
        compute_expected_row(*group)
        for group in rows.toPandas().groupby("key", dropna=False)
    ]
    assert_same_rows(aggregate(rows, ["key"], spec).collect(), expected)
    assert aggregate(rows.limit(0), ["key"], spec).collect() == []


def test_hot_key_is_aggregated_across_tasks_and_merged_in_order(rows, small_parts):
    def summarise(values, counts):
        return [[float(TaskContext.get().partitionId()), *values.tolist()]]

    runs = PythonStatistic(
        "runs",
        summarise,
        lambda lower, upper: lower + upper,
        result_type="array<array<double>>",
    )
    hot_key_runs = dict(aggregate(rows, ["key"], AggSpec({"x": [runs]})).collect())[0]
    assert len({partition_id for partition_id, *_ in hot_key_runs}) > 1
    assert [value for _, *values in hot_key_runs for value in values] == sorted(
        rows.where("key = 0").toPandas().x.unique()
    )
