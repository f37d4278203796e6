"""The task count of per-key operations scales with table size. Uses synthetic keys."""

import pytest

from tabfold.operators import skew
from tabfold.operators.skew import HotKeySplitter
from tabfold.plans.features.merchants import merchant_profile
from tests.comparing import assert_same_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 500)


@pytest.mark.parametrize("size", [4000, 24_000])
def test_rows_per_task_stay_bounded_as_table_grows(spark, small_tasks, size):
    df = spark.range(size).selectExpr("id div 4 AS key", "id")
    for branching in (None, df):
        partitioned_df = HotKeySplitter.of(df, "key").run(
            lambda subset_df: subset_df, df, branching=branching
        )
        partition_sizes = (
            partitioned_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
        assert sum(partition_sizes) == size and max(partition_sizes) < 750


def test_keys_exceeding_task_size_are_detected_as_hot(spark, small_tasks):
    df = spark.range(24_000).selectExpr("IF(id < 20000, id div 1000, id) AS key")
    assert len(HotKeySplitter.of(df, "key").hot) == 20


def test_merchant_profile_does_not_use_default_shuffle_partitions(
    spark, no_broadcast, request
):
    value_exprs = (
        "1D AS purchase_amount",
        "1L AS installments",
        "1D AS category_2",
        "'A' AS category_3",
    )
    key_exprs = (
        "'hist' AS source",
        "string(id div 4) AS card_id",
        "string(id % 900) AS merchant_id",
    )
    purchases = spark.range(8000).selectExpr(*key_exprs, *value_exprs)
    merchants = spark.range(1000).selectExpr(
        "string(id % 800) AS merchant_id", "double(id) AS sales"
    )
    expected = merchant_profile(purchases, merchants).collect()
    request.getfixturevalue("small_tasks")
    profile = merchant_profile(purchases, merchants)
    assert (
        "ENSURE_REQUIREMENTS"
        not in profile._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(profile.collect(), expected)
