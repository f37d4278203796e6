"""Tests that concurrent fits use no more tasks than their row count requires, using synthetic data."""

from dataclasses import replace

import pytest

from tabfold.learning.examples import TRAINING_TASKS_CONF_KEY, FoldConfig, make_examples


@pytest.fixture(scope="module")
def narrow(spark):
    df = spark.range(60_000).selectExpr("id", "id % 7 AS a", "id % 11 AS b")
    return make_examples(df, "id", ["a", "b"], "id", FoldConfig(method="hashed"))


def tasks(examples):
    return examples.labelled.rdd.getNumPartitions()


def test_task_count_scales_with_rows_unless_set_in_session_conf(spark, narrow):
    assert [
        tasks(replace(narrow, size=size).in_full_tasks()) for size in (10**6, 10**8)
    ] == [5, 7]
    spark.conf.set(TRAINING_TASKS_CONF_KEY, "7")
    try:
        assert tasks(narrow.in_full_tasks()) == 7
    finally:
        spark.conf.unset(TRAINING_TASKS_CONF_KEY)
