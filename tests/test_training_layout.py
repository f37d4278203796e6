"""Training data is partitioned by data size, regardless of the session's shuffle setting. Uses synthetic data."""

import pytest

from tabfold.learning.cross_validation import cross_validate
from tabfold.learning.estimators import BoostedTrees
from tabfold.learning.examples import FoldConfig, make_examples, num_training_partitions
from tests.comparing import assert_same_rows

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def table(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    yield spark.range(2000).selectExpr(
        "string(id) AS key", "hash(id) % 50 AS a", "int(a + id % 40 > 30) AS y"
    )
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


@pytest.mark.parametrize("method", ["dealt", "stratified", "hashed"])
def test_partition_count_depends_on_data_size_not_session_config(spark, table, method):
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, "20")
    examples = make_examples(table, "key", ["a"], "y", FoldConfig(method=method))
    assert (
        examples.rows.rdd.getNumPartitions()
        == num_training_partitions(spark, 2000, 1)
        == 2
    )
    expected_df = examples.folds.assign(
        table.selectExpr("key", "double(y) AS label"), "key"
    )
    assert_same_rows(
        examples.rows.select(expected_df.columns).collect(), expected_df.collect()
    )


def test_fold_assignment_shuffles_features_once(table):
    df = FoldConfig().assign(table.withColumnRenamed("y", "label"), "key", 2)
    assert (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(key")
        == 2
    )


def test_subsampled_trees_are_independent_of_shuffle_partitions(spark, table):
    def collect_predictions(shuffle_partitions):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, shuffle_partitions)
        examples = make_examples(table, "key", ["a"], "y", FoldConfig(2))
        return cross_validate(
            examples, BoostedTrees(max_depth=2, max_trees=2, patience=0)
        ).predictions.collect()

    assert_same_rows(collect_predictions("20"), collect_predictions("2"))
