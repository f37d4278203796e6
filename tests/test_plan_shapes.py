"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tabfold.operators import skew
from tabfold.plans.features.card_merchant import (
    card_merchant_aggregates,
    compare_periods,
)
from tabfold.plans.features.card_summaries import card_modes, card_subset_aggregates
from tabfold.plans.features.feature_table import build_feature_table
from tabfold.plans.features.purchase_rows import (
    read_all_purchases,
    txn_amount_average_rank,
    txn_category_stats,
    txn_row_features,
)
from tabfold.plans.preparation.wide_matrices import approx_rank_gauss, swap_noise
from tabfold.plans.profiling.drift import binned_drift_auc
from tabfold.session import create_local_df
from tabfold.sources.tables import read_cards
from tabfold.streaming.predictions import score_contributions
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job", [txn_row_features, txn_category_stats, approx_rank_gauss]
)
def test_row_wise_jobs_do_not_shuffle(spark, odd_dir, plan_of, job):
    assert count_shuffles(plan_of(job(spark, odd_dir))) == 0


def compared_periods(spark, folder):
    return compare_periods(read_all_purchases(spark, folder))


@pytest.mark.parametrize(
    "job",
    [
        card_merchant_aggregates,
        compared_periods,
        card_modes,
        card_subset_aggregates,
        swap_noise,
    ],
)
def test_all_grouping_levels_share_one_shuffle(spark, odd_dir, plan_of, job):
    assert count_shuffles(plan_of(job(spark, odd_dir))) == 1


@pytest.mark.parametrize("hot_card", [False, True])
def test_feature_table_scans_and_shuffles_purchases_once(
    spark, odd_dir, monkeypatch, hot_card
):
    """A hot card needs one extra scan before this plan runs, to materialize its rows for all branches of the plan."""
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", float(hot_card))
    features_df = build_feature_table(
        read_cards(spark, odd_dir), read_all_purchases(spark, odd_dir)
    )
    features_df.collect()
    plan = features_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^]]*purchase_date", plan)) == 2
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_COL", plan)) == 2
    assert ("ENSURE_REQUIREMENTS" in plan) == hot_card
    assert "Expand" not in plan and "Python" not in plan


def test_small_prediction_batch_does_not_shuffle_labels(spark, plan_of):
    labels_df = spark.range(10**10).selectExpr(
        "string(id) AS card_id", "double(id) AS target"
    )
    batch_df = create_local_df(
        spark, [("run", "7", 1.0)], "datapath string, card_id string, value double"
    )
    assert count_shuffles(plan_of(score_contributions(batch_df, labels_df))) == 0


def test_scans_prune_unused_columns(spark, odd_dir, plan_of):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(txn_amount_average_rank(spark, odd_dir))
    )
    assert (
        read_schema
        == "card_id:string,purchase_date:timestamp_ntz,purchase_amount:double"
    )


@pytest.mark.parametrize(
    "job", [txn_amount_average_rank, txn_category_stats, binned_drift_auc]
)
def test_no_forced_broadcast_single_partition_or_cartesian_product(
    spark, odd_dir, plan_of, no_broadcast, job
):
    assert not re.search(
        "Broadcast|SinglePartition|Cartesian", plan_of(job(spark, odd_dir))
    )


@pytest.mark.parametrize("job", [txn_amount_average_rank, swap_noise, binned_drift_auc])
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result_df.collect(), expected)
