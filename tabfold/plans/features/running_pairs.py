"""Card-merchant totals, updated incrementally per batch and readable as of any batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.reshape import agg_exprs, union_all
from tabfold.plans.features.purchase_rows import PERIODS, clean_purchases
from tabfold.plans.profiling.deliveries import delivery_readers
from tabfold.plans.registry import job
from tabfold.sources.buckets import BucketedTables, BucketedTotals
from tabfold.sources.versions import job_folder

_PAIR_MERGE_AGGS = {
    "visits": "sum",
    "spend": "sum",
    "first_date": "min",
    "last_date": "max",
}

# Loyalty metrics over a card's pair totals. Most cannot be updated incrementally from card-level aggregates alone.
_LOYALTY_AGGS = {
    "merchants": "count(1)",
    "repeat_merchants": "count_if(visits > 1)",
    "purchases": "sum(visits)",
    "amount": "coalesce(sum(spend), 0)",
    "top_merchant_share": "max(visits) / sum(visits)",
    "longest_tie_days": "max(timestampdiff(MICROSECOND, first_date, last_date) div 86400000000)",
}


def _visits(read: Callable[[], DataFrame]) -> DataFrame:
    exprs = [
        "1L AS visits",
        "purchase_amount AS spend",
        "purchase_date AS first_date",
        "purchase_date AS last_date",
    ]
    return clean_purchases(read()).selectExpr("card_id", "merchant_id", *exprs)


def card_loyalty(pairs: DataFrame) -> DataFrame:
    """Aggregate card-merchant totals into merchant counts and loyalty metrics per card."""
    return agg_exprs(pairs.groupBy("card_id"), _LOYALTY_AGGS)


@job
def card_loyalty_by_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge four purchase batches into the stored pair totals and snapshot the cards' loyalty metrics after each.

    Snapshots exclude later batches, so they are point-in-time correct for training. Only the incoming batch's pairs
    are shuffled; the merge and the per-card aggregation run within each bucket.
    """
    folder = job_folder(
        spark, data_dir, output_dir, [period.table for period in PERIODS]
    )
    tables = BucketedTables.open(spark, f"{folder}/running_pairs", "card_id", buckets)
    totals = BucketedTotals(tables, ["merchant_id"], _PAIR_MERGE_AGGS)
    snapshots = []
    for batch_id, read in enumerate(delivery_readers(spark, data_dir)):
        totals.add(batch_id, partial(_visits, read))
        snapshots.append(
            card_loyalty(totals.as_of(batch_id)).selectExpr(
                f"{batch_id} AS delivery", "*"
            )
        )
    return union_all(snapshots)
