"""Classify streaming purchases as repeat visits, first visits to a merchant or purchases by unknown cards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.operators.skew import Lookup
from tabfold.plans.features.purchase_rows import HIST, NEW, clean_purchases
from tabfold.plans.registry import job
from tabfold.sources.ranged_table import ROWS_PER_FILE, RangePartitionedTable
from tabfold.sources.storage import reliable_checkpoint
from tabfold.streaming.plumbing import (
    BATCH_BYTES,
    append_batches,
    read_table_stream,
    stream_folder,
)

_PAIR_KEYS = ["card_id", "merchant_id"]
_STATUS_EXPR = "CASE WHEN hist_visits > 0 THEN 'known_pair' WHEN known_card THEN 'new_merchant' ELSE 'new_card' END"


def known_pairs(history_df: DataFrame) -> DataFrame:
    """Return the purchase count and latest purchase date for each card-merchant pair."""
    aggs = {"hist_visits": "count(1)", "hist_last_date": "max(purchase_date)"}
    return agg_exprs(clean_purchases(history_df).groupBy(*_PAIR_KEYS), aggs)


def screen_purchases(pairs: RangePartitionedTable, purchases: DataFrame) -> DataFrame:
    """Return each purchase with its ``status`` and card-merchant history, reading only the pairs for these cards."""
    batch_df = reliable_checkpoint(
        clean_purchases(purchases).select(*_PAIR_KEYS, "purchase_date")
    )
    pair_lookup = Lookup.of(pairs.rows_of(batch_df))
    card_lookup = Lookup(
        pair_lookup.table.selectExpr("card_id", "TRUE AS known_card").distinct(),
        pair_lookup.small,
    )
    joined_df = card_lookup.attach_to(
        pair_lookup.attach_to(batch_df, _PAIR_KEYS), ["card_id"], sampled=batch_df
    )
    screened_df = with_columns(
        joined_df, {"status": _STATUS_EXPR, "hist_visits": "coalesce(hist_visits, 0)"}
    )
    return screened_df.select(
        *batch_df.columns, "status", "hist_visits", "hist_last_date"
    )


@job
def stream_known_pair_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Label each incoming purchase as ``known_pair``, ``new_merchant`` or ``new_card`` and append it exactly once.

    Historical pairs are materialized first, range-partitioned by card ID. Each micro-batch reads only the files
    covering its cards, so a smaller ``rows_per_file`` makes small batches cheaper.
    """
    folder = f"{stream_folder(spark, data_dir, output_dir, [NEW.table], [HIST.table])}/screened_purchases"
    pairs = RangePartitionedTable.stored(
        spark,
        f"{folder}/known_pairs",
        ["card_id"],
        lambda: known_pairs(HIST.read(spark, data_dir)),
        rows_per_file,
    )
    purchases = read_table_stream(spark, data_dir, NEW.table, folder, batch_bytes)
    return append_batches(purchases, partial(screen_purchases, pairs), folder)
