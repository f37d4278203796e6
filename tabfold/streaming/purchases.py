"""Streaming purchase features. No watermark is set, so late or misdated purchases are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.aggregate import AggSpec, aggregate
from tabfold.operators.reshape import with_columns, agg_exprs, union_all
from tabfold.operators.skew import Lookup
from tabfold.plans.features.card_merchant import lifetime_value
from tabfold.plans.features.merchants import PREFIX, clean_merchants
from tabfold.plans.features.purchase_rows import (
    HIST,
    NEW,
    PERIODS,
    clean_purchases,
    add_purchase_features,
)
from tabfold.plans.registry import job
from tabfold.sources.keyed_table import KeyedTable
from tabfold.sources.tables import read_table
from tabfold.streaming.plumbing import (
    BATCH_BYTES,
    append_stream,
    apply_updates,
    read_table_stream,
    stream_folder,
    upsert_batch,
    upsert_stream,
)

RUNNING_SPEC = AggSpec(
    {
        "card_id": ("size",),
        "purchase_amount": ("sum", "min", "max", "mean", "var"),
        "installments": ("sum", "max"),
        "authorized_flag": ("mean",),
        "month_diff": ("mean",),
        "purchase_date": ("min", "max"),
    }
)
ROLLUP_SPEC = AggSpec(
    {
        "merchant_id": ("size",),
        "visits": ("mean", "max", "std"),
        "spend": ("mean", "std"),
    }
)


def enrich_purchases(
    purchases: DataFrame, merchants: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Clean purchases, add the main row-level features and join merchants, yielding a row per merchant record.

    ``seen`` is a static purchases table, sampled to detect skewed merchant keys that must be split across tasks.
    """
    merchant_features_df = clean_merchants(merchants).selectExpr(
        "merchant_id",
        f"{PREFIX}most_recent_sales_range AS merchant_sales_range",
        f"{PREFIX}avg_sales_lag3ratio AS merchant_sales_ratio",
    )
    purchase_cols = [
        "card_id",
        "merchant_id",
        "purchase_date",
        "purchase_amount",
        "installments",
    ]
    purchase_cols += ["price", "month_diff", "duration"]
    purchase_features_df = add_purchase_features(clean_purchases(purchases))
    sample_df = None if seen is None else clean_purchases(seen)
    enriched_df = Lookup.of(merchant_features_df).attach_to(
        purchase_features_df, ["merchant_id"], sampled=sample_df
    )
    return enriched_df.selectExpr(*purchase_cols, *merchant_features_df.columns[1:])


def running_card_statistics(purchases: DataFrame) -> DataFrame:
    """Compute the per-card statistics that can be updated incrementally with constant state per card."""
    card_stats_df = aggregate(
        add_purchase_features(clean_purchases(purchases)), ["card_id"], RUNNING_SPEC
    )
    return with_columns(card_stats_df, {"clv": lifetime_value("card_id_size")})


def roll_up_stream(purchases: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Maintain visits and spend per key and merchant, roll them up per key and return the rollup table.

    The first aggregation level is held in streaming state. After each micro-batch, the rollup is recomputed from the
    stored first level for the affected keys, reading only the files that cover those keys.
    """
    spark = purchases.sparkSession
    pairs_table = KeyedTable(
        spark, f"{folder}/pairs", [*keys, "merchant_id"], find_by=keys
    )
    rollup_table = KeyedTable(spark, f"{folder}/table", keys)

    def process_batch(changes: DataFrame, batch: int) -> None:
        upsert_batch(pairs_table, changes, batch)
        affected_df = pairs_table.read(pairs_table.changed_by(batch))
        rollup_df = aggregate(affected_df, keys, ROLLUP_SPEC).withColumnRenamed(
            "merchant_id_size", "merchant_count"
        )
        rollup_table.upsert(rollup_df, batch)

    aggs = {"visits": "count(1)", "spend": "coalesce(sum(purchase_amount), 0)"}
    merchant_totals_df = agg_exprs(
        clean_purchases(purchases).groupBy(*pairs_table.keys), aggs
    )
    apply_updates(merchant_totals_df, process_batch, folder)
    return rollup_table.read()


@job
def stream_txn_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean new purchases as they arrive, add row and merchant features, and append them to a table exactly once.

    Merchant features reflect the merchants table at processing time and are not updated afterwards.
    """
    folder = (
        f"{stream_folder(spark, data_dir, output_dir, [NEW.table])}/enriched_purchases"
    )
    purchases = NEW.mark(
        read_table_stream(spark, data_dir, NEW.table, folder, batch_bytes)
    )
    merchants = read_table(spark, data_dir, "merchants")
    return append_stream(
        enrich_purchases(purchases, merchants, seen=NEW.read(spark, data_dir)), folder
    )


@job
def stream_card_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream historical purchases and upsert per-card statistics into a keyed table."""
    folder = (
        f"{stream_folder(spark, data_dir, output_dir, [HIST.table])}/card_statistics"
    )
    purchases = HIST.mark(
        read_table_stream(spark, data_dir, HIST.table, folder, batch_bytes)
    )
    return upsert_stream(running_card_statistics(purchases), ["card_id"], folder)


@job
def stream_card_merchant_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream purchases from both periods, maintaining card-merchant totals and their per-card rollup."""
    folder = f"{stream_folder(spark, data_dir, output_dir, [HIST.table, NEW.table])}/merchant_rollup"
    streams = (
        period.mark(
            read_table_stream(spark, data_dir, period.table, folder, batch_bytes)
        )
        for period in PERIODS
    )
    return roll_up_stream(union_all(streams), ["source", "card_id"], folder)
