"""Card-merchant totals and card totals, bucketed by card so that later joins on it need no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.reshape import agg_exprs, union_all
from tabfold.plans.features.purchase_rows import PERIODS, Period, clean_purchases
from tabfold.plans.registry import job
from tabfold.session import concurrently
from tabfold.sources.buckets import BucketedTables
from tabfold.sources.tables import CARD_TABLES, read_cards
from tabfold.sources.versions import job_folder


def pair_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate ``visits`` and ``spend`` per card and merchant."""
    aggs = {"visits": "count(1)", "spend": "coalesce(sum(purchase_amount), 0)"}
    return agg_exprs(clean_purchases(purchases).groupBy("card_id", "merchant_id"), aggs)


def card_totals(cards: DataFrame, period_pairs: Sequence[DataFrame]) -> DataFrame:
    """Return the label and per-period purchase counts of every card found in ``cards`` or ``period_pairs``."""
    df = cards.select("card_id", "split", "target")
    for period, pairs in zip(PERIODS, period_pairs, strict=True):
        df = df.join(
            agg_exprs(pairs.groupBy("card_id"), {f"{period.name}_rows": "sum(visits)"}),
            "card_id",
            "full",
        )
    return df


def join_pairs_with_cards(tables: BucketedTables) -> DataFrame:
    """Return each stored pair with both periods' totals, their shares of the card's purchases, and the card's label.

    The periods are aligned with a union and group-by, which can reuse the bucketing by card. A join on card and
    merchant would shuffle, unless the session allows co-partitioning on a subset of the join keys.
    """
    metric_cols = [
        f"{period.name}_{metric}"
        for period in PERIODS
        for metric in ("visits", "spend")
    ]
    # A union preserves bucketing only if its inputs' bucket keys match, which for two tables requires renaming them.
    period_dfs = (
        tables.read(f"{name}_pairs").toDF(
            "card", "merchant_id", f"{name}_visits", f"{name}_spend"
        )
        for name in (period.name for period in PERIODS)
    )
    aligned = agg_exprs(
        union_all(period_dfs).groupBy("card", "merchant_id"),
        {c: f"max({c})" for c in metric_cols},
    )
    pairs = aligned.withColumnRenamed("card", "card_id")
    output_exprs = ["card_id", "merchant_id", "split", "target"]
    for name in (period.name for period in PERIODS):
        output_exprs += [
            f"{name}_visits",
            f"{name}_spend",
            f"{name}_visits / {name}_rows AS {name}_share",
        ]
    return pairs.join(tables.read("cards").hint("merge"), "card_id").selectExpr(
        *output_exprs
    )


@job
def stored_pair_card_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the pair totals and card totals with the same bucketing by card, then join the stored tables.

    Purchases are aggregated to pairs before bucketing, which limits skew to one row per merchant for any card.
    """
    folder = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    tables = BucketedTables.open(spark, f"{folder}/by_card", "card_id", buckets)

    def load_or_build_pairs(period: Period) -> DataFrame:
        return tables.stored(
            f"{period.name}_pairs", lambda: pair_totals(period.read(spark, data_dir))
        )

    period_pairs = concurrently(
        spark, [partial(load_or_build_pairs, period) for period in PERIODS]
    )
    tables.stored(
        "cards", lambda: card_totals(read_cards(spark, data_dir), period_pairs)
    )
    return join_pairs_with_cards(tables)
