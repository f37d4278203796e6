"""Merchant features and their per-card aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import array_of
from tabfold.functions.numeric import finite, ratio, recode_values
from tabfold.operators.aggregate import aggregate_melted, pooled_moments
from tabfold.operators.encoding import Indicator, fit_indicators, indicator_columns
from tabfold.operators.reshape import with_columns, agg_exprs, alias_exprs
from tabfold.operators.skew import HotKeySplitter, Lookup
from tabfold.plans.features.purchase_rows import (
    FILL_VALUES,
    FLAG_CODES,
    clean_purchases,
    read_all_purchases,
)
from tabfold.plans.registry import job
from tabfold.session import concurrently, shuffle_partitions
from tabfold.sources.tables import read_table

PREFIX = "merchant_org_"

# Ordinal codes for the size bands, from the largest merchants to the smallest.
BAND_CODES = {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4}

_BAND_COLUMNS = ("most_recent_sales_range", "most_recent_purchases_range")
_FLAG_EXPRS = {
    f"{PREFIX}{name}": recode_values(name, FLAG_CODES)
    for name in ("category_1", "category_4")
}


def _sales_feature_exprs() -> dict[str, str]:
    exprs = {}
    for months in (3, 6, 12):
        sales_col = f"avg_sales_lag{months}"
        purchases_col = f"avg_purchases_lag{months}"
        exprs[f"{PREFIX}{sales_col}"] = finite(sales_col)
        exprs[f"{PREFIX}{purchases_col}"] = finite(purchases_col)
        exprs[f"{PREFIX}{sales_col}ratio"] = ratio(
            finite(sales_col), finite(purchases_col)
        )
    return exprs


def clean_merchants(merchants: DataFrame) -> DataFrame:
    """Convert each merchant row to numeric features, without deduplicating merchants."""
    bands = {
        f"{PREFIX}{name}": recode_values(name, BAND_CODES) for name in _BAND_COLUMNS
    }
    region = {f"{PREFIX}category_2": finite("category_2")}
    return merchants.selectExpr(
        "merchant_id",
        *alias_exprs(_FLAG_EXPRS | bands | region | _sales_feature_exprs()),
    )


def onehot_merchants(merchants: DataFrame) -> tuple[DataFrame, list[Indicator]]:
    """Return the merchant features, with one-hot size band and region columns first, and the fitted indicators."""
    df = with_columns(
        merchants, {"category_2": f"{finite('category_2')} - category_2 % 1"}
    )
    indicators = fit_indicators(df, [*_BAND_COLUMNS, "category_2"])
    onehot_exprs = {
        PREFIX + name: expr for name, expr in indicator_columns(indicators).items()
    }
    return (
        df.selectExpr(
            "merchant_id",
            *alias_exprs(onehot_exprs | _FLAG_EXPRS | _sales_feature_exprs()),
        ),
        indicators,
    )


def join_merchant_listings(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Repeat each raw purchase once per matching merchant row, keeping unmatched purchases as a left join would."""
    duplicates = Lookup.of(merchants.groupBy("merchant_id").count().where("count > 1"))
    with_counts = duplicates.attach_to(
        purchases.fillna(FILL_VALUES["merchant_id"], "merchant_id"), ["merchant_id"]
    )
    return with_counts.selectExpr(
        "*", "explode(sequence(1L, coalesce(count, 1)))"
    ).select(purchases.columns)


def merchant_profile(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute each merchant feature's mean and standard deviation per period and card over all purchase-listing pairs.

    ``merchants`` holds ``merchant_id`` followed by the features. The pairs are never materialised: purchases are
    pre-aggregated to visit counts and listings to moments, so repeat visits and duplicate listings cause no fan-out.
    """
    feature_cols = merchants.columns[1:]
    moments = {"listings": "count(1)"}
    for name in feature_cols:
        moments |= {
            f"{name}_count": f"count({name})",
            name: f"avg({name})",
            f"{name}_variance": f"var_pop({name})",
        }
    merchant_stats = agg_exprs(merchants.groupBy("merchant_id"), moments)
    fit_fns = [
        partial(Lookup.of, merchant_stats),
        partial(HotKeySplitter.of, purchases, "card_id"),
    ]
    lookup, splitter = concurrently(purchases.sparkSession, fit_fns)

    def build_profile(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{i}, visits * {c}_count, {c}, {c}_variance"
            for i, c in enumerate(feature_cols)
        )
        melted = df.selectExpr(
            *("source", "card_id", "visits * coalesce(listings, 1) AS pairings"),
            f"stack({len(feature_cols)}, {stack_args}) AS (column_no, weight, part_mean, part_variance)",
        )
        pooled = pooled_moments("weight", "part_mean", "part_variance")
        cards = aggregate_melted(
            melted,
            ["source", "card_id"],
            {"pairings": "sum(pairings)", **pooled},
            "figures",
        )
        output_exprs = {
            f"{c}_{stat}": f"figures[{i}].{stat}"
            for i, c in enumerate(feature_cols)
            for stat in pooled
        }
        return cards.selectExpr(
            "source",
            "card_id",
            "figures[0].pairings AS paired_rows",
            *alias_exprs(output_exprs),
        )

    def count_visits(df: DataFrame) -> DataFrame:
        return agg_exprs(
            df.groupBy("source", "card_id", "merchant_id"), {"visits": "count(1)"}
        )

    cleaned = clean_purchases(purchases)
    needs_split = (splitter.tasks or 0) > shuffle_partitions(purchases.sparkSession)
    visits = (
        splitter.run(count_visits, cleaned) if needs_split else count_visits(cleaned)
    )
    return splitter.run(
        build_profile,
        lookup.attach_to(
            visits, ["merchant_id"], sampled=cleaned, tasks=splitter.tasks
        ),
    )


@job
def merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric merchant features: encoded flags and size bands, and sales per purchase over 3, 6 and 12 months."""
    return clean_merchants(read_table(spark, data_dir, "merchants"))


@job
def merchant_features_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build merchant features with a one-hot array for size bands and region, labelled in the column metadata."""
    features, indicators = onehot_merchants(read_table(spark, data_dir, "merchants"))
    onehot_cols = features.columns[1 : 1 + len(indicators)]
    other_cols = features.columns[1 + len(indicators) :]
    packed = features.selectExpr(
        "merchant_id", f"{array_of(onehot_cols, 'int')} AS indicators", *other_cols
    )
    return packed.withMetadata(
        "indicators", {"names": [indicator.label for indicator in indicators]}
    )


@job
def card_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the merchant features per card and period."""
    merchants = clean_merchants(read_table(spark, data_dir, "merchants"))
    return merchant_profile(read_all_purchases(spark, data_dir), merchants)
