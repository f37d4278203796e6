"""Additional per-card purchase aggregates that are not part of the feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.functions.numeric import recode_values
from tabfold.operators.aggregate import AggSpec, StatisticLike, aggregate
from tabfold.operators.encoding import melt_categories, expand_indicators
from tabfold.operators.reshape import with_columns, agg_exprs, union_all
from tabfold.plans.features.purchase_rows import (
    HIST,
    clean_purchases,
    add_purchase_features,
    apply_per_card,
    read_all_purchases,
)
from tabfold.plans.registry import job
from tabfold.sources.storage import reliable_checkpoint
from tabfold.sources.tables import read_cards

# Maps the values of each flag column to subset names.
SUBSETS = {
    "authorized_flag": {"Y": "authorize", "N": "no_authorize"},
    "category_1": {"Y": "category_1_Y", "N": "category_1_N"},
}
SUBSET_SPEC = AggSpec(
    {
        "card_id": ("size",),
        "purchase_amount": ("sum", "max", "min", "mean", "var", "skew"),
        "installments": ("sum", "max", "mean", "var", "skew"),
        "month_lag": ("max", "min", "mean", "var", "skew"),
        "purchase_date": ("min", "max"),
    }
)


def span(column: Column) -> Column:
    """Return the range (max - min) of a column, as a statistic defined by a function."""
    return F.max(column) - F.min(column)


DEFAULT_SPEC = AggSpec(
    {
        "card_id": ("size", "nunique"),
        "purchase_amount": ("sum", "mean", "std", "skew", span),
        "installments": ("mean", "max", "mode"),
        "weekend": ("mean",),
    }
)


@job
def card_subset_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each card's approved, declined and category-flagged historical purchases separately in one pass."""
    subset_exprs = ", ".join(
        recode_values(column, subsets) for column, subsets in SUBSETS.items()
    )

    def aggregate_subsets(purchases: DataFrame) -> DataFrame:
        exploded = clean_purchases(purchases).selectExpr(
            "*", f"explode(array({subset_exprs})) AS subset"
        )
        return aggregate(
            exploded.where("subset IS NOT NULL"), ["card_id", "subset"], SUBSET_SPEC
        )

    return apply_per_card(HIST.read(spark, data_dir), aggregate_subsets)


@job
def card_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's most frequent merchant, subsector, merchant category and payment plan, with their counts.

    Ties resolve to the smallest value.
    """
    columns = ("merchant_id", "subsector_id", "merchant_category_id", "category_3")
    spec = AggSpec(dict.fromkeys(columns, ("mode", "mode_count")))
    return apply_per_card(
        HIST.read(spark, data_dir),
        lambda purchases: aggregate(purchases, ["card_id"], spec),
    )


@job
def card_indicator_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each card's historical purchases per string category value, including null."""
    columns = ["authorized_flag", "category_1", "category_3"]
    melted = melt_categories(
        HIST.read(spark, data_dir).fillna("nan", columns), columns, "card_id"
    )
    counts = reliable_checkpoint(
        melted.groupBy("card_id", "column_name", "held").count()
    )
    totals = agg_exprs(counts.groupBy("card_id", "column_name"), {"size": "sum(count)"})
    vocabulary = counts.selectExpr(
        "column_name", "explode(array(held, column_name || '_nan')) AS held"
    )
    observed = counts.selectExpr("card_id", "held AS indicator", "count AS purchases")
    dense_counts = (
        expand_indicators(totals, vocabulary)
        .join(observed, ["card_id", "indicator"], "left")
        .fillna(0, "purchases")
    )
    return dense_counts.selectExpr(
        "card_id", "indicator", "purchases", "purchases / size AS share"
    )


@job
def custom_aggregation_spec(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("source", "merchant_id"),
    entries: Sequence[Mapping[str, Sequence[StatisticLike]]] = (DEFAULT_SPEC,),
) -> DataFrame:
    """Aggregate purchases and their row-level features by any keys. Later entries override earlier ones per column.

    Statistics are computed on cleaned values. Grouping keys that are input columns keep their raw values, including
    null, so every purchase belongs to exactly one group.
    """
    spec = AggSpec(
        {
            column: statistics
            for entry in entries
            for column, statistics in entry.items()
        }
    )
    purchases = read_all_purchases(spark, data_dir)
    raw_aliases = {key: f"raw_{key}" for key in keys if key in purchases.columns}
    enriched = add_purchase_features(
        clean_purchases(
            with_columns(purchases, {alias: key for key, alias in raw_aliases.items()})
        )
    )
    return aggregate(enriched, [raw_aliases.get(key, key) for key in keys], spec).toDF(
        *keys, *spec.outputs
    )


@job
def card_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage for all cards, showing which lack historical purchases, new purchases or a train/test record."""
    pair_counts = agg_exprs(
        read_all_purchases(spark, data_dir).groupBy("card_id", "merchant_id"),
        {"hist": "count_if(source = 'hist')", "new": "count_if(source = 'new')"},
    )
    cards = read_cards(spark, data_dir).selectExpr(
        "card_id", "split", "0L AS hist", "0L AS new"
    )
    return agg_exprs(
        union_all([pair_counts, cards]).groupBy("card_id"),
        {
            "in_train": "count_if(split = 'train') > 0",
            "in_test": "count_if(split = 'test') > 0",
            "hist_rows": "sum(hist)",
            "new_rows": "sum(new)",
            "no_new_data": "sum(new) = 0",
            "shared_merchants": "count(IF(new > 0 AND hist > 0, merchant_id, NULL))",
            "new_only_merchants": "count(IF(new > 0 AND hist = 0, merchant_id, NULL))",
        },
    )


@job
def approx_card_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's distinct merchant, category and subsector counts with one shuffle and bounded memory.

    A theta sketch keeps the 4,096 smallest hashes. It is small and exact for typical cards, has about 1.6% error for
    the highest-cardinality cards, and is unaffected by row order or duplicates.
    """

    def approx_distinct_expr(column: str, condition: str = "TRUE") -> str:
        hash_expr = (
            f"IF({condition} AND {column} IS NOT NULL, xxhash64({column}), NULL)"
        )
        return f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, 12))"

    return agg_exprs(
        read_all_purchases(spark, data_dir).groupBy("card_id"),
        {
            "purchases": "count(1)",
            "hist_merchants": approx_distinct_expr("merchant_id", "source = 'hist'"),
            "new_merchants": approx_distinct_expr("merchant_id", "source = 'new'"),
            "all_merchants": approx_distinct_expr("merchant_id"),
            "all_categories": approx_distinct_expr("merchant_category_id"),
            "all_subsectors": approx_distinct_expr("subsector_id"),
        },
    )
