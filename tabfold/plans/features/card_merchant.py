"""Aggregates per card-merchant pair and their rollup into card-level features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.dates import days_between, days_until, epoch_seconds
from tabfold.functions.numeric import finite, ratio
from tabfold.operators.aggregate import STATISTICS, AggSpec, aggregate, aggregate_melted
from tabfold.operators.reshape import (
    with_columns,
    pack_column_groups,
    alias_exprs,
    pack_columns,
    spread,
)
from tabfold.plans.features.purchase_rows import (
    BASE_DATE,
    HIST,
    PERIODS,
    Period,
    clean_purchases,
    add_purchase_features,
    apply_per_card,
    read_all_purchases,
)
from tabfold.plans.registry import job
from tabfold.sources.storage import load_or_build_table
from tabfold.sources.tables import CARD_TABLES
from tabfold.sources.versions import job_folder

PAIR_KEYS = ["card_id", "merchant_id"]

# Aggregations computed per card-merchant pair.
PAIR_SPEC = AggSpec(
    {
        "purchase_amount": ("mean", "max", "min", "nunique", "sum"),
        "purchase_date": ("max", "min"),
        "authorized_flag": ("mean",),
        "month_diff": ("mean", "max", "min"),
        "duration": ("mean", "max", "min"),
        "amount_month_ratio": ("mean", "max", "min", "var"),
        "amount_month_lag_ratio": ("mean", "max", "min", "var"),
        "subsector_id": ("count",),
    }
)
RECENCY_COLUMNS = [
    f"purchase_date_{name}" for name in ("diff", "average", "uptonow", "uptomin")
]
PAIR_COLUMNS = [*PAIR_SPEC.outputs, "clv", *RECENCY_COLUMNS]

# Ratio expressions for comparing a pair statistic between periods, in either direction.
PAIR_RATIOS = {"new/hist": ratio("new", "hist"), "hist/new": ratio("hist", "new")}
_ROLLUP_STATISTICS = ("mean", "std")


def lifetime_value(purchases: str) -> str:
    """Return the customer lifetime value expression: purchase count * total spend / mean purchase age in months."""
    return ratio(f"{purchases} * purchase_amount_sum", "month_diff_mean")


def with_value_and_recency(aggregates: DataFrame, purchases: str) -> DataFrame:
    """Add lifetime value and recency features, and convert the first and last purchase dates to epoch seconds."""
    first = "purchase_date_min"
    last = "purchase_date_max"
    span_days = days_between(first, last)
    recency_exprs = (
        span_days,
        ratio(span_days, purchases),
        days_until(last, BASE_DATE),
        days_until(first, BASE_DATE),
    )
    with_epochs = with_columns(
        aggregates, {first: epoch_seconds(first), last: epoch_seconds(last)}
    )
    return with_columns(
        with_epochs,
        {"clv": lifetime_value(purchases), **dict(zip(RECENCY_COLUMNS, recency_exprs))},
    )


def summarise_pairs(purchases: DataFrame) -> DataFrame:
    """Aggregate raw purchases to one row per period, card and merchant."""
    enriched = add_purchase_features(clean_purchases(purchases))
    return with_value_and_recency(
        aggregate(enriched, ["source", *PAIR_KEYS], PAIR_SPEC), "subsector_id_count"
    )


def roll_up_pairs(
    pairs: DataFrame,
    periods: Sequence[Period] = PERIODS,
    comparisons_only: bool = False,
    pair_ratio: str = "new/hist",
) -> DataFrame:
    """Compute each pair statistic's mean and standard deviation across a card's merchants, within and across periods.

    Cross-period comparisons require a merchant present in both periods. Results are packed into one array column;
    use ``rollup_columns`` and ``comparison_columns`` to extract them.
    """
    period_names = [period.name for period in periods]
    output_periods = [] if comparisons_only else period_names
    variants = dict(zip(output_periods, output_periods)) | (
        {"sum": "new + hist", "ratio": PAIR_RATIOS[pair_ratio]}
        if period_names[1:]
        else {}
    )
    stat_exprs = {
        f"{variant}_{stat}": finite(STATISTICS[stat].of(expr))
        for variant, expr in variants.items()
        for stat in _ROLLUP_STATISTICS
    }
    count_exprs = {f"{name}_count": f"count({name})" for name in output_periods}

    # Emit one row even for a merchant that contributes to no aggregate, so its card is not dropped from the output.
    contributes = "hist IS NOT NULL AND new IS NOT NULL" if comparisons_only else "TRUE"
    pivoted = spread(
        pairs, PAIR_KEYS, "source", period_names, pack_columns(PAIR_COLUMNS)
    )
    exploded = pivoted.selectExpr(
        "*",
        f"explode(IF({contributes}, sequence(0, {len(PAIR_COLUMNS) - 1}), array(0))) column_no",
    )
    melted = with_columns(
        exploded, {name: f"{name}[column_no]" for name in period_names}
    )
    return aggregate_melted(
        melted, ["card_id"], stat_exprs | count_exprs, "across_merchants"
    )


def _rollup_expr(name: str, variant: str, statistic: str) -> str:
    return f"get(across_merchants, {PAIR_COLUMNS.index(name)}).{variant}_{statistic}"


def merchant_count(period: Period) -> str:
    """Return the expression that extracts a card's merchant count for a period from the rollup (null if zero)."""
    return f"nullif({_rollup_expr('subsector_id_count', period.name, 'count')}, 0)"


def rollup_columns(period: Period, statistic: str) -> dict[str, str]:
    """Return expressions that extract one period's ``mean`` or ``std`` of each pair statistic from the rollup."""
    return {
        f"{name}_merchant_card_{statistic}": _rollup_expr(name, period.name, statistic)
        for name in PAIR_SPEC.outputs
    }


def comparison_columns(*names: str) -> dict[str, str]:
    """Return rollup expressions for the mean and std of each named pair statistic's cross-period sum and ratio."""
    return {
        f"pair_{name}_{variant}_{statistic}": _rollup_expr(name, variant, statistic)
        for name in names
        for variant in ("sum", "ratio")
        for statistic in _ROLLUP_STATISTICS
    }


def compare_periods(purchases: DataFrame) -> DataFrame:
    """Compute the 112 comparison columns for each card with purchases; null if no merchant appears in both periods."""
    rolled_up = apply_per_card(
        purchases, lambda df: roll_up_pairs(summarise_pairs(df), comparisons_only=True)
    )
    return rolled_up.selectExpr(
        "card_id", *alias_exprs(comparison_columns(*PAIR_COLUMNS))
    )


@job
def card_merchant_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase history by card and merchant: amounts, approvals, month ratios, lifetime value and recency."""
    return apply_per_card(HIST.read(spark, data_dir), summarise_pairs).drop("source")


@job
def hist_new_pair_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare new and historical purchases at the same merchants for each card with purchases.

    Each array holds the mean and standard deviation of ``new + hist``, followed by those of ``new / hist``. The same
    features are also written in wide format, one column per feature.
    """
    column_groups = {
        f"pair_{name}": list(comparison_columns(name)) for name in PAIR_COLUMNS
    }
    path = f"{job_folder(spark, data_dir, output_dir, CARD_TABLES)}/pair_features"
    return pack_column_groups(
        load_or_build_table(
            spark, path, lambda: compare_periods(read_all_purchases(spark, data_dir))
        ),
        column_groups,
    )
