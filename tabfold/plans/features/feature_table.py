"""Build the model input table: one row per card with all of its features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.dates import days_between, epoch_seconds
from tabfold.functions.numeric import finite, ratio
from tabfold.operators.aggregate import AggSpec, CategoryStatistics, aggregate
from tabfold.operators.reshape import (
    with_columns,
    pack_column_groups,
    alias_exprs,
    disable_broadcast,
    with_prefix,
)
from tabfold.operators.skew import HotKeySplitter
from tabfold.plans.features.card_merchant import (
    PAIR_COLUMNS,
    PAIR_RATIOS,
    comparison_columns,
    with_value_and_recency,
)
from tabfold.plans.features.card_purchases import PurchaseFeatures, pivot_by_period
from tabfold.plans.features.cards import (
    card_features,
    onehot_card_features,
    outlier_rates,
)
from tabfold.plans.features.merchants import (
    clean_merchants,
    merchant_profile,
    join_merchant_listings,
    onehot_merchants,
)
from tabfold.plans.features.purchase_rows import (
    PERIODS,
    amounts_by_category,
    clean_purchases,
    add_purchase_features,
    read_all_purchases,
)
from tabfold.plans.registry import job
from tabfold.session import concurrently
from tabfold.sources.storage import (
    reliable_checkpoint,
    find_completed_output,
    load_or_build_table,
    write_once,
)
from tabfold.sources.tables import CARD_TABLES, read_cards, read_table
from tabfold.sources.versions import job_folder

# Numeric columns excluded from model input: labels, prior predictions, raw dates and a duplicate purchase count.
NON_FEATURE_COLUMNS = {
    "target",
    "outliers",
    "oof_preds",
    *(
        f"{p.name}_{name}"
        for p in PERIODS
        for name in ("purchase_date_max", "purchase_date_min", "card_id_size")
    ),
}

# Per-period aggregations required by the combined features.
_COMBINED_SPEC = AggSpec(
    {
        "card_id": ("size", "count"),
        "purchase_amount": ("sum", "mean", "max", "min"),
        "installments": ("sum", "mean", "max"),
        "purchase_date": ("max", "min"),
        "month_diff": ("mean",),
        "month_lag": ("mean", "max", "min"),
        "category_1": ("mean",),
        "duration": ("mean", "min", "max"),
        "amount_month_ratio": ("mean", "min", "max"),
    }
)


def _period_placeholders(statistic: str) -> tuple[str, str]:
    """Return format placeholders for the new and historical values of a statistic."""
    return f"{{new_{statistic}}}", f"{{hist_{statistic}}}"


def _period_sum_expr(statistic: str) -> str:
    return " + ".join(_period_placeholders(statistic))


def _period_sum_exprs(column: str, *aggs: str) -> dict[str, str]:
    return {
        f"{column}_{agg.replace('sum', 'total')}": _period_sum_expr(f"{column}_{agg}")
        for agg in aggs
    }


def _days_from_activation(statistic: str) -> str:
    return days_between(epoch_seconds("first_active_month"), f"{{{statistic}}}")


# Cross-period feature templates. A combined mean, max or min is the sum of the two per-period values.
_COMBINED_FEATURES = {
    "hist_first_buy": _days_from_activation("hist_purchase_date_min"),
    "hist_last_buy": _days_from_activation("hist_purchase_date_max"),
    "new_first_buy": _days_from_activation("new_purchase_date_min"),
    "new_last_buy": _days_from_activation("new_purchase_date_max"),
    "card_id_total": _period_sum_expr("card_id_size"),
    "card_id_cnt_total": _period_sum_expr("card_id_count"),
    "card_id_cnt_ratio": ratio(*_period_placeholders("card_id_count")),
    **_period_sum_exprs("purchase_amount", "sum", "mean", "max", "min"),
    "purchase_amount_ratio": ratio(*_period_placeholders("purchase_amount_sum")),
    **_period_sum_exprs("installments", "sum", "mean", "max"),
    "installments_ratio": ratio(*_period_placeholders("installments_sum")),
    "price_total": ratio(
        _period_sum_expr("purchase_amount_sum"), _period_sum_expr("installments_sum")
    ),
    "price_mean": ratio(
        _period_sum_expr("purchase_amount_mean"), _period_sum_expr("installments_mean")
    ),
    "price_max": ratio(
        _period_sum_expr("purchase_amount_max"), _period_sum_expr("installments_max")
    ),
    **_period_sum_exprs("month_diff", "mean"),
    "month_diff_ratio": ratio(*_period_placeholders("month_diff_mean")),
    **_period_sum_exprs("month_lag", "mean", "max", "min"),
    **_period_sum_exprs("category_1", "mean"),
    **_period_sum_exprs("duration", "mean", "min", "max"),
    **_period_sum_exprs("amount_month_ratio", "mean", "min", "max"),
    "clv_ratio": ratio(*_period_placeholders("clv")),
    "clv_sq": " * ".join(_period_placeholders("clv")),
}


def combined_features(period_exprs: Mapping[str, str]) -> dict[str, str]:
    """Build SQL expressions for the combined features and the ``no_new_data`` flag from per-period expressions."""
    exprs = {
        name: finite(template.format_map(period_exprs))
        for name, template in _COMBINED_FEATURES.items()
    }
    return exprs | {"no_new_data": f"{period_exprs['new_card_id_size']} IS NULL"}


def _with_merchant_profiles(
    cards: DataFrame, purchases: DataFrame, merchants: DataFrame
) -> DataFrame:
    profiles = merchant_profile(purchases, merchants).drop("paired_rows")
    double_cols = [name for name, dtype in profiles.dtypes if dtype == "double"]
    profiles = reliable_checkpoint(
        with_columns(profiles, {name: finite(name) for name in double_cols})
    )
    for period in PERIODS:
        period_profiles = with_prefix(
            profiles.where(period.is_source).drop("source"),
            f"{period.name}_",
            ["card_id"],
        )
        cards = cards.join(period_profiles, "card_id", "left")
    return cards.selectExpr("split", "* EXCEPT (split)")


@dataclass(frozen=True)
class FittedStatistics:
    """All cross-card statistics used by the numeric features: outlier rates by card code and amounts by category."""

    rates: CategoryStatistics
    amounts: CategoryStatistics

    @classmethod
    def fit(cls, cards: DataFrame, purchases: DataFrame) -> FittedStatistics:
        """Compute the statistics from labelled cards and raw purchases."""
        fit_fns = [
            partial(outlier_rates, cards),
            partial(amounts_by_category, purchases),
        ]
        return cls(*concurrently(cards.sparkSession, fit_fns))

    def save(self, spark: SparkSession, path: str) -> str:
        """Write both tables unless a completed output already exists."""

        def write(folder: str) -> None:
            self.rates.save(f"{folder}/rates")
            self.amounts.save(f"{folder}/amounts")

        return write_once(spark, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedStatistics:
        """Load the statistics written by ``save``."""
        folder = find_completed_output(spark, path)
        if folder is None:
            raise FileNotFoundError(f"there are no finished figures in {path}")
        return cls(
            *(
                CategoryStatistics.load(spark, f"{folder}/{name}")
                for name in ("rates", "amounts")
            )
        )


def build_feature_table(
    cards: DataFrame,
    purchases: DataFrame,
    onehot: bool = False,
    merchants: DataFrame | None = None,
    pair_ratio: str = "new/hist",
    fitted_stats: FittedStatistics | None = None,
) -> DataFrame:
    """Build one feature row per card, with nulls for cards without purchases and no NaN or infinite values.

    ``onehot`` one-hot encodes the card codes and payment plans. ``merchants`` adds per-period merchant profiles, and
    counts each purchase once per listing of its merchant in everything except the global statistics.
    ``pair_ratio`` sets the direction of the card-merchant ratios between the two periods. With ``fitted_stats``, the
    numeric table computes no statistics across the input cards, so each row depends only on its own card.
    """
    if pair_ratio not in PAIR_RATIOS:
        raise ValueError(
            f"unknown pair ratio {pair_ratio!r}; choose from {sorted(PAIR_RATIOS)}"
        )
    rates, amounts = (
        (fitted_stats.rates, fitted_stats.amounts) if fitted_stats else (None, None)
    )
    build_card_features = (
        partial(onehot_card_features, cards)
        if onehot
        else partial(card_features, cards, rates)
    )
    fit_fns = [
        build_card_features,
        partial(PurchaseFeatures.fit, purchases, onehot=onehot, amounts=amounts),
    ]
    cards, features = concurrently(cards.sparkSession, fit_fns)
    if merchants is not None:
        encoded = (
            onehot_merchants(merchants)[0] if onehot else clean_merchants(merchants)
        )
        cards = _with_merchant_profiles(cards, purchases, encoded)
        purchases = join_merchant_listings(purchases, merchants)

    def join_purchase_features(
        cards_df: DataFrame, purchases_df: DataFrame
    ) -> DataFrame:
        summaries, period_exprs = features.summarise(
            purchases_df, pair_ratio=pair_ratio
        )
        output_exprs = {
            name: period_exprs[name]
            for period in PERIODS
            for name in features.names(period)
        }
        output_exprs |= comparison_columns(*PAIR_COLUMNS) | combined_features(
            period_exprs
        )
        return cards_df.join(summaries, "card_id", "left").selectExpr(
            *cards_df.columns, *alias_exprs(output_exprs)
        )

    return features.split.run(
        join_purchase_features, cards, purchases, branching=purchases
    )


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    onehot: bool = False,
    with_merchants: bool = False,
    with_test: bool = True,
    pair_ratio: str = "new/hist",
) -> DataFrame:
    """Load the feature table from a job's ``folder``, building it if it is missing or incomplete.

    Train and test are written by a single job, as the partitions ``split=train`` and ``split=test``.
    """

    def build() -> DataFrame:
        merchants = read_table(spark, data_dir, "merchants") if with_merchants else None
        cards = read_cards(spark, data_dir, with_test)
        return build_feature_table(
            cards, read_all_purchases(spark, data_dir), onehot, merchants, pair_ratio
        )

    table_name = "features" + "_onehot" * onehot + "_merchants" * with_merchants
    table_name += "_hist_over_new" * (pair_ratio != "new/hist") + "_train_only" * (
        not with_test
    )
    return load_or_build_table(
        spark, f"{folder}/{table_name}", build, partition_by=["split"]
    )


@job
def card_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the feature table, and return it with the purchase features packed into four array columns."""
    df = load_or_build_features(
        spark, data_dir, job_folder(spark, data_dir, output_dir, CARD_TABLES)
    )
    base_cols = [name for name in df.columns if name not in _COMBINED_FEATURES]
    groups = {
        f"{prefix}_values": [c for c in base_cols if c.startswith(f"{prefix}_")]
        for prefix in ("hist", "new", "pair")
    }
    return pack_column_groups(
        df, groups | {"combined_values": list(_COMBINED_FEATURES)}
    )


@job
def card_feature_table_onehot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the feature table with one-hot encoded card codes and payment plans."""
    return load_or_build_features(
        spark,
        data_dir,
        job_folder(spark, data_dir, output_dir, CARD_TABLES),
        onehot=True,
    )


@job
def card_feature_table_merchants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the feature table with each card's per-period merchant profile."""
    return load_or_build_features(
        spark,
        data_dir,
        job_folder(spark, data_dir, output_dir, CARD_TABLES),
        with_merchants=True,
    )


@job
def hist_new_combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's cross-period totals and ratios, and the days from activation to first and last purchase."""

    def combine_periods(cards_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        totals = aggregate(
            add_purchase_features(clean_purchases(purchases_df)),
            ["card_id", "source"],
            _COMBINED_SPEC,
        )
        summaries, period_exprs = pivot_by_period(
            with_value_and_recency(totals, "card_id_size"), "totals"
        )
        exprs = alias_exprs(combined_features(period_exprs))
        return cards_df.join(
            disable_broadcast(summaries), "card_id", "left"
        ).selectExpr("split", "card_id", *exprs)

    purchases = read_all_purchases(spark, data_dir)
    return HotKeySplitter.of(purchases, "card_id").run(
        combine_periods, read_cards(spark, data_dir), purchases
    )
