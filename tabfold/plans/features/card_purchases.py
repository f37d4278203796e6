"""Aggregate each period's purchases into one feature row per card."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.aggregate import (
    SMALL_NUNIQUE,
    AggSpec,
    CategoryStatistics,
    aggregate,
)
from tabfold.operators.encoding import fit_indicators, indicator_columns
from tabfold.operators.reshape import (
    with_columns,
    pack_column_groups,
    alias_exprs,
    disable_broadcast,
    pack_finite_columns,
    spread,
    with_prefix,
)
from tabfold.operators.skew import HotKeySplitter
from tabfold.plans.features.card_merchant import (
    RECENCY_COLUMNS,
    merchant_count,
    roll_up_pairs,
    rollup_columns,
    summarise_pairs,
    with_value_and_recency,
)
from tabfold.plans.features.purchase_rows import (
    AMOUNT_CATEGORIES,
    HIST,
    NEW,
    PERIODS,
    Period,
    amounts_by_category,
    clean_purchases,
    add_purchase_features,
)
from tabfold.plans.registry import job
from tabfold.session import concurrently
from tabfold.sources.storage import write_table
from tabfold.sources.tables import CARD_TABLES
from tabfold.sources.versions import job_folder

# Per-card aggregations of historical purchases, in feature table column order.
_HIST_SPEC = AggSpec(
    {
        "subsector_id": ("nunique",),
        "merchant_id": ("nunique",),
        "merchant_category_id": ("nunique",),
        "month": (SMALL_NUNIQUE, "mean", "min", "max"),
        "hour": (SMALL_NUNIQUE, "mean", "min", "max"),
        "weekofyear": (SMALL_NUNIQUE, "mean", "min", "max"),
        "weekday": ("mean",),
        "day": (SMALL_NUNIQUE, "mean", "min"),
        "purchase_amount": ("sum", "max", "min", "mean", "var", "skew"),
        "installments": ("sum", "max", "mean", "var", "skew"),
        "purchase_date": ("max", "min"),
        "month_lag": ("max", "min", "mean", "var", "skew"),
        "month_diff": ("max", "min", "mean", "var", "skew"),
        "authorized_flag": ("mean",),
        "weekend": ("mean",),
        "category_1": ("mean",),
        "category_2": ("mean",),
        "category_3": ("mean",),
        "card_id": ("size", "count"),
        "price": ("sum", "mean", "max", "min", "var"),
        **{holiday: ("mean", "sum") for holiday in HIST.holiday_columns},
        "duration": ("mean", "min", "max", "var", "skew"),
        "amount_month_ratio": ("mean", "min", "max", "var", "skew"),
        "amount_month_lag_ratio": ("mean", "min", "max", "var", "skew"),
        **{f"purchase_{category}_mean": ("mean",) for category in AMOUNT_CATEGORIES},
    }
)

# Overrides for new purchases, which span two months and are never declined.
_NEW_SPEC = _HIST_SPEC | {
    "month": ("mean", "min", "max"),
    "weekday": ("mean", "min", "max"),
    "day": (SMALL_NUNIQUE, "mean", "min", "max"),
    "month_diff": ("mean", "var", "skew"),
    "authorized_flag": (),
    "price": ("mean", "max", "min", "var"),
    **{
        holiday: ()
        for holiday in HIST.holiday_columns
        if holiday not in NEW.holiday_columns
    },
}
CARD_SPECS = {HIST: _HIST_SPEC, NEW: _NEW_SPEC}

_MERCHANT_CATEGORY_SPEC = AggSpec(
    {"subsector_id": ("nunique",), "merchant_category_id": ("nunique",)}
)


def pivot_by_period(
    aggregates: DataFrame, prefix: str, periods: Sequence[Period] = PERIODS
) -> tuple[DataFrame, dict[str, str]]:
    """Pivot per-period aggregates to one row per card; also return expressions to extract each ``PERIOD_column``.

    Metrics are packed into one array per period because joining and sorting hundreds of columns is slow.
    """
    metrics = [
        (name, dtype)
        for name, dtype in aggregates.dtypes
        if name not in ("card_id", "source")
    ]
    packed_metrics = pack_finite_columns(name for name, _ in metrics)
    pivoted = spread(
        aggregates,
        ["card_id"],
        "source",
        [period.name for period in periods],
        packed_metrics,
    )
    return with_prefix(pivoted, f"{prefix}_", ["card_id"]), {
        f"{period.name}_{name}": f"CAST({prefix}_{period.name}[{i}] AS {dtype})"
        for period in periods
        for i, (name, dtype) in enumerate(metrics)
    }


@dataclass(frozen=True)
class PurchaseFeatures:
    """Global state fitted on all purchases in the given periods, so each card can be aggregated independently.

    With ``plan_flags``, the payment plan is encoded as each plan's share of purchases instead of the mean plan code.
    """

    periods: Sequence[Period]
    amounts: CategoryStatistics
    split: HotKeySplitter
    plan_flags: Mapping[str, str] | None

    @classmethod
    def fit(
        cls,
        purchases: DataFrame,
        periods: Sequence[Period] = PERIODS,
        onehot: bool = False,
        amounts: CategoryStatistics | None = None,
    ) -> PurchaseFeatures:
        """Fit global statistics on raw purchases, reusing ``amounts`` if given. Each fit scans only a few columns."""

        def fit_plan_flags() -> dict[str, str] | None:
            return (
                indicator_columns(
                    fit_indicators(clean_purchases(purchases), ["category_3"])
                )
                if onehot
                else None
            )

        fit_splitter = partial(HotKeySplitter.of, purchases, "card_id")
        fit_steps = [
            lambda: amounts or amounts_by_category(purchases),
            fit_splitter,
            fit_plan_flags,
        ]
        return cls(periods, *concurrently(purchases.sparkSession, fit_steps))

    def _spec(self, period: Period) -> AggSpec:
        if self.plan_flags is None:
            return CARD_SPECS[period]
        plan_columns = [
            *self.plan_flags,
            *(f"purchase_category_3_{name}" for name in ("min", "max", "sum")),
        ]
        return CARD_SPECS[period] | {
            "category_3": (),
            **dict.fromkeys(plan_columns, ("mean",)),
        }

    def names(self, period: Period) -> list[str]:
        """Return the ordered feature names for a period, e.g. ``hist_month_min``."""
        rollup_names = [*rollup_columns(period, "mean"), *rollup_columns(period, "std")]
        return [
            f"{period.name}_{name}"
            for name in (
                *self._spec(period).outputs,
                *rollup_names,
                "clv",
                *RECENCY_COLUMNS,
            )
        ]

    def summarise(
        self,
        purchases: DataFrame,
        pairs: DataFrame | None = None,
        pair_ratio: str = "new/hist",
    ) -> tuple[DataFrame, dict[str, str]]:
        """Aggregate raw purchases to one row per card; also return the expression that extracts each feature.

        Joins three branches: base statistics, distinct merchant category and subsector counts, and the merchant
        rollup, which includes the merchant count. No shuffle is needed if the purchases are partitioned by card.
        Pass ``pairs`` to reuse precomputed card-merchant aggregates.
        """
        keys = ["card_id", "source"]
        enriched = with_columns(
            self.amounts.attach_to(clean_purchases(purchases), "purchase"),
            self.plan_flags or {},
        )
        spec = sum(map(self._spec, self.periods), AggSpec({})) | dict.fromkeys(
            [*_MERCHANT_CATEGORY_SPEC, "merchant_id"], ()
        )
        statistics = with_value_and_recency(
            aggregate(add_purchase_features(enriched), keys, spec), "card_id_size"
        )
        base_stats, feature_exprs = pivot_by_period(statistics, "own", self.periods)
        category_counts, category_exprs = pivot_by_period(
            aggregate(purchases, keys, _MERCHANT_CATEGORY_SPEC), "trades", self.periods
        )
        for period in self.periods:
            rollup_exprs = rollup_columns(period, "mean") | rollup_columns(
                period, "std"
            )
            rollup_exprs["merchant_id_nunique"] = merchant_count(period)
            feature_exprs |= {
                f"{period.name}_{name}": expression
                for name, expression in rollup_exprs.items()
            }
        merchant_rollup = roll_up_pairs(
            pairs or summarise_pairs(purchases), self.periods, pair_ratio=pair_ratio
        )
        joined = (
            disable_broadcast(base_stats)
            .join(category_counts, "card_id")
            .join(disable_broadcast(merchant_rollup), "card_id")
        )
        return disable_broadcast(joined), feature_exprs | category_exprs


def build_period_features(
    purchases: DataFrame, pairs: DataFrame, features: PurchaseFeatures
) -> DataFrame:
    """Build a wide per-card feature table from one period's raw purchases and card-merchant aggregates."""
    [period] = features.periods

    def compute_features(purchases_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        packed, feature_exprs = features.summarise(purchases_df, pairs_df)
        return packed.selectExpr(
            "card_id",
            *alias_exprs(
                {name: feature_exprs[name] for name in features.names(period)}
            ),
        )

    return features.split.run(compute_features, purchases, pairs, branching=purchases)


def _pack_features(features: DataFrame, period: Period) -> DataFrame:
    """Strip the period prefix and pack related features into array columns named after their elements."""
    spec = CARD_SPECS[period]
    column_groups = {
        "_".join([column, *stat_names]): [f"{column}_{name}" for name in stat_names]
        for column in spec
        if len(stat_names := spec.statistic_names(column)) > 1 and column != "card_id"
    }
    column_groups |= {
        f"merchant_card_{statistic}": list(rollup_columns(period, statistic))
        for statistic in ("mean", "std")
    }
    column_groups["category_1_2_3_mean"] = [f"category_{i}_mean" for i in (1, 2, 3)]
    column_groups["purchase_category_2_3_mean_mean"] = [
        f"purchase_category_{i}_mean_mean" for i in (2, 3)
    ]
    column_groups["purchase_date_diff_average_uptonow_uptomin"] = RECENCY_COLUMNS
    return pack_column_groups(
        features.toDF(
            *(name.removeprefix(f"{period.name}_") for name in features.columns)
        ),
        column_groups,
    )


def _run_period_job(
    spark: SparkSession, data_dir: str, output_dir: str | None, period: Period
) -> DataFrame:
    purchases = period.read(spark, data_dir)
    job_dir = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    features = PurchaseFeatures.fit(purchases, [period])
    path_prefix = f"{job_dir}/{period.name}"
    pairs = write_table(
        features.split.run(summarise_pairs, purchases), f"{path_prefix}_card_merchants"
    )
    return _pack_features(
        write_table(
            build_period_features(purchases, pairs, features), f"{path_prefix}_features"
        ),
        period,
    )


@job
def hist_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute 137 features per card from purchase history: amounts, calendar, holidays, merchant rollup and recency.

    Also writes the features in wide format, along with the card-merchant aggregates for downstream jobs.
    """
    return _run_period_job(spark, data_dir, output_dir, HIST)


@job
def new_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute 129 features per card from the purchases after its cut-off month.

    Also writes the features in wide format, along with the card-merchant aggregates for downstream jobs.
    """
    return _run_period_job(spark, data_dir, output_dir, NEW)
