"""Row-level purchase cleaning and features. Everything except the global statistics also supports streaming."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.dates import (
    calendar_parts,
    days_until,
    epoch_seconds,
    days_until_holiday,
)
from tabfold.functions.numeric import (
    clip_upper,
    finite,
    ratio,
    recode_values,
    nullify_sentinels,
)
from tabfold.operators.aggregate import CategoryStatistics
from tabfold.operators.ranking import average_ranks
from tabfold.operators.reshape import with_columns, melt, union_all
from tabfold.operators.skew import HotKeySplitter
from tabfold.plans.registry import job
from tabfold.sources.tables import read_table

# Reference date for the age and recency features.
BASE_DATE = date(2019, 1, 26)

# Cleaning rules: defaults for missing values, sentinels that mean "unknown", and the upper bound on amounts.
FILL_VALUES = {"category_2": 1.0, "category_3": "A", "merchant_id": "M_ID_00a6ca8a8a"}
INSTALLMENT_SENTINELS = (-1, 999)
AMOUNT_CAP = 0.8

# Numeric encodings of the string columns.
FLAG_CODES = {"Y": 1, "N": 0}
PAYMENT_PLAN_CODES = {"A": 0, "B": 1, "C": 2}

# Grouping columns for the global amount statistics.
AMOUNT_CATEGORIES = ("category_2", "category_3", "authorized_flag")


@dataclass(frozen=True)
class Period:
    """One of the two purchase tables: the history up to a card's cut-off month, or the months after it."""

    name: str
    table: str
    holidays: tuple[str, ...]
    lag_shift: int

    @property
    def holiday_columns(self) -> dict[str, date]:
        """Mapping from each days-until-holiday column name to the holiday's date."""
        return {
            f"holiday_{day.replace('-', '')}": date.fromisoformat(day)
            for day in self.holidays
        }

    @property
    def is_source(self) -> str:
        """SQL predicate that matches this period's purchases."""
        return f"source = '{self.name}'"

    def mark(self, purchases: DataFrame) -> DataFrame:
        """Add the ``source`` column so that both periods can be processed in a single query plan."""
        return purchases.selectExpr(f"'{self.name}' AS source", "*")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this period's raw purchases and add the ``source`` column."""
        return self.mark(read_table(spark, data_dir, self.table))


# The dates are the shopping holidays that each period's purchases lead up to. The shift avoids dividing by a zero lag.
HIST = Period(
    "hist",
    "hist_transactions",
    (
        "2017-12-25",
        "2017-06-04",
        "2017-08-13",
        "2017-10-12",
        "2017-06-12",
        "2017-11-24",
        "2018-05-13",
    ),
    lag_shift=-1,
)
NEW = Period(
    "new",
    "new_transactions",
    ("2017-12-25", "2017-10-12", "2017-11-24", "2018-05-13"),
    lag_shift=0,
)
PERIODS = (HIST, NEW)


def read_all_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the raw purchases of both periods, with ``source`` identifying the period."""
    return union_all(period.read(spark, data_dir) for period in PERIODS)


def apply_per_card(
    purchases: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation that processes each card independently, spreading hot keys across many tasks."""
    return HotKeySplitter.of(purchases, "card_id").run(transform, purchases)


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Replace invalid numbers with null, cap the amount, and fill missing categories and merchant IDs."""
    cleaning_exprs = {
        "purchase_amount": clip_upper(finite("purchase_amount"), AMOUNT_CAP),
        "installments": nullify_sentinels("installments", INSTALLMENT_SENTINELS),
        "category_2": finite("category_2"),
    }
    return with_columns(purchases, cleaning_exprs).fillna(FILL_VALUES)


def _case_by_period(exprs: Mapping[Period, object]) -> str:
    return f"CASE {' '.join(f'WHEN {period.is_source} THEN {value}' for period, value in exprs.items())} END"


def add_purchase_features(cleaned: DataFrame) -> DataFrame:
    """Encode the string columns as numbers and add calendar, holiday, price and month features."""
    holiday_exprs = {}
    for name, day in (HIST.holiday_columns | NEW.holiday_columns).items():
        expr = days_until_holiday("_seconds", day)
        periods = [p for p in PERIODS if name in p.holiday_columns]
        holiday_exprs[name] = (
            expr
            if len(periods) == len(PERIODS)
            else _case_by_period(dict.fromkeys(periods, expr))
        )
    enriched = with_columns(
        with_columns(cleaned, {"_seconds": epoch_seconds("purchase_date")}),
        {
            "authorized_flag": recode_values("authorized_flag", FLAG_CODES),
            "category_1": recode_values("category_1", FLAG_CODES),
            "category_3": recode_values("category_3", PAYMENT_PLAN_CODES),
            **calendar_parts("purchase_date"),
            **holiday_exprs,
            "month_diff": f"floor({days_until('_seconds', BASE_DATE)} / 30) + month_lag",
        },
    )
    shifted_lag = f"month_lag + {_case_by_period({period: period.lag_shift for period in PERIODS})}"
    return with_columns(
        enriched.drop("_seconds"),
        {
            "price": ratio("purchase_amount", "installments"),
            "duration": "purchase_amount * month_diff",
            "amount_month_ratio": ratio("purchase_amount", "month_diff"),
            "amount_month_lag_ratio": ratio("purchase_amount", shifted_lag),
        },
    )


def amounts_by_category(purchases: DataFrame) -> CategoryStatistics:
    """Compute the mean, min, max and sum of the cleaned amounts per period and category value."""
    statistics = ("mean", "min", "max", "sum")
    cleaned = clean_purchases(purchases)
    return CategoryStatistics.of(
        cleaned, "purchase_amount", statistics, AMOUNT_CATEGORIES, within=["source"]
    )


@job
def txn_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the purchases of both periods and add price, calendar, holiday and month features."""
    return add_purchase_features(clean_purchases(read_all_purchases(spark, data_dir)))


@job
def txn_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each historical purchase with the global mean, min, max and sum of amounts in each of its categories."""
    purchases = HIST.read(spark, data_dir)
    enriched = amounts_by_category(purchases).attach_to(
        clean_purchases(purchases), "purchase"
    )
    stat_cols = [name for name in enriched.columns if name not in purchases.columns]
    return enriched.select(
        "card_id", "purchase_date", "purchase_amount", *AMOUNT_CATEGORIES, *stat_cols
    )


@job
def txn_amount_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all historical purchases globally by raw amount, assigning ties their average rank."""
    amounts = melt(
        HIST.read(spark, data_dir),
        f"array({finite('purchase_amount')})",
        "card_id",
        "purchase_date",
    )
    ranked = average_ranks(amounts).attach_to(amounts, ["column_no", "value"])
    return ranked.selectExpr(
        "card_id",
        "purchase_date",
        "value AS purchase_amount",
        "rank AS amount_rank",
        "unit_rank",
    )
