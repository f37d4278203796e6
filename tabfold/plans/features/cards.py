"""Card-level features derived from card age and the three product codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.dates import days_until, epoch_seconds
from tabfold.functions.numeric import ratio, row_statistics
from tabfold.operators.aggregate import CategoryStatistics
from tabfold.operators.encoding import (
    melt_categories,
    target_encode,
    fit_indicators,
    indicator_columns,
    expand_indicators,
)
from tabfold.operators.reshape import with_columns
from tabfold.plans.features.purchase_rows import BASE_DATE
from tabfold.plans.registry import job
from tabfold.sources.storage import write_table
from tabfold.sources.tables import CARD_TABLES, read_cards
from tabfold.sources.versions import job_folder

CARD_CODE_COLUMNS = ["feature_1", "feature_2", "feature_3"]

# Targets below this threshold form a separate cluster, far from the rest of the distribution.
OUTLIER_THRESHOLD = -30
IS_OUTLIER = f"(target < {OUTLIER_THRESHOLD})"

_LEADING_COLUMNS = [
    "split",
    "card_id",
    "first_active_month",
    "target",
    "outliers",
    "quarter",
    "elapsed_time",
]


def with_outlier_label(cards: DataFrame) -> DataFrame:
    """Add the ``outliers`` label: 1 if the target is an outlier, 0 if not, and null if the target is null."""
    return with_columns(cards, {"outliers": f"int({IS_OUTLIER})"})


def _with_age(cards: DataFrame) -> DataFrame:
    elapsed_days = days_until(epoch_seconds("first_active_month"), BASE_DATE)
    return with_columns(
        with_outlier_label(cards),
        {"quarter": "quarter(first_active_month)", "elapsed_time": elapsed_days},
    )


def _age_interactions(columns: Iterable[str]) -> dict[str, str]:
    product_exprs = {f"days_{name}": f"elapsed_time * {name}" for name in columns}
    return product_exprs | {
        f"days_{name}_ratio": ratio(name, "elapsed_time") for name in columns
    }


def outlier_rates(cards: DataFrame) -> CategoryStatistics:
    """Compute the outlier rate among labelled cards for each value of each product code."""
    return CategoryStatistics.of(
        with_outlier_label(cards), "outliers", ["mean"], CARD_CODE_COLUMNS
    )


def card_features(
    cards: DataFrame, rates: CategoryStatistics | None = None
) -> DataFrame:
    """Derive features from card age and the raw codes, then target-encode each code with its training outlier rate.

    ``features_var`` holds the standard deviation of the codes. Pass ``rates`` to reuse rates fitted on earlier cards.
    """
    row_stat_exprs = {
        f"features_{name.replace('std', 'var')}": expr
        for name, expr in row_statistics(CARD_CODE_COLUMNS).items()
    }
    feature_exprs = _age_interactions(CARD_CODE_COLUMNS) | row_stat_exprs
    enriched = with_columns(_with_age(cards), feature_exprs)
    if rates:
        encoded = with_columns(
            rates.attach_to(enriched, "rate"),
            {code: f"rate_{code}_mean" for code in CARD_CODE_COLUMNS},
        )
    else:
        encoded = target_encode(
            enriched, {code: code for code in CARD_CODE_COLUMNS}, "outliers"
        )
    return encoded.selectExpr(*_LEADING_COLUMNS, *feature_exprs, *CARD_CODE_COLUMNS)


def onehot_card_features(cards: DataFrame) -> DataFrame:
    """One-hot encode the product codes consistently across train and test, and add interactions with card age."""
    indicators = indicator_columns(fit_indicators(cards, CARD_CODE_COLUMNS))
    return with_columns(
        with_columns(_with_age(cards), indicators).selectExpr(
            *_LEADING_COLUMNS, *indicators
        ),
        _age_interactions(indicators),
    )


@job
def card_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test cards with the outlier label, age features and product codes encoded as outlier rates."""
    return card_features(read_cards(spark, data_dir))


@job
def card_base_features_onehot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_wide: bool = True,
) -> DataFrame:
    """Return one-hot card features in long format, one row per card and indicator, so the schema stays fixed.

    Also writes train and test in wide format with the same indicator columns. Disable ``store_wide`` if the codes'
    cardinality is too high for one column per value.
    """
    cards = read_cards(spark, data_dir)
    job_dir = job_folder(spark, data_dir, output_dir, CARD_TABLES)
    if store_wide:
        write_table(
            onehot_card_features(cards),
            f"{job_dir}/cards_onehot",
            partition_by=["split"],
        )
    melted = melt_categories(
        _with_age(cards), CARD_CODE_COLUMNS, "split", "card_id", "elapsed_time"
    )
    flag_expr = "int(held <=> indicator) AS flag"
    encoded = expand_indicators(melted, melted).selectExpr(
        "split", "card_id", "indicator", flag_expr, "elapsed_time"
    )
    return with_columns(encoded, _age_interactions(["flag"]))
