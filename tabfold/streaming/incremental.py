"""Incremental refresh of stored card features, without reprocessing earlier purchases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.reshape import with_columns, agg_exprs, alias_exprs, with_prefix
from tabfold.plans.features.card_merchant import PAIR_KEYS
from tabfold.plans.features.purchase_rows import HIST, clean_purchases
from tabfold.plans.registry import job
from tabfold.sources.keyed_table import KeyedTable
from tabfold.sources.versions import job_folder

# Purchase filter for each load: everything before the last two months, then one month at a time.
LOAD_FILTERS = ("month_lag <= -2", "month_lag = -1", "month_lag > -1")

_SUM_SQUARED_DEVIATIONS = "var_pop(purchase_amount) * count(purchase_amount)"

# Per-card aggregates that merge across loads in a single operation: column -> (expression, merge operation).
_MERGEABLE_AGGS = {
    "card_id_size": ("count(1)", "+"),
    "amounts": ("count(purchase_amount)", "+"),
    "purchase_amount_sum": ("coalesce(sum(purchase_amount), 0)", "+"),
    "lowest": ("min(purchase_amount)", "least"),
    "highest": ("max(purchase_amount)", "greatest"),
    "purchase_date_min": ("min(purchase_date)", "least"),
    "purchase_date_max": ("max(purchase_date)", "greatest"),
    "first_load": ("min(load)", "least"),
    "last_load": ("max(load)", "greatest"),
}
_CENTRAL_MOMENT_AGGS = {
    "squares": f"coalesce({_SUM_SQUARED_DEVIATIONS}, 0)",
    "cubes": f"coalesce(skewness(purchase_amount) * {_SUM_SQUARED_DEVIATIONS} * sqrt(var_pop(purchase_amount)), 0)",
}


def _merged(load_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Merge the stored aggregates into the new aggregates for each card in the load.

    Sums of squared and cubed deviations are merged with the pairwise formulas of Pébay (2008), which avoid the
    catastrophic cancellation that affects sums of raw powers.
    """
    mean_delta = "try_divide(purchase_amount_sum, amounts) - try_divide(old_purchase_amount_sum, old_amounts)"
    joined_df = with_columns(
        load_df.join(with_prefix(state_df, "old_", ["card_id"]), "card_id", "left"),
        {
            "a": "double(coalesce(old_amounts, 0))",
            "b": "double(amounts)",
            "step": f"coalesce(try_divide({mean_delta}, amounts + old_amounts), 0)",
        },
    )
    merged = {
        name: (
            f"{name} + coalesce(old_{name}, 0)"
            if merge_op == "+"
            else f"{merge_op}({name}, old_{name})"
        )
        for name, (_, merge_op) in _MERGEABLE_AGGS.items()
    }
    merged["merchant_id_nunique"] = (
        "merchant_id_nunique + coalesce(old_merchant_id_nunique, 0)"
    )
    merged["squares"] = (
        "squares + coalesce(old_squares + step * step * a * b * (a + b), 0)"
    )
    merged[
        "cubes"
    ] = """cubes + coalesce(old_cubes + pow(step, 3) * a * b * (a - b) * (a + b)
                                          + 3 * step * (a * squares - b * old_squares), 0)"""
    return joined_df.selectExpr("card_id", *alias_exprs(merged))


@dataclass(frozen=True)
class IncrementalCardFeatures:
    """Card features maintained incrementally in ``folder``, equivalent to a full recompute over all applied loads.

    Exact distinct counts come from a second table of previously seen card-merchant pairs. It is written first, so a
    failure between the two writes leaves the last complete features readable and the load safe to retry.
    """

    spark: SparkSession
    folder: str

    @property
    def _cards(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/cards", ["card_id"])

    def apply(self, purchases_df: DataFrame, load_id: int) -> None:
        """Merge a load into the stored aggregates. Load IDs must increase; already applied loads are skipped."""
        if load_id <= self._cards.last_batch():
            return
        cleaned_df = with_columns(clean_purchases(purchases_df), {"load": str(load_id)})
        pairs = KeyedTable(self.spark, f"{self.folder}/pairs", PAIR_KEYS)
        pairs.insert_new(cleaned_df.select(*PAIR_KEYS).distinct(), load_id)
        new_merchant_counts_df = agg_exprs(
            pairs.changed_by(load_id).groupBy("card_id"),
            {"merchant_id_nunique": "count(1)"},
        )
        aggregates = {
            name: expr for name, (expr, _) in _MERGEABLE_AGGS.items()
        } | _CENTRAL_MOMENT_AGGS
        stats_df = agg_exprs(cleaned_df.groupBy("card_id"), aggregates)
        changes_df = stats_df.join(new_merchant_counts_df, "card_id", "left").fillna(
            0, "merchant_id_nunique"
        )
        state_df = self._cards.read()
        self._cards.upsert(
            changes_df if state_df is None else _merged(changes_df, state_df), load_id
        )

    def features(self) -> DataFrame:
        """Return the features as of the last completed load."""
        state_df = self._cards.read()
        if state_df is None:
            raise FileNotFoundError(f"no load has been applied in {self.folder}")
        zero_variance = "lowest = highest OR squares = 0"
        skewness = "amounts * sqrt(amounts - 1) / (amounts - 2) * try_divide(cubes, pow(squares, 1.5))"
        return state_df.selectExpr(
            *("card_id", "card_id_size", "merchant_id_nunique", "purchase_amount_sum"),
            "try_divide(purchase_amount_sum, amounts) AS purchase_amount_mean",
            f"IF(amounts < 2, NULL, IF({zero_variance}, 0, squares / (amounts - 1))) AS purchase_amount_var",
            f"IF(amounts < 3, NULL, IF({zero_variance}, 0, {skewness})) AS purchase_amount_skew",
            *("purchase_date_min", "purchase_date_max", "first_load", "last_load"),
        )


@job
def incremental_card_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill card features from the older history, then merge in the last two months one at a time."""
    feature_store = IncrementalCardFeatures(
        spark,
        f"{job_folder(spark, data_dir, output_dir, [HIST.table])}/refreshed_cards",
    )
    purchases_df = HIST.read(spark, data_dir)
    for load_id, condition in enumerate(LOAD_FILTERS):
        feature_store.apply(purchases_df.where(condition), load_id)
    return feature_store.features()
