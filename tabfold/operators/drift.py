"""Drift detection between two datasets, measured by how well each feature alone discriminates between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabfold.functions.numeric import ratio
from tabfold.operators.metrics import auc_from_counts
from tabfold.operators.rank_counts import counts_near_ranks
from tabfold.operators.ranking import running_totals
from tabfold.operators.reshape import column_name, with_columns, agg_exprs
from tabfold.sources.storage import checkpoint_and_clean_shuffles

_MISSING_BIN = -1
_NO_PART = -1


def drift_auc(
    df: DataFrame,
    features: str,
    feature_names: Sequence[str],
    num_folds: int,
    num_bins: int,
) -> DataFrame:
    """Return ``feature, roc_auc, folds_scored`` for each element of the ``features`` array; 0.5 means no drift.

    ``df`` needs a boolean ``origin`` column and a ``fold`` column. The classifier splits a feature into ``num_bins``
    quantile bins by exact rank, plus one for missing values, and scores a row by the out-of-fold fraction of its bin
    with a true ``origin``. It needs only counts, so all features and folds are fitted and scored together. Only values
    near a bin boundary are counted individually; the rest are aggregated locally.
    """

    def get_boundary_ranks(total: int) -> list[int]:
        return [(i * total - 1) // num_bins for i in range(1, num_bins)]

    part_expr = f"int(coalesce(2 * fold + int(origin), {_NO_PART})) AS part"
    features_df = checkpoint_and_clean_shuffles(
        df.selectExpr(part_expr, f"CAST({features} AS array<double>) AS entries")
    )
    rank_counts = counts_near_ranks(
        features_df,
        len(feature_names),
        [range(_NO_PART, 2 * num_folds)],
        get_boundary_ranks,
    )
    count_exprs = {
        f"{label}_{fold}": f"sum(IF(part = {2 * fold + origin}, occurrences, 0))"
        for fold in range(num_folds)
        for label, origin in (("positives", 1), ("negatives", 0))
    }
    non_null_count = "sum(IF(value IS NULL, 0, occurrences))"
    per_value = agg_exprs(
        rank_counts.groupBy("column_no", "value"),
        {"present": non_null_count, **count_exprs},
    )
    ranked = running_totals(per_value, ["column_no"], "value", "present")
    binned = with_columns(
        ranked,
        {"bin": f"IF(value IS NULL, {_MISSING_BIN}, ({num_bins} * below) div total)"},
    )
    per_bin = agg_exprs(
        binned.groupBy("column_no", "bin"),
        {name: f"sum({name})" for name in count_exprs},
    )

    def build_stack_args(fold: int) -> str:
        train_folds = [i for i in range(num_folds) if i != fold]
        positives = " + ".join(f"positives_{i}" for i in train_folds)
        negatives = " + ".join(f"negatives_{i}" for i in train_folds)
        score = f"coalesce({ratio(positives, f'{positives} + {negatives}')}, 0.5D)"
        return f"{fold}, {score}, positives_{fold}, negatives_{fold}"

    stack_args = ", ".join(map(build_stack_args, range(num_folds)))
    scored = per_bin.selectExpr(
        "column_no",
        f"stack({num_folds}, {stack_args}) AS (fold, score, positives, negatives)",
    )
    score_counts = agg_exprs(
        scored.groupBy("column_no", "fold", "score"),
        {"positives": "sum(positives)", "negatives": "sum(negatives)"},
    )
    per_fold = auc_from_counts(score_counts, ["column_no", "fold"], bounded_groups=True)
    report = agg_exprs(
        per_fold.groupBy("column_no"),
        {"roc_auc": "avg(auc)", "folds_scored": "int(count(auc))"},
    )
    return report.selectExpr(
        f"{column_name(feature_names)} AS feature", "roc_auc", "folds_scored"
    )
