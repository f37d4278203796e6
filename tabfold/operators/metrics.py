"""Per-group evaluation metrics for predictions against labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabfold.functions.literals import literal_array
from tabfold.functions.losses import probability_losses
from tabfold.operators.ranking import running_totals
from tabfold.operators.reshape import with_columns, agg_exprs


def rmse(prediction: str, label: str) -> str:
    """Return an aggregate expression for the root mean squared error over rows where both inputs are non-null."""
    return f"sqrt(avg(({prediction} - {label}) * ({prediction} - {label})))"


def correlation(a: str, b: str) -> str:
    """Return an aggregate expression for the Pearson correlation over rows where both inputs are non-null.

    The result is null if either input is constant over those rows.
    """
    both_vary = " AND ".join(
        f"min({x} + 0 * {y}) < max({x} + 0 * {y})" for x, y in ((a, b), (b, a))
    )
    return f"IF({both_vary}, try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))), NULL)"


def auc_from_counts(
    counts_df: DataFrame, groups: Sequence[str], bounded_groups: bool = False
) -> DataFrame:
    """Compute ``positives, negatives, auc`` per group from ``positives`` and ``negatives`` per distinct ``score``.

    Set ``bounded_groups`` only if every group has few distinct scores, as each is then sorted in a single task.
    """
    if bounded_groups:
        negatives_below = f"sum(negatives) OVER (PARTITION BY {', '.join(groups)} ORDER BY score) - negatives"
        cumulative_df = with_columns(counts_df, {"below": negatives_below})
    else:
        cumulative_df = running_totals(counts_df, groups, "score", "negatives")
    u_statistic = "sum(positives * (below + negatives / 2))"
    return agg_exprs(
        cumulative_df.groupBy(*groups),
        {
            "positives": "sum(positives)",
            "negatives": "sum(negatives)",
            "auc": f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))",
        },
    )


def roc_auc(
    rows: DataFrame,
    groups: Sequence[str],
    score: str,
    positive: str,
    bounded_groups: bool = False,
) -> DataFrame:
    """Compute the exact ROC AUC per group. Ties count as half, and the AUC is null if either class is absent."""
    scored_df = rows.selectExpr(
        *groups, f"{score} AS score", f"{positive} AS positive"
    ).where("score IS NOT NULL")
    counts_df = agg_exprs(
        scored_df.groupBy(*groups, "score"),
        {"positives": "count_if(positive)", "negatives": "count_if(NOT positive)"},
    )
    return auc_from_counts(counts_df, groups, bounded_groups)


def approx_roc_auc(
    rows: DataFrame, groups: Sequence[str], score: str, positive: str, knots: int = 1000
) -> DataFrame:
    """Estimate the ROC AUC per group to within ``1.2 / knots``, in one pass and without sorting the input.

    Each class's score distribution is approximated by ``knots`` evenly spaced quantiles. Class counts are exact.
    """
    probabilities = literal_array((i + 0.5) / knots for i in range(knots))
    scored_df = rows.selectExpr(
        *groups, f"{score} AS score", f"{positive} AS positive"
    ).where("score IS NOT NULL")
    class_stats_df = agg_exprs(
        scored_df.groupBy(*groups, "positive"),
        {
            "size": "count(1)",
            "knots": f"approx_percentile(score, {probabilities}, {10 * knots})",
        },
    )
    quantiles_df = class_stats_df.selectExpr(
        *groups, "positive", f"size / {knots} AS weight", "explode(knots) AS score"
    )
    counts_df = agg_exprs(
        quantiles_df.groupBy(*groups, "score"),
        {
            "positives": "sum(IF(positive, weight, 0))",
            "negatives": "sum(IF(positive, 0, weight))",
        },
    )
    return with_columns(
        auc_from_counts(counts_df, groups, bounded_groups=True),
        {
            "positives": "bigint(rint(positives))",
            "negatives": "bigint(rint(negatives))",
            "auc": "round(auc, 9)",
        },
    )


def mean_losses(rows: DataFrame, probability: str, label: str) -> DataFrame:
    """Compute ``loss_name, rows, loss`` for each training loss in one pass.

    Rows are weighted by inverse class frequency, so the weighted loss equals the sum of the per-class means.
    """
    loss_exprs = probability_losses(probability, label)
    class_stats_df = agg_exprs(
        rows.where(f"{probability} IS NOT NULL").groupBy(label),
        {
            "size": "count(1)",
            **{name: f"sum({expr})" for name, expr in loss_exprs.items()},
        },
    )
    mean_exprs = {name: f"sum({name}) / sum(size)" for name in loss_exprs} | {
        "weighted_bce": "sum(weighted_bce / size)"
    }
    losses_df = agg_exprs(
        class_stats_df, {"rows": "coalesce(sum(size), 0)", **mean_exprs}
    )
    return losses_df.unpivot("rows", list(loss_exprs), "loss_name", "loss").select(
        "loss_name", "rows", "loss"
    )
