"""Ensembling of caller-specified runs into the final submission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal
from tabfold.functions.numeric import finite
from tabfold.learning.linear import Ridge
from tabfold.operators.candidates import even_blend, named_runs, side_by_side
from tabfold.operators.metrics import rmse
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.plans.registry import job
from tabfold.plans.runs.scores import read_labels
from tabfold.plans.training.stacking import stack_complete_rows, stack_tables
from tabfold.sources.runs import AppendOnlyLog, read_oof, read_submissions, format_score
from tabfold.sources.storage import reliable_checkpoint, write_csv
from tabfold.sources.tables import RUN_TABLES, union_train_test, read_cards, read_table
from tabfold.sources.versions import job_folder

_PREDICTION_COLUMNS = ("stacked", "blend", "prediction")

ENSEMBLE_LOG_COLUMNS = {
    "stacked_runs": "array<string>",
    "blended_runs": "array<string>",
    "threshold": "double",
    **{f"{name}_rmse": "double" for name in _PREDICTION_COLUMNS},
    "path": "string",
    "logged_at": "string",
}


@job
def named_runs_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stacked: Sequence[str] = (),
    blended: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Stack the given runs on all cards, blend two runs trained without outliers, and select one result per card.

    The blend is the default. The stacked prediction is used if the blend is null, the outlier probability exceeds
    ``threshold``, or a train card's probability is missing. The RMSE of each of the three prediction columns is
    computed over its non-null train rows and logged.
    """
    if not stacked or len(blended) != 2:
        raise ValueError("name at least one run to stack and exactly two to blend")
    oof_df = read_oof(spark, data_dir)
    submissions_df = read_submissions(spark, data_dir)
    named_runs(oof_df.unionByName(submissions_df), [*stacked, *blended])
    folder = job_folder(spark, data_dir, output_dir, RUN_TABLES)

    cards_df = read_cards(spark, data_dir).select("split", "card_id", "target")
    meta_features = stack_tables(
        oof_df,
        submissions_df,
        read_labels(spark, data_dir),
        stacked,
        cards_df.where("split = 'test'"),
    )
    stacked_df = stack_complete_rows(meta_features, Ridge(), 5, folder).selectExpr(
        "card_id", "prediction AS stacked"
    )
    pairs_df = union_train_test(
        *(
            side_by_side(df, "card_id", dict(zip("ab", blended)))
            for df in (oof_df, submissions_df)
        )
    )
    joined_df = (
        cards_df.join(
            pairs_df.selectExpr("split", "card_id", f"{even_blend('a', 'b')} AS blend"),
            cards_df.columns[:2],
            "left",
        )
        .join(stacked_df, "card_id", "left")
        .join(read_table(spark, data_dir, "outlier_scores"), "card_id", "left")
    )
    is_likely_outlier = (
        f"coalesce({finite('outlier_proba')} > {literal(threshold)}, split = 'train')"
    )
    final_df = reliable_checkpoint(
        with_columns(
            joined_df,
            {"prediction": f"IF(blend IS NULL OR {is_likely_outlier}, stacked, blend)"},
        )
    )
    scores = (
        agg_exprs(
            final_df,
            {f"{name}_rmse": rmse(name, "target") for name in _PREDICTION_COLUMNS},
        )
        .first()
        .asDict()
    )

    path = f"{folder}/ensembles/cv={format_score(scores['prediction_rmse'])}_threshold={threshold}"
    write_csv(
        final_df.where("split = 'train'").select("card_id", *_PREDICTION_COLUMNS),
        f"{path}/train",
    )
    write_csv(
        final_df.where("split = 'test'").selectExpr("card_id", "prediction AS target"),
        f"{path}/submission",
    )
    log_record = {
        "stacked_runs": list(stacked),
        "blended_runs": list(blended),
        "threshold": threshold,
        "path": path,
    }
    AppendOnlyLog(spark, f"{folder}/ensemble_log", ENSEMBLE_LOG_COLUMNS).add(
        log_record | scores
    )
    score_exprs = {name: f"double({literal(score)})" for name, score in scores.items()}
    return with_columns(
        final_df.select("split", "card_id", *_PREDICTION_COLUMNS), score_exprs
    )
