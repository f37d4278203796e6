"""Streaming inference and prediction evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfold.learning.scorer import Scorer
from tabfold.operators.reshape import with_columns, agg_exprs, union_all
from tabfold.operators.skew import Lookup
from tabfold.plans.registry import job
from tabfold.plans.runs.scores import read_labels
from tabfold.plans.training.wide_models import fit_linear_scorer
from tabfold.sources.keyed_table import KeyedTable
from tabfold.sources.ranged_table import RangePartitionedTable
from tabfold.sources.runs import oof_values
from tabfold.sources.storage import reliable_checkpoint, find_completed_output
from tabfold.sources.tables import read_table
from tabfold.streaming.plumbing import (
    BATCH_BYTES,
    append_stream,
    apply_updates,
    read_table_stream,
    stream_folder,
)

# Aggregations that merge partial metrics from several sets of cards into overall metrics.
_POOLED_SCORE_AGGS = {
    "cards_seen": "sum(cards_seen)",
    "cards_scored": "sum(cards_scored)",
    "rmse": "sqrt(try_divide(sum(cards_scored * rmse * rmse), sum(cards_scored)))",
    "mae": "try_divide(sum(cards_scored * mae), sum(cards_scored))",
}


def score_contributions(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the counts and error that each prediction (``datapath, card_id, value``) adds to its run's metrics.

    Counting predictions separately from the label join allows an inner join, so a batch measured as small can be
    broadcast. The labels are shuffled only when the batch is too large to broadcast.
    """
    lookup = Lookup.of(predictions_df.select("datapath", "card_id", "value"))
    errors = with_columns(
        lookup.attach_to(labels_df, ["card_id"], "inner"),
        {"error": "abs(value - target)"},
    )
    scored = errors.selectExpr(
        "datapath",
        "bigint(error IS NOT NULL) AS cards_scored",
        "error AS rmse",
        "error AS mae",
    )
    return union_all(
        [
            lookup.table.selectExpr(
                "datapath", "1L AS cards_seen", "0L AS cards_scored"
            ),
            scored,
        ]
    )


def track_errors(
    predictions_df: DataFrame, labels_df: DataFrame, folder: str
) -> DataFrame:
    """Maintain each run's counts and error metrics in the keyed table under ``folder`` and return the table.

    Duplicates can arrive arbitrarily late, so deduplication keys never expire. The keys and the labels are
    range-partitioned by card ID, so each micro-batch reads only the files covering its cards.
    """
    spark = predictions_df.sparkSession
    metrics_table = KeyedTable(spark, f"{folder}/table", ["datapath"])
    seen = KeyedTable(
        spark, f"{folder}/seen", ["datapath", "card_id"], find_by=["card_id"]
    )
    labels_table = RangePartitionedTable.stored(
        spark, f"{folder}/labels", ["card_id"], lambda: labels_df
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        seen.insert_new(
            reliable_checkpoint(
                agg_exprs(batch_df.groupBy(*seen.keys), {"value": "max(value)"})
            ),
            batch,
        )
        new_predictions_df = seen.changed_by(batch)
        partial_metrics_df = score_contributions(
            new_predictions_df, labels_table.rows_of(new_predictions_df)
        )
        if (previous_metrics_df := metrics_table.read()) is not None:
            partial_metrics_df = partial_metrics_df.unionByName(previous_metrics_df)
        metrics_table.upsert(
            agg_exprs(partial_metrics_df.groupBy("datapath"), _POOLED_SCORE_AGGS), batch
        )

    apply_updates(predictions_df, process_batch, folder)
    return metrics_table.read()


@job
def stream_run_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each run's error metrics from a stream of out-of-fold predictions, ignoring redelivered rows."""
    folder = f"{stream_folder(spark, data_dir, output_dir, ['run_oof'], ['card_train'])}/run_errors"
    predictions_df = oof_values(
        read_table_stream(spark, data_dir, "run_oof", folder, batch_bytes)
    )
    return track_errors(predictions_df, read_labels(spark, data_dir), folder)


@job
def stream_score_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score the ``wide_test`` stream with the saved scaling statistics and fold models, fitting them if missing."""
    root = stream_folder(spark, data_dir, output_dir, ["wide_test"], ["wide_train"])
    model_path = f"{root}/linear_scorer"
    folder = f"{root}/scored_rows"
    if find_completed_output(spark, model_path) is None:
        fit_linear_scorer(read_table(spark, data_dir, "wide_train")).save(
            spark, model_path
        )
    scored = Scorer.load(spark, model_path).score(
        read_table_stream(spark, data_dir, "wide_test", folder, batch_bytes),
        ["id_code"],
    )
    return append_stream(scored.drop("fold_predictions"), folder)
