"""Features of purchases at merchants that are new to a card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.reshape import agg_exprs
from tabfold.plans.features.purchase_rows import HIST, NEW, clean_purchases
from tabfold.plans.features.stored_pairs import pair_totals
from tabfold.plans.registry import job
from tabfold.sources.key_set import KeySet
from tabfold.sources.ranged_table import ROWS_PER_FILE
from tabfold.sources.storage import reliable_checkpoint
from tabfold.sources.versions import job_folder

_FIRST_VISIT_AGGS = {
    "merchants_tried": "count(1)",
    "merchants_returned_to": "count_if(visits > 1)",
    "purchases": "sum(visits)",
    "amount": "sum(spend)",
}


@job
def card_first_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Aggregate each card's new purchases at merchants absent from its history, omitting cards that have none.

    Historical card-merchant pairs are saved once with a Bloom filter. Later runs with the same output folder and
    different new purchases skip the history scan, and look up only the pairs that pass the filter.
    """

    def read_history() -> DataFrame:
        return clean_purchases(HIST.read(spark, data_dir))

    folder = job_folder(spark, data_dir, output_dir, [HIST.table])
    seen = KeySet.stored(
        spark,
        f"{folder}/visited_pairs",
        ["card_id", "merchant_id"],
        read_history,
        rows_per_file,
    )
    unseen_pairs = seen.unknown(
        reliable_checkpoint(pair_totals(NEW.read(spark, data_dir)))
    )
    return agg_exprs(unseen_pairs.groupBy("card_id"), _FIRST_VISIT_AGGS)
