"""Incremental dictionary encoding of purchase categories, with IDs that are stable across batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal_array
from tabfold.operators.dictionary import category_cells, number_new_categories
from tabfold.plans.features.purchase_rows import PERIODS
from tabfold.plans.profiling.deliveries import delivery_readers
from tabfold.plans.registry import job
from tabfold.session import create_local_df
from tabfold.sources.storage import load_or_build_table
from tabfold.sources.versions import job_folder

CATEGORY_COLUMNS = ("merchant_id", "merchant_category_id", "subsector_id")


def update_dictionary(
    spark: SparkSession,
    folder: str,
    readers: Sequence[Callable[[], DataFrame]],
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return ``delivery, field, value, number`` for each value in ``columns``, where ``delivery`` is its first batch.

    Each batch's new entries are saved under ``folder``. When called again with more ``readers`` appended and the same
    columns, only the additional batches are read.
    """

    def build_entries(batch_id: int, existing: DataFrame) -> DataFrame:
        melted = category_cells(readers[batch_id](), key, dict(enumerate(columns)))
        return number_new_categories(melted, existing).selectExpr(
            f"{batch_id} AS delivery", "*"
        )

    dictionary = create_local_df(
        spark, [], "delivery int, field int, value string, number bigint"
    )
    for batch_id in range(len(readers)):
        added = load_or_build_table(
            spark,
            f"{folder}/delivery_{batch_id}",
            partial(build_entries, batch_id, dictionary),
        )
        dictionary = dictionary.unionByName(added)
    return dictionary


@job
def incremental_category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stable IDs from one shared range to the merchants, categories and subsectors in four purchase batches.

    A batch's new values are numbered after all existing ones, ordered by column and then ascending value, nulls first.
    """
    folder = job_folder(
        spark, data_dir, output_dir, [period.table for period in PERIODS]
    )
    readers = delivery_readers(spark, data_dir)
    dictionary = update_dictionary(
        spark, f"{folder}/categories/by_delivery", readers, "card_id", CATEGORY_COLUMNS
    )
    column_name_expr = (
        f"{literal_array(CATEGORY_COLUMNS, 'string')}[field] AS column_name"
    )
    return dictionary.selectExpr("number", column_name_expr, "value", "delivery")
