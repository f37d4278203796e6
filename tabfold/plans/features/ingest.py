"""Ingest raw purchase CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.operators.reshape import with_columns, union_all
from tabfold.plans.registry import job
from tabfold.session import concurrently
from tabfold.sources.csv_lines import parse_lines
from tabfold.sources.keyed_table import KeyedTable
from tabfold.sources.storage import reliable_checkpoint, workspace
from tabfold.sources.tables import PURCHASE_COLUMNS, read_table


@job
def txn_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each CSV line, write valid lines as typed purchases and quarantine the rest.

    The ``quarantine`` table records each invalid line's location, raw text and status. Reruns with the same
    ``output_dir`` insert only the lines that are not stored yet. The result has one row per stored line.
    """
    folder = workspace(spark, output_dir)
    lines = parse_lines(
        read_table(spark, data_dir, "txn_csv_lines"),
        PURCHASE_COLUMNS,
        ["card_id", "purchase_date"],
    )
    parsed = reliable_checkpoint(
        with_columns(lines, {"raw_line": "IF(status = 'ok', NULL, raw_line)"})
    )

    def insert_new_rows(table_name: str, df: DataFrame) -> DataFrame:
        table = KeyedTable(spark, f"{folder}/{table_name}", ["file_name", "line_no"])
        table.insert_new(df, table.last_batch() + 1)
        return table.read()

    write_valid = partial(
        insert_new_rows, "purchases", parsed.where("status = 'ok'").drop("raw_line")
    )
    write_invalid = partial(
        insert_new_rows,
        "quarantine",
        parsed.where("status != 'ok'").drop(*PURCHASE_COLUMNS),
    )
    return union_all(concurrently(spark, [write_valid, write_invalid])).drop("raw_line")
