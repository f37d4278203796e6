"""Incremental column profiling over deliveries (numbered batches), reading each row only once."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal_array
from tabfold.operators.sketches import profile_from_sketches, sketch_columns
from tabfold.plans.features.purchase_rows import HIST, NEW
from tabfold.plans.registry import job
from tabfold.session import concurrently
from tabfold.sources.storage import (
    is_complete,
    list_folder,
    load_or_build_table,
    write_once,
)
from tabfold.sources.tables import read_table
from tabfold.sources.versions import job_folder

_SUMMARY_FOLDER = re.compile(r"delivery_(\d+)(\.retry\d+)?")

# Source table and filter predicate for each delivery of purchases.
DELIVERIES = (
    (HIST.table, "month_lag <= -2"),
    (HIST.table, "month_lag = -1"),
    (HIST.table, "coalesce(month_lag >= 0, TRUE)"),
    (NEW.table, "TRUE"),
)


def delivery_readers(
    spark: SparkSession, data_dir: str
) -> list[Callable[[], DataFrame]]:
    """Return a function that reads the raw purchases for each delivery, in delivery order."""

    def read_delivery(table: str, predicate: str) -> DataFrame:
        return read_table(spark, data_dir, table).where(predicate)

    return [partial(read_delivery, *spec) for spec in DELIVERIES]


@dataclass(frozen=True)
class IncrementalProfile:
    """A column profile backed by a folder of per-delivery column sketches."""

    spark: SparkSession
    folder: str

    def add(self, delivery_id: int, read_delivery: Callable[[], DataFrame]) -> None:
        """Write a delivery's sketches, skipping the read if they exist. IDs start at 0 and may arrive in any order."""

        def write_sketches(path: str) -> None:
            sketch_columns(read_delivery()).selectExpr(
                f"{delivery_id} AS added", "*"
            ).repartition(1).write.parquet(path)

        if delivery_id < 0:
            raise ValueError("deliveries are numbered from 0")
        write_once(self.spark, f"{self.folder}/delivery_{delivery_id}", write_sketches)

    def report(self) -> DataFrame:
        """Return per-delivery (``own``) and cumulative (``so_far``) column profiles, using only the stored sketches.

        Merging sketches is nondeterministic, so the report is persisted and reused until another delivery is added.
        """
        matches = filter(
            None, map(_SUMMARY_FOLDER.fullmatch, list_folder(self.spark, self.folder))
        )
        ids_by_path = {f"{self.folder}/{match[0]}": int(match[1]) for match in matches}
        completed = {
            path: delivery_id
            for path, delivery_id in ids_by_path.items()
            if is_complete(self.spark, path)
        }
        if not completed:
            raise FileNotFoundError(f"no delivery has been added to {self.folder}")
        ids_expr = literal_array(sorted(completed.values()), "int")

        def build_report() -> DataFrame:
            sketches_df = self.spark.read.parquet(*completed)
            per_delivery_df = sketches_df.selectExpr(
                "added AS delivery", "'own' AS scope", "*"
            )
            cumulative_df = sketches_df.selectExpr(
                f"explode(filter({ids_expr}, n -> n >= added))", "'so_far'", "*"
            )
            return profile_from_sketches(
                per_delivery_df.union(cumulative_df), ["delivery", "scope"]
            )

        report_name = f"report_{len(completed)}_{zlib.crc32(ids_expr.encode()):08x}"
        return load_or_build_table(
            self.spark, f"{self.folder}/{report_name}", build_report
        )


@job
def incremental_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile four deliveries of purchases, both individually and cumulatively.

    The deliveries are the history up to two months before the cut-off, each of its last two months, and new purchases.
    Counts, min, max, mean and standard deviation are exact; distinct counts and quartiles are approximate.
    """
    folder = job_folder(spark, data_dir, output_dir, [HIST.table, NEW.table])
    profile = IncrementalProfile(spark, f"{folder}/purchase_profile")
    concurrently(
        spark,
        [
            partial(profile.add, *args)
            for args in enumerate(delivery_readers(spark, data_dir))
        ],
    )
    return profile.report()
