"""Upserts into plain Parquet, for jobs that refresh a table batch by batch."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfold.sources.ranged_table import (
    ROWS_PER_FILE,
    RangePartitionedTable,
    write_range_partitioned,
)
from tabfold.sources.storage import (
    reliable_checkpoint,
    is_complete,
    list_folder,
    write_once,
)

_BATCH_FOLDER = re.compile(r"(\d+)-(\d+)-changes(\.retry\d+)?")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows to its own folder, and reads return the latest row for each key. Keys are
    hashed into ``buckets``. Once there are that many folders, each batch also compacts one bucket, in round-robin
    order. A batch therefore rewrites at most one bucket, and a read merges at most ``2 * buckets`` folders. Older
    folders can be removed by a retention policy.

    If ``find_by`` is set to a subset of the key columns, each folder is range-partitioned by their hash, so looking up
    a few values reads only a few files.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    buckets: int = 16
    find_by: Sequence[str] = ()
    rows_per_file: int = ROWS_PER_FILE

    def _live_batches(self) -> dict[int, str]:
        """Return the completed folders needed for a read, keyed by batch ID, latest first."""
        batches = {}
        for name in reversed(list_folder(self.spark, self.path)):
            match = _BATCH_FOLDER.fullmatch(name)
            if match and is_complete(self.spark, f"{self.path}/{name}"):
                batches[int(match[1])] = f"{self.path}/{name}"
                if len(batches) == 2 * self.buckets:
                    break
        return batches

    def _versions(
        self, folders: Collection[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not self.find_by:
            return self.spark.read.parquet(*folders)
        table = RangePartitionedTable(self.spark, list(folders), self.find_by)
        return table.read() if keys_df is None else table.rows_of(keys_df)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        return (
            versions_df.withColumn("_age", F.row_number().over(newest_first))
            .where("_age = 1")
            .drop("_age")
        )

    def last_batch(self) -> int:
        """Return the ID of the last completed batch, or -1 if there is none."""
        return max(self._live_batches(), default=-1)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame | None:
        """Read the table as of the last completed batch, or return None if there is none.

        If ``keys_df`` is given, return only the rows that match it on the ``find_by`` columns.
        """
        folders = self._live_batches().values()
        if not folders:
            return None
        versions_df = self._versions(folders, keys_df)
        return (versions_df if len(folders) == 1 else self._latest(versions_df)).drop(
            "_batch", "_bucket"
        )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch, which must be one of the latest ``2 * buckets``."""
        df = self._versions([self._live_batches()[batch_id]])
        return df.where(f"_batch = {batch_id}").drop("_batch", "_bucket")

    def insert_new(self, df: DataFrame, batch_id: int) -> bool:
        """Like ``upsert``, but only insert rows whose key is not already in the table."""
        if folders := self._live_batches().values():
            df = df.join(self._versions(folders, df), list(self.keys), "left_anti")
        return self.upsert(df, batch_id)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> bool:
        """Insert or replace rows by key. Return False without writing if the batch was already applied."""
        batches = self._live_batches()
        if batch_id <= max(batches, default=-1):
            return False
        next_bucket = (
            (
                int(
                    _BATCH_FOLDER.fullmatch(batches[max(batches)].rpartition("/")[2])[2]
                )
                + 1
            )
            % self.buckets
            if batches
            else 0
        )
        # Buckets are contiguous hash ranges, so in either layout a single-bucket scan skips other buckets' row groups.
        bucket = F.shiftright(
            F.shiftrightunsigned(F.xxhash64(*(self.find_by or self.keys)), 32)
            * self.buckets,
            32,
        )
        df = changes_df.withColumns(
            {"_batch": F.lit(batch_id).cast("bigint"), "_bucket": bucket}
        )
        if len(batches) >= self.buckets:
            df = self._latest(
                self._versions(batches.values())
                .where(f"_bucket = {next_bucket}")
                .unionByName(df)
            )

        def write(folder: str) -> None:
            if self.find_by:
                write_range_partitioned(
                    reliable_checkpoint(df), folder, self.find_by, self.rows_per_file
                )
            else:
                df.sortWithinPartitions("_bucket").write.parquet(folder)

        write_once(
            self.spark, f"{self.path}/{batch_id:012d}-{next_bucket}-changes", write
        )
        return True
