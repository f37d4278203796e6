"""Tables bucketed by a common key, so that joins and aggregations on that key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import quoted
from tabfold.operators.reshape import agg_exprs, union_all
from tabfold.session import shuffle_partitions
from tabfold.sources.storage import (
    PARQUET_OPTIONS,
    find_completed_output,
    read_json,
    load_or_compute_value,
    write_json,
    write_once,
)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name for writing or planning a read. The external table is dropped on exit; files remain."""
    name = f"tabfold_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketedTables:
    """A folder of Parquet tables bucketed and sorted by ``key``, with one file per bucket.

    Spark keeps bucketing metadata only in its catalog, which may not outlive the session. The bucket spec is therefore
    stored alongside the data and registered again on every read, so no metastore is needed.
    """

    spark: SparkSession
    folder: str
    key: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, key: str, num_buckets: int | None = None
    ) -> BucketedTables:
        """Open a folder of tables. The first call fixes ``num_buckets``, defaulting to the shuffle partition count."""
        requested_spec = {
            "key": key,
            "buckets": num_buckets or shuffle_partitions(spark),
        }
        bucket_spec = load_or_compute_value(
            spark, f"{folder}/layout", lambda: requested_spec
        )
        if bucket_spec["key"] != key:
            raise ValueError(
                f"the tables in {folder} are bucketed by {bucket_spec['key']}, not by {key}"
            )
        return cls(spark, folder, key, bucket_spec["buckets"])

    def read(self, name: str) -> DataFrame:
        """Read a fully written table, exposing its bucketing to the query planner."""
        path = find_completed_output(self.spark, f"{self.folder}/{name}")
        if path is None:
            raise FileNotFoundError(
                f"there is no finished table {name} in {self.folder}"
            )
        key = quoted(self.key)
        location = f"{path}/rows".replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(self.spark) as temp_table:
            self.spark.sql(
                f"""CREATE TABLE {temp_table} ({read_json(self.spark, f"{path}/schema.json")}) USING parquet
                    CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
            )
            return self.spark.table(temp_table)

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, building and writing it first if no complete output exists."""

        def write_bucketed(path: str) -> None:
            # Use one task per bucket, each writing one file; otherwise every task would write a file for every bucket.
            df = build().repartition(self.buckets, self.key)
            writer = (
                df.write.bucketBy(self.buckets, self.key)
                .sortBy(self.key)
                .options(**PARQUET_OPTIONS)
            )
            with _temp_table_name(self.spark) as temp_table:
                writer.saveAsTable(temp_table, "parquet", path=f"{path}/rows")
            write_json(
                self.spark, f"{path}/schema.json", df.schema.toNullable().toDDL()
            )

        write_once(self.spark, f"{self.folder}/{name}", write_bucketed)
        return self.read(name)


@dataclass(frozen=True)
class BucketedTotals:
    """Incremental aggregates over deliveries, by bucket key and ``other_keys``. Stored rows are never reshuffled.

    ``merges`` maps each metric to the function that merges its partial aggregates, such as ``sum``, ``min`` or ``max``.
    Deliveries are compacted as a Fenwick tree (Fenwick, 1994): every second one is merged with the previous one, every
    fourth with the previous three, and so on. For n deliveries, both the rewrites per row and the tables opened per
    read are at most about log2(n).
    """

    tables: BucketedTables
    other_keys: Sequence[str]
    merges: Mapping[str, str]

    def _stretches(self, start: int, stop: int) -> Iterator[DataFrame]:
        """Yield the stored tables that together cover the delivery range ``[start, stop)``."""
        while stop > start:
            range_start = stop & (stop - 1)
            yield self.tables.read(f"deliveries_{range_start}_to_{stop - 1}")
            stop = range_start

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        # A union preserves bucketing only if its inputs' key attributes match, which across tables requires a rename.
        union_df = union_all(
            df.withColumnRenamed(self.tables.key, "_key") for df in dfs
        )
        merge_exprs = {
            name: f"{agg_func}({quoted(name)})"
            for name, agg_func in self.merges.items()
        }
        return agg_exprs(
            union_df.groupBy("_key", *self.other_keys), merge_exprs
        ).withColumnRenamed("_key", self.tables.key)

    def add(self, delivery_id: int, read_delivery: Callable[[], DataFrame]) -> None:
        """Ingest a delivery of keys and metrics, skipping the read if already added. IDs must arrive in order from 0.

        Rows are pre-aggregated map-side before bucketing, so only partial aggregates are shuffled for a skewed key.
        """
        if delivery_id < 0:
            raise ValueError("deliveries are numbered from 0")
        delivery_df = self.tables.stored(
            f"deliveries_{delivery_id}_to_{delivery_id}",
            lambda: self._merged([read_delivery()]),
        )
        if (range_start := delivery_id & (delivery_id + 1)) < delivery_id:
            name = f"deliveries_{range_start}_to_{delivery_id}"
            self.tables.stored(
                name,
                lambda: self._merged(
                    [delivery_df, *self._stretches(range_start, delivery_id)]
                ),
            )

    def as_of(self, delivery_id: int) -> DataFrame:
        """Return cumulative totals through ``delivery_id``, preserving bucketing. Raises if a delivery is missing."""
        if delivery_id < 0:
            raise ValueError("deliveries are numbered from 0")
        return self._merged(list(self._stretches(0, delivery_id + 1)))
