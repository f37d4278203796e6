"""Tables range-partitioned by key hash, so that key lookups can skip files that cannot match."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.operators.reshape import agg_exprs
from tabfold.operators.skew import Lookup
from tabfold.session import create_local_df
from tabfold.sources.storage import read_json, write_json, write_once

ROWS_PER_FILE = 1_000_000

_HASH = "_key_hash"


def write_range_partitioned(
    df: DataFrame, folder: str, keys: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``df`` to a new folder, range-partitioned by key hash, with a manifest of each file's hash range.

    Skewed keys with too many rows for one task or file are split by a hash of the full row.
    """
    hashed_df = df.withColumn(_HASH, F.xxhash64(*keys))
    sorted_df = hashed_df.repartitionByRange(
        _HASH, F.xxhash64(*df.columns)
    ).sortWithinPartitions(_HASH)
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder}/rows")
    stored_df = df.sparkSession.read.schema(hashed_df.schema).parquet(f"{folder}/rows")
    by_file = stored_df.select("_metadata.file_name", _HASH).groupBy("file_name")
    ranges_df = agg_exprs(by_file, {"low": f"min({_HASH})", "high": f"max({_HASH})"})
    write_json(
        df.sparkSession,
        f"{folder}/ranges.json",
        {"schema": df.schema.toDDL(), "files": ranges_df.collect()},
    )


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table backed by folders written by ``write_range_partitioned`` with the same ``keys``.

    As with any Spark scan, the driver holds only a few bytes of metadata per file. Keys stay on the executors.
    """

    spark: SparkSession
    folders: Sequence[str]
    keys: Sequence[str]

    @classmethod
    def stored(
        cls,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        build: Callable[[], DataFrame],
        rows_per_file: int = ROWS_PER_FILE,
    ) -> RangePartitionedTable:
        """Load the table at ``path``, first building and writing it if no complete copy exists."""
        folder = write_once(
            spark,
            path,
            lambda target: write_range_partitioned(
                build(), target, keys, rows_per_file
            ),
        )
        return cls(spark, [folder], keys)

    @cached_property
    def _contents(self) -> tuple[str, list[str], np.ndarray]:
        """The schema, file paths and per-file min/max key hashes from the manifests."""
        manifests = {
            folder: read_json(self.spark, f"{folder}/ranges.json")
            for folder in self.folders
        }
        file_ranges = {
            f"{folder}/rows/{name}": bounds
            for folder, manifest in manifests.items()
            for name, *bounds in manifest["files"]
        }
        return (
            manifests[self.folders[0]]["schema"],
            list(file_ranges),
            np.array(list(file_ranges.values()), np.int64).reshape(-1, 2),
        )

    def _read(self, files: Sequence[str]) -> DataFrame:
        schema = self._contents[0]
        return (
            self.spark.read.schema(schema).parquet(*files)
            if files
            else create_local_df(self.spark, [], schema)
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._read(self._contents[1])

    def files_for(self, keys_df: DataFrame) -> list[str]:
        """Return the files whose hash range covers a key in ``keys_df``. Key types must match the stored types."""
        _, files, ranges = self._contents

        def find_matching_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_mask = np.zeros(len(ranges), bool)
            for batch in batches:
                hashes = np.sort(batch[0].to_numpy())
                file_mask |= np.searchsorted(hashes, ranges[:, 0]) < np.searchsorted(
                    hashes, ranges[:, 1], "right"
                )
            yield pa.record_batch({"file": np.flatnonzero(file_mask)})

        indices_df = (
            keys_df.select(F.xxhash64(*self.keys))
            .mapInArrow(find_matching_files, "file bigint")
            .distinct()
        )
        return [files[row.file] for row in indices_df.collect()]

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Semi join the table with ``keys_df``, reading only the files that could contain a match."""
        lookup = Lookup.of(keys_df.select(*self.keys).distinct())
        files = self._contents[1]
        candidates_df = self._read(
            self.files_for(lookup.table) if len(files) > 1 else files
        )
        return lookup.attach_to(candidates_df, self.keys, "left_semi").select(
            candidates_df.columns
        )
