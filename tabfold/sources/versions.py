"""Output versioning that isolates results computed from different versions of the input tables."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tabfold.sources.storage import exists, list_folder, make_folder, workspace
from tabfold.sources.tables import source_path

logger = logging.getLogger(__name__)


def fingerprint_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, str]:
    """Hash the file names, sizes and modification times of each named table that exists, without opening any files."""
    listings = []
    for name in dict.fromkeys(names):
        try:
            path = source_path(spark, data_dir, name)
        except FileNotFoundError:
            continue
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        rel_path = f"substring_index(path, '/{path.rpartition('/')[2]}', -1)"
        listings.append(
            files.selectExpr(
                f"'{name}' AS name",
                f"xxhash64({rel_path}, length, modificationTime) AS file",
            )
        )
    if not listings:
        return {}
    digests = reduce(DataFrame.union, listings).groupBy("name").agg({"file": "bit_xor"})
    return {name: f"{digest % 2**64:016x}" for name, digest in digests.collect()}


def job_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    input_tables: Iterable[str],
) -> str:
    """Return a job's output folder for the current versions of its input tables.

    This is ``output_dir`` until an input changes, then its ``version_2`` subfolder, and so on. Earlier results are
    left untouched. If none of the input tables exist, the latest version is used. Without an ``output_dir``, a unique
    path under the shared checkpoint folder is returned.
    """
    if not output_dir:
        return workspace(spark, None)
    current = fingerprint_tables(spark, data_dir, input_tables)
    folders = itertools.chain(
        [output_dir],
        (f"{output_dir}/version_{version}" for version in itertools.count(2)),
    )
    for folder, next_folder in itertools.pairwise(folders):
        # Fingerprints are recorded as the names of empty marker folders, which concurrent jobs can safely create.
        recorded = dict(
            entry.split("=") for entry in list_folder(spark, f"{folder}/input_versions")
        )
        inputs_match = all(
            recorded.get(name, digest) == digest for name, digest in current.items()
        )
        if inputs_match and (current or not exists(spark, next_folder)):
            for name in current.keys() - recorded.keys():
                make_folder(spark, f"{folder}/input_versions/{name}={current[name]}")
            if folder != output_dir:
                logger.info(
                    "%s holds results of other inputs; using %s", output_dir, folder
                )
            return folder
