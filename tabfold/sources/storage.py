"""Idempotent, restartable writes to any file system that Spark supports.

Output is never deleted, renamed or overwritten. A folder is complete once it contains ``_SUCCESS``. If an interrupted
job leaves it incomplete, the next attempt writes to the sibling ``NAME.retry1``, and readers resolve to that folder.
"""

from __future__ import annotations

import atexit
import itertools
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Codes and counts stay dictionary-encoded, while the hundreds of continuous columns fall back to plain encoding early.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": 16_384}

# Wide tables have few rows per file, so most rows would be dictionary-encoded before reaching the limit above.
_WIDE_COLUMN_THRESHOLD = 100
_WIDE_PARQUET_OPTIONS = {"parquet.dictionary.page.size": 1024}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a model artifact. Fails if the file already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str, most_bytes: int | None = None) -> bytes:
    """Read a small file in full, or up to the first ``most_bytes`` bytes of any file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes()
            if most_bytes is None
            else stream.readNBytes(most_bytes)
        )
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a small JSON file, preserving full double precision."""
    write_file(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str):
    """Read and parse a small JSON file."""
    return json.loads(read_file(spark, path))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder, which goes when the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tabfold-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, where a job can resume, or a unique path under the checkpoint folder if it is unset."""
    return output_dir or f"{shared_folder(spark)}/tabfold-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Like ``reliable_checkpoint``, but also clean up the upstream shuffle files immediately.

    Otherwise they remain on the executors' disks until garbage collection runs on the driver.
    """
    projected_df = rows.select("*")
    checkpointed_df = reliable_checkpoint(projected_df)
    source_rdd = projected_df.rdd
    # Spark only cleans dependencies that it has already resolved, and toDebugString() resolves all of them.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


class RollingCheckpoint:
    """Checkpointed state for an iterative algorithm, retaining only the latest version.

    Spark keeps every checkpoint unless the session was started with ``cleanCheckpoints``. Each instance deletes only
    the checkpoint folders that it created.
    """

    def __init__(self) -> None:
        self._made: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, which may depend on the previous checkpoint, then delete the previous checkpoint."""
        checkpointed_df = checkpoint_and_clean_shuffles(rows)
        self.clear(rows.sparkSession)
        self._made = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        return checkpointed_df

    def clear(self, spark: SparkSession) -> None:
        """Delete the latest checkpoint. Its DataFrame can no longer be read afterwards."""
        checkpoint_path, self._made = self._made, None
        if checkpoint_path:
            file_system, hadoop_path = _get_fs_and_path(spark, checkpoint_path)
            file_system.delete(hadoop_path, True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, ignoring any retry folders."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def _current_attempt_path(spark: SparkSession, path: str) -> str:
    attempts = itertools.chain(
        [path], (f"{path}.retry{attempt}" for attempt in itertools.count(1))
    )
    return next(
        folder
        for folder in attempts
        if not exists(spark, folder) or is_complete(spark, folder)
    )


def find_completed_output(spark: SparkSession, path: str) -> str | None:
    """Return the folder containing the completed output for ``path``, or None."""
    folder = _current_attempt_path(spark, path)
    return folder if exists(spark, folder) else None


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Call ``write`` with an unused folder unless completed output already exists. Return the output folder."""
    folder = _current_attempt_path(spark, path)
    if not exists(spark, folder):
        write(folder)
        if not is_complete(spark, folder):
            write_file(spark, f"{folder}/{_SUCCESS_MARKER}", b"")
    return folder


def load_or_compute_value(
    spark: SparkSession, path: str, compute: Callable[[], object]
):
    """Load a small JSON value, computing and storing it on first use."""
    folder = write_once(
        spark, path, lambda target: write_json(spark, f"{target}/value.json", compute())
    )
    return read_json(spark, f"{folder}/value.json")


def write_csv(rows: DataFrame, path: str) -> str:
    """Write CSV files with headers, one per task, unless completed output already exists."""
    return write_once(rows.sparkSession, path, rows.write.options(**CSV_OPTIONS).csv)


def write_report(rows: DataFrame, path: str) -> str:
    """Write a small report (one row per feature, epoch or pair of runs) as a single CSV file, preserving row order."""
    return write_csv(rows.coalesce(1), path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a Parquet table with any extra writer options, unless completed output exists, and read it back."""
    spark = rows.sparkSession
    defaults = (
        _WIDE_PARQUET_OPTIONS
        if len(rows.columns) > _WIDE_COLUMN_THRESHOLD
        else PARQUET_OPTIONS
    )
    folder = write_once(
        spark,
        path,
        rows.write.options(**defaults, **options).partitionBy(*partition_by).parquet,
    )
    stored_df = spark.read.schema(rows.schema).parquet(folder)
    return (
        stored_df.selectExpr(*(f"`{name}`" for name in rows.columns))
        if partition_by
        else stored_df
    )


def load_or_build_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet table, building and writing it first if needed. Once it is complete, restarts skip ``build``."""
    folder = find_completed_output(spark, path)
    if folder is None:
        return write_table(build(), path, partition_by)
    stored_df = spark.read.parquet(folder)
    return (
        stored_df.selectExpr(*partition_by, f"* EXCEPT ({', '.join(partition_by)})")
        if partition_by
        else stored_df
    )
