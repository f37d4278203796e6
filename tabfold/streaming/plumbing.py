"""Stream sources and exactly-once sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabfold.session import create_local_df
from tabfold.sources.keyed_table import KeyedTable
from tabfold.sources.storage import (
    is_complete,
    is_folder,
    list_folder,
    size_in_bytes,
    workspace,
    write_once,
)
from tabfold.sources.tables import read_table, table_path
from tabfold.sources.versions import job_folder

# Soft limit on micro-batch size: files are never split, and each batch reads at least one.
BATCH_BYTES = 8 << 30

# Minimum number of micro-batches used to replay a single-file table.
_REPLAY_BATCHES = 3


def stream_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    followed: Sequence[str],
    static: Sequence[str] = (),
) -> str:
    """Return the directory a streaming job resumes from.

    Directories in ``followed`` may receive new files. A change to any other input restarts the job from scratch.
    """
    fixed_inputs = [
        *(
            name
            for name in followed
            if not is_folder(spark, table_path(spark, data_dir, name))
        ),
        *static,
    ]
    return (
        job_folder(spark, data_dir, output_dir, fixed_inputs)
        if fixed_inputs
        else workspace(spark, output_dir)
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream with its declared schema, in micro-batches of up to roughly ``batch_bytes``.

    A directory is streamed in place, regardless of its file count, so later runs pick up new files. A single-file
    table cannot grow, and Spark cannot stream part of a file, so it is replayed from a copy split into smaller files.
    """
    path = table_path(spark, data_dir, name)
    if is_folder(spark, path):
        return read_table(
            spark,
            data_dir,
            name,
            spark.readStream.option("maxBytesPerTrigger", batch_bytes),
        )
    source_df = read_table(spark, data_dir, name)

    def write_split_files(target_path: str) -> None:
        num_batches = max(
            math.ceil(size_in_bytes(spark, path) / batch_bytes), _REPLAY_BATCHES
        )
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        ).parquet(target_path)

    replay_path = write_once(spark, f"{folder}/arrivals/{name}", write_split_files)
    return (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(replay_path)
    )


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all data that has arrived since the last run, then stop. The checkpoint is stored under ``folder``."""
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append a stream's new rows exactly once to the Parquet table under ``folder`` and return the table."""
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{folder}/table"
    )


def append_batches(
    stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Transform each micro-batch, append it exactly once to the table under ``folder`` and return the table.

    Unlike a streaming plan, ``transform`` can inspect a batch before deciding what else to read. Each batch is written
    to its own directory, so a replayed batch reuses its existing output.
    """
    spark = stream_df.sparkSession
    table_dir = f"{folder}/table"

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        write_once(
            spark,
            f"{table_dir}/{batch:012d}",
            lambda target: transform(batch_df).write.parquet(target),
        )

    run_available_now(stream_df.writeStream.foreachBatch(write_batch), folder)
    paths = [
        path
        for name in list_folder(spark, table_dir)
        if is_complete(spark, path := f"{table_dir}/{name}")
    ]
    return (
        spark.read.parquet(*paths)
        if paths
        else transform(create_local_df(spark, [], stream_df.schema.toDDL()))
    )


def apply_updates(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    """Run a stream in update mode, calling ``process_batch`` with each micro-batch's new or changed rows and its ID."""
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), folder
    )


def upsert_batch(table: KeyedTable, changes: DataFrame, batch: int) -> None:
    """Upsert one micro-batch of a stateful stream.

    A replayed batch leaves the table unchanged, but is still evaluated to rebuild the streaming state.
    """
    if not table.upsert(changes, batch):
        changes.write.format("noop").mode("append").save()


def upsert_stream(stream_df: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the keyed table under ``folder`` and return the table."""
    table = KeyedTable(stream_df.sparkSession, f"{folder}/table", keys)
    apply_updates(stream_df, partial(upsert_batch, table), folder)
    return table.read()
