"""Run output folders, the run log, and readers for predictions from previous runs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.functions.numeric import finite
from tabfold.session import create_local_df
from tabfold.sources.storage import (
    CSV_OPTIONS,
    find_completed_output,
    exists,
    list_folder,
    read_file,
)
from tabfold.sources.tables import (
    RUN_FOLDERS,
    RUN_LOG_COLUMNS,
    to_ddl,
    read_table,
    source_path,
)

# Folder name prefixes for runs on all cards and for runs that exclude outliers.
FULL_RUN_PREFIX = "subm_cv="
NON_OUTLIER_RUN_PREFIX = "non_outlier"

OOF_COLUMNS = ("oof_preds", "oof_preds_with_non_outlier")


class Run(NamedTuple):
    """A run's folder name and its score."""

    name: str
    score: float | None


def format_score(score: float | None) -> str:
    """Format a score for use in output names."""
    return "none" if score is None else f"{score:.6f}"


def run_name(score: float | None, learner: str, prefix: str = "") -> str:
    """Build the folder name for a run."""
    return f"{prefix}{FULL_RUN_PREFIX}{format_score(score)}_clf={learner}"


def utc_timestamp() -> str:
    """Return the current UTC time in the log timestamp format."""
    return datetime.now(UTC).strftime("%Y-%m-%d-%H-%M-%S")


def oof_values(df: DataFrame) -> DataFrame:
    """Select out-of-fold predictions as ``datapath, card_id, value``, using the first finite ``OOF_COLUMNS`` value."""
    return df.selectExpr(
        "datapath",
        "card_id",
        f"coalesce({', '.join(map(finite, OOF_COLUMNS))}) AS value",
    )


@dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only Parquet table, created on first write."""

    spark: SparkSession
    path: str
    columns: dict[str, str]

    def append(self, df: DataFrame) -> None:
        """Append records in a unique subfolder, so writes cannot conflict with each other or with existing data."""
        df.selectExpr(*self.columns).write.parquet(
            f"{self.path}/{utc_timestamp()}-{uuid.uuid4().hex}"
        )

    def add(self, record: Mapping[str, object]) -> None:
        """Append a single timestamped record. Missing columns are set to null."""
        entry = {"logged_at": utc_timestamp(), **record}
        self.append(
            create_local_df(
                self.spark,
                [[entry.get(name) for name in self.columns]],
                to_ddl(self.columns),
            )
        )

    def read(self) -> DataFrame:
        """Read all records in the log."""
        if not exists(self.spark, self.path):
            return create_local_df(self.spark, [], to_ddl(self.columns))
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class RunStore:
    """Runs stored in an output folder: ``runs/NAME/{oof,submission,models,feature_importance}`` and ``run_log``."""

    spark: SparkSession
    root: str

    @property
    def log(self) -> AppendOnlyLog:
        """The log, with one record per completed run. It is written last, so a logged run has all its files."""
        return AppendOnlyLog(self.spark, f"{self.root}/run_log", RUN_LOG_COLUMNS)

    def folder(self, name: str) -> str:
        """Return the path of a run's folder."""
        return f"{self.root}/{RUN_FOLDERS}/{name}"

    def finished(self, prefix: str, settings: Mapping[str, object]) -> Run | None:
        """Return the latest logged run matching ``prefix`` and the column values in ``settings``, or None."""
        log_df = self.log.read().where(
            F.col("datapath").startswith(prefix + FULL_RUN_PREFIX)
        )
        for column, value in settings.items():
            log_df = log_df.where(F.col(column).eqNullSafe(value))
        latest = (
            log_df.orderBy(F.desc("logged_at")).select("datapath", "cv_score").first()
        )
        return latest and Run(*latest)

    def names(self, key: str) -> list[str]:
        """List the runs whose predictions are fully written and use ``key`` as their key column."""

        def has_predictions(name: str) -> bool:
            folders = [
                find_completed_output(self.spark, f"{self.folder(name)}/{kind}")
                for kind in ("oof", "submission")
            ]
            files = (
                [
                    file
                    for file in list_folder(self.spark, folders[0])
                    if file.endswith(".csv")
                ]
                if all(folders)
                else []
            )
            return (
                bool(files)
                and read_file(self.spark, f"{folders[0]}/{files[0]}", len(key) + 1)
                == f"{key},".encode()
            )

        return list(
            filter(
                has_predictions, list_folder(self.spark, f"{self.root}/{RUN_FOLDERS}")
            )
        )

    def predictions(self, names: Sequence[str], kind: str, key: str) -> DataFrame:
        """Read the given runs' ``oof`` or ``submission`` files as ``datapath, key, value`` rows in a single scan."""
        folders = {
            name: find_completed_output(self.spark, f"{self.folder(name)}/{kind}")
            for name in names
        }
        if incomplete_runs := [
            name for name, folder in folders.items() if folder is None
        ]:
            raise FileNotFoundError(
                f"run {incomplete_runs[0]} has no finished {kind} files"
            )
        if not folders:
            return create_local_df(
                self.spark, [], f"datapath string, {key} string, value double"
            )
        reader = self.spark.read.schema(f"{key} string, value double").options(
            **CSV_OPTIONS, multiLine=True
        )
        datapath_expr = "url_decode(replace(split_part(_metadata.file_path, '/', -3), '+', '%2B')) AS datapath"
        # Keys are never null, but the CSV reader parses empty strings as null.
        return reader.csv(list(folders.values())).selectExpr(
            datapath_expr, f"coalesce({key}, '') AS {key}", "value"
        )


def _read_run_predictions(
    spark: SparkSession, data_dir: str, table: str, kind: str
) -> DataFrame | None:
    """Read predictions from a run store if ``table`` resolves to one in ``data_dir``; otherwise return None."""
    root, _, entry = source_path(spark, data_dir, table).rpartition("/")
    if entry != RUN_FOLDERS:
        return None
    store = RunStore(spark, root)
    return store.predictions(store.names("card_id"), kind, "card_id")


def read_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored out-of-fold predictions as ``datapath, card_id, value``. The result may contain duplicates."""
    predictions_df = _read_run_predictions(spark, data_dir, "run_oof", "oof")
    return (
        oof_values(read_table(spark, data_dir, "run_oof"))
        if predictions_df is None
        else predictions_df
    )


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored test predictions as ``datapath, card_id, value``. The result may contain duplicates."""
    if (
        predictions_df := _read_run_predictions(
            spark, data_dir, "run_submissions", "submission"
        )
    ) is not None:
        return predictions_df
    df = read_table(spark, data_dir, "run_submissions")
    return df.selectExpr("datapath", "card_id", f"{finite('target')} AS value")
