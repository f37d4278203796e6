"""Run tracking: run folder export and discovery, and the run log leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal
from tabfold.functions.numeric import finite
from tabfold.functions.text import extract_number_after
from tabfold.operators.candidates import RUN_SCORE
from tabfold.operators.ranking import running_totals
from tabfold.operators.reshape import with_columns, agg_exprs, alias_exprs
from tabfold.operators.skew import Lookup
from tabfold.plans.registry import job
from tabfold.sources.runs import (
    NON_OUTLIER_RUN_PREFIX,
    OOF_COLUMNS,
    RunStore,
    read_submissions,
)
from tabfold.sources.storage import CSV_OPTIONS, workspace, write_once
from tabfold.sources.tables import RUN_TABLES, read_table
from tabfold.sources.versions import job_folder

_VALUE_HEADERS = ", ".join(map(literal, (*OOF_COLUMNS, "target")))

# Captures the run name and prediction type from a file path written by either a training run or export_runs.
_FILE_PATH = (
    r"/(datapath=)?([^/]+)/(?:part=)?(oof|submission)(?:\.retry[0-9]+)?/[^/]+\z"
)


def export_runs(oof_df: DataFrame, submissions_df: DataFrame, folder: str) -> None:
    """Write predictions as CSV partitioned by run, using three write jobs regardless of the number of runs.

    A run's out-of-fold files contain ``oof_preds`` if it has any finite values, and the patched column otherwise.
    """
    raw_col, patched_col = OOF_COLUMNS
    cleaned_df = with_columns(
        oof_df, {column: finite(column) for column in OOF_COLUMNS}
    )
    run_flags = Lookup.of(
        agg_exprs(cleaned_df.groupBy("datapath"), {"is_plain": f"count({raw_col}) > 0"})
    )
    flagged_df = run_flags.attach_to(cleaned_df, ["datapath"])
    outputs = (
        ("oof", flagged_df.where("is_plain"), raw_col),
        ("oof", flagged_df.where("NOT is_plain"), patched_col),
        ("submission", submissions_df, "value AS target"),
    )
    # Disable _SUCCESS markers so that no individual write marks the folder as complete.
    options = CSV_OPTIONS | {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    for part, df, value_expr in outputs:
        deduped_df = df.selectExpr(
            "datapath", f"'{part}' AS part", "card_id", value_expr
        ).distinct()
        deduped_df.write.mode("append").partitionBy("datapath", "part").options(
            **options
        ).csv(folder)


def scan_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Discover runs from the files in a folder and return their score, value column, row counts and mean predictions.

    All files are read in a single scan. Headers are read as data rows to identify each file's value column.
    """

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    def extract_path_group(group: int) -> str:
        return f"regexp_extract(file, r'{_FILE_PATH}', {group})"

    options = CSV_OPTIONS | {
        "header": False,
        "multiLine": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.csv",
    }
    lines_df = (
        spark.read.schema("key string, value string").options(**options).csv(folder)
    )
    is_header = f"coalesce(value IN ({_VALUE_HEADERS}), FALSE)"
    file_stats_df = agg_exprs(
        lines_df.selectExpr("_metadata.file_path AS file", "value")
        .where(f"file RLIKE r'{_FILE_PATH}'")
        .groupBy("file"),
        {
            "patched": f"bool_or(value <=> '{OOF_COLUMNS[1]}')",
            "rows": f"count_if(NOT {is_header})",
            "filled": "count(try_cast(value AS double))",
            "total": "sum(try_cast(value AS double))",
        },
    )
    dir_name = url_decode(extract_path_group(2))
    partition_value = (
        f"IF({dir_name} = '__HIVE_DEFAULT_PARTITION__', '', {url_decode(dir_name)})"
    )
    datapath = f"IF({extract_path_group(1)} = '', {dir_name}, {partition_value})"
    run_files_df = with_columns(
        file_stats_df, {"datapath": datapath, "oof": f"{extract_path_group(3)} = 'oof'"}
    )
    runs_df = agg_exprs(
        run_files_df.groupBy("datapath"),
        {
            "oof_column": f"max(IF(oof, IF(patched, '{OOF_COLUMNS[1]}', '{OOF_COLUMNS[0]}'), NULL))",
            "oof_cards": "sum(IF(oof, rows, 0))",
            "submitted_cards": "sum(IF(oof, 0, rows))",
            "oof_mean": "try_divide(sum(IF(oof, total, 0)), sum(IF(oof, filled, 0)))",
            "submitted_mean": "try_divide(sum(IF(oof, 0, total)), sum(IF(oof, 0, filled)))",
        },
    )
    return runs_df.selectExpr(
        "datapath", f"{RUN_SCORE} AS score", "* EXCEPT (datapath)"
    )


def leaderboard(log_df: DataFrame) -> DataFrame:
    """Return the latest log record for each run, ranked by CV score among runs trained on the same cards."""
    param_exprs = {
        name: extract_number_after("params", f"'{name}': ")
        for name in ("learning_rate", "max_depth")
    }
    parsed_df = log_df.selectExpr(
        *("datapath", "clf", "cv_score", "num_folds"),
        "to_timestamp_ntz(logged_at, 'yyyy-MM-dd-HH-mm-ss') AS logged_at",
        *alias_exprs(param_exprs),
    )
    latest_exprs = {
        name: f"max_by({name}, logged_at)" for name in parsed_df.columns[1:]
    }
    runs_df = with_columns(
        agg_exprs(
            parsed_df.distinct().groupBy("datapath"),
            {**latest_exprs, "times_logged": "count(1)"},
        ),
        {
            "family": f"IF(startswith(datapath, '{NON_OUTLIER_RUN_PREFIX}'), '{NON_OUTLIER_RUN_PREFIX}', 'full')",
            "standing": "struct(cv_score, datapath)",
        },
    )
    return running_totals(runs_df, ["family"], "standing", "1").selectExpr(
        *(
            "datapath",
            "family",
            "int(below + 1) AS position",
            "clf",
            "cv_score",
            "num_folds",
        ),
        *("logged_at", "times_logged", *param_exprs),
    )


@job
def run_folder_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the input predictions to one folder per run, then discover the runs by scanning those folders."""
    oof_df = read_table(spark, data_dir, "run_oof")
    submissions_df = read_submissions(spark, data_dir)
    path = f"{job_folder(spark, data_dir, output_dir, RUN_TABLES)}/collected_runs"
    return scan_runs(
        spark,
        write_once(
            spark, path, lambda folder: export_runs(oof_df, submissions_df, folder)
        ),
    )


@job
def run_log_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the input records to the stored run log, one run family at a time, and return its leaderboard.

    The append is idempotent: records already in the log are skipped.
    """
    run_log = RunStore(spark, workspace(spark, output_dir)).log
    records_df = read_table(spark, data_dir, "run_log")
    for truth_test in ("IS FALSE", "IS TRUE"):
        family_df = records_df.where(
            f"startswith(datapath, '{NON_OUTLIER_RUN_PREFIX}') {truth_test}"
        )
        run_log.append(
            family_df.join(run_log.read(), ["datapath", "logged_at"], "left_anti")
        )
    return leaderboard(run_log.read())
