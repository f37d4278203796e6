"""Reusing an output directory never returns stale results computed from different inputs."""

import inspect
import shutil
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabfold.plans.features.card_merchant import hist_new_pair_features
from tabfold.plans.preparation.wide_matrices import wide_standard_scale
from tabfold.plans.registry import all_jobs
from tabfold.session import concurrently
from tabfold.sources import versions
from tabfold.sources.tables import read_table
from tests.comparing import assert_same_rows

# These jobs append each new batch to the same tables, so their output is not versioned.
APPEND_JOBS = {"txn_csv_ingest", "run_log_leaderboard"}
JOBS_WITH_OUTPUT_DIR = {
    name: job
    for name, job in all_jobs().items()
    if "output_dir" in inspect.signature(job).parameters
}


class VersionCheckReached(Exception):
    """Raised to abort a job as soon as it checks its input versions."""


def rewrite_with_scaled_column(path, column, factor):
    """Scale one column and return the file size. Uses uncompressed plain encoding so values do not affect the size."""
    table = pq.read_table(path)
    table = table.set_column(
        table.schema.get_field_index(column), column, pc.multiply(table[column], factor)
    )
    pq.write_table(
        table, path, compression="none", use_dictionary=False, write_statistics=False
    )
    return path.stat().st_size


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (hist_new_pair_features, "new_transactions", "purchase_amount"),
        (wide_standard_scale, "wide_test", "var_0"),
    ],
)
def test_input_change_with_same_file_size_triggers_recompute(
    spark, odd_dir, tmp_path, job, table, column
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "inputs")
    output_dir = str(tmp_path / "output")
    file_size = rewrite_with_scaled_column(input_dir / f"{table}.parquet", column, 1.0)
    old_rows = job(spark, str(input_dir), output_dir).collect()
    assert (
        rewrite_with_scaled_column(input_dir / f"{table}.parquet", column, -0.5)
        == file_size
    )
    new_rows = job(spark, str(input_dir), output_dir).collect()
    assert_same_rows(new_rows, job(spark, str(input_dir)).collect())
    with pytest.raises(AssertionError):
        assert_same_rows(new_rows, old_rows)


def test_each_input_version_maps_to_stable_output_dir(
    spark, odd_dir, data_dir, tmp_path
):
    def get_job_dir(input_dir, *tables):
        return versions.job_folder(spark, input_dir, str(tmp_path), tables)

    assert set(
        concurrently(spark, [partial(get_job_dir, odd_dir, "card_train")] * 4)
    ) == {str(tmp_path)}
    assert get_job_dir(data_dir, "wide_train") == str(tmp_path)
    assert (
        get_job_dir(data_dir, "card_test", "card_train")
        == get_job_dir("absent", "card_train")
        == f"{tmp_path}/version_2"
    )
    assert get_job_dir(odd_dir, "card_test", "card_train") == str(tmp_path)
