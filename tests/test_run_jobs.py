"""Tests for the output, logging and input validation of the blending, patching and cataloguing jobs."""

import pandas as pd
import pytest
from tabfold.plans.runs.catalogue import run_folder_discovery, run_log_leaderboard
from tests.brute_force import read, read_csv_folder
from tests.comparing import assert_same_rows
from tests.odd_tables import write_table


@pytest.fixture
def one_run_dir(tmp_path):
    write_table(tmp_path, "run_oof", [("subm_cv=1.0_clf=a", "c", 1.0, None)])
    write_table(
        tmp_path, "run_submissions", [("non_outlier_subm_cv=1.0_clf=a", "c", 1.0)]
    )
    return str(tmp_path)


def test_oof_column_name_matches_run_type(spark, data_dir, tmp_path):
    run_folder_discovery(spark, data_dir, str(tmp_path))
    run_dirs = list(tmp_path.glob("collected_runs/datapath=*"))
    assert len(run_dirs) == read(data_dir, "run_oof").datapath.nunique()
    for run_dir in run_dirs:
        prediction_col = (
            "oof_preds_with_non_outlier" if "patched" in run_dir.name else "oof_preds"
        )
        assert list(read_csv_folder(run_dir / "part=oof").columns) == [
            "card_id",
            prediction_col,
        ]


def test_run_log_is_append_only(spark, odd_dir, tmp_path):
    first_result = run_log_leaderboard(spark, odd_dir, str(tmp_path)).collect()
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert_same_rows(
        run_log_leaderboard(spark, odd_dir, str(tmp_path)).collect(), first_result
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())
    stored_log = pd.read_parquet(tmp_path / "run_log")
    assert sorted(map(str, stored_log.params)) == sorted(
        map(str, read(odd_dir, "run_log").params)
    )
