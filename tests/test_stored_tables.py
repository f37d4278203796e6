"""Tests for bucketed tables, key lookups, incremental profiles and CSV schema inference. Inline data is synthetic."""

import math
import shutil
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tabfold.operators.sketches import profile_from_sketches, sketch_columns
from tabfold.plans.features.stored_pairs import (
    join_pairs_with_cards,
    stored_pair_card_join,
)
from tabfold.plans.features.typed_ingest import csv_inferred_ingest
from tabfold.plans.profiling.deliveries import (
    IncrementalProfile,
    incremental_column_profile,
)
from tabfold.plans.registry import sql_definition
from tabfold.session import create_local_df
from tabfold.sources.buckets import BucketedTables
from tabfold.sources.inferred_csv import read_inferred_csv
from tabfold.sources.keyed_table import KeyedTable
from tabfold.sources.ranged_table import RangePartitionedTable
from tabfold.streaming import plumbing
from tabfold.streaming.screening import stream_known_pair_screening
from tests.brute_force import read
from tests.comparing import assert_same_rows, run_sql, same


def never():
    raise AssertionError("a stored result was built again")


def test_bucketed_join_avoids_shuffle_in_new_session_after_recovery(
    spark, odd_dir, tmp_path
):
    original_dir = tmp_path / "first"
    copied_dir = tmp_path / "it's moved"
    expected = stored_pair_card_join(
        spark, odd_dir, str(original_dir), buckets=3
    ).collect()
    assert (
        len(list(original_dir.glob("by_card/*/rows/*.parquet"))) == 9
        and not spark.sql("SHOW TABLES 'tabfold*'").count()
    )
    shutil.copytree(
        original_dir,
        copied_dir,
        ignore=lambda folder, _: ["_SUCCESS"] * folder.endswith("new_pairs"),
    )
    stored_pair_card_join(spark, odd_dir, str(copied_dir))
    assert [folder.name for folder in copied_dir.glob("by_card/*.retry*")] == [
        "new_pairs.retry1"
    ]

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = join_pairs_with_cards(
        BucketedTables.open(new_session, f"{copied_dir}/by_card", "card_id")
    )
    assert_same_rows(joined_df.collect(), expected)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="bucketed by card_id"):
        BucketedTables.open(spark, f"{copied_dir}/by_card", "merchant_id")


def test_key_lookup_prunes_files_and_returns_all_matching_rows(spark, tmp_path):
    df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 2000)) AS key", "id"
    )
    RangePartitionedTable.stored(
        spark, f"{tmp_path}/table", ["key"], lambda: df, rows_per_file=100
    )
    table = RangePartitionedTable.stored(spark, f"{tmp_path}/table", ["key"], never)
    assert len(table.read().inputFiles()) >= 60
    for keys, max_files in (
        (["7", "1999", "absent", None, "7"], 6),
        (["hot"], 22),
        ([], 0),
    ):
        keys_df = create_local_df(spark, [[key] for key in keys], "key string")
        matched_df = table.rows_of(keys_df)
        assert len(matched_df.inputFiles()) <= max_files
        assert_same_rows(
            matched_df.collect(), df.join(keys_df, "key", "left_semi").collect()
        )


def test_keyed_table_lookup_prunes_files_and_returns_latest_rows(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["card", "shop"],
        buckets=2,
        find_by=["card"],
        rows_per_file=50,
    )
    table.upsert(
        spark.range(1000).selectExpr(
            "id div 2 AS card", "id % 2 AS shop", "0L AS visits"
        ),
        0,
    )
    for batch in range(1, 5):
        write = table.upsert if batch < 4 else table.insert_new
        write(
            create_local_df(
                spark,
                [(7, 1, batch), (7, 1 + batch, 1)],
                "card long, shop long, visits long",
            ),
            batch,
        )
    matched_df = table.read(create_local_df(spark, [[7]], "card long"))
    assert sorted(matched_df.collect()) == [
        (7, 0, 0),
        (7, 1, 3),
        *((7, shop, 1) for shop in range(2, 6)),
    ]
    assert (
        table.read().count() == 1004
        and len(matched_df.inputFiles()) < len(table.read().inputFiles()) / 4
    )


def test_screening_recovers_from_crash_between_write_and_commit(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_once = plumbing.write_once

    def write_then_crash(spark, path, write):
        folder = original_write_once(spark, path, write)
        if path.endswith("01"):
            raise InterruptedError
        return folder

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(plumbing, "write_once", write_then_crash)
        stream_known_pair_screening(spark, odd_dir, str(tmp_path), rows_per_file=10)
    result = stream_known_pair_screening(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(
        result, run_sql(sql_definition(stream_known_pair_screening), odd_dir)[1]
    )
    assert (
        len(list(tmp_path.glob("*/table/0*")))
        == len({row.status for row in result})
        == 3
    )


def assert_profile(row, values):
    is_numeric = pd.api.types.is_numeric_dtype(values)
    valid_values = (
        values[np.isfinite(values.astype(float))] if is_numeric else values.dropna()
    )
    assert (row.value_count, row.missing_count) == (
        len(valid_values),
        len(values) - len(valid_values),
    )
    assert abs(row.distinct_estimate - valid_values.nunique()) <= max(
        0.03 * valid_values.nunique(), 1
    )
    stats = [
        row.min_value,
        row.max_value,
        row["mean"],
        row.std,
        row.q25,
        row.q50,
        row.q75,
    ]
    if not (is_numeric and len(valid_values)):
        assert stats == [None] * 7
        return
    x = valid_values.astype(float)
    assert same(
        stats[:4], [x.min(), x.max(), x.mean(), x.std() if len(x) > 1 else None]
    )
    for quantile, value in zip((0.25, 0.5, 0.75), stats[4:]):
        assert (x == value).any() and (x < value).mean() - 0.005 <= quantile <= (
            x <= value
        ).mean() + 0.005


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_incremental_profiles_match_pandas_statistics(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    paths = (f"{input_dir}/{period}_transactions.parquet" for period in ("hist", "new"))
    hist, new = (
        pd.read_parquet(path, dtype_backend="numpy_nullable") for path in paths
    )
    batches = [
        hist[hist.month_lag <= -2],
        hist[hist.month_lag == -1],
        hist[hist.month_lag >= 0],
        new,
    ]
    rows = incremental_column_profile(spark, input_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 4 * 2 * 12
    for row in rows:
        batches_in_scope = batches[
            row.delivery if row.scope == "own" else 0 : row.delivery + 1
        ]
        assert_profile(
            row, pd.concat(batch[row.column_name] for batch in batches_in_scope)
        )


def test_incremental_profile_handles_duplicate_empty_and_late_batches(spark, tmp_path):
    profile = IncrementalProfile(spark, str(tmp_path))
    df = spark.range(20_000).selectExpr("1e9 + hash(id) / 1e7 AS x")
    profile.add(2, lambda: df)
    profile.add(0, lambda: df.limit(0))
    report_before = profile.report().collect()
    profile.add(2, never)
    assert profile.report().collect() == report_before
    profile.add(1, lambda: create_local_df(spark, [[1e9], [math.nan]], "x double"))
    report = {(row.delivery, row.scope): row for row in profile.report().collect()}
    assert_profile(report[0, "so_far"], pd.Series([], dtype=float))
    assert_profile(report[1, "so_far"], pd.Series([1e9, math.nan]))
    assert_profile(report[2, "so_far"], pd.Series([*df.toPandas().x, 1e9, math.nan]))


def test_sketch_size_is_bounded(spark):
    sketches_df = sketch_columns(spark.range(300_000)).cache()
    [sketch_row], [profile_row] = (
        sketches_df.collect(),
        profile_from_sketches(sketches_df).collect(),
    )
    assert len(sketch_row.distinct_sketch) + len(sketch_row.quantile_sketch) < 80_000
    assert_profile(profile_row, pd.Series(range(300_000)))


def test_schema_inference_uses_all_values_in_all_files(spark, tmp_path):
    header = "whole,late,huge,forms,spaced,suffix,nothing,text.1,first_active_month\n"
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "a.csv").write_text(
        header + '+1,1,1,.5,1,1,,"a,""b""\nc",2017-03-12 02:30:00\n' * 2
    )
    lines = "01,2.5,9223372036854775808,1., 2,1d,NA,na,2017-06\nNA,NaN,-0,-inf,3,2,NaN,,\n-7,1E0,0,1e3,3,2,,NA,NA\n"
    (tmp_path / "t.csv" / "b.csv").write_text(header + lines)
    (tmp_path / "empty.csv").write_text("only\n")
    assert_same_rows(
        csv_inferred_ingest(spark, str(tmp_path), f"{tmp_path}/out").collect(),
        [
            ("empty", "only", 1, "double", 0, 0, 0, None, None),
            ("t", "whole", 1, "bigint", 5, 1, 2, -7.0, 1.0),
            ("t", "late", 2, "double", 5, 1, 2, 1.0, 2.5),
            ("t", "huge", 3, "double", 5, 0, 3, 0.0, 2.0**63),
            ("t", "forms", 4, "double", 5, 0, 4, 0.5, 1000.0),
            ("t", "spaced", 5, "string", 5, 0, 3, None, None),
            ("t", "suffix", 6, "string", 5, 0, 3, None, None),
            ("t", "nothing", 7, "double", 5, 5, 0, None, None),
            ("t", "text.1", 8, "string", 5, 2, 2, None, None),
            ("t", "first_active_month", 9, "timestamp_ntz", 5, 2, 2, None, None),
        ],
    )
    stored_pdf = read(f"{tmp_path}/out/typed", "t")
    assert set(stored_pdf["text.1"].dropna()) == {'a,"b"\nc', "na"}
    assert set(stored_pdf.first_active_month.dropna()) == {
        datetime(2017, 3, 12, 2, 30),
        datetime(2017, 6, 1),
    }


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ("b,a\n2017-01,1\n", "header"),
        ("a,b\n1,2017-01,3\n", "MALFORMED"),
        ("a,b\n1,soon\n", "no date"),
    ],
)
def test_rejects_csv_files_with_schema_mismatch(
    spark, tmp_path, second_file, complaint
):
    (tmp_path / "1.csv").write_text("a,b\n1,2017-01\n" + "2,2017-02\n" * 9)
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=complaint):
        read_inferred_csv(spark, str(tmp_path), ["b"]).collect()
