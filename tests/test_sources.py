"""Tests for input readers and for fault-tolerant, idempotent writes."""

from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pandas as pd
import pytest

from tabfold.plans.features.ingest import txn_csv_ingest
from tabfold.session import concurrently, create_local_df
from tabfold.sources.keyed_table import KeyedTable
from tabfold.sources.runs import AppendOnlyLog
from tabfold.sources.storage import (
    find_completed_output,
    shared_folder,
    load_or_build_table,
    workspace,
    write_csv,
)
from tabfold.sources.tables import PURCHASE_COLUMNS, measurement_columns, read_table
from tests.brute_force import read_csv_folder
from tests.odd_tables import write_table

VALID_ROW = dict(
    zip(
        PURCHASE_COLUMNS, "C1,M1,2017-03-12 02:30:00,-0.5,1,0,Y,N,1.0,A,7,+8".split(",")
    )
)


def line(**overrides):
    return ",".join({**VALID_ROW, **overrides}.values())


# Synthetic CSV lines covering valid edge cases and deliberately malformed input.
EXPECTED_STATUS_BY_LINE = {
    line(): "ok",
    line() + "\r": "ok",
    line(merchant_id='"a, ""b"""', purchase_amount='"1e-3"'): "ok",
    line(
        merchant_id=" x ",
        installments="NA",
        category_2='"NaN"',
        category_3='""',
        merchant_category_id="",
    ): "ok",
    line(merchant_id='"' + 'x""' * 20_000 + '"'): "ok",
    line(installments="-9223372036854775808"): "ok",
    line() + ",": "field_count",
    line().rsplit(",", 1)[0]: "field_count",
    line() * 500: "field_count",
    " ": "field_count",
    line() + "\r\r": "bad_value",
    line() + "\n": "bad_value",
    ",".join(PURCHASE_COLUMNS): "bad_value",
    **{
        line(purchase_date=text): "bad_value"
        for text in ("2017-02-30 00:00:00", "2017-1-1 0:0:0", "2017-01-01")
    },
    **{
        line(purchase_date=f"2017-01-01 {text}"): "bad_value"
        for text in ("24:00:00", "23:59:60", "10:00:00.5")
    },
    **{
        line(purchase_amount=text): "bad_value"
        for text in ('"0,5"', "1e999", "inf", "1.5d", " 1")
    },
    **{
        line(installments=text): "bad_value"
        for text in ("1.0", "three", "9223372036854775808", "٣", "na")
    },
    line(card_id="NA", installments="x"): "bad_value",
    line(card_id=""): "missing",
    line(purchase_date="NaN"): "missing",
}


def write_landing_csv(landing_dir, lines):
    write_table(
        landing_dir,
        "txn_csv_lines",
        [("a.csv", i, text) for i, text in enumerate(["header", *lines], start=1)],
    )
    return str(landing_dir)


def test_ingest_assigns_expected_status_to_each_csv_line(spark, tmp_path):
    result = txn_csv_ingest(
        spark,
        write_landing_csv(tmp_path, [*EXPECTED_STATUS_BY_LINE, "", "\r", None]),
        str(tmp_path / "out"),
    )
    rows = result.orderBy("line_no").collect()
    assert [row.status for row in rows] == list(EXPECTED_STATUS_BY_LINE.values())
    assert rows[0][3:] == (
        "C1",
        "M1",
        datetime(2017, 3, 12, 2, 30),
        -0.5,
        1,
        0,
        "Y",
        "N",
        1.0,
        "A",
        7,
        8,
    )
    assert (rows[2].merchant_id, rows[2].purchase_amount) == ('a, "b"', 0.001)
    assert (
        rows[3].merchant_id,
        rows[3].installments,
        rows[3].category_2,
        rows[3].category_3,
    ) == (" x ", *[None] * 3)
    assert all(set(row[3:]) == {None} for row in rows if row.status != "ok")
    quarantined = pd.read_parquet(tmp_path / "out" / "quarantine")
    assert set(quarantined.raw_line) == {
        text for text, status in EXPECTED_STATUS_BY_LINE.items() if status != "ok"
    }


def test_second_ingest_appends_only_new_lines(spark, tmp_path):
    output_dir = tmp_path / "out"
    txn_csv_ingest(spark, write_landing_csv(tmp_path, [line(), "bad"]), str(output_dir))
    assert (
        txn_csv_ingest(
            spark, write_landing_csv(tmp_path, [line(), "bad", line()]), str(output_dir)
        ).count()
        == 3
    )
    assert (
        len(pd.read_parquet(output_dir / "purchases")),
        len(pd.read_parquet(output_dir / "quarantine")),
    ) == (2, 1)


def test_read_table_raises_on_missing_column(spark, tmp_path):
    pd.DataFrame({"card_id": ["a"]}).to_parquet(tmp_path / "outlier_scores.parquet")
    with pytest.raises(ValueError, match="outlier_proba"):
        read_table(spark, str(tmp_path), "outlier_scores")


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = "first_active_month,extra,card_id,feature_3,feature_2,feature_1,target\n2017-06,x,C1,0,,5,-inf\n"
    (tmp_path / "card_train.csv").write_text(text)
    (tmp_path / "wide_test.csv").write_text("ID_code,var_10,var_2\nr1,1.5,2\n")
    [card] = read_table(spark, str(tmp_path), "card_train").collect()
    assert tuple(card) == ("C1", datetime(2017, 6, 1), 5, None, 0, float("-inf"))
    wide_df = read_table(spark, str(tmp_path), "wide_test")
    assert (measurement_columns(wide_df), tuple(wide_df.first())) == (
        ["var_2", "var_10"],
        ("r1", 2.0, 1.5),
    )


def test_completed_table_is_not_rebuilt(spark, tmp_path):
    path = str(tmp_path / "table")
    assert load_or_build_table(spark, path, lambda: spark.range(3)).count() == 3
    assert (
        load_or_build_table(spark, path, partial(pytest.fail, "built twice")).count()
        == 3
    )


def test_incomplete_table_is_rebuilt_without_deleting_partial_output(spark, tmp_path):
    partial_file = tmp_path / "table" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("half a file")
    assert find_completed_output(spark, str(partial_file.parent)) is None
    assert (
        load_or_build_table(
            spark, str(partial_file.parent), lambda: spark.range(3)
        ).count()
        == 3
    )
    assert partial_file.read_text() == "half a file"


def test_existing_csv_is_not_overwritten(spark, tmp_path):
    write_csv(spark.range(2), str(tmp_path / "out"))
    write_csv(spark.range(5), str(tmp_path / "out"))
    assert sorted(read_csv_folder(tmp_path / "out").id) == [0, 1]


def test_workspaces_are_unique_paths_under_shared_folder(spark):
    first = workspace(spark, None)
    second = workspace(spark, None)
    assert first != second and first.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_upserts_by_key_and_ignores_replayed_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=2)
    expected = {}
    assert table.read() is None
    for batch_id in (0, 1, 2, 4, 6, 8, 9):
        changes = {batch_id: batch_id, batch_id + 1: -batch_id}
        assert table.upsert(
            create_local_df(spark, changes.items(), "key int, value int"), batch_id
        )
        expected |= changes
        assert dict(table.read().collect()) == expected
        assert dict(table.changed_by(batch_id).collect()) == changes
    assert not table.upsert(create_local_df(spark, [(0, 99)], "key int, value int"), 4)
    assert dict(table.read().collect()) == expected


def test_append_only_log_supports_concurrent_writers(spark, tmp_path):
    log = AppendOnlyLog(
        spark, str(tmp_path / "log"), {"number": "int", "params": "string"}
    )
    assert log.read().count() == 0
    params = "{'a': \"b,\n\"}"
    concurrently(
        spark,
        [partial(log.add, {"number": number, "params": params}) for number in range(8)],
    )
    assert dict(log.read().collect()) == dict.fromkeys(range(8), params)
