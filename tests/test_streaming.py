"""Streams and incremental loads recover from a crash without losing or duplicating records."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabfold.plans.features.purchase_rows import HIST
from tabfold.plans.registry import sql_definition
from tabfold.sources.keyed_table import KeyedTable
from tabfold.streaming.incremental import (
    LOAD_FILTERS,
    IncrementalCardFeatures,
    incremental_card_refresh,
)
from tabfold.streaming.predictions import stream_run_rmse
from tabfold.streaming.purchases import (
    stream_card_aggregates,
    stream_card_merchant_rollup,
)
from tests.comparing import assert_same_rows, run_sql


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_at_batch_one(monkeypatch, table_name, after_writing):
    original_upsert = KeyedTable.upsert

    def crashing_upsert(table, changes, batch):
        if batch != 1 or not table.path.endswith(table_name):
            return original_upsert(table, changes, batch)
        if after_writing:
            original_upsert(table, changes, batch)
        raise SimulatedCrash

    monkeypatch.setattr(KeyedTable, "upsert", crashing_upsert)


def assert_matches_batch_sql(job, result_df, input_dir):
    assert_same_rows(result_df.collect(), run_sql(sql_definition(job), input_dir)[1])


@pytest.mark.parametrize(
    ("job", "after_writing"),
    [
        (stream_card_aggregates, True),
        (stream_card_merchant_rollup, False),
        (stream_run_rmse, True),
    ],
)
def test_stream_recovers_from_mid_batch_crash(
    spark, odd_dir, tmp_path, monkeypatch, job, after_writing
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_at_batch_one(patch, "table", after_writing)
        job(spark, odd_dir, str(tmp_path))
    assert_matches_batch_sql(job, job(spark, odd_dir, str(tmp_path)), odd_dir)
    assert len(list(tmp_path.glob("*/table/*-changes"))) == 3


def write_landing_batch(tables, landing_dir, batch_id):
    """Write every third row of each table, starting at offset `batch_id`, to its landing directory."""
    for name, table in tables.items():
        (landing_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table[batch_id::3],
            landing_dir / f"{name}.parquet" / f"part-{batch_id}.parquet",
        )


def test_interrupted_merge_leaves_previous_snapshot_readable(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = IncrementalCardFeatures(spark, str(tmp_path / "refreshed_cards"))
    hist_df = HIST.read(spark, odd_dir)
    store.apply(hist_df.where(LOAD_FILTERS[0]), 0)
    features_before = store.features().collect()
    store.apply(hist_df, 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_batch_one(patch, "/cards", after_writing=False)
        store.apply(hist_df.where(LOAD_FILTERS[1]), 1)
    assert_same_rows(store.features().collect(), features_before)
    assert_matches_batch_sql(
        incremental_card_refresh,
        incremental_card_refresh(spark, odd_dir, str(tmp_path)),
        odd_dir,
    )
