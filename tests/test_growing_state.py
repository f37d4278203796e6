"""Tests for the dictionaries, totals and key sets persisted across incremental loads, using synthetic data."""

import pytest

from tabfold.plans.features.running_pairs import card_loyalty_by_delivery
from tabfold.plans.preparation.growing_dictionary import update_dictionary
from tabfold.session import create_local_df
from tabfold.sources.buckets import BucketedTables, BucketedTotals
from tabfold.sources.key_set import KeySet
from tests.comparing import assert_same_rows


def never():
    raise AssertionError("a stored delivery was read again")


def has_shuffle(df):
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_appends_codes_without_reprocessing_stored_deliveries(
    spark, tmp_path
):
    def make_loader(*rows):
        return lambda: create_local_df(
            spark, [(0, *row) for row in rows], "id int, shop string, code bigint"
        )

    initial_df = update_dictionary(
        spark,
        str(tmp_path),
        [make_loader(("m", 10), ("m", 9), ("", 9))],
        "id",
        ["shop", "code"],
    )
    initial_entries = [(0, 0, "", 0), (0, 0, "m", 1), (0, 1, "9", 2), (0, 1, "10", 3)]
    assert_same_rows(initial_df.collect(), initial_entries)
    loaders = [
        never,
        make_loader(),
        make_loader(("9", 9), (None, -1)),
        make_loader((None, 10)),
    ]
    updated_df = update_dictionary(
        spark, str(tmp_path), loaders, "id", ["shop", "code"]
    )
    assert_same_rows(
        updated_df.collect(),
        [*initial_entries, (2, 0, None, 4), (2, 0, "9", 5), (2, 1, "-1", 6)],
    )


def test_as_of_totals_read_few_tables_without_shuffle(spark, tmp_path):
    fields = [
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 40 END AS card",
        "id % 4 AS shop",
        "id AS spend",
    ]
    df = spark.range(0, 700, 1, 2).selectExpr(
        *fields, "id AS top", "array(0, 1, 3, 4, 5)[int(id % 5)] AS delivery"
    )
    tables = BucketedTables.open(spark, str(tmp_path), "card", 2)
    totals = BucketedTotals(tables, ["shop"], {"spend": "sum", "top": "max"})
    for delivery in range(6):
        totals.add(
            delivery, lambda delivery_id=delivery: df.where(df.delivery == delivery_id)
        )
    totals.add(3, never)
    for delivery, max_tables_read in ((2, 2), (3, 1), (5, 2)):
        actual, cumulative_pdf = totals.as_of(delivery), df.where(
            df.delivery <= delivery
        ).toPandas().fillna(-1)
        expected = cumulative_pdf.groupby(["card", "shop"], as_index=False).agg(
            {"spend": "sum", "top": "max"}
        )
        assert_same_rows(
            actual.fillna(-1).collect(), expected.astype(int).to_numpy().tolist()
        )
        assert not has_shuffle(actual.groupBy("card").count())
        assert (
            len({file.partition("/rows/")[0] for file in actual.inputFiles()})
            <= max_tables_read
        )
    with pytest.raises(FileNotFoundError):
        totals.as_of(6)


def test_card_loyalty_from_stored_pairs_does_not_shuffle(spark, odd_dir):
    assert not has_shuffle(card_loyalty_by_delivery(spark, odd_dir, buckets=2))


@pytest.fixture(scope="module")
def even_numbers(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('set')}/keys"
    df = spark.range(6000).selectExpr(
        "CASE WHEN id < 4000 THEN 2 * id WHEN id > 4000 THEN 0 END AS key"
    )
    KeySet.stored(spark, path, ["key"], lambda: df, rows_per_file=200)
    return KeySet.stored(spark, path, ["key"], never)


def test_absent_keys_skip_files_that_range_pruning_would_read(spark, even_numbers):
    batch_df = spark.range(2000).selectExpr("IF(id = 7, 14, 2 * id + 1) AS key")
    assert len(even_numbers.members.files_for(batch_df)) >= 20
    matched_df = even_numbers.members_among(batch_df)
    assert matched_df.collect() == [(14,)] and len(matched_df.inputFiles()) <= 4


def test_known_unknown_split_is_exact_despite_filter_false_positives(
    spark, even_numbers, no_broadcast
):
    df = spark.range(45_000).selectExpr(
        "id", "CASE WHEN id < 30000 THEN id WHEN id > 30000 THEN 2 END AS key"
    )
    assert 4000 < even_numbers.candidates(df).count() < 4030
    is_member = "key % 2 = 0 AND key < 8000"
    assert set(even_numbers.known(df).collect()) == set(df.where(is_member).collect())
    assert (
        sorted(even_numbers.unknown(df).collect())
        == df.where(f"({is_member}) IS NOT TRUE").collect()
    )


def test_key_type_mismatch_raises(spark, even_numbers):
    with pytest.raises(TypeError, match="bigint"):
        even_numbers.unknown(spark.range(3).selectExpr("int(id) AS key"))


def test_empty_key_set_matches_nothing_and_validates_key_columns(spark, tmp_path):
    empty_key_set = KeySet.stored(
        spark, f"{tmp_path}/keys", ["id"], lambda: spark.range(0)
    )
    assert empty_key_set.unknown(spark.range(3)).count() == 3
    with pytest.raises(ValueError, match="holds"):
        KeySet.stored(spark, f"{tmp_path}/keys", ["other"], never)
