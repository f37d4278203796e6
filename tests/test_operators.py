"""Tests comparing the generic operators with pandas and brute-force references on multi-partition data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabfold.operators import encoding
from tabfold.operators.aggregate import SMALL_NUNIQUE, AggSpec, aggregate
from tabfold.operators.columns import numeric_columns, summarise
from tabfold.operators.encoding import fit_indicators, indicator_columns
from tabfold.operators.matrices import reduce_partitions
from tabfold.operators.metrics import approx_roc_auc, correlation, roc_auc
from tabfold.operators.narrowing import downcast_numeric_columns
from tabfold.operators.ranking import average_ranks, count_middle_values, with_position
from tabfold.operators.reshape import align_columns, melt
from tabfold.operators.scaling import fit_median_scalers_melted
from tabfold.operators.skew import HotKeySplitter, Lookup, find_hot_keys
from tabfold.operators.splits import assign_folds, assign_holdout, sample_exactly
from tabfold.session import create_local_df
from tests.brute_force import auc

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    x = np.where(rng.random(NUM_ROWS) < 0.1, np.nan, rng.normal(size=NUM_ROWS))
    return pd.DataFrame(
        {
            "id": [f"k{i}" for i in range(NUM_ROWS)],
            "part": rng.choice(4, NUM_ROWS, p=[0.4, 0.3, 0.299, 0.001]),
            "bunch": np.minimum(rng.geometric(0.01, NUM_ROWS), 900)
            * (rng.random(NUM_ROWS) > 1 / 3),
            "x": x,
            "tied": np.where(rng.random(NUM_ROWS) < 0.6, 0.0, x.round(1)),
            "hour": rng.integers(0, 64, NUM_ROWS),
            "positive": rng.random(NUM_ROWS) < 1 / (1 + np.exp(-np.nan_to_num(x))),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return (
        spark.createDataFrame(frame).replace(float("nan"), None).repartition(5).cache()
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates with the same hot key."""
    return spark.range(0, 120_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "1 AS amount"
    )


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_aggregations_match_pandas(rows, frame):
    statistics = [
        "size",
        "count",
        "sum",
        "mean",
        "min",
        "max",
        "std",
        "var",
        "skew",
        "nunique",
    ]
    spec = AggSpec({"x": statistics, "tied": statistics, "hour": [SMALL_NUNIQUE]})
    actual = aggregate(rows, ["bunch"], spec).toPandas().set_index("bunch").sort_index()
    expected = frame.groupby("bunch").agg(
        {"x": statistics, "tied": statistics, "hour": ["nunique"]}
    )
    assert list(actual.columns) == ["_".join(column) for column in expected.columns]
    np.testing.assert_allclose(
        actual.astype(float), expected.astype(float), rtol=1e-9, atol=1e-9
    )


def test_null_keys_form_a_group(spark):
    df = create_local_df(spark, [("a", 1), (None, 2), (None, 2)], "key string, x int")
    actual = aggregate(df, ["key"], AggSpec({"x": ["size", "nunique", "mode"]}))
    assert set(actual.collect()) == {("a", 1, 1, 1), (None, 2, 1, 2)}


def test_agg_spec_overrides_merges_and_validates_entries():
    base_spec = AggSpec({"x": ["sum", "max"], "y": ["mean"]})
    assert (base_spec | {"x": ["min", F.median]}).outputs == [
        "x_min",
        "x_median",
        "y_mean",
    ]
    assert (base_spec + AggSpec({"x": ["max", "min"]})).outputs == [
        "x_sum",
        "x_max",
        "x_min",
        "y_mean",
    ]
    with pytest.raises(ValueError, match="unknown statistic"):
        AggSpec({"x": ["average"]})


def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, no_broadcast
):
    assert len(find_hot_keys(skewed, ["key"])) == 1
    lookup = Lookup.of(
        spark.range(-1, 4000).selectExpr("id AS key", "2 * id AS doubled")
    )
    joined_df = lookup.attach_to(skewed, ["key"])
    assert not lookup.small
    assert (
        joined_df.where("doubled <=> IF(key < 4000, 2 * key, NULL)").count()
        == joined_df.count()
        == 120_000
    )
    assert (
        max_partition_share(joined_df)
        < 1 / 3
        < max_partition_share(skewed.join(lookup.table, "key", "left"))
    )


def test_lookup_size_is_measured_in_bytes(spark):
    assert Lookup.of(spark.range(1000)).small
    assert not Lookup.of(spark.range(3).selectExpr("repeat('x', 5000000) AS key")).small


def test_hot_key_splitter_avoids_partition_skew(skewed):
    def sum_by_key(df):
        return df.groupBy("key").sum("amount")

    splitter = HotKeySplitter.of(skewed, "key")
    assert sorted(splitter.run(sum_by_key, skewed).collect()) == sorted(
        sum_by_key(skewed).collect()
    )
    assert max_partition_share(splitter.run(lambda df: df, skewed).checkpoint()) < 0.12


def test_positions_are_consecutive_across_partitions(rows, frame):
    indexed_df, row_count = with_position(rows, ["id"])
    assert indexed_df.rdd.getNumPartitions() > 1 and row_count == NUM_ROWS
    assert dict(indexed_df.select("position", "id").collect()) == dict(
        enumerate(sorted(frame.id))
    )


def test_average_ranks_match_pandas(rows, frame):
    ranks = average_ranks(melt(rows, "array(x, tied)")).table.toPandas()
    for column_no, name in enumerate(["x", "tied"]):
        column_ranks = ranks[ranks.column_no == column_no].set_index("value")
        np.testing.assert_array_equal(
            frame[name].map(column_ranks["rank"]), frame[name].rank()
        )
        assert (column_ranks.unit_rank.min(), column_ranks.unit_rank.max()) == (0, 1)


def test_medians_of_overlapping_sets_are_exact(rows, frame):
    part_sets = [[0], [1], [0, 1], [1, 2], [0, 1, 2]]
    melted_df = melt(rows.where("part < 3"), "array(x, tied, x + part)", "part")
    fitted_scalers = fit_median_scalers_melted(melted_df, 3, part_sets)
    for parts, scalers in zip(part_sets, fitted_scalers):
        subset = frame[frame.part.isin(parts)]
        for scaler, values in zip(
            scalers, (subset.x, subset.tied, subset.x + subset.part)
        ):
            imputed = values.fillna(values.median())
            expected = (values.median(), imputed.mean(), imputed.std(ddof=0))
            assert (scaler.fill, scaler.centre, scaler.spread) == pytest.approx(
                expected, rel=1e-10, abs=1e-14
            )
    assert count_middle_values(melted_df.where("column_no = 0")).count() < NUM_ROWS / 10


def test_auc_matches_pairwise_reference(rows, frame):
    for score in ("x", "tied"):
        scored_pdf = frame[(frame.part < 3) & frame[score].notna()]
        expected = {
            part: auc(group[score], group.positive)
            for part, group in scored_pdf.groupby("part")
        }
        for auc_fn, tolerance in ((roc_auc, 1e-12), (approx_roc_auc, 0.0012)):
            actual = auc_fn(
                rows.where("part < 3"), ["part"], score, "positive"
            ).collect()
            assert {row.part: row.auc for row in actual} == pytest.approx(
                expected, abs=tolerance
            )
            assert {row.part: row.positives for row in actual} == scored_pdf.groupby(
                "part"
            ).positive.sum().to_dict()


def test_undefined_metrics_are_null(rows, frame):
    assert {row.auc for row in roc_auc(rows, ["part"], "x", "TRUE").collect()} == {None}
    actual = rows.selectExpr(
        correlation("x", "tied"), correlation("x", "IF(x IS NULL, 5D, 0.1D)")
    ).first()
    assert tuple(actual) == (pytest.approx(frame.x.corr(frame.tied)), None)


def test_folds_are_balanced_and_independent_of_row_order(rows):
    folds_pdf = assign_folds(rows, "id", stratify="part").toPandas()
    assert np.ptp(folds_pdf.fold.value_counts()) <= 1
    assert (
        np.ptp(pd.crosstab(folds_pdf.part, folds_pdf.fold).to_numpy(), axis=1) <= 1
    ).all()
    reordered_df = assign_folds(
        rows.orderBy("x").select("id", "part"), "id", stratify="part"
    )
    assert dict(reordered_df.select("id", "fold").collect()) == dict(
        zip(folds_pdf.id, folds_pdf.fold)
    )


@pytest.mark.parametrize(("size", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_splits_have_exact_sizes(spark, size, held_out):
    assert assign_holdout(spark.range(size), "id").where("held_out").count() == held_out
    assert sample_exactly(
        spark.range(size), "id", 10, seed=1
    ).distinct().count() == min(size, 10)


def test_indicator_column_names_are_unique(spark):
    df = create_local_df(
        spark, [("B",), ("b",), ("b 2",), ("b_2",), (None,)], "plan string"
    )
    columns = indicator_columns(fit_indicators(df, ["plan"], with_null=True))
    assert list(columns) == [
        "plan_B",
        "plan_b_2",
        "plan_bu00202",
        "plan_b_2_2",
        "plan_nan",
    ]
    assert (
        df.selectExpr(*columns.values()).toPandas().to_numpy().tolist()
        == np.eye(5).tolist()
    )


def test_too_many_categories_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MOST_INDICATORS", 10)
    with pytest.raises(ValueError, match="more than 10"):
        fit_indicators(spark.range(11), ["id"])


def test_downcasting_preserves_values(spark):
    values = [
        (126, 127, -128, 2**31, 0.5, float("inf"), None),
        (-127, 0, 0, 0, None, 1.0, None),
    ]
    df = create_local_df(
        spark, values, "a long, b long, c long, d long, e double, f double, g long"
    )
    downcast_df, _ = downcast_numeric_columns(df)
    assert [
        dtype for _, dtype in downcast_df.dtypes
    ] == "tinyint smallint smallint bigint float double bigint".split()
    assert downcast_df.collect() == df.collect()


def test_column_with_one_value_and_nulls_is_not_constant(spark):
    nan, inf = float("nan"), float("inf")
    values = [(1.0, 1.0, None, inf, 0.0), (1.0, None, nan, -inf, -0.0)]
    df = create_local_df(
        spark, values, "a double, b double, c double, d double, e double"
    )
    assert [summary.varies for summary in summarise(df, df.columns).values()] == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_column_selection_and_alignment(spark):
    df = spark.range(1).selectExpr(
        "'a' AS key", "1 AS x", "TRUE AS flag", "2D AS stacked_x", "3 AS target"
    )
    assert numeric_columns(df, {"target"}, "stacked") == ["x", "flag"]
    assert align_columns(df, ["absent", "x"]).collect() == [(None, 1)]


def test_reduce_partitions_preserves_partition_order(spark):
    def collect_ids(batches):
        return [int(value) for batch in batches for value in batch["id"]]

    assert reduce_partitions(
        spark.range(0, 30, numPartitions=40), collect_ids, lambda a, b: a + b
    ) == list(range(30))
