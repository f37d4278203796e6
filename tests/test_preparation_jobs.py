"""Tests checking randomized, approximate and non-SQL jobs against brute-force references and their invariants."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabfold.plans.features.card_merchant import hist_new_pair_features
from tabfold.plans.features.card_purchases import hist_card_features, new_card_features
from tabfold.plans.features.card_summaries import (
    approx_card_distincts,
    custom_aggregation_spec,
    span,
)
from tabfold.plans.features.cards import card_base_features_onehot
from tabfold.plans.features.feature_table import (
    card_feature_table_merchants,
    card_feature_table_onehot,
)
from tabfold.plans.features.merchants import (
    card_merchant_profile,
    merchant_features_onehot,
)
from tabfold.plans.preparation.wide_matrices import (
    approx_median_impute,
    approx_rank_gauss,
    fold_impute_scale,
    swap_noise,
    wide_rank_gauss,
    wide_standard_scale,
)
from tabfold.plans.profiling.columns import approx_column_overview
from tabfold.plans.profiling.drift import origin_balanced_sample
from tabfold.sources import storage
from tests.brute_force import (
    auc,
    read_measurements,
    read,
    standardised,
    non_constant_columns,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import write_table


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def finite(column):
    return column.where(np.isfinite(column)) if column.dtype == float else column


@pytest.mark.parametrize(
    ("job", "tolerance"), [(wide_rank_gauss, 1e-12), (approx_rank_gauss, 0.005)]
)
def test_inverse_rank_gauss_recovers_normalized_ranks(spark, folder, job, tolerance):
    varying_cols = non_constant_columns(folder, "train", "test")
    ranks = read_measurements(folder, "train", "test")[varying_cols].rank()
    unit_ranks = (ranks - ranks.min()) / (ranks.max() - ranks.min())
    actual = (
        job(spark, folder)
        .toPandas()
        .set_index("id_code")
        .filter(like="var_")
        .loc[ranks.index]
    )
    np.testing.assert_allclose(
        actual[varying_cols].map(math.erf) / (2 - 1e-9) + 0.5,
        unit_ranks,
        atol=tolerance,
        rtol=0,
    )
    np.testing.assert_allclose(
        actual[varying_cols].agg(["min", "max"]).abs(), 4.3976, atol=1e-4
    )
    assert actual.drop(columns=varying_cols).isna().all(axis=None)
    for name in varying_cols:
        per_rank = actual[name].groupby(ranks[name]).agg(["min", "max"])
        assert (
            per_rank["min"].equals(per_rank["max"])
            and per_rank["min"].is_monotonic_increasing
        )


def test_rank_gauss_is_unchanged_with_broadcast_disabled(spark, odd_dir, request):
    expected = wide_rank_gauss(spark, odd_dir).collect()
    request.getfixturevalue("no_broadcast")
    assert_same_rows(wide_rank_gauss(spark, odd_dir).collect(), expected)


def test_stored_matrix_is_reused_when_inputs_are_missing(spark, odd_dir, tmp_path):
    initial_df = wide_rank_gauss(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        wide_rank_gauss(spark, str(tmp_path / "absent"), str(tmp_path)).collect(),
        initial_df.collect(),
    )


def test_stored_matrix_is_not_reused_for_different_inputs(
    spark, odd_dir, data_dir, tmp_path
):
    counts = [
        wide_standard_scale(spark, input_dir, str(tmp_path)).count()
        for input_dir in (odd_dir, data_dir, odd_dir)
    ]
    assert counts == [231, 1700, 231]


def test_only_incomplete_fold_outputs_are_recomputed(spark, odd_dir, tmp_path):
    expected = fold_impute_scale(spark, odd_dir, str(tmp_path)).collect()
    next(tmp_path.rglob("valid_3/_SUCCESS")).unlink()
    assert_same_rows(
        fold_impute_scale(spark, odd_dir, str(tmp_path)).collect(), expected
    )
    assert [path.name for path in tmp_path.rglob("*.retry*")] == ["valid_3.retry1"]


def test_approx_median_imputes_only_missing_values(spark, folder):
    train = read_measurements(folder, "train")
    input_pdf = read_measurements(folder, "train", "test")
    actual = (
        approx_median_impute(spark, folder)
        .toPandas()
        .set_index("id_code")
        .loc[input_pdf.index]
    )
    assert list(actual.gaps) == list(input_pdf.isna().sum(axis=1))
    np.testing.assert_array_equal(
        actual[input_pdf.columns].where(input_pdf.notna()), input_pdf
    )
    for name in input_pdf.columns[input_pdf.isna().any()]:
        [median], values = (
            actual[name][input_pdf[name].isna()].unique(),
            train[name].dropna(),
        )
        assert math.isnan(median) if values.empty else median in set(values)
        assert (values < median).sum() <= 0.501 * len(values) + 1 and (
            values <= median
        ).sum() >= 0.499 * len(values) - 1


def test_approx_column_overview_is_within_tolerance(spark, folder):
    tables = {name: read(folder, name) for name in ("hist_transactions", "wide_train")}
    report = approx_column_overview(spark, folder).collect()
    assert len(report) == sum(table.shape[1] for table in tables.values())
    for row in report:
        column = finite(tables[row.table_name][row.column_name])
        count = column.count()
        assert (row.value_count, row.missing_count) == (count, len(column) - count)
        assert abs(row.distinct_estimate - column.nunique()) <= max(
            2, 0.05 * column.nunique()
        )
        for quantile, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if column.dtype.kind not in "if" or not count:
                assert value is None
            else:
                assert (column < value).sum() <= (quantile + 0.001) * count + 1
                assert (column <= value).sum() >= (quantile - 0.001) * count - 1 and (
                    column == value
                ).any()


def test_approx_distinct_counts_are_exact_at_low_cardinality_and_close_at_high(
    spark, tmp_path
):
    def make_purchase(card_id, merchant_id, code):
        return (
            card_id,
            merchant_id,
            pd.Timestamp(2017, 1, 1),
            0.0,
            1,
            0,
            "Y",
            "N",
            1.0,
            "A",
            None,
            code,
        )

    hist = [make_purchase("huge", f"m{i}", i % 300) for i in range(30_000)] + [
        make_purchase("small", m, -1) for m in ("", "a")
    ]
    write_table(
        tmp_path,
        "new_transactions",
        [make_purchase("small", "b", 4), make_purchase("blank", None, None)],
    )
    estimates = []
    for rows in (hist, hist[::-1] + hist[:5000]):
        write_table(tmp_path, "hist_transactions", rows)
        estimates.append(
            {
                row.card_id: row[2:]
                for row in approx_card_distincts(spark, str(tmp_path)).collect()
            }
        )
    approx_count = pytest.approx(30_000, rel=0.05)
    assert estimates[0] == {
        "huge": (approx_count, 0, approx_count, 300, 0),
        "small": (2, 1, 3, 2, 0),
        "blank": (0, 0, 0, 0, 0),
    }
    assert estimates[0] == estimates[1]


def test_swap_noise_uses_distinct_donor_for_each_swapped_row(spark, tmp_path):
    # The last batch has 30 rows, so its swap count of 4.5 rounds to 4 (round half to even).
    rows = [
        (f"r{i}", 0, float(i), [None, math.nan, math.inf, 1.0][i % 4])
        for i in range(2078)
    ]
    write_table(tmp_path, "wide_train", rows)
    actual = swap_noise(spark, str(tmp_path)).collect()
    values = {
        (key, f"var_{i}"): repr(value)
        for key, _, *features in rows
        for i, value in enumerate(features)
    }
    assert len(actual) == len(values)
    assert all(
        repr(row.noised_value) == values[row.donor_id or row.id_code, row.column_name]
        for row in actual
    )
    noised_pdf = pd.DataFrame(actual, columns=actual[0].__fields__)
    for (batch, _), group in noised_pdf.groupby(["batch", "column_name"]):
        donors = group.donor_id.dropna()
        assert (len(group), len(donors), donors.nunique()) == (
            (30, 4, 4) if batch == 2 else (1024, 154, 154)
        )
        assert set(donors) <= set(group.id_code[group.donor_id.isna()])
    assert (
        noised_pdf.groupby("id_code").donor_id.count() == 2
    ).mean() == pytest.approx(0.15**2, abs=0.012)
    write_table(tmp_path, "wide_train", rows[::-1])
    assert_same_rows(swap_noise(spark, str(tmp_path)).collect(), actual)


def test_drift_sample_balances_train_and_test(spark, folder):
    train = read(folder, "card_train")
    test = read(folder, "card_test")
    sample = origin_balanced_sample(spark, folder).toPandas()
    sampled_train_ids = sample.card_id[sample.origin]
    assert sorted(sample.card_id[~sample.origin]) == sorted(test.card_id)
    assert (
        len(sampled_train_ids)
        == len(set(sampled_train_ids) & set(train.card_id))
        == min(len(train), len(test))
    )


def test_onehot_feature_table_has_indicators_and_category_proportions(
    spark, odd_dir, tmp_path
):
    features = (
        card_feature_table_onehot(spark, odd_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("card_id")
    )
    cards = (
        pd.concat([read(odd_dir, "card_train"), read(odd_dir, "card_test")])
        .set_index("card_id")
        .loc[features.index]
    )
    assert len(features) == 190 and list(features.feature_1_7) == list(
        cards.feature_1 == 7
    )
    np.testing.assert_array_equal(
        features.days_feature_1_7, features.feature_1_7 * features.elapsed_time
    )
    hist = read(odd_dir, "hist_transactions")
    for column, category in (
        ("hist_category_3_A_mean", "A"),
        ("hist_category_3_b_2_mean", "b"),
    ):
        expected = (
            (hist.category_3.fillna("A") == category).groupby(hist.card_id).mean()
        )
        np.testing.assert_allclose(features[column], expected.reindex(features.index))
    assert {
        path.name for path in Path(tmp_path, "features_onehot").glob("split=*")
    } == {"split=train", "split=test"}


def test_feature_table_can_include_merchant_profiles(spark, odd_dir):
    features = (
        card_feature_table_merchants(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .set_index("card_id")
    )
    assert features.shape == (190, 433 + 2 * 28)
    for source, profiles in (
        card_merchant_profile(spark, odd_dir).toPandas().groupby("source")
    ):
        profiles = profiles.rename(columns={"paired_rows": "card_id_count"})
        expected = (
            profiles.drop(columns="source")
            .set_index("card_id")
            .add_prefix(f"{source}_")
            .reindex(features.index)
        )
        np.testing.assert_allclose(features[expected.columns], expected, atol=1e-9)


def test_intermediate_tables_are_stored_with_one_column_per_feature(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage,
        "shared_folder",
        lambda spark, original=storage.shared_folder: original(spark) and tmp_path,
    )
    for job in (
        hist_card_features,
        new_card_features,
        hist_new_pair_features,
        card_base_features_onehot,
    ):
        job(spark, odd_dir)
    tables = {path.name: pd.read_parquet(path) for path in tmp_path.glob("*/*")}
    assert tables["new_features"].shape[1] == 1 + 129
    assert (
        len(tables["new_card_merchants"])
        == tables["new_features"].new_merchant_id_nunique.sum()
    )
    assert (tables["hist_features"].shape[1], tables["pair_features"].shape[1]) == (
        1 + 137,
        1 + 112,
    )
    assert "hist_duration_max_merchant_card_std" in tables["hist_features"]
    assert (
        len(tables["hist_card_merchants"])
        == tables["hist_features"].hist_merchant_id_nunique.sum()
    )
    assert (
        tables["cards_onehot"].card_id.is_unique
        and "days_feature_1_7_ratio" in tables["cards_onehot"]
    )


def test_aggregation_accepts_custom_keys_and_statistics(spark, odd_dir):
    entries = [{"installments": ["sum"], "card_id": ["size"]}, {"installments": [span]}]
    actual = custom_aggregation_spec(spark, odd_dir, ["source"], entries)
    sizes = {
        source: len(read(odd_dir, f"{source}_transactions"))
        for source in ("hist", "new")
    }
    assert actual.columns == ["source", "installments_span", "card_id_size"]
    assert_same_rows(
        actual.collect(), [(source, 12, size) for source, size in sizes.items()]
    )


def test_custom_aggregation_groups_all_purchases_by_raw_key(spark, odd_dir):
    actual = custom_aggregation_spec(spark, odd_dir, ["category_3"]).select(
        "category_3", "card_id_size"
    )
    categories = [
        value
        for source in ("hist", "new")
        for value in read(odd_dir, f"{source}_transactions").category_3
    ]
    assert dict(actual.collect()) == Counter(categories) and {None, "b"} <= set(
        categories
    )


def test_merchant_indicator_names_are_in_column_metadata(spark, data_dir):
    names = (
        merchant_features_onehot(spark, data_dir).schema["indicators"].metadata["names"]
    )
    assert "most_recent_sales_range_A" in names and names[-5:] == [
        f"category_2_{code}" for code in range(1, 6)
    ]
