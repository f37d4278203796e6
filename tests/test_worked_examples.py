"""Check job output against hand-computed values on a small synthetic dataset."""

import math
from datetime import datetime

import pytest
from pytest import approx

from tabfold.plans.features.card_merchant import (
    comparison_columns,
    hist_new_pair_features,
    roll_up_pairs,
    summarise_pairs,
)
from tabfold.plans.features.card_purchases import hist_card_features, new_card_features
from tabfold.plans.features.card_summaries import card_modes
from tabfold.plans.features.feature_table import hist_new_combined_features
from tabfold.plans.features.purchase_rows import read_all_purchases
from tabfold.plans.profiling.columns import column_histograms, transformed_histograms
from tabfold.plans.profiling.drift import binned_drift_auc
from tests.odd_tables import write_table

BEST = "subm_cv=1.0_clf=a"
BASE = "non_outlier_subm_cv=1.0_clf=a"
SECOND = "non_outlier_subm_cv=2.0_clf=a"

# The historical purchases are 397, 402 and 437 days before the base date, so each has a month_diff of 12. The new
# purchases are 359 and 331 days before it, with a month_diff of 12 and 13 respectively.
TABLES = {
    "hist_transactions": [
        (
            "c",
            "m1",
            datetime(2017, 12, 24, 12),
            0.2,
            1,
            -1,
            "Y",
            "N",
            1.0,
            "B",
            5,
            None,
        ),
        ("c", "m1", datetime(2017, 12, 20), 5.0, 999, -1, "N", "N", None, "A", 5, None),
        ("c", "m2", datetime(2017, 11, 15), -0.4, 3, -2, "Y", "Y", 2.0, None, 3, None),
    ],
    "new_transactions": [
        ("c", "m1", datetime(2018, 2, 1), 0.25, 2, 1, "Y", "N", 1.0, "A", 5, 7),
        ("c", "m2", datetime(2018, 3, 1), 0.6, 2, 2, "Y", "N", 1.0, "C", 5, 7),
    ],
    "card_train": [
        ("c", datetime(2017, 11, 1), 1, 1, 0, 1.0),
        ("outlier", None, 1, 1, 0, -33.0),
    ],
    "card_test": [("t", None, 1, 1, 0), ("u", None, 1, 1, 0)],
    "outlier_scores": [("c", 0.2), ("outlier", 0.5), ("t", 0.5), ("u", 0.1)],
    "run_oof": [
        (BEST, "c", 4.0, None),
        (BEST, "outlier", -29.0, None),
        (BASE, "c", 1.0, None),
    ],
    "run_submissions": [
        (BEST, "t", -9.0),
        (BEST, "u", -8.0),
        (BASE, "t", 1.0),
        (BASE, "u", 2.0),
    ]
    + [(SECOND, "t", 3.0), (SECOND, "u", 6.0)],
    "wide_train": [(f"r{i}", 0, float(i), 1.0) for i in range(101)],
    "wide_test": [(f"s{i}", None, 1.0) for i in range(100)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(path, name, rows)
    return str(path)


def test_hist_card_features_match_expected_values(spark, folder):
    [card] = hist_card_features(spark, folder).collect()
    assert card.purchase_amount_sum_max_min_mean_var_skew == approx(
        [0.6, 0.8, -0.4, 0.2, 0.36, 0]
    )
    assert card.installments_sum_max_mean_var_skew == [4, 3, 2, 2, None]
    assert (
        card.subsector_id_nunique,
        card.merchant_id_nunique,
        card.merchant_category_id_nunique,
    ) == (2, 2, 0)
    assert card.holiday_20171225_mean_sum == [15, 0 + 5 + 40]
    assert card.category_1_2_3_mean == approx(
        [1 / 3, 4 / 3, 1 / 3]
    ) and card.weekend_mean == approx(1 / 3)
    assert (card.merchant_card_mean[0], card.merchant_card_std[0]) == approx(
        (0.05, 0.9 / math.sqrt(2))
    )
    assert card.clv == approx(
        3 * 0.6 / 12
    ) and card.purchase_date_diff_average_uptonow_uptomin == [39, 13, 397, 437]


def test_new_card_features_match_expected_values(spark, folder):
    [card] = new_card_features(spark, folder).collect()
    assert card.month_diff_mean_var_skew == [
        12.5,
        0.5,
        None,
    ] and card.weekday_mean_min_max == [3, 3, 3]
    assert card.amount_month_lag_ratio_mean_min_max_var_skew[:3] == approx(
        [0.275, 0.25, 0.3]
    )
    assert card.holiday_20180513_mean_sum == [86.5, 100 + 73] and card.clv == approx(
        2 * 0.85 / 12.5
    )


def test_pair_features_support_both_ratio_directions(spark, folder):
    [card] = hist_new_pair_features(spark, folder).collect()
    assert card.pair_purchase_amount_mean == approx(
        [0.475, 0.55 / math.sqrt(2), -0.5, math.sqrt(2)]
    )
    inverse_ratio_df = roll_up_pairs(
        summarise_pairs(read_all_purchases(spark, folder)), pair_ratio="hist/new"
    )
    mean_ratio_expr = comparison_columns("purchase_amount_mean")[
        "pair_purchase_amount_mean_ratio_mean"
    ]
    assert inverse_ratio_df.selectExpr(mean_ratio_expr).first()[0] == approx(
        (2 - 2 / 3) / 2
    )


def test_combined_features_match_expected_values(spark, folder):
    cards = {
        row.card_id: row for row in hist_new_combined_features(spark, folder).collect()
    }
    card = cards["c"]
    assert card[2:8] == (14, 53, 92, 120, 5, 5) and not card.no_new_data
    assert (
        card.purchase_amount_max,
        card.price_total,
        card.month_diff_ratio,
    ) == approx((1.4, 1.45 / 8, 12.5 / 12))
    assert card.clv_sq == approx(0.136 * 0.15) and set(cards["t"][2:]) == {None, True}


def test_modes_ignore_nulls_and_break_ties_by_smallest_value(spark, folder):
    assert card_modes(spark, folder).collect() == [
        ("c", "m1", 2, 5, 2, None, 0, "A", 1)
    ]


def test_histogram_bin_counts_for_raw_and_sqrt_values(spark, folder):
    raw_histogram = (
        column_histograms(spark, folder).where("layout = 'coarse'").orderBy("bin")
    )
    assert [row.occurrences for row in raw_histogram.collect()] == [10] * 9 + [11]
    sqrt_histogram = (
        transformed_histograms(spark, folder).where("variant = 'sqrt'").orderBy("bin")
    )
    assert [row.occurrences for row in sqrt_histogram.collect()] == [
        1,
        3,
        5,
        7,
        9,
        11,
        13,
        15,
        17,
        20,
    ]


def test_drift_auc_is_one_for_null_test_column_and_half_for_constant(spark, folder):
    assert sorted(binned_drift_auc(spark, folder).collect()) == [
        ("var_0", 1.0, 5),
        ("var_1", 0.5, 5),
    ]
