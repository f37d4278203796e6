"""Test card, merchant, profiling and score reports on small synthetic datasets against hand-calculated values."""

import hashlib
from datetime import datetime
from itertools import count, islice
from math import inf, nan, sqrt

import pytest

from tabfold.plans.features.card_summaries import card_coverage, card_indicator_shares
from tabfold.plans.features.cards import card_base_features
from tabfold.plans.features.merchants import merchant_features
from tabfold.plans.preparation.codes import offset_index_encoding
from tabfold.plans.profiling.columns import (
    column_overview,
    low_cardinality_value_counts,
    narrow_numeric_types,
    usable_feature_columns,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import write_table

# Thirty days before the base date, the base date itself, and ten hours after it.
EARLY = datetime(2018, 12, 27)
ON_TIME = datetime(2019, 1, 26)
LATE = datetime(2019, 1, 26, 10)

MERCHANT_ROW = (
    "m1",
    127,
    -128,
    32767,
    None,
    "Y",
    2.0,
    "N",
    "A",
    "E",
    3.0,
    2.0,
    1.0,
    0.0,
    5.0,
    inf,
)
TABLES = {
    "card_train": [
        ("a", EARLY, 2, 1, 0, -33.0),
        ("b", ON_TIME, 2, 3, None, -30.0),
        ("c", None, None, None, None, 1.0),
    ],
    "card_test": [("t", LATE, 5, 1, 1)],
    "hist_transactions": [
        *[("a", "m1", EARLY, 0.5, 1, 0, "Y", "N", 1.0, "B", 1, 1)] * 2,
        ("a", None, EARLY, 0.5, 1, 0, "Y", "N", 1.0, None, 1, 1),
        ("a", "m2", EARLY, 0.5, 1, 0, "N", "N", 1.0, "b", 1, 1),
        ("stray", "m3", EARLY, 0.5, 1, 0, "Y", "N", 1.0, "B", 1, 1),
    ],
    "new_transactions": [
        (card, merchant, ON_TIME, 0.5, 1, 1, "Y", "N", 1.0, "A", 1, 1)
        for card, merchant in [
            ("a", "m1"),
            ("a", "m3"),
            ("a", "m3"),
            ("a", None),
            ("t", "m1"),
        ]
    ],
    "merchants": [
        MERCHANT_ROW,
        MERCHANT_ROW,
        (
            "m2",
            1,
            1,
            1,
            None,
            "y",
            nan,
            None,
            "?",
            "C",
            -inf,
            4.0,
            -3.0,
            4.0,
            None,
            1.0,
        ),
    ],
    "wide_train": [
        ("r1", 0, 1.0, 0.0, 7.0, None),
        ("r2", 1, 2.0, -0.0, None, nan),
        ("r3", 0, 4.0, 0.0, 7.0, None),
        ("r4", 1, 9.0, 0.0, 7.0, None),
        ("r5", 1, inf, 0.0, nan, None),
    ],
    "wide_test": [("s1", inf, 1.0, 7.0, 1.0), ("s2", -inf, 2.0, 7.0, 1.0)],
}


def find_card_ids_in_fold(prefix, fold, num_cards):
    candidate_ids = (f"{prefix}{number:03}" for number in count())
    ids_in_fold = (
        card_id
        for card_id in candidate_ids
        if int(hashlib.md5(f"42:{card_id}".encode()).hexdigest()[:8], 16) % 5 == fold
    )
    return list(islice(ids_in_fold, num_cards))


# In ascending order: four cards in fold 0, two in fold 1 and two in fold 2.
SCORED_CARDS = [
    *find_card_ids_in_fold("a", 0, 4),
    *find_card_ids_in_fold("b", 1, 2),
    *find_card_ids_in_fold("c", 2, 2),
]
TARGETS = [-33.0, -33.0, 0.0, -30.0, -33.0, 0.0, 0.0, -33.0]
SCORE_TABLES = {
    "card_train": [
        (card, None, 1, 1, 0, target) for card, target in zip(SCORED_CARDS, TARGETS)
    ],
    "outlier_scores": [
        *zip(SCORED_CARDS, [0.9, 0.5, 0.5, 0.1, 0.2, 0.3, 0.6, None]),
        ("unlabelled", 1.0),
    ],
    "run_oof": [
        *[("run", SCORED_CARDS[0], -32.0, None)] * 2,
        ("run", SCORED_CARDS[1], inf, None),
        ("run", SCORED_CARDS[2], nan, 7.0),
        ("run", SCORED_CARDS[5], -2.0, 99.0),
        ("run", "unlabelled", 1.0, None),
        ("other", SCORED_CARDS[6], 3.0, None),
    ],
}


def write_tables(path, tables):
    for name, rows in tables.items():
        write_table(path, name, rows)
    return str(path)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), TABLES)


@pytest.fixture(scope="module")
def scores(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("scores"), SCORE_TABLES)


def test_card_base_features_match_expected_values(spark, folder):
    cards = sorted(
        card_base_features(spark, folder).collect(), key=lambda row: row.card_id
    )
    assert [card[:10] for card in cards] == [
        ("train", "a", EARLY, -33, 1, 4, 30, 60, 30, 0),
        ("train", "b", ON_TIME, -30, 0, 1, 0, 0, 0, None),
        ("train", "c", None, 1, 0, None, None, None, None, None),
        ("test", "t", LATE, None, None, 1, -1, -5, -1, -1),
    ]
    expected_derived_features = [
        ("a", 2 / 30, 1 / 30, 0.0, 3, 1.0, 2, 0, 1.0, 0, 0.5, 1.0, 1.0),
        ("b", None, None, None, 5, 2.5, 3, 2, sqrt(0.5), 6, 0.5, 0.0, None),
        ("c", None, None, None, 0, None, None, None, None, 1, None, None, None),
        ("t", -5.0, -1.0, -1.0, 7, 7 / 3, 5, 1, sqrt(16 / 3), 5, None, 1.0, None),
    ]
    assert_same_rows(
        [(card.card_id, *card[10:]) for card in cards], expected_derived_features
    )


def test_offset_encoding_uses_shared_index_range_with_gaps(spark, folder):
    expected_codes = [
        ("train", "a", 0, 4, 7),
        ("train", "b", 0, 6, None),
        ("train", "c", *[None] * 3),
        ("test", "t", 3, 4, 8),
    ]
    assert_same_rows(
        offset_index_encoding(spark, folder).collect(),
        [(*row, 4 + 3 + 2) for row in expected_codes],
    )


def test_merchant_features_keep_duplicates_and_nullify_invalid_values(spark, folder):
    duplicate_row = (
        "m1",
        1,
        0,
        0,
        4,
        2.0,
        3.0,
        2.0,
        1.5,
        1.0,
        0.0,
        None,
        5.0,
        None,
        None,
    )
    nullified_row = (
        "m2",
        None,
        None,
        None,
        2,
        None,
        None,
        4.0,
        None,
        -3.0,
        4.0,
        -0.75,
        None,
        1.0,
        None,
    )
    assert_same_rows(
        merchant_features(spark, folder).collect(),
        [duplicate_row, duplicate_row, nullified_row],
    )


def test_indicator_shares_include_every_card_indicator_pair(spark, folder):
    purchase_counts = {
        "authorized_flag": {"Y": (3, 1), "N": (1, 0), "nan": (0, 0)},
        "category_1": {"N": (4, 1), "nan": (0, 0)},
        "category_3": {"B": (2, 1), "b": (1, 0), "nan": (1, 0)},
    }
    expected = [
        (card, f"{column}_{value}", num_purchases, num_purchases / total)
        for column, value_counts in purchase_counts.items()
        for value, counts_per_card in value_counts.items()
        for card, num_purchases, total in zip(("a", "stray"), counts_per_card, (4, 1))
    ]
    assert_same_rows(card_indicator_shares(spark, folder).collect(), expected)


def test_card_coverage_reports_presence_in_each_table(spark, folder):
    expected = [
        ("a", True, False, 4, 4, False, 1, 1),
        ("b", True, False, 0, 0, True, 0, 0),
        ("c", True, False, 0, 0, True, 0, 0),
        ("t", False, True, 0, 1, False, 0, 1),
        ("stray", False, False, 1, 0, True, 0, 0),
    ]
    assert_same_rows(card_coverage(spark, folder).collect(), expected)


def test_column_overview_reports_summary_statistics(spark, folder):
    expected = [
        ("id_code", 5, 0.0, 5, 5, *[None] * 7),
        ("target", 5, 0.0, 2, 5, 0.6, sqrt(0.3), 0.0, 0.0, 1.0, 1.0, 1.0),
        ("var_0", 5, 0.2, 5, 4, 4.0, sqrt(38 / 3), 1.0, 1.75, 3.0, 5.25, 9.0),
        ("var_1", 5, 0.0, 1, 5, *[0.0] * 7),
        ("var_2", 5, 0.4, 2, 3, 7.0, 0.0, *[7.0] * 5),
        ("var_3", 5, 1.0, 1, 0, *[None] * 7),
    ]
    assert_same_rows(
        [
            row[1:]
            for row in column_overview(spark, folder, tables=["wide_train"]).collect()
        ],
        expected,
    )


def test_value_counts_break_ties_in_ascending_order(spark, folder):
    expected = [
        *(("id_code", rank, f"r{rank}", None, 1) for rank in range(1, 6)),
        *[("target", 1, None, 1.0, 3), ("target", 2, None, 0.0, 2)],
        *(
            ("var_0", rank, None, value, 1)
            for rank, value in enumerate([1.0, 2.0, 4.0, 9.0], 1)
        ),
        *[("var_1", 1, None, 0.0, 5), ("var_2", 1, None, 7.0, 3)],
    ]
    counts_df = low_cardinality_value_counts(spark, folder, tables=["wide_train"])
    assert_same_rows([row[1:] for row in counts_df.collect()], expected)


def test_null_counts_towards_cardinality_threshold(spark, tmp_path):
    rows = [
        (f"r{i}", 0, float(i), float(i % 29), float(i) if i else None)
        for i in range(30)
    ]
    counts_df = low_cardinality_value_counts(
        spark, write_tables(tmp_path, {"wide_train": rows}), tables=["wide_train"]
    )
    assert {row.column_name for row in counts_df.collect()} == {"target", "var_1"}


def test_downcasting_requires_values_strictly_within_type_bounds(spark, folder):
    report = {
        row.column_name: row[2:]
        for row in narrow_numeric_types(spark, folder, tables=["merchants"]).collect()
    }
    assert len(report) == 11
    assert report["merchant_group_id"] == ("bigint", "smallint", 1, 127, 24, 6)
    assert report["merchant_category_id"] == ("bigint", "smallint", -128, 1, 24, 6)
    assert report["subsector_id"] == ("bigint", "int", 1, 32767, 24, 12)
    assert report["state_id"] == ("bigint", "bigint", None, None, 24, 24)
    assert report["category_2"] == ("double", "float", 2, 2, 24, 12)
    assert report["avg_purchases_lag12"] == ("double", "double", 1, 1, 24, 24)


def test_identifies_usable_feature_columns(spark, folder):
    expected = [
        ("id_code", True, False, False, False, False),
        ("target", True, False, None, False, False),
        ("var_0", False, False, False, True, True),
        ("var_1", False, True, False, False, False),
        ("var_2", False, False, True, True, False),
        ("var_3", False, True, True, False, False),
    ]
    assert_same_rows(usable_feature_columns(spark, folder).collect(), expected)
