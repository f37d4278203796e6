"""Tests for scalar functions on edge cases where they differ from Spark's default behavior."""

import math
from datetime import date

import pandas as pd
import pytest

from tabfold.functions.dates import (
    calendar_parts,
    days_until,
    epoch_seconds,
    days_until_holiday,
)
from tabfold.functions.hashing import hash_fold
from tabfold.functions.literals import literal, literal_array
from tabfold.functions.numeric import (
    clip_upper,
    clip,
    finite,
    ratio,
    recode_values,
    row_statistics,
    nullify_sentinels,
)
from tabfold.functions.text import DECIMAL_PATTERN, extract_number_after
from tests.brute_force import hash_folds

TIMESTAMPS = [
    "2017-12-24 00:00:00",
    "2017-12-24 00:00:00.000001",
    "2017-12-25 10:00:00",
    "2017-03-12 02:30:00",
    "2017-01-01 23:59:59.999999",
    "1969-12-31 23:59:59.5",
]


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a SQL expression for each given value of column ``x``."""

    def evaluate(expression, values, data_type="double"):
        df = spark.range(1).selectExpr(
            f"explode({literal_array(values, data_type)}) AS x"
        )
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate


def test_non_finite_values_become_null(apply):
    assert apply(finite("x"), [1.5, math.nan, math.inf, -math.inf, None, -1e308]) == [
        1.5,
        *[None] * 4,
        -1e308,
    ]


def test_clipping_preserves_nulls(apply):
    assert apply(clip_upper("x", 0.8), [0.5, 2.0, None]) == [0.5, 0.8, None]
    assert apply(clip("x", 0, 1), [-1.0, 0.5, 2.0, None]) == [0, 0.5, 1, None]


def test_division_by_zero_returns_null(apply):
    assert apply(ratio("1", "x"), [0.0, -0.0, 4.0, None]) == [None, None, 0.25, None]


def test_sentinels_and_recoding_require_exact_matches(apply):
    assert apply(nullify_sentinels("x", [-1, 999]), [-1, 0, 999, None], "int") == [
        None,
        0,
        None,
        None,
    ]
    assert apply(
        recode_values("x", {"Y": 1, "N": 0}), ["Y", "N", "y", "Y ", None], "string"
    ) == [1, 0, None, None, None]


def test_string_literals_round_trip(apply):
    texts = [
        "plain",
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "😀",
        "') OR TRUE --",
    ]
    assert apply("x", texts, "string") == texts


def test_day_differences_floor_elapsed_time(apply):
    seconds = epoch_seconds("x")
    christmas = date(2017, 12, 25)
    expected = [(pd.Timestamp(christmas) - pd.Timestamp(ts)).days for ts in TIMESTAMPS]
    assert apply(seconds, TIMESTAMPS, "timestamp_ntz") == [
        pd.Timestamp(ts).timestamp() for ts in TIMESTAMPS
    ]
    assert (
        apply(days_until(seconds, christmas), TIMESTAMPS, "timestamp_ntz") == expected
    )
    days_to_holiday = apply(
        days_until_holiday(seconds, christmas), [*TIMESTAMPS, None], "timestamp_ntz"
    )
    assert days_to_holiday == [1, 0, 0, 100, 100, 100, None]


def test_calendar_parts_follow_iso(apply):
    actual = apply(
        f"array({', '.join(calendar_parts('x').values())})", TIMESTAMPS, "timestamp_ntz"
    )
    timestamps = map(pd.Timestamp, TIMESTAMPS)
    assert actual == [
        [t.month, t.day, t.hour, t.week, t.weekday(), t.weekday() >= 5]
        for t in timestamps
    ]


@pytest.mark.parametrize(
    "values", [(1, 2, 4), (3, None, 0), (None, 5, None), (None, None, None)]
)
def test_row_statistics_skip_nulls(spark, values):
    statistics = row_statistics([f"int({literal(value)})" for value in values])
    actual = spark.range(1).selectExpr(*statistics.values()).first()
    expected = pd.Series(values, dtype=float).agg(list(statistics))
    assert [math.nan if value is None else value for value in actual] == pytest.approx(
        list(expected), nan_ok=True
    )


def test_hash_fold_matches_reference_implementation(apply):
    keys = ["", "a", "Ä", "😀"]
    assert apply(hash_fold("x", 5), keys, "string") == list(hash_folds(keys, 5))


def test_extract_number_after_uses_only_first_marker(apply):
    names = ["subm_cv=10.25_clf=a", "cv=x_cv=1.0", "no score", "cv=3", None]
    assert apply(
        extract_number_after("x", "cv=", DECIMAL_PATTERN), names, "string"
    ) == [10.25, None, None, 3.0, None]
