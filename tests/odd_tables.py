"""Small input tables that cover edge cases. All data here is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabfold.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
NULL_AND_NON_FINITE_VALUES = (None, NAN, INF, -INF)
NUM_WIDE_FEATURES = 32

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_TRAIN_CARDS = [
    "",
    " padded ",
    'quote"d,',
    "it's ${env:HOME}",
    "Ä",
    "ä",
    "😀",
    *(f"T{i:03d}" for i in range(53)),
]
_TEST_CARDS = [f"S{i:03d}" for i in range(130)]
_MERCHANTS = ["M_ID_00a6ca8a8a", "", "m1", "M1", "M2", "M3"]

# Timestamps near holidays and the base date, in a daylight-saving gap, and in ISO weeks that belong to another year.
_TIMESTAMPS = [
    datetime(2017, 12, 25),
    datetime(2017, 12, 24, 0, 0, 0, 1),
    datetime(2017, 12, 23, 23, 59, 59, 999999),
    datetime(2017, 3, 12, 2, 30),
    datetime(2017, 1, 1),
    datetime(2018, 12, 31, 12),
    datetime(2019, 1, 26, 10),
    datetime(2020, 2, 29),
]


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as ``NAME.parquet``; a wide row's extra values become ``var_N`` columns."""
    columns = dict(SCHEMAS[name])
    if name.startswith("wide_"):
        columns |= {
            f"var_{i}": "double"
            for i in range(len(rows[0]) - len(columns) if rows else NUM_WIDE_FEATURES)
        }
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / f"{name}.parquet")


def purchases(rng: random.Random, count: int, month_lags: list[int]) -> list[tuple]:
    """Generate skewed purchases (a third on one card) with duplicates and every kind of missing value."""

    def make_purchase(card_id: str) -> tuple:
        random_timestamp = datetime(2017, 1, 1) + timedelta(
            seconds=rng.randrange(40_000_000)
        )
        edge_case_amount = rng.choice(
            [*NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, 0.8, 250.0, -0.5123]
        )
        return (
            card_id,
            rng.choice([*_MERCHANTS, None, "unlisted"]),
            rng.choice(_TIMESTAMPS) if rng.random() < 0.3 else random_timestamp,
            edge_case_amount if rng.random() < 0.3 else rng.uniform(-0.6, 0.7),
            rng.choice([None, -1, 999, 0, 1, 1, 3, 12]),
            rng.choice(month_lags),
            rng.choice(["Y", "Y", "N", "y", "N "]),
            rng.choice(["Y", "N", "N", "n", "nan"]),
            rng.choice([*NULL_AND_NON_FINITE_VALUES, 1.0, 2.0, 5.0]),
            rng.choice(
                [None, "A", "B", "C", "b", "\N{CYRILLIC CAPITAL LETTER A}", "it's"]
            ),
            rng.choice([None, -1, 7, 127]),
            rng.choice([None, -1, 300, 40_000, 2**53, 2**53 + 1]),
        )

    card_ids = [*_TRAIN_CARDS[:45], *_TEST_CARDS[:20], "unlisted card"]
    rows = [
        make_purchase("T000" if rng.random() < 1 / 3 else rng.choice(card_ids))
        for _ in range(count)
    ]
    constant_row = (
        "T045",
        "M2",
        _TIMESTAMPS[0],
        0.1,
        2,
        month_lags[0],
        "Y",
        "N",
        3.0,
        "A",
        7,
        300,
    )
    sparse_row = (
        "T046",
        None,
        _TIMESTAMPS[6],
        None,
        None,
        1,
        "?",
        "?",
        None,
        None,
        None,
        None,
    )
    return [
        *rows,
        *rows[:10],
        *[constant_row] * 7,
        sparse_row,
        sparse_row,
        make_purchase(f"T05{month_lags[0] % 2}"),
    ]


def _generate_wide_row(
    rng: random.Random, is_train: bool
) -> tuple[int, list[float | None]]:
    latent_factor = rng.gauss(0, 1)
    values = [latent_factor * 0.5 + rng.gauss(i, 1) for i in range(NUM_WIDE_FEATURES)]
    label = int(values[0] + values[1] - 1 + rng.gauss(0, 1) > 1)
    values[2] = rng.choice([*NULL_AND_NON_FINITE_VALUES, *[values[2]] * 6])
    values[3] += 0 if is_train else 2
    values[20:] = [
        1.5e9 + 60 * round(values[20] * 10),
        rng.choice([0.0, -0.0, 0.0, 0.0, values[21]]),
        float(rng.randrange(3)),
        math.exp(values[23] - 23),
        2.7,
        rng.choice([1.0, None]),
        None,
        rng.choice([INF, -INF]),
        rng.choice([None, NAN]),
        float(rng.randrange(3)) if is_train else 1.0,
        None if is_train else values[30],
        5.0 if is_train else values[31],
    ]
    return label, values


def _generate_run_predictions(
    rng: random.Random, targets: dict[str, float]
) -> tuple[list[tuple], list[tuple]]:
    run_names = [
        "subm_cv=9.5_clf=a",
        "subm_cv=10.25_clf=constant",
        "subm_cv=9.5_clf=patched",
        "subm_cv=x_cv=1.0 50%+/ödd",
        "non_outlier_subm_cv=1.5_clf=a",
        "non_outlier_subm_cv=1.25_clf=b",
        "Non_outlier_subm_cv=0.1_clf=c",
    ]
    oof = [("only_oof", "unlisted card", None, None)]
    submissions = [("only_submitted", "unlisted card", 1.0)]
    for name in run_names:
        for card_id in [*_TRAIN_CARDS, *_TEST_CARDS]:
            target = targets.get(card_id, 0.0)
            prediction = (
                0.1
                if "constant" in name
                else rng.choice([target, *[target / 2 + rng.gauss(0, 1)] * 9])
            )
            prediction = (
                rng.choice(NULL_AND_NON_FINITE_VALUES)
                if rng.random() < 0.04
                else prediction
            )
            if rng.random() < 0.03 or (name.startswith("non_outlier") and target < -30):
                continue
            if card_id in targets:
                oof.append(
                    (name, card_id, NAN, prediction)
                    if "patched" in name
                    else (name, card_id, prediction, None)
                )
            else:
                submissions.append((name, card_id, prediction))
    return oof + oof[::9], submissions + submissions[::9]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all twelve tables."""
    rng = random.Random(7)

    def make_card(card_id: str, codes: list[int]) -> tuple:
        months = [
            None,
            datetime(2019, 1, 26),
            datetime(2019, 3, 1),
            datetime(2016, 5, 1),
            datetime(2017, 11, 1),
        ]
        return (
            card_id,
            rng.choice(months),
            *(rng.choice([None, *values]) for values in (codes, [1, 3], [0, 1])),
        )

    targets = {
        card_id: rng.choice([-33.2, -30.0, 0.0, *(rng.gauss(0, 2) for _ in range(3))])
        for card_id in _TRAIN_CARDS
    }
    write_table(
        output_dir,
        "card_train",
        [
            (*make_card(card_id, [1, 2, 5]), target)
            for card_id, target in targets.items()
        ],
    )
    write_table(
        output_dir,
        "card_test",
        [make_card(card_id, [-2, 1, 7]) for card_id in _TEST_CARDS],
    )
    write_table(
        output_dir, "hist_transactions", purchases(rng, 600, [0, -1, -2, -13, 1])
    )
    write_table(output_dir, "new_transactions", purchases(rng, 150, [1, 2, 0]))

    def make_merchant(merchant_id: str) -> tuple:
        flags = [rng.choice(["Y", "N", "y", None]) for _ in range(2)]
        bands = [rng.choice(["A", "E", "a", "?", None]) for _ in range(2)]
        metrics = [
            rng.choice(
                [*NULL_AND_NON_FINITE_VALUES, 0.0, -3.5, 1e6 + 0.1, *[rng.random()] * 7]
            )
            for _ in range(6)
        ]
        return (
            merchant_id,
            1,
            -128,
            None,
            126,
            flags[0],
            rng.choice([NAN, -0.5, 2.9, 2.0]),
            flags[1],
            *bands,
            *metrics,
        )

    merchant_rows = [
        make_merchant(merchant_id)
        for merchant_id in [*_MERCHANTS, "M1", "M1", "m1", "never visited"]
    ]
    write_table(output_dir, "merchants", merchant_rows + merchant_rows[:2])

    lines = [
        "header",
        "C1,M1,2017-01-01 10:00:00,0.5,1,0,Y,N,1.0,A,1,2",
        "too,few",
        None,
    ]
    write_table(
        output_dir,
        "txn_csv_lines",
        [("a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)],
    )
    train_rows = [_generate_wide_row(rng, True) for _ in range(160)]
    write_table(
        output_dir,
        "wide_train",
        [(f"r{i}", label, *values) for i, (label, values) in enumerate(train_rows)],
    )
    write_table(
        output_dir,
        "wide_test",
        [(f"é{i}", *_generate_wide_row(rng, False)[1]) for i in range(71)],
    )

    oof, submissions = _generate_run_predictions(rng, targets)
    write_table(output_dir, "run_oof", oof)
    write_table(output_dir, "run_submissions", submissions)
    probabilities = [None, 0.0, 0.5, 1.0, 0.05, 0.15, 0.7]
    scored_ids = [*_TRAIN_CARDS[2:], *_TEST_CARDS[2:]]
    write_table(
        output_dir,
        "outlier_scores",
        [
            (card_id, rng.choice([*probabilities, *[rng.random()] * 7]))
            for card_id in scored_ids
        ],
    )

    hyperparams = [
        None,
        "{}",
        "{'learning_rate': 9.1e-05, 'max_depth': -1}",
        "{'max_depth': None, 'x': {'max_depth': 3}}",
    ]
    records = [
        (
            f"{rng.choice(['', 'non_outlier'])}run{i % 5}",
            "gbt",
            rng.choice([1.5, 2.5]),
            f"2019-03-10-02-{i:02d}-00",
        )
        + (rng.choice([None, 5]), True, None, rng.choice(hyperparams))
        for i in range(20)
    ]
    write_table(output_dir, "run_log", records + records[:3])
