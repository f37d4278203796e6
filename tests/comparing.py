"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from numbers import Number
from pathlib import Path

import duckdb

from tabfold.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def same(actual: object, expected: object) -> bool:
    """Compare values with a tolerance for differences caused by floating-point summation order."""
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, Number):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: Sequence) -> tuple[str, str]:
    exact = [
        value
        for value in row
        if not isinstance(value, (float, list)) and value is not None
    ]
    flattened = [
        entry
        for value in row
        for entry in (value if isinstance(value, list) else [value])
    ]
    return repr(exact), repr(
        [
            f"{value + 0.0:.6g}" if isinstance(value, float) else value
            for value in flattened
        ]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, reporting the row and column of the first mismatch."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for col_index, pair in enumerate(zip(actual_row, expected_row, strict=True)):
            assert same(
                *pair
            ), f"column {col_index} of row {actual_row[:3]}: {pair[0]!r} instead of {pair[1]!r}"
