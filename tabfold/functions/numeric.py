"""Numeric cleaning and arithmetic expressions that preserve nulls as missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from tabfold.functions.literals import literal


def is_finite(x: str) -> str:
    """Test whether ``x`` is finite, preserving nulls. NaN gives false because Spark orders it above infinity."""
    return f"(abs({x}) < double('inf'))"


def finite(x: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(x)}, {x}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null when the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def clip_upper(x: str, upper: float) -> str:
    """Cap ``x`` at ``upper``. Unlike ``least``, this preserves nulls."""
    return f"IF({x} > {literal(upper)}, {literal(upper)}, {x})"


def clip(x: str, lower: float, upper: float) -> str:
    """Clip ``x`` to ``[lower, upper]``, preserving nulls."""
    return f"IF({x} IS NULL, NULL, greatest(least({x}, {literal(upper)}), {literal(lower)}))"


def nullify_sentinels(x: str, sentinels: Iterable[object]) -> str:
    """Replace missing-value sentinels with null."""
    return f"IF({x} IN ({', '.join(map(literal, sentinels))}), NULL, {x})"


def recode_values(x: str, mapping: Mapping[object, object]) -> str:
    """Look up ``x`` in ``mapping`` by exact match. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {literal(code)}" for value, code in mapping.items()
    )
    return f"CASE {x} {branches} END"


def row_statistics(columns: Sequence[str]) -> dict[str, str]:
    """Return row-wise sum, mean, max, min, sample standard deviation and product expressions, ignoring nulls."""
    values = f"array({', '.join(columns)})"
    count = "(" + " + ".join(f"int({x} IS NOT NULL)" for x in columns) + ")"
    total = "(" + " + ".join(f"coalesce({x}, 0)" for x in columns) + ")"
    mean = ratio(total, count)
    sum_of_squares = " + ".join(f"coalesce(pow({x} - {mean}, 2), 0)" for x in columns)
    return {
        "sum": total,
        "mean": mean,
        "max": f"array_max({values})",
        "min": f"array_min({values})",
        "std": f"IF({count} > 1, sqrt({ratio(sum_of_squares, f'{count} - 1')}), NULL)",
        "prod": " * ".join(f"coalesce({x}, 1)" for x in columns),
    }
