"""Expressions for extracting numbers from names and logged settings."""

from __future__ import annotations

from tabfold.functions.literals import literal

DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def extract_number_after(text: str, marker: str, pattern: str = NUMBER_PATTERN) -> str:
    """Extract the number immediately after the first ``marker``, or null if the marker or number is missing."""
    position = f"instr({text}, {literal(marker)})"
    suffix = f"IF({position} > 0, substr({text}, {position} + {len(marker)}), NULL)"
    return rf"try_cast(regexp_extract({suffix}, r'\A{pattern}', 0) AS double)"
