"""Helpers for rendering Spark SQL identifiers and literals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from numbers import Integral, Real

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ .=-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return str(int(value))
    if isinstance(value, Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array_of(expressions: Iterable[str], element_type: str = "double") -> str:
    """Build an array expression, cast so that it has the right type even when empty or all null."""
    return f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)"


def literal_array(values: Iterable[object], element_type: str = "double") -> str:
    """Render Python values as a typed SQL array literal."""
    return array_of(map(literal, values), element_type)
