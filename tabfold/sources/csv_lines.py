"""Strict parsing of raw CSV lines, with a validation status for each line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabfold.functions.literals import literal
from tabfold.functions.numeric import finite

NULL_TOKENS = ("", "NA", "NaN")

# Matches a field and its trailing comma. Possessive quantifiers prevent backtracking on very long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Spark's casts also accept whitespace, suffixes and partial dates, so the format is validated before casting.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _unquote(field: str) -> str:
    is_quoted = f"""length({field}) > 1 AND startswith({field}, '"') AND endswith({field}, '"')"""
    return f"""IF({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _cast_field(field: str, data_type: str) -> str:
    if data_type == "string":
        return field
    cast_expr = rf"IF({field} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z', try_cast({field} AS {data_type}), NULL)"
    return finite(cast_expr) if data_type == "double" else cast_expr


def parse_lines(
    lines_df: DataFrame, schema: dict[str, str], required_cols: Sequence[str]
) -> DataFrame:
    """Parse ``file_name, line_no, raw_line`` rows against a schema, skipping headers and empty lines.

    Adds ``status`` and the typed columns, which are null unless the status is ``ok``. The other statuses, in the
    order they are checked, are ``field_count``, ``bad_value`` and ``missing`` (a required column is null).
    """
    source_cols = ("file_name", "line_no", "raw_line")
    null_tokens = ", ".join(map(literal, NULL_TOKENS))
    has_invalid_value = " OR ".join(
        f"(texts[{i}] IS NOT NULL AND {name} IS NULL)" for i, name in enumerate(schema)
    )
    is_missing_required = (
        " OR ".join(f"{name} IS NULL" for name in required_cols) or "FALSE"
    )
    status_expr = f"""CASE WHEN size(texts) != {len(schema)} THEN 'field_count'
                      WHEN {has_invalid_value} THEN 'bad_value'
                      WHEN {is_missing_required} THEN 'missing'
                      ELSE 'ok' END"""
    return (
        lines_df.where(r"line_no != 1 AND raw_line NOT IN ('', '\r')")
        .selectExpr(
            *source_cols,
            r"IF(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line) AS line",
        )
        .selectExpr(
            *source_cols,
            f"transform(regexp_extract_all(line || ',', r'{_FIELD_PATTERN}'), f -> {_unquote('f')}) AS fields",
        )
        .selectExpr(
            *source_cols,
            f"transform(fields, f -> IF(f IN ({null_tokens}), NULL, f)) AS texts",
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_field(f'get(texts, {i})', schema[name])} AS {name}"
                for i, name in enumerate(schema)
            ),
        )
        .selectExpr(*source_cols, f"{status_expr} AS status", *schema)
        .selectExpr(
            *source_cols,
            "status",
            *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in schema),
        )
    )
