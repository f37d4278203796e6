"""Categorical encodings: one-hot indicators, target encoding and offsets into a shared id space."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from tabfold.functions.literals import literal, quoted
from tabfold.functions.numeric import ratio
from tabfold.operators.aggregate import value_counts
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.operators.skew import Lookup

MOST_INDICATORS = 10_000


@dataclass(frozen=True)
class Indicator:
    """A one-hot (0/1) feature for one value of a column; a value of None represents null."""

    column: str
    value: object

    @property
    def label(self) -> str:
        """The ``column_value`` label, with strings unchanged and integral floats formatted as integers."""
        value = (
            int(self.value)
            if isinstance(self.value, float) and self.value.is_integer()
            else self.value
        )
        return f"{self.column}_{'nan' if value is None else value}"

    @property
    def flag(self) -> str:
        """A SQL expression that is 1 where the column equals the value (null-safe) and 0 otherwise."""
        return f"int({quoted(self.column)} <=> {literal(self.value)})"


def fit_indicators(
    rows: DataFrame, columns: Sequence[str], with_null: bool = False
) -> list[Indicator]:
    """Return one indicator per distinct non-null value, ordered by column then value, and optionally one for null.

    Fit on train and test together so that both get the same columns. Raises ``ValueError`` if the combined
    cardinality exceeds ``MOST_INDICATORS``, as the encoded table would be too wide.
    """
    distinct_rows = value_counts(rows, [], columns).take(MOST_INDICATORS + 1)
    if len(distinct_rows) > MOST_INDICATORS:
        raise ValueError(
            f"{list(columns)} hold more than {MOST_INDICATORS} values; use a label-mean encoding instead"
        )
    return [
        Indicator(column, value)
        for column in columns
        for value in sorted({row[column] for row in distinct_rows} - {None})
        + [None] * with_null
    ]


def melt_categories(
    rows: DataFrame, columns: Sequence[str], *passthrough: str
) -> DataFrame:
    """Unpivot ``columns`` to ``column_name, held`` rows, where ``held`` is the value's indicator label, or null."""
    stack_args = ", ".join(
        f"{literal(column)}, {literal(f'{column}_')} || {quoted(column)}"
        for column in columns
    )
    return rows.selectExpr(
        *passthrough, f"stack({len(columns)}, {stack_args}) AS (column_name, held)"
    )


def expand_indicators(rows: DataFrame, melted_df: DataFrame) -> DataFrame:
    """Join each row to every distinct ``indicator`` found in ``melted_df`` for its ``column_name``.

    In long format the indicators are rows rather than columns, so their number is not limited.
    """
    indicators = (
        melted_df.selectExpr("column_name", "held AS indicator").dropna().distinct()
    )
    return Lookup.of(indicators).attach_to(rows, ["column_name"], "inner")


def indicator_columns(indicators: Sequence[Indicator]) -> dict[str, str]:
    """Map output column names to indicator expressions.

    Each name is the label with special characters escaped as code points. Spark column names are case-insensitive, so
    a label that differs from an earlier one only in case gets a numeric suffix.
    """
    columns, used_names = {}, set()
    for indicator in indicators:
        base_name = re.sub(
            r"[^A-Za-z0-9_]", lambda match: f"u{ord(match[0]):04x}", indicator.label
        )
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        columns[name] = indicator.flag
    return columns


def target_encode(
    rows: DataFrame, outputs: Mapping[str, str], label: str, fold: str | None = None
) -> DataFrame:
    """For each ``column: output``, add the mean label of the labelled rows with the same value in ``column``.

    With a ``fold`` column, rows that have a fold are encoded out-of-fold to prevent target leakage. The mean is null
    for null values and where no labelled rows remain.
    """
    by_value = [[column] for column in outputs]
    by_value_and_fold = [[column, fold] for column in outputs] if fold else []
    grouped = rows.where(f"{label} IS NOT NULL").groupingSets(
        by_value + by_value_and_fold, *outputs, *([fold] if fold else [])
    )
    totals = Lookup.of(
        agg_exprs(grouped, {"_sum": f"sum({label})", "_count": "count(1)"})
    )
    for column, output in outputs.items():
        column_totals = totals.where(f"{column} IS NOT NULL")
        overall_totals = (
            column_totals.where(f"{fold} IS NULL") if fold else column_totals
        )
        rows = overall_totals.select(column, "_sum", "_count").attach_to(rows, [column])
        mean = ratio("_sum", "_count")
        if fold:
            fold_totals = column_totals.select(
                column, fold, "_sum AS _own_sum", "_count AS _own_count"
            )
            rows = fold_totals.attach_to(rows, [column, fold])
            mean = ratio(
                "_sum - coalesce(_own_sum, 0)", "_count - coalesce(_own_count, 0)"
            )
        rows = with_columns(rows, {output: mean}).drop(
            "_sum", "_count", "_own_sum", "_own_count"
        )
    return rows


def encode_offsets(
    rows: DataFrame, outputs: Mapping[str, str]
) -> tuple[DataFrame, int]:
    """Offset integer codes into consecutive, disjoint id ranges per column; return the result and the id count."""
    ranges = agg_exprs(
        rows, {column: f"array(min({column}), max({column}))" for column in outputs}
    ).first()
    id_exprs, offset = {}, 0
    for column, output in outputs.items():
        low, high = ranges[column]
        id_exprs[output] = f"bigint({column}) - {literal(low)} + {offset}"
        offset += 0 if low is None else high - low + 1
    return with_columns(rows, id_exprs), offset
