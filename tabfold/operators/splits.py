"""Reproducible random splits of exact size. Each split depends only on the seed and the set of keys."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tabfold.functions.hashing import random_sort_key
from tabfold.operators.ranking import with_position
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.operators.skew import Lookup


def _with_random_position(
    df: DataFrame, key: str, seed: int, stratify: str | None = None
) -> tuple[DataFrame, int]:
    return with_position(
        df, [*([stratify] if stratify else []), random_sort_key(seed, key), key]
    )


def assign_folds(
    df: DataFrame,
    key: str,
    num_folds: int = 5,
    seed: int = 42,
    stratify: str | None = None,
    output_col: str = "fold",
) -> DataFrame:
    """Assign rows to folds whose sizes differ by at most one. ``key`` must be unique.

    With ``stratify``, the same guarantee holds within each value of that column.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    indexed, _ = _with_random_position(df, key, seed, stratify)
    return with_columns(indexed, {output_col: f"int(position % {num_folds})"}).drop(
        "position"
    )


def assign_batches(
    df: DataFrame, key: str, batch_size: int, seed: int = 42
) -> DataFrame:
    """Assign uniquely keyed rows to random batches of ``batch_size``, numbered from 0. The last may be smaller."""
    indexed, _ = _with_random_position(df, key, seed)
    return with_columns(indexed, {"batch": f"position div {batch_size}"}).drop(
        "position"
    )


def assign_holdout(
    df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Flag exactly ``fraction`` of the rows, rounded up, as ``held_out``. ``key`` must be unique."""
    indexed, total = _with_random_position(df, key, seed)
    holdout_size = math.ceil(total * Fraction(str(fraction)))
    return with_columns(indexed, {"held_out": f"position < {holdout_size}"}).drop(
        "position"
    )


def sample_exactly(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` uniquely keyed rows, or all rows if there are fewer. There is no size limit."""
    indexed, _ = _with_random_position(df, key, seed)
    return indexed.where(f"position < {sample_size}").drop("position")


def balance_train_test(df: DataFrame, key: str, seed: int = 100) -> DataFrame:
    """Return all test rows and an equal-sized train sample, replacing ``split`` with ``origin`` (true for train)."""
    test = df.where("split = 'test'")
    train_sample = sample_exactly(df.where("split = 'train'"), key, test.count(), seed)
    return train_sample.unionByName(test).selectExpr(
        "split = 'train' AS origin", "* EXCEPT (split)"
    )


def with_class_weights(
    df: DataFrame, label_col: str, output_col: str = "class_weight"
) -> DataFrame:
    """Add inverse-frequency class weights: the labelled row count divided by the row count of each class."""
    class_counts = Lookup.of(
        df.where(f"{label_col} IS NOT NULL").groupBy(label_col).count()
    )
    total = (
        agg_exprs(class_counts.table, {"total": "coalesce(sum(count), 0)"})
        .first()
        .total
    )
    return class_counts.select(label_col, f"{total} / count AS {output_col}").attach_to(
        df, [label_col]
    )
