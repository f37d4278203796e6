"""Least-squares regression from moments, computed in a single pass and reused for every fold and feature subset."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import array_of, literal, literal_array
from tabfold.learning.examples import ALL_MODELS, Examples
from tabfold.operators.matrices import (
    Block,
    reduce_partitions,
    register_module_by_value,
)
from tabfold.operators.reshape import with_columns
from tabfold.sources.storage import read_json, write_json

register_module_by_value(__name__)


class Moments(NamedTuple):
    """Row count, mean vector and scatter matrix (the sum of outer products of the centered rows)."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray


def _merge_moment_pair(first: tuple, second: tuple) -> tuple:
    (count_a, mean_a, scatter_a), (count_b, mean_b, scatter_b) = first, second
    count, delta = count_a + count_b, mean_b - mean_a
    weight_b = count_b / max(count, 1)
    return (
        count,
        mean_a + weight_b * delta,
        scatter_a + scatter_b + count_a * weight_b * np.outer(delta, delta),
    )


def merge_moments(partials: Sequence[Moments], num_columns: int) -> Moments:
    """Merge the moments of several sets of rows."""
    return Moments(
        *reduce(
            _merge_moment_pair,
            partials,
            (0, np.zeros(num_columns), np.zeros((num_columns, num_columns))),
        )
    )


def moments_by_group(
    df: DataFrame, array_expr: str, group_expr: str = "0"
) -> dict[int, Moments]:
    """Compute the moments of an array expression, grouped by a low-cardinality integer expression."""

    def merge(first: dict, second: dict) -> dict:
        return first | {
            key: _merge_moment_pair(first[key], stats) if key in first else stats
            for key, stats in second.items()
        }

    def aggregate_block(block: Block) -> dict:
        block_moments = {}
        for key in np.unique(block["group"]):
            vectors = block["vector"][block["group"] == key]
            mean = vectors.mean(axis=0)
            deviations = vectors - mean
            block_moments[int(key)] = (len(vectors), mean, deviations.T @ deviations)
        return block_moments

    def aggregate_partition(blocks: Iterator[Block]) -> dict:
        return reduce(merge, map(aggregate_block, blocks), {})

    merged = reduce_partitions(
        df.selectExpr(f"{array_expr} AS vector", f"{group_expr} AS group"),
        aggregate_partition,
        merge,
    )
    return {key: Moments(*stats) for key, stats in sorted((merged or {}).items())}


def fold_moments(examples: Examples) -> list[tuple[Moments, Moments]]:
    """Return the training and held-out moments for each fold, with the label as the last column."""
    num_folds = examples.folds.count
    width = len(examples.names) + 1
    labelled_df = examples.labelled_in_any_order
    group_moments = moments_by_group(
        labelled_df, "array_append(features, label)", f"model_no * {num_folds} + fold"
    )

    def merge_split(model_no: int, held_out: bool) -> Moments:
        groups = {
            key: stats
            for key, stats in group_moments.items()
            if key // num_folds in (ALL_MODELS, model_no)
        }
        return merge_moments(
            [
                stats
                for key, stats in groups.items()
                if (key % num_folds == model_no) == held_out
            ],
            width,
        )

    return [
        (merge_split(model_no, False), merge_split(model_no, True))
        for model_no in range(num_folds)
    ]


@dataclass(frozen=True)
class LinearModels:
    """Fitted linear models, with one coefficient vector and one intercept per fold."""

    coefficients: list[list[float]]
    intercepts: list[float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``fold_predictions`` column."""
        products = (
            f"zip_with(features, {literal_array(coef)}, (x, weight) -> x * weight)"
            for coef in self.coefficients
        )
        only_fold = "only_fold" if "only_fold" in df.columns else "NULL"
        predictions = array_of(
            f"IF({only_fold} != {fold}, NULL, aggregate({terms}, {literal(intercept)}, (total, term) -> total + term))"
            for fold, (terms, intercept) in enumerate(zip(products, self.intercepts))
        )
        return with_columns(df, {"fold_predictions": predictions})

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the coefficients and intercepts as JSON."""
        write_json(
            spark,
            f"{folder}/models.json",
            {"coefficients": self.coefficients, "intercepts": self.intercepts},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModels:
        """Load models written by ``save``."""
        return cls(**read_json(spark, f"{folder}/models.json"))


@dataclass(frozen=True)
class Ridge:
    """Ridge regression, or OLS if both penalties are zero. ``penalty_per_row`` scales the penalty with row count."""

    penalty: float = 1.0
    penalty_per_row: float = 0.0
    name: str = "ridge"

    @property
    def settings(self) -> dict[str, object]:
        """The regularization parameters."""
        return {"penalty": self.penalty, "penalty_per_row": self.penalty_per_row}

    def solve(
        self, moments: Moments, columns: Sequence[int]
    ) -> tuple[np.ndarray, float]:
        """Solve the ridge normal equations for ``columns``, returning the coefficients and unpenalized intercept."""
        if not np.isfinite(moments.scatter).all():
            raise ValueError(
                "a linear model needs finite features; fill the gaps first"
            )
        penalty = self.penalty + self.penalty_per_row * moments.rows
        lhs = moments.scatter[np.ix_(columns, columns)] + penalty * np.eye(len(columns))
        rhs = moments.scatter[columns, -1]
        coefficients = (
            np.linalg.solve(lhs, rhs) if penalty else np.linalg.lstsq(lhs, rhs)[0]
        )
        return coefficients, float(
            moments.mean[-1] - moments.mean[columns] @ coefficients
        )

    def held_out_rmse(
        self, train: Moments, held_out: Moments, columns: Sequence[int]
    ) -> float | None:
        """Fit on ``train`` and return the ``held_out`` RMSE without rescanning the data, or None if either is empty."""
        if not (train.rows and held_out.rows):
            return None
        coefficients, intercept = self.solve(train, columns)
        idx = [*columns, -1]
        weights = np.append(coefficients, -1.0)
        bias = held_out.mean[idx] @ weights + intercept
        return math.sqrt(
            max(
                weights @ held_out.scatter[np.ix_(idx, idx)] @ weights / held_out.rows,
                0,
            )
            + bias * bias
        )

    def fit(self, examples: Examples) -> LinearModels:
        """Fit all folds in a single pass over the data."""
        fits = [
            self.solve(train, list(range(len(examples.names))))
            for train, _ in fold_moments(examples)
        ]
        return LinearModels(
            [coefficients.tolist() for coefficients, _ in fits],
            [intercept for _, intercept in fits],
        )
