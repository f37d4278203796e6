"""Fitted regression trees as nested lists, which are cheap to checkpoint each round and evaluate in large ensembles."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tabfold.functions.literals import literal
from tabfold.operators.matrices import map_rows, register_module_by_value
from tabfold.sources.storage import read_json, write_json

register_module_by_value(__name__)

# A leaf value or [feature index, threshold, left, right]. Missing values and values <= threshold go left.
Tree = float | list

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def parse_spark_tree(
    model: DecisionTreeRegressionModel, feature_indices: Sequence[int], weight: float
) -> Tree:
    """Parse the debug string of a Spark tree trained on ``feature_indices``, scaling its leaf values by ``weight``."""

    def parse_node(lines: Iterator[str]) -> Tree:
        line = next(lines)
        if split := _SPLIT_PATTERN.fullmatch(line):
            return [
                feature_indices[int(split[1])],
                float(split[2]),
                parse_node(lines),
                parse_node(lines),
            ]
        return weight * float(line.removeprefix("Predict: "))

    lines = (line.strip() for line in model.toDebugString.splitlines()[1:])
    return parse_node(line for line in lines if not line.startswith("Else"))


def tree_expression(tree: Tree, array: str) -> str:
    """Build a SQL expression for the tree's prediction. Missing values in ``array`` must compare below all others."""
    if not isinstance(tree, list):
        return literal(tree)
    idx, threshold, *children = tree
    return f"IF({array}[{idx}] <= {literal(threshold)}, {', '.join(tree_expression(node, array) for node in children)})"


def sum_tree_predictions(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Sum the predictions for each row, in tree order."""
    columns = np.where(np.isfinite(features), features, -np.inf).T.copy()
    totals = np.zeros(len(features))
    for tree in trees:
        stack = [(tree, np.arange(len(features)))]
        while stack:
            node, row_indices = stack.pop()
            if isinstance(node, list):
                left_mask = columns[node[0]][row_indices] <= node[1]
                stack += [
                    (node[2], row_indices[left_mask]),
                    (node[3], row_indices[~left_mask]),
                ]
            else:
                totals[row_indices] += node
    return totals


def iter_split_features(tree: Tree) -> Iterator[int]:
    """Yield the feature index of every split."""
    if isinstance(tree, list):
        yield tree[0]
        for child in tree[2:]:
            yield from iter_split_features(child)


@dataclass(frozen=True)
class TreeSums:
    """One additive tree ensemble per fold, along with its held-out error after each training round.

    If ``log_odds`` is set, the trees sum to the log-odds of label 1 and the prediction is its probability.
    """

    trees: list[list[Tree]]
    curves: Sequence[Sequence[float]] = ()
    log_odds: bool = False

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``fold_predictions`` column."""
        ensembles, log_odds = self.trees, self.log_odds

        def predict(features: np.ndarray) -> np.ndarray:
            raw_scores = np.column_stack(
                [sum_tree_predictions(ensemble, features) for ensemble in ensembles]
            )
            return np.exp(-np.logaddexp(0, -raw_scores)) if log_odds else raw_scores

        return df.withColumn("fold_predictions", map_rows("features", predict))

    def split_shares(self, num_features: int) -> list[list[float]]:
        """Return the fraction of each fold's splits that use each feature, or all zeros for a fold with no splits."""
        per_fold = (
            [idx for tree in ensemble for idx in iter_split_features(tree)]
            for ensemble in self.trees
        )
        return [
            (
                np.bincount(np.array(ids, int), minlength=num_features)
                / max(len(ids), 1)
            ).tolist()
            for ids in per_fold
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees as JSON."""
        write_json(
            spark,
            f"{folder}/models.json",
            {"trees": self.trees, "log_odds": self.log_odds},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeSums:
        """Load models written by ``save``."""
        return cls(**read_json(spark, f"{folder}/models.json"))
