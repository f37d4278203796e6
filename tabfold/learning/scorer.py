"""Fold models bundled with the preprocessing needed to score raw data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tabfold.learning.cross_validation import (
    MEAN_PREDICTION_EXPR,
    CrossValidation,
    FoldModels,
)
from tabfold.learning.estimators import SparkModels
from tabfold.learning.linear import LinearModels
from tabfold.learning.networks import NetworkModels
from tabfold.learning.trees import TreeSums
from tabfold.operators.reshape import pack_columns
from tabfold.operators.scaling import Scale, scale_array
from tabfold.sources.storage import (
    find_completed_output,
    read_json,
    write_json,
    write_once,
)

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (SparkModels, LinearModels, NetworkModels, TreeSums)
}


@dataclass(frozen=True)
class Scorer:
    """Feature names, optional scaling parameters and one model per fold."""

    names: list[str]
    scales: list[Scale] | None
    models: FoldModels

    @classmethod
    def of(cls, result: CrossValidation) -> Scorer:
        """Create a scorer from a cross-validation result."""
        return cls(result.examples.names, result.examples.scales, result.models)

    def score(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Score a batch or stream, returning ``keep_columns``, ``fold_predictions`` and their mean, ``prediction``."""
        features = (
            scale_array(pack_columns(self.names), self.scales)
            if self.scales
            else pack_columns(self.names)
        )
        scored_df = self.models.score(
            df.selectExpr(*keep_columns, f"{features} AS features")
        )
        return scored_df.selectExpr(
            *keep_columns, "fold_predictions", f"{MEAN_PREDICTION_EXPR} AS prediction"
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the scorer unless a completed output already exists at ``path``."""

        def write(folder: str) -> None:
            scales = self.scales and list(map(astuple, self.scales))
            payload = {
                "kind": type(self.models).__name__,
                "names": self.names,
                "scales": scales,
            }
            write_json(spark, f"{folder}/inputs.json", payload)
            self.models.save(spark, folder)

        return write_once(spark, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a scorer using only its saved files."""
        folder = find_completed_output(spark, path)
        if folder is None:
            raise FileNotFoundError(f"there are no finished models in {path}")
        payload = read_json(spark, f"{folder}/inputs.json")
        scales = payload["scales"] and [Scale(*params) for params in payload["scales"]]
        return cls(
            payload["names"],
            scales,
            _MODEL_CLASSES[payload["kind"]].load(spark, folder),
        )
