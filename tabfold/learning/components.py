"""Single-pass principal component analysis (PCA). Only the covariance matrix is held on the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfold.learning.linear import moments_by_group
from tabfold.operators.matrices import map_rows
from tabfold.operators.reshape import pack_columns
from tabfold.operators.scaling import Scale, scale_array
from tabfold.sources.storage import read_json, write_json


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: input scalers, all eigenvalues in descending order, and one row per retained component."""

    scales: Mapping[str, Scale]
    eigenvalues: list[float]
    components: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, scales: Mapping[str, Scale], variance_ratio: float = 0.9
    ) -> PrincipalComponents:
        """Fit PCA on the scaled columns, retaining the fewest components that explain ``variance_ratio`` of variance.

        Signs are normalised so that each component's largest-magnitude loading is positive. ``scales`` must impute
        all missing values.
        """
        if not 0 < variance_ratio <= 1:
            raise ValueError(
                "the share of the variance must lie above 0 and not above 1"
            )
        inputs = scale_array(pack_columns(scales), list(scales.values()))
        moments = moments_by_group(df, inputs).get(0) if scales else None
        if moments is None:
            return cls(scales, [], [])
        eigenvalues, vectors = np.linalg.eigh(moments.scatter / moments.rows)
        eigenvalues = np.maximum(eigenvalues[::-1], 0)
        vectors = vectors.T[::-1]
        vectors *= np.sign(
            vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)]
        )[:, None]
        cum_variance = np.cumsum(eigenvalues)
        return cls(
            scales,
            eigenvalues.tolist(),
            vectors[
                : np.searchsorted(cum_variance, variance_ratio * cum_variance[-1]) + 1
            ].tolist(),
        )

    @property
    def explained_share(self) -> float | None:
        """The total explained variance ratio of the retained components, or None if the variance is zero."""
        return (
            sum(self.eigenvalues[: len(self.components)]) / sum(self.eigenvalues)
            if any(self.eigenvalues)
            else None
        )

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols``, the projected ``features`` and each row's mean squared reconstruction error."""
        num_components = len(self.components)
        num_features = len(self.scales)
        components = np.array(self.components).reshape(num_components, num_features)

        def project(x: np.ndarray) -> np.ndarray:
            features = x @ components.T
            return np.column_stack(
                [features, np.square(x - features @ components).sum(axis=1)]
            )

        projected = map_rows(
            scale_array(pack_columns(self.scales), list(self.scales.values())), project
        )
        error_expr = f"try_divide(_projected[{num_components}], {num_features}) AS reconstruction_error"
        features_expr = f"slice(_projected, 1, {num_components}) AS features"
        return df.withColumn("_projected", projected).selectExpr(
            *passthrough_cols, features_expr, error_expr
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model parameters as JSON."""
        scales = {name: astuple(scale) for name, scale in self.scales.items()}
        write_json(spark, f"{folder}/components.json", vars(self) | {"scales": scales})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PrincipalComponents:
        """Load a model written by ``save``."""
        state = read_json(spark, f"{folder}/components.json")
        return cls(
            **state
            | {
                "scales": {
                    name: Scale(*params) for name, params in state["scales"].items()
                }
            }
        )
