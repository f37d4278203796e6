"""Closed-form stacked denoising features, based on Chen et al., "Marginalized Denoising Autoencoders" (2012)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tabfold.learning.linear import moments_by_group
from tabfold.operators.matrices import map_rows
from tabfold.operators.noise import SWAP_SHARE


def _make_encoder(
    layers: Sequence[tuple[np.ndarray, np.ndarray]], last_only: bool
) -> Callable[[np.ndarray], np.ndarray]:
    def encode(x: np.ndarray) -> np.ndarray:
        outputs = [x]
        for mean, weights in layers:
            outputs.append(np.tanh((outputs[-1] - mean) @ weights))
        return outputs[-1] if last_only else np.hstack(outputs[1:])

    return encode


def apply_denoising_layers(
    df: DataFrame, column: str, depth: int = 2, swap_fraction: float = SWAP_SHARE
) -> DataFrame:
    """Replace a standardized array column that has no missing values with the concatenated outputs of ``depth`` layers.

    Each layer applies tanh to the optimal linear reconstruction of its input under expected swap noise. Layers after
    the first standardize their input. No noise is sampled: swapping only shrinks the correlations between columns, so
    each layer can be fitted from moments computed in a single pass.
    """
    keep_prob, layers = 1 - swap_fraction, ()
    for _ in range(depth):
        input_df = (
            df.withColumn(
                column, map_rows(column, _make_encoder(layers, last_only=True))
            )
            if layers
            else df
        )
        moments = moments_by_group(input_df, column).get(0)
        if moments is None:
            return df
        variance = np.diag(moments.scatter) / moments.rows
        std = (
            np.sqrt(np.where(variance > 0, variance, 1))
            if layers
            else np.ones_like(variance)
        )
        clean_cov = moments.scatter / moments.rows / np.outer(std, std)
        noisy_cov = keep_prob**2 * clean_cov + (1 - keep_prob**2) * np.diag(
            np.diag(clean_cov)
        )
        layers += (
            (
                moments.mean,
                np.linalg.lstsq(noisy_cov, keep_prob * clean_cov)[0] / std[:, None],
            ),
        )
    return df.withColumn(
        column, map_rows(column, _make_encoder(layers, last_only=False))
    )
