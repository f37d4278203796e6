"""Naive reference implementations of the library's distributed computations."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pandas as pd


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read and concatenate the CSV part files written by a Spark job."""
    return pd.concat(
        pd.read_csv(file, float_precision="round_trip")
        for file in sorted(folder.glob("*.csv"))
    )


def read_measurements(data_dir: str, *splits: str) -> pd.DataFrame:
    """Read the wide tables' ``var`` columns, indexed by ``id_code``, replacing non-finite values with NaN."""
    df = pd.concat(
        read(data_dir, f"wide_{split}").set_index("id_code").filter(like="var_")
        for split in splits
    )
    return df.where(np.isfinite(df))


def non_constant_columns(data_dir: str, *splits: str) -> list[str]:
    """Return the columns with at least two distinct finite values in every split."""
    counts = pd.concat(
        [read_measurements(data_dir, split).nunique() for split in splits], axis=1
    ).min(axis=1)
    return list(counts.index[counts > 1])


def standardised(
    df: pd.DataFrame, reference_df: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Return z-scores using the statistics of ``reference_df`` (default: ``df``), filling missing values with 0."""
    reference_df = df if reference_df is None else reference_df
    return ((df - reference_df.mean()) / reference_df.std(ddof=0)).fillna(0)


def hash_folds(keys: pd.Index, num_folds: int) -> np.ndarray:
    """Assign each key to a fold by its MD5 hash."""
    return np.array(
        [
            int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % num_folds
            for key in keys
        ]
    )


def ridge_predictions(
    x: pd.DataFrame, y: pd.Series, x_test: pd.DataFrame
) -> np.ndarray:
    """Fit ridge regression (penalty 1, unpenalized intercept) by augmented least squares and predict ``x_test``."""
    num_features = x.shape[1]
    design = np.block(
        [
            [x.to_numpy(), np.ones((len(x), 1))],
            [np.eye(num_features), np.zeros((num_features, 1))],
        ]
    )
    weights = np.linalg.lstsq(design, np.append(y, np.zeros(num_features)))[0]
    return x_test.to_numpy() @ weights[:-1] + weights[-1]


def rmse(predictions: pd.Series, labels: pd.Series) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((predictions - labels) ** 2)))


def auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, dtype=bool)
    return float(
        np.mean((np.sign(scores[is_positive][:, None] - scores[~is_positive]) + 1) / 2)
    )
