"""Quantize embeddings to integer vectors so that scores and distances can be computed exactly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabfold.functions.numeric import is_finite
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.sources.storage import reliable_checkpoint


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id, label, vector``, quantizing each component x of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the embedding is null or contains a null or non-finite component.
    """
    valid_df = embeddings.where(
        f"forall(embedding, component -> {is_finite('component')})"
    )
    vector_expr = f"transform(embedding, component -> floor({scale} * double(component))) AS vector"
    return valid_df.selectExpr("vec_id", "label", vector_expr)


@dataclass(frozen=True)
class QuantizedVectors:
    """Checkpointed ``vec_id, label, vector`` rows: ``count`` vectors of ``width`` integers with norm <= ``radius``."""

    rows: DataFrame
    count: int
    width: int
    radius: float

    @classmethod
    def of(cls, df: DataFrame, num_subvectors: int = 1) -> QuantizedVectors:
        """Checkpoint ``df``, compute statistics, and zero-pad vectors to one width divisible by ``num_subvectors``."""
        df = reliable_checkpoint(df)
        squared_norm = "aggregate(vector, 0D, (total, component) -> total + double(component) * component)"
        stat_exprs = {
            "count": "count(1)",
            "width": "max(size(vector))",
            "radius": f"sqrt(max({squared_norm}))",
        }
        count, width, radius = agg_exprs(df, stat_exprs).first()
        width = -(-(width or 1) // num_subvectors) * num_subvectors
        padded_df = with_columns(
            df, {"vector": f"concat(vector, array_repeat(0L, {width} - size(vector)))"}
        )
        return cls(padded_df, count, width, radius or 1.0)


def check_int64_bound(bound: float) -> None:
    """Raise ``OverflowError`` if a result as large as ``bound`` could overflow int64."""
    if bound >= 2.0**63 * (1 - 1e-9):
        raise OverflowError(
            "the vectors are too long for exact 64-bit arithmetic; use a smaller scale"
        )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-width vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width)
