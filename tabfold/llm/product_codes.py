"""Product quantization (Jégou et al., 2011) of integer vectors, using dictionary-encoded distance lookups.

Each dimension has far fewer distinct values than a block has rows, so blocks are dictionary-encoded per dimension and
the squared difference between each dictionary value and each centroid is computed only once. The distances from a
subvector to all centroids are then the sum of one lookup table row per dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.llm.arrays import list_array
from tabfold.llm.udfs import ship_library
from tabfold.llm.vectors import (
    QuantizedVectors,
    as_matrix,
    quantize_embeddings,
    check_int64_bound,
)
from tabfold.operators.matrices import Block, reduce_partitions
from tabfold.sources.storage import read_json, write_json

# Rows per batch, sized so that the distance matrix stays in the CPU cache while summing over dimensions.
_ROW_BATCH_SIZE = 256
# Maximum number of lookup table cells per subspace. Blocks that need more are split in half.
_TABLE_CELLS = 1 << 23


def find_nearest_centroids(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index and squared distance for each subvector. Ties go to the lowest index."""
    codes, dictionaries = zip(*map(pd.factorize, np.ascontiguousarray(parts.T)))
    if len(parts) > 1 and sum(map(len, dictionaries)) * len(entries) > _TABLE_CELLS:
        partial_results = [
            find_nearest_centroids(half, entries) for half in np.array_split(parts, 2)
        ]
        return tuple(map(np.concatenate, zip(*partial_results)))

    max_diff = np.abs(parts).max(axis=0) + np.abs(entries).max(axis=0).astype(
        np.float64
    )
    dtype = np.int32 if max_diff @ max_diff < 2**31 else np.int64
    columns = zip(dictionaries, entries.T.astype(dtype))
    lookup_tables = [
        np.square(values.astype(dtype)[:, None] - components)
        for values, components in columns
    ]
    indexes, errors = np.empty((2, len(parts)), np.int64)
    for start in range(0, len(parts), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        distances = lookup_tables[0].take(codes[0][batch], axis=0)
        for table, column in zip(lookup_tables[1:], codes[1:]):
            distances += table.take(column[batch], axis=0)
        indexes[batch] = distances.argmin(axis=1)
        errors[batch] = distances[np.arange(len(distances)), indexes[batch]]
    return indexes, errors


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (subspaces, centroids, subvector dimensions)."""

    entries: np.ndarray

    def _cut(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(np.hsplit(matrix, len(self.entries)), self.entries)

    def _totals(self, blocks: Iterator[Block]) -> np.ndarray:
        """Return the element-wise sum of the assigned subvectors, followed by their count, per subspace and centroid."""
        totals = np.zeros(
            (*self.entries.shape[:2], self.entries.shape[2] + 1), np.int64
        )
        for block in blocks:
            for subspace_totals, (subvectors, centroids) in zip(
                totals, self._cut(block["vector"])
            ):
                np.add.at(
                    subspace_totals,
                    find_nearest_centroids(subvectors, centroids)[0],
                    np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1),
                )
        return totals

    def refined(self, vectors: QuantizedVectors) -> Codebooks:
        """Return the codebooks after one k-means iteration, flooring the means. Empty clusters keep their centroids."""
        totals = reduce_partitions(vectors.rows.select("vector"), self._totals, np.add)
        sums = totals[:, :, :-1]
        counts = totals[:, :, -1:]
        return Codebooks(
            np.where(counts > 0, sums // np.maximum(counts, 1), self.entries)
        )

    def encode(self, vector: Column | str = "vector") -> Column:
        """Encode vectors of the fitted width and scale as ``code`` (one byte per subspace) and squared ``error``."""
        ship_library()
        num_subspaces, _, subvector_dim = self.entries.shape

        def encode(column: pa.Array) -> pa.Array:
            indexes, errors = zip(
                *(
                    find_nearest_centroids(*subspace)
                    for subspace in self._cut(
                        as_matrix(column, num_subspaces * subvector_dim)
                    )
                )
            )
            code_buffer = pa.py_buffer(np.column_stack(indexes).astype(np.uint8))
            codes = pa.Array.from_buffers(
                pa.binary(num_subspaces), len(column), [None, code_buffer]
            ).cast(pa.binary())
            return pa.StructArray.from_arrays(
                [codes, pa.array(sum(errors))], ["code", "error"]
            )

        return F.arrow_udf(encode, "struct<code: binary, error: bigint>")(vector)

    def compress(self, embeddings: DataFrame, scale: int) -> DataFrame:
        """Encode new embeddings as ``vec_id, label, code, error``, with codes compatible with those already stored.

        ``scale`` must match the scale used to fit the codebooks. Edge cases are handled as in ``compress_vectors``.
        Raises ``ValueError`` if the vectors are wider than the training vectors or the codebooks are empty.
        """
        num_subspaces, num_centroids, subvector_dim = self.entries.shape
        vectors = QuantizedVectors.of(
            quantize_embeddings(embeddings, scale), num_subspaces * subvector_dim
        )
        if vectors.width > num_subspaces * subvector_dim or not num_centroids:
            raise ValueError(
                f"{num_centroids} entries for {num_subspaces * subvector_dim} components cannot stand for these vectors"
            )
        centroid_norm_bound = np.linalg.norm(np.abs(self.entries).max(axis=1))
        check_int64_bound((vectors.radius + centroid_norm_bound) ** 2)
        return self.coded(vectors)

    def coded(self, vectors: QuantizedVectors) -> DataFrame:
        """Return ``vec_id, label, code, error`` for integer vectors of the fitted width and scale."""
        return vectors.rows.select(
            "vec_id", "label", self.encode().alias("coded")
        ).select("vec_id", "label", "coded.*")

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct an integer vector from its code. Null codes decode to null."""
        ship_library()
        num_subspaces, _, subvector_dim = self.entries.shape

        def decode(column: pa.Array) -> pa.Array:
            indexes = np.frombuffer(
                b"".join(column.drop_null().to_pylist()), np.uint8
            ).reshape(-1, num_subspaces)
            offsets = np.arange(len(indexes) + 1) * num_subspaces * subvector_dim
            is_valid = column.is_valid().to_numpy(zero_copy_only=False)
            vectors = list_array(
                self.entries[np.arange(num_subspaces), indexes].ravel(), offsets
            )
            return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return F.arrow_udf(decode, "array<bigint>")(code)

    @property
    def sha256(self) -> str:
        """Digest of all centroid components in decimal form, used to match stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new JSON file."""
        write_json(
            spark,
            path,
            {"shape": self.entries.shape, "components": self.entries.ravel().tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks from a JSON file written by ``save``."""
        payload = read_json(spark, path)
        return cls(np.array(payload["components"], np.int64).reshape(payload["shape"]))


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for ``parts`` subspaces, each with up to ``entries`` centroids trained for ``rounds`` iterations.

    Each component x is quantized to ``floor(scale * x)``.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.entries, self.scale) < 1
            or self.entries > 256
            or self.rounds < 0
        ):
            raise ValueError(f"cannot compress with {self}")


def compress_vectors(
    embeddings: DataFrame, compression: QuantizationConfig = QuantizationConfig()
) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks on all ``vec_id, embedding, label`` rows; return ``vec_id, label, code, error`` and the codebooks.

    Centroids are initialized from the rows with the smallest ids (nulls last, ties broken by vector), so small inputs
    yield fewer centroids. Each iteration is a single pass with no row shuffle. Results do not depend on partitioning.

    Rows with a null vector or a null or non-finite component are dropped. Null ids and labels are preserved, and
    duplicate rows are all used for training and returned. Vectors, including empty ones, are zero-padded to a common
    width divisible by the number of subspaces. Other columns are ignored. Empty input yields no rows and no centroids.
    """
    ship_library()
    vectors = QuantizedVectors.of(
        quantize_embeddings(embeddings, compression.scale), compression.parts
    )
    check_int64_bound(
        max(
            compression.parts * (2 * vectors.radius + vectors.width) ** 2,
            vectors.count * vectors.radius,
        )
    )
    seed_rows = (
        vectors.rows.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(compression.entries)
        .toArrow()
    )
    codebooks = Codebooks(
        np.stack(
            np.hsplit(as_matrix(seed_rows["vector"], vectors.width), compression.parts)
        )
    )
    for _ in range(compression.rounds if vectors.count else 0):
        codebooks = codebooks.refined(vectors)
    return codebooks.coded(vectors), codebooks
