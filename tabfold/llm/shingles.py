"""Build word shingle sets and compute their exact intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd

from tabfold.llm.arrays import (
    SPACE,
    batch_by_weight,
    distinct,
    concat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    find_true_runs,
)

# Approximate cost of counting one pair directly, relative to one cell of a matrix multiplication.
_MATMUL_SPEEDUP = 200
_CELL_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``words`` words has one shingle.
    A text with no words has no shingles and never matches. Shingles are identified by 64-bit hashes.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and not above 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts, plus a small tolerance."""
        return 1 - self.ratio[0] / self.ratio[1] + 1e-9

    def sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text in a small batch."""
        data, text_offsets = concat_bytes([text.lower() for text in texts], b" ")
        starts, ends = find_true_runs(
            (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        )
        word_counts = np.diff(np.searchsorted(starts, text_offsets))
        # Zero-pad each text so that a short one still forms a full shingle.
        offsets = lengths_to_offsets(word_counts + self.words)
        word_hashes = np.zeros(offsets[-1] + self.words, np.uint64)
        word_hashes[concat_ranges(offsets[:-1], word_counts)] = hash_spans(
            data, starts, ends
        )
        shingle_hashes = np.zeros(offsets[-1], np.uint64)
        for position in range(self.words):
            shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
            shingle_hashes += word_hashes[position : position + len(shingle_hashes)]
        shingle_hashes = mix64(shingle_hashes).view(np.int64)
        shingle_counts = np.maximum(
            word_counts - self.words + 1, word_counts > 0
        ).tolist()
        return [
            distinct(shingle_hashes[start : start + count])
            for start, count in zip(offsets.tolist(), shingle_counts)
        ]

    def compare(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise Jaccard distance matrix and Boolean match matrix for two lists of non-empty sets."""
        overlaps, (numerator, denominator) = intersection_sizes(left, right), self.ratio
        union_sizes = (
            np.add.outer(
                *(np.array(list(map(len, side)), np.int64) for side in (left, right))
            )
            - overlaps
        )
        return (
            1 - overlaps / union_sizes,
            overlaps * denominator >= union_sizes * numerator,
        )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size for every pair of left and right sets.

    Frequent elements are counted by matrix multiplication. Rare ones yield few pairs, which are counted directly.
    """
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not overlaps.size:
        return overlaps
    set_ids = [
        np.repeat(np.arange(len(side)), list(map(len, side))) for side in (left, right)
    ]
    codes, elements = pd.factorize(np.concatenate([*left, *right]))
    codes = np.split(codes, [len(set_ids[0])])
    frequencies = [np.bincount(side, minlength=len(elements)) for side in codes]
    is_frequent = frequencies[0] * frequencies[1] * _MATMUL_SPEEDUP > overlaps.size

    columns = [
        np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)[side] for side in codes
    ]
    for start, stop in pairwise(
        [
            *range(0, is_frequent.sum(), _CELL_BATCH_SIZE // max(overlaps.shape) + 1),
            is_frequent.sum(),
        ]
    ):
        matrices = [
            np.zeros((count, stop - start), np.float32) for count in overlaps.shape
        ]
        for matrix, row_ids, column_ids in zip(matrices, set_ids, columns):
            in_batch = (start <= column_ids) & (column_ids < stop)
            matrix[row_ids[in_batch], column_ids[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)

    posting_counts = frequencies[1] * (~is_frequent & (frequencies[0] > 0))
    left_idx, right_idx = (np.flatnonzero(posting_counts[side]) for side in codes)
    postings = set_ids[1][right_idx[np.argsort(codes[1][right_idx])]]
    posting_offsets = lengths_to_offsets(posting_counts)
    for batch in batch_by_weight(posting_counts[codes[0][left_idx]], _CELL_BATCH_SIZE):
        batch_codes = codes[0][left_idx[batch]]
        row_ids = set_ids[0][left_idx[batch]]
        cell_ids = (
            np.repeat(row_ids * len(right), posting_counts[batch_codes])
            + postings[
                concat_ranges(posting_offsets[batch_codes], posting_counts[batch_codes])
            ]
        )
        overlaps += np.bincount(cell_ids, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps
