"""Similarity digests built from statistically improbable features (Roussev, "Data Fingerprinting with Similarity
Digests", 2010).

Each sliding window of bytes is ranked by how rare its entropy is in the corpus. A window is selected as a feature if it
is the rarest in enough of the neighbourhoods that contain it. Features are inserted in text order into a chain of small
Bloom filters, and two digests are compared by how many more bits their filters share than expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.llm.arrays import (
    batch_by_weight,
    change_mask,
    concat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from tabfold.llm.udfs import (
    CHUNK_BYTES,
    iter_chunk_slices,
    clean_text,
    map_texts,
    ship_library,
    to_utf8_bytes,
)

WINDOW = 32
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

# A neighbourhood is WINDOW consecutive windows. A feature must be the rarest window in at least this many of them.
_POPULARITY_THRESHOLD = 16
# Shared bits only count beyond this many standard deviations above the overlap expected by chance.
_CHANCE_MARGIN = 2.5
_FILTER_PAIR_BATCH_SIZE = 1 << 13

# Summed over a window's byte counts to get its entropy class: 0 if all bytes differ, the last entry if all are equal.
_CLASS_OF_COUNT = np.round(
    6 * np.arange(WINDOW + 1) * np.log2(np.arange(WINDOW + 1).clip(1))
).astype(int)
_CLASS_STEPS = np.diff(_CLASS_OF_COUNT).astype(np.uint8).tobytes().ljust(256)
ENTROPY_CLASSES = int(_CLASS_OF_COUNT[-1]) + 1
# From this class up, entropy is under two bits per byte. Such windows (padding, separator lines) are not distinctive.
_FIRST_WEAK_CLASS = ENTROPY_CLASSES * 3 // 5


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    matches_before, matches_after = np.zeros((2, len(padded)), np.uint8)
    for lag in range(1, WINDOW):
        is_equal = (padded[:-lag] == padded[lag:]).view(np.uint8)
        matches_before[lag:] += is_equal
        matches_after[:-lag] += is_equal
    deltas, outgoing = (
        np.frombuffer(bytearray(counts).translate(_CLASS_STEPS), np.int8)
        for counts in (matches_before, matches_after)
    )
    deltas[WINDOW:] -= outgoing[:-WINDOW]
    return np.cumsum(deltas, dtype=np.int64)[WINDOW - 1 : -1]


def _padded_entropy_classes(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts with zero padding and return the bytes, text offsets and entropy classes.

    Windows that are not fully inside a text get the sentinel class ``ENTROPY_CLASSES``.
    """
    data, offsets = concat_bytes([b"", *texts], bytes(WINDOW))
    classes = entropy_classes(data)
    classes[
        concat_ranges(
            offsets[1:] - 2 * WINDOW + 1, np.full(len(texts) + 1, 2 * WINDOW - 1)
        ).clip(0)
    ] = ENTROPY_CLASSES
    return data, offsets[1:], classes


@dataclass(frozen=True)
class _BloomFilterChains:
    """A batch of digests: Bloom filters as rows of 64-bit words, their set-bit counts, and each digest's row offset."""

    filters: np.ndarray
    bits: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, digests: Sequence[bytes]) -> _BloomFilterChains:
        data, offsets = concat_bytes(digests)
        filters = data.view(np.uint64).reshape(-1, FILTER_BITS // 64)
        return cls(
            filters, np.bitwise_count(filters).sum(1, float), offsets * 8 // FILTER_BITS
        )

    def explained_by(self, other: _BloomFilterChains) -> np.ndarray:
        """Estimate how many set bits of each digest are matched by the corresponding digest in ``other``.

        Filter boundaries may not align between two texts, so each filter is matched with the best two adjacent filters.
        """
        digest_idx = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        pair_counts = np.diff(other.offsets)[digest_idx]
        best_overlap = np.zeros(len(digest_idx))
        for batch in batch_by_weight(pair_counts, _FILTER_PAIR_BATCH_SIZE):
            i = np.repeat(np.arange(batch.start, batch.stop), pair_counts[batch])
            j = concat_ranges(other.offsets[digest_idx[batch]], pair_counts[batch])
            self_bits = self.bits[i]
            other_bits = other.bits[j]
            cutoff = self_bits * other_bits / FILTER_BITS
            cutoff += _CHANCE_MARGIN * np.sqrt(
                cutoff * (1 - self_bits / FILTER_BITS) * (1 - other_bits / FILTER_BITS)
            )
            excess = (
                np.bitwise_count(self.filters[i] & other.filters[j]).sum(1) - cutoff
            )
            overlap = np.divide(
                excess, self_bits - cutoff, out=np.zeros(len(i)), where=excess > 0
            )
            overlap[:-1] += overlap[1:] * (i[1:] == i[:-1])
            np.maximum.at(best_overlap, i, overlap.clip(max=1))
        return np.bincount(digest_idx, best_overlap * self.bits, len(self.offsets) - 1)


def digest_similarity(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    """For each pair of digests, return the fraction of their combined set bits that match beyond chance."""
    left_chains = _BloomFilterChains.of(left)
    right_chains = _BloomFilterChains.of(right)
    total_bits = sum(
        np.diff(lengths_to_offsets(chains.bits)[chains.offsets])
        for chains in (left_chains, right_chains)
    )
    return np.divide(
        left_chains.explained_by(right_chains) + right_chains.explained_by(left_chains),
        total_bits,
        out=np.ones(len(left)),
        where=total_bits > 0,
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1.

    Identical fingerprints score 1. Null is treated as the fingerprint of an empty text.
    """
    ship_library()

    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            digest_similarity(
                *(
                    [base64.b64decode(encoded) for encoded in to_utf8_bytes(batch)]
                    for batch in (left_batch, right_batch)
                )
            )
        )

    return F.arrow_udf(compute_similarity, "double")(
        clean_text(left), clean_text(right)
    )


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints from a ranking of entropy classes, rarest first.

    Fingerprints are only comparable if they were built with the same ranks. Given the ranks, a fingerprint depends only
    on the full, untruncated text, so identical texts have identical fingerprints regardless of other columns. Ties
    between equally rare windows go to the first. A null or empty text has an empty fingerprint, and a text too short or
    too low in entropy to yield a feature is hashed whole as a single feature. Empty input produces empty output.
    """

    ranks: tuple[int, ...]

    @classmethod
    def fit(cls, docs: DataFrame) -> Fingerprinter:
        """Rank entropy classes by their window count across the ``text`` column, breaking ties by higher entropy."""
        ship_library()

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    counts += np.bincount(
                        _padded_entropy_classes(to_utf8_bytes(batch["text"][chunk]))[2],
                        minlength=len(counts),
                    )
            yield pa.record_batch(
                {"class": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
            )

        partition_counts = docs.select(clean_text("text").alias("text")).mapInArrow(
            count_windows, "class bigint, windows bigint"
        )
        totals = dict(partition_counts.groupBy("class").sum("windows").collect())
        by_rarity = np.argsort(
            [totals.get(class_id, 0) for class_id in range(ENTROPY_CLASSES)],
            stable=True,
        )
        return cls(tuple(np.argsort(by_rarity).tolist()))

    def features(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each feature in a small batch, in order and deduplicated per text."""
        data, offsets, classes = _padded_entropy_classes(texts)
        precedence = np.full(ENTROPY_CLASSES + 1, ENTROPY_CLASSES)
        precedence[:_FIRST_WEAK_CLASS] = self.ranks[:_FIRST_WEAK_CLASS]
        rolling_min = (precedence << 32).take(classes) | np.arange(len(data))
        span = 1
        while span < WINDOW:
            rolling_min = np.minimum(rolling_min[:-span], rolling_min[span:])
            span = 2 * span
        run_starts = np.flatnonzero(change_mask(rolling_min))
        selected = rolling_min[
            run_starts[
                np.diff(run_starts, append=len(rolling_min)) >= _POPULARITY_THRESHOLD
            ]
        ]
        starts = selected[selected >> 32 < ENTROPY_CLASSES] & 0xFFFFFFFF

        featureless_idx = np.flatnonzero(
            (np.diff(np.searchsorted(starts, offsets)) == 0)
            & (np.diff(offsets) > WINDOW)
        )
        ends = np.sort(
            np.append(starts + WINDOW, offsets[featureless_idx + 1] - WINDOW)
        )
        starts = np.sort(np.append(starts, offsets[featureless_idx]))
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        hashes = hash_spans(data, starts, ends)
        is_first_occurrence = ~pd.Index(
            hashes ^ mix64(text_idx.view(np.uint64))
        ).duplicated()
        return text_idx[is_first_occurrence], hashes[is_first_occurrence]

    def digests(self, texts: Sequence[bytes]) -> list[bytes]:
        """Build the Bloom filter chain for each text in a small batch."""
        text_idx, hashes = self.features(texts)
        counts = np.bincount(text_idx, minlength=len(texts))
        chain_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
        filter_idx = (
            chain_offsets[text_idx]
            + concat_ranges(np.zeros_like(counts), counts) // FEATURES_PER_FILTER
        )
        bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
        for _ in range(BITS_PER_FEATURE):
            hashes, bit_idx = np.divmod(hashes, np.uint64(FILTER_BITS))
            bits[filter_idx, bit_idx] = True
        packed = np.packbits(bits, axis=1)
        return [
            packed[start:stop].tobytes()
            for start, stop in pairwise(chain_offsets.tolist())
        ]

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the base64-encoded digest of a text column."""
        return map_texts(
            text,
            lambda texts: list(
                map(base64.b64encode, self.digests(to_utf8_bytes(texts)))
            ),
            "string",
        )

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Return an array with one struct per input column: its ``fingerprint`` and its ``likeness`` to ``text``.

        This takes a single pass, whereas calling ``fingerprint`` and ``likeness`` separately takes several. Duplicate
        texts within a chunk of rows are digested only once.
        """
        ship_library()
        entry_type = pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})

        def compare_chunk(columns: list[list[bytes]]) -> pa.Array:
            unique_texts = list({text for column in columns for text in column})
            digest_by_text = dict(zip(unique_texts, self.digests(unique_texts)))
            digests = [[digest_by_text[text] for text in column] for column in columns]
            scores = [
                np.ones(len(digests[0])),
                *(digest_similarity(digests[0], column) for column in digests[1:]),
            ]
            entries = [
                zip(map(base64.b64encode, column), column_scores)
                for column, column_scores in zip(digests, scores)
            ]
            return pa.array(list(map(list, zip(*entries))), pa.list_(entry_type))

        def compare_batch(*columns: pa.Array) -> pa.Array:
            row_sizes = sum(
                pc.binary_length(column).to_numpy() + WINDOW for column in columns
            )
            results = [
                compare_chunk([to_utf8_bytes(column[chunk]) for column in columns])
                for chunk in batch_by_weight(row_sizes, CHUNK_BYTES)
            ]
            return pa.concat_arrays([pa.array([], pa.list_(entry_type)), *results])

        result_type = "array<struct<fingerprint: string, likeness: double>>"
        return F.arrow_udf(compare_batch, result_type)(
            *map(clean_text, (text, *others))
        )
