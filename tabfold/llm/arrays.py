"""Vectorised building blocks for the work that tasks do on a few texts at a time."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

SPACE = 0x20

# Spans longer than this many bytes are hashed one by one.
_SHORT_SPAN_LENGTH = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into consecutive slices that weigh less than ``limit`` without their last entry."""
    cuts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(weights)])
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them; the first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    ordered = np.sort(values)
    return ordered[change_mask(ordered)]


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the two multipliers of SplitMix64."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``symbols[start:end]`` that depends on nothing else."""
    data = symbols.tobytes() + bytes(8)
    starts, lengths = starts * symbols.itemsize, (ends - starts) * symbols.itemsize
    eight_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_SPAN_LENGTH, 8):
        left = lengths[rest] - done
        hashes[rest] = mix64(
            hashes[rest]
            ^ (eight_from[starts[rest] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        rest = rest[left > 8]
    for span in rest.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def concat_bytes(
    texts: Sequence[bytes], end: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each followed by ``end``, and their offsets in it."""
    data = np.frombuffer(end.join([*texts, b""]), np.uint8)
    return data, lengths_to_offsets([len(text) + len(end) for text in texts])


def code_points(texts: Sequence[str], end: str) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts in one array, each text followed by ``end``, and their offsets in it."""
    points = np.frombuffer(end.join([*texts, ""]).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets([len(text) + len(end) for text in texts])


def all_characters() -> np.ndarray:
    """Every character, indexed by its code point."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@cache
def _build_normalization_table(digits: bool) -> np.ndarray:
    characters = all_characters()
    kept = np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    kept[
        [
            point
            for point in range(0x300, 0x2000)
            if unicodedata.category(chr(point))[0] == "M"
        ]
    ] = True
    table = np.where(kept, characters.view("<u4"), SPACE)
    for point in np.flatnonzero(kept & np.strings.isupper(characters)).tolist():
        table[point] = ord(chr(point).lower()[0])
    return table


def normalize_code_points(points: np.ndarray, digits: bool = True) -> np.ndarray:
    """Lower-case the letters, keep combining marks and, if asked, digits, and turn all else into spaces."""
    return _build_normalization_table(digits).take(points)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Arrow lists from their concatenated values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
