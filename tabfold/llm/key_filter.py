"""Bloom filters for pre-filtering a join, so that only rows whose join key may have a match are shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.llm.udfs import ship_library

_KEYS_PER_WORD = 4
_MOST_WORDS = 1 << 22

# Three 6-bit fields of a key's hash select the bits to set within a word; the remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18

HashFilter = Callable[[pa.Array], pa.Array]


def bloom_filter_condition(df: DataFrame, key: str) -> Column:
    """Return a predicate on column ``key`` that accepts every key in ``df``, with about 1% false positives.

    ``df`` should be materialized. This uses a blocked Bloom filter (Putze, Sanders and Singler, 2007) of at most 32 MB.
    The false positive rate grows beyond 16 million keys, but there are no false negatives, so a downstream exact join
    loses no matches.
    """
    return hash_filter_to_condition(build_bloom_filter(df, key), key)


def hash_filter_to_condition(hash_filter: HashFilter, key: str) -> Column:
    """Wrap a hash filter as a predicate on column ``key``."""
    return F.arrow_udf(hash_filter, "boolean")(F.xxhash64(key))


def build_bloom_filter(df: DataFrame, key: str) -> HashFilter:
    """Build the filter used by ``bloom_filter_condition`` as a function of the keys' ``xxhash64`` values.

    Use this directly in tasks that already run in Python.
    """
    ship_library()
    words = np.zeros(min(df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(code, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    key_hashes = df.select(F.xxhash64(key).alias("code"))
    by_word = key_hashes.groupBy(
        F.expr(f"pmod(shiftright(code, {_WORD_SHIFT}), {len(words)}) AS place")
    )
    word_masks = by_word.agg(F.expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_words = df.sparkSession.sparkContext.broadcast(words)

    def might_contain(column: pa.Array) -> pa.Array:
        hashes = column.to_numpy()
        selected_words = broadcast_words.value[
            (hashes >> _WORD_SHIFT) % len(broadcast_words.value)
        ]
        return pa.array(
            np.all(
                [
                    (selected_words >> ((hashes >> shift) & 63)) & 1
                    for shift in _BIT_SHIFTS
                ],
                axis=0,
            )
        )

    return might_contain
