"""Encode text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tabfold.llm.arrays import (
    SPACE,
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from tabfold.llm.udfs import map_texts, to_utf8_bytes

CHUNK_BYTES = 1 << 20

# Dimensions of the per-worker word cache, which takes about 60 MB.
_CACHE_SLOTS = 1 << 21
_IDS_PER_SLOT = 10

# Common non-ASCII Latin and Cyrillic letters, and a membership lookup table indexed by two UTF-8 bytes.
_LETTERS = [
    letter
    for letter in map(chr, (*range(0xC0, 0x180), *range(0x400, 0x460)))
    if letter.lower().isalpha()
]
_IS_LETTER_PAIR = np.isin(
    np.arange(2**16), [int.from_bytes(letter.encode()) for letter in _LETTERS]
).reshape(256, 256)

_PROBE_TEXT = " The quick,  brown FOX's den;\tit isn't\n\nhere... 4x2 B52s (naïve Ünïcodé)! Well-known да? \r\n".encode()


def _split_words(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words at whitespace and wherever ASCII punctuation or a digit follows a letter.

    Returns the concatenated bytes with most of A-Z lowercased, the word starts and ends, and each text's word offset.
    """
    data, offsets = concat_bytes([b"", *texts], b"  ")
    upper_idx = np.flatnonzero(data - np.uint8(ord("A")) < 26)
    data = data.copy()
    # Keep an uppercase letter before a combining mark, since its lowercase form may compose differently.
    data[
        upper_idx[
            (data[upper_idx + 1] < 0x80)
            | _IS_LETTER_PAIR[data[upper_idx + 1], data[upper_idx + 2]]
        ]
    ] |= 0x20
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    non_space = (data != SPACE) & (data - np.uint8(ord("\t")) > 4)
    symbol_idx = np.flatnonzero(non_space & ~is_letter & (data < 0x80))
    is_boundary = np.diff(non_space, prepend=False)
    is_boundary[
        symbol_idx[
            is_letter[symbol_idx - 1]
            | _IS_LETTER_PAIR[data[symbol_idx - 2], data[symbol_idx - 1]]
        ]
    ] = True
    starts = np.flatnonzero(is_boundary & non_space)
    ends = np.flatnonzero(is_boundary[1:] & non_space[:-1]) + 1
    return data, starts, ends, np.searchsorted(starts, offsets[1:])


class _CachingEncoder:
    """Per-worker tokenizer with a fixed-size cache of each word's token ids.

    Cached encoding is many times faster, and gives identical ids if the tokenizer ignores case and whitespace and
    splits on punctuation. A probe text checks this. Other tokenizers, and texts with special tokens, bypass the cache.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self.lengths = np.zeros(_CACHE_SLOTS, np.uint8)
        self.ids = np.zeros((_CACHE_SLOTS, _IDS_PER_SLOT), id_type)
        self.goes_by_word = np.array_equal(
            self._by_word([_PROBE_TEXT])[0], self._whole(_PROBE_TEXT)
        )

    def _whole(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _of_word(self, word: bytes) -> list[int]:
        is_lower_alpha = word.isalpha() and word.islower()
        return (
            [token.id for token in self.model.tokenize(word.decode())]
            if is_lower_alpha
            else self._whole(word)
        )

    def _by_word(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data, starts, ends, offsets = _split_words(texts)
        word_codes, hashes = pd.factorize(hash_spans(data, starts, ends))
        slots = (hashes % _CACHE_SLOTS).view(np.int64)
        span_idx = np.empty(len(hashes), np.int64)
        span_idx[word_codes] = np.arange(len(word_codes))
        cached_ids = self.ids.take(slots, axis=0).ravel()
        lengths = self.lengths[slots].astype(np.int64)
        id_offsets = np.arange(len(hashes)) * _IDS_PER_SLOT
        misses = np.flatnonzero(self.hashes[slots] != hashes)

        content = data.tobytes()
        spans = zip(starts[span_idx[misses]].tolist(), ends[span_idx[misses]].tolist())
        encoded_misses = [self._of_word(content[start:end]) for start, end in spans]
        id_buffer = np.append(
            cached_ids,
            np.fromiter(chain.from_iterable(encoded_misses), cached_ids.dtype),
        )
        lengths[misses] = list(map(len, encoded_misses))
        id_offsets[misses] = len(cached_ids) + lengths_to_offsets(lengths[misses])[:-1]

        cacheable = misses[lengths[misses] <= _IDS_PER_SLOT]
        inserts = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self.hashes[slots[inserts]], self.lengths[slots[inserts]] = (
            hashes[inserts],
            lengths[inserts],
        )
        self.ids.ravel()[
            concat_ranges(slots[inserts] * _IDS_PER_SLOT, lengths[inserts])
        ] = id_buffer[concat_ranges(id_offsets[inserts], lengths[inserts])]
        counts = lengths[word_codes]
        return np.split(
            id_buffer[concat_ranges(id_offsets[word_codes], counts)],
            lengths_to_offsets(counts)[offsets[1:-1]],
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        cache_mask = [
            self.goes_by_word and not any(token in text for token in self.special)
            for text in texts
        ]
        encoded = iter(
            self._by_word(
                [text for text, use_cache in zip(texts, cache_mask) if use_cache]
            )
        )
        return [
            next(encoded) if use_cache else np.array(self._whole(text), self.ids.dtype)
            for text, use_cache in zip(texts, cache_mask)
        ]


_get_worker_encoder = lru_cache(maxsize=1)(_CachingEncoder)


@dataclass(frozen=True)
class TokenEncoder:
    """A broadcast tokenizer and the end-of-document id it appends. No other special tokens are added."""

    definition: Broadcast
    sha256: str
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: Path | str, end_id: int) -> TokenEncoder:
        """Load a tokenizer from a JSON file. Token ids use uint16 if they all fit, and uint32 otherwise."""
        content = Path(path).read_bytes()
        max_id = max(end_id, *Tokenizer.from_buffer(content).get_vocab().values())
        id_type = np.dtype(np.uint16 if max_id < 2**16 else np.uint32)
        return cls(
            spark.sparkContext.broadcast(content.decode()),
            hashlib.sha256(content).hexdigest(),
            end_id,
            id_type,
        )

    def ids(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode a small batch of complete texts, appending ``end_id`` to each."""
        encoded = _get_worker_encoder(self.definition.value, self.id_type).encode(texts)
        return [np.append(ids, self.id_type.type(self.end_id)) for ids in encoded]

    def count(self, text: Column | str = "text") -> Column:
        """Count the tokens in the full text, including ``end_id``. A null or empty text counts as 1."""
        return map_texts(
            text,
            lambda texts: list(map(len, self.ids(to_utf8_bytes(texts)))),
            "bigint",
            CHUNK_BYTES,
        )
