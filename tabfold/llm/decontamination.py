"""Detect benchmark contamination in a corpus, including approximate matches.

Texts are compared as lowercase words, ignoring punctuation and whitespace; see ``cgk`` for the algorithm. Benchmark
items are indexed on the executors in blocks of bounded size, and the corpus is scanned once. A single block is
broadcast. With multiple blocks, a fixed-size bitmap prefilters the corpus and only candidate texts are shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tabfold.llm.arrays import (
    SPACE,
    code_points,
    normalize_code_points,
    mix64,
    lengths_to_offsets,
    hash_spans,
    find_true_runs,
)
from tabfold.llm.cgk import PassageIndex
from tabfold.llm.udfs import iter_chunk_slices, clean_text, map_texts, ship_library
from tabfold.operators.skew import Lookup
from tabfold.sources.storage import reliable_checkpoint

_CHUNK_BYTES = 1 << 21
# Per-item overhead for index keys, added to the item's character count when sizing blocks.
_ITEM_CHARS = 256
# In scripts written without spaces, each character is its own token. These are [start, end) code point ranges:
# Thai and Lao, Myanmar and Khmer, followed by kana and ideographs.
_UNSPACED_LETTER_RANGES = (0x0E00, 0x0F00, 0x1000, 0x10A0, 0x1780, 0x1800)
_UNSPACED_SCRIPT_RANGES = (*_UNSPACED_LETTER_RANGES, 0x3040, 0xA000)
# Approximate number of Thai, Lao, Myanmar or Khmer letters equivalent to one word.
_LETTERS_PER_WORD = 4
# Shorter items that allow no edits use an exact lookup instead of the embedding.
_MIN_EMBEDDED_WORDS = 5
_PREFILTER_BITS = 25


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for leak detection.

    A document leaks an item if it contains a span whose word-level edit distance to the item is at most
    ``max_edit_share`` of the item's word count. Exact copies are always found; recall at the edit limit is about
    ``target_recall``. Every item with at least one word is searched for. Items with fewer than ``min_words`` words and
    fewer than ``min_chars`` letters and digits can easily match by chance, so their matches are flagged as ``trivial``.
    For that check, four Thai, Lao, Myanmar or Khmer letters count as one word. Each block of items holds about
    ``block_chars`` characters.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.98
    min_words: int = 3
    block_chars: int = 4_000_000
    min_chars: int = 12

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for items with the given word counts."""
        return (self.max_edit_share * word_counts + 1e-9).astype(np.int64)


def _hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every n-gram in ``symbols``."""
    hashes = np.zeros(max(len(symbols) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes = mix64(hashes + symbols[offset : offset + len(hashes)])
    return hashes


class _ExactIndex:
    """Exact-match index for short items."""

    def __init__(self, items: Sequence[np.ndarray]) -> None:
        self.items = list(items)
        self.numbers = defaultdict(list)
        keys = defaultdict(list)
        for item_idx, item in enumerate(items):
            self.numbers[item.tobytes()].append(item_idx)
            keys[len(item)].append(_hash_ngrams(item, len(item)))
        self.keys = {
            width: np.sort(np.concatenate(hashes)) for width, hashes in keys.items()
        }

    def matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the first occurrence of each item in each text, in the same format as ``PassageIndex.matches``."""
        for width, item_keys in self.keys.items():
            keys = _hash_ngrams(symbols, width)
            first_starts = {}
            starts = np.flatnonzero(
                item_keys.take(np.searchsorted(item_keys, keys), mode="clip") == keys
            )
            for start, text_idx in zip(
                starts.tolist(),
                (np.searchsorted(offsets, starts, "right") - 1).tolist(),
            ):
                if start + width <= offsets[text_idx + 1]:
                    first_starts.setdefault(
                        (text_idx, symbols[start : start + width].tobytes()), start
                    )
            for (text_idx, window), start in first_starts.items():
                yield from (
                    (text_idx, item_idx, 0, start, start + width)
                    for item_idx in self.numbers.get(window, ())
                )


def _in_ranges(points: np.ndarray, bounds: tuple[int, ...]) -> np.ndarray:
    mask = points >= bounds[0]
    mask[np.flatnonzero(mask)] = np.searchsorted(bounds, points[mask], "right") % 2 == 1
    return mask


def _measure_texts(
    texts: Sequence[str], n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count (unspaced letters count as fractions of a word) and its letter and digit count."""
    points, offsets = code_points(texts, " ")
    points = normalize_code_points(points)
    n_letters = np.diff(
        lengths_to_offsets(_in_ranges(points, _UNSPACED_LETTER_RANGES))[offsets]
    )
    return n_words - n_letters + n_letters / _LETTERS_PER_WORD, np.diff(
        lengths_to_offsets(points != SPACE)[offsets]
    )


def tokenize_and_hash(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return all word hashes, each text's offset into them, and each word's start and end within its text."""
    points, text_offsets = code_points(texts, " ")
    points = normalize_code_points(points)
    # Expand sharp s to "ss" so that it matches its uppercase form.
    sharp_s = np.flatnonzero(points == ord("ß"))
    points[sharp_s] = ord("s")
    expanded = np.insert(points.astype(np.uint16), sharp_s, ord("s"))

    is_unspaced = _in_ranges(points, _UNSPACED_SCRIPT_RANGES)
    starts, ends = find_true_runs((points != SPACE) & ~is_unspaced)
    if len(unspaced_positions := np.flatnonzero(is_unspaced)):
        starts = np.sort(np.append(starts, unspaced_positions))
        ends = np.sort(np.append(ends, unspaced_positions + 1))
    shifts = np.bincount(
        np.searchsorted(ends, sharp_s, "right") + 1, minlength=len(ends) + 1
    ).cumsum()
    offsets = np.searchsorted(starts, text_offsets)
    origins = np.repeat(text_offsets[:-1], np.diff(offsets))
    return (
        hash_spans(expanded, starts + shifts[:-1], ends + shifts[1:]),
        offsets,
        starts - origins,
        ends - origins,
    )


def _index_block(
    items: pa.Table, config: LeakSearchConfig
) -> list[tuple[list, list, PassageIndex | _ExactIndex]]:
    """Build a block's approximate and exact indexes, returning (item ids, trivial flags, index) for each."""
    ids, texts = (
        column.to_pylist()
        for column in items.sort_by("text").select(["item_id", "text"]).columns
    )
    symbols, offsets, _, _ = tokenize_and_hash(texts)
    lengths = np.diff(offsets)
    passages = np.split(symbols, offsets[1:-1])
    word_counts, char_counts = _measure_texts(texts, lengths)
    is_trivial = (word_counts < config.min_words) & (char_counts < config.min_chars)
    use_embedding = (lengths >= _MIN_EMBEDDED_WORDS) | (config.edits(lengths) > 0)
    fuzzy_rows = np.flatnonzero(use_embedding)
    exact_rows = np.flatnonzero(~use_embedding & (lengths > 0))
    indexes = (
        (
            fuzzy_rows,
            PassageIndex(
                [passages[i] for i in fuzzy_rows],
                config.max_edit_share,
                config.target_recall,
            ),
        ),
        (exact_rows, _ExactIndex([passages[i] for i in exact_rows])),
    )
    return [
        ([ids[i] for i in rows], is_trivial[rows].tolist(), index)
        for rows, index in indexes
    ]


def _find_block_leaks(block: list, texts: pa.Array) -> list[list[tuple]]:
    symbols, offsets, starts, ends = tokenize_and_hash(texts.to_pylist())
    leaks = [[] for _ in range(len(texts))]
    for ids, is_trivial, index in block:
        for text_idx, item_idx, edits, start, end in index.matches(symbols, offsets):
            span = int(starts[start]), int(ends[end - 1])
            leaks[text_idx].append(
                (
                    ids[item_idx],
                    edits,
                    len(index.items[item_idx]),
                    *span,
                    is_trivial[item_idx],
                )
            )
    return leaks


@dataclass(frozen=True)
class _NgramPrefilter:
    """Prefilter that uses word n-grams (n <= 3) to rule out texts that cannot contain any item.

    Items are bucketed by the bit length of their word count. An edit changes only the n-grams that overlap it, so a
    leak must contain at least ``min_hits`` of its bucket's n-grams within ``max_span`` words. ``rules`` maps each
    bucket to ``(n, max_span, min_hits)``, and ``bits`` holds the bucket flags, indexed by n-gram hash.
    """

    rules: dict[int, tuple[int, int, int]]
    bits: np.ndarray

    @staticmethod
    def _rule(bucket: int, config: LeakSearchConfig) -> tuple[int, int, int]:
        lengths = np.arange(1 << (bucket - 1), 1 << bucket)
        min_hits = {
            n: int((lengths + 1 - n - n * config.edits(lengths)).min())
            for n in (1, 2, 3)
        }
        n = max(n for n, count in min_hits.items() if count > 0)
        return n, int((lengths + config.edits(lengths)).max()), min_hits[n]

    @staticmethod
    def _slots(symbols: np.ndarray, n: int) -> np.ndarray:
        return (_hash_ngrams(symbols, n) >> np.uint64(64 - _PREFILTER_BITS)).astype(
            np.int64
        )

    @classmethod
    def of(cls, items: DataFrame, config: LeakSearchConfig) -> _NgramPrefilter:
        def encode_item(item: np.ndarray) -> np.ndarray:
            bucket = max(len(item).bit_length(), 1)
            return cls._slots(item, cls._rule(bucket, config)[0]) << 6 | bucket

        def encode_batch(texts: pa.Array) -> list[np.ndarray]:
            symbols, offsets, _, _ = tokenize_and_hash(texts.to_pylist())
            return list(map(encode_item, np.split(symbols, offsets[1:-1])))

        ngrams = items.select(
            F.explode(map_texts("text", encode_batch, "array<bigint>")).alias("entry")
        )
        # Pack eight slots into each 64-bit bitmap word, which bounds the result collected on the driver.
        bitmap_words = ngrams.groupBy(F.expr("int(entry >> 9) AS word")).agg(
            F.expr("bit_or(1L << int((entry >> 6) % 8 * 8 + entry % 8)) AS bits"),
            F.expr("bit_or(1L << int(entry % 64)) AS classes"),
        )
        word_indices, bits, bucket_masks = (
            column.to_numpy() for column in bitmap_words.toArrow().columns
        )
        bitmap = np.zeros(1 << (_PREFILTER_BITS - 3), "<i8")
        used_buckets = int(np.bitwise_or.reduce(bucket_masks))
        bitmap[word_indices] = bits
        return cls(
            {i: cls._rule(i, config) for i in range(64) if used_buckets >> i & 1},
            bitmap.view(np.uint8),
        )

    def passes(self, texts: pa.Array) -> np.ndarray:
        symbols, offsets, _, _ = tokenize_and_hash(texts.to_pylist())
        flags = {
            n: self.bits.take(self._slots(symbols, n))
            for n in {n for n, _, _ in self.rules.values()}
        }
        is_candidate = np.zeros(len(texts), bool)
        for bucket, (n, max_span, min_hits) in self.rules.items():
            hits = np.flatnonzero(flags[n] & (1 << bucket % 8))
            starts = hits[: max(len(hits) - min_hits + 1, 0)]
            is_candidate[
                np.searchsorted(
                    offsets, starts[hits[min_hits - 1 :] - starts < max_span], "right"
                )
                - 1
            ] = True
        return is_candidate


@dataclass(frozen=True)
class _Benchmark:
    """Deduplicated benchmark items and their serialized indexes, with one ``block, index`` row per block."""

    search: LeakSearchConfig
    items: DataFrame
    blocks: int
    indexes: DataFrame

    @classmethod
    def of(cls, benchmark: DataFrame, config: LeakSearchConfig) -> _Benchmark:
        ship_library()
        items = benchmark.select("item_id", clean_text("text").alias("text")).distinct()
        n_blocks = math.ceil(
            (items.agg(F.sum(F.length("text") + _ITEM_CHARS)).first()[0] or 1)
            / config.block_chars
        )

        def build_index(group: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "block": group["block"][:1],
                    "index": [pickle.dumps(_index_block(group, config))],
                }
            )

        partitioned = items.withColumn(
            "block", F.pmod(F.hash("item_id", "text"), n_blocks)
        ).repartitionById(n_blocks, "block")
        return cls(
            config,
            items,
            n_blocks,
            partitioned.groupBy("block").applyInArrow(
                build_index, "block int, index binary"
            ),
        )

    @property
    def _leaks_type(self) -> str:
        fields = (
            "edits: int, item_words: int, start: bigint, end: bigint, trivial: boolean"
        )
        return f"array<struct<item_id: {self.items.schema['item_id'].dataType.simpleString()}, {fields}>>"

    def leaks_in_place(self) -> Column:
        """Return a column of the leaks in ``text``, using a broadcast index. Intended for single-block benchmarks."""
        indexes = [
            entry
            for row in self.indexes.collect()
            for entry in pickle.loads(row["index"])
        ]
        block_bc = self.items.sparkSession.sparkContext.broadcast(indexes)
        return map_texts(
            "text",
            lambda texts: _find_block_leaks(block_bc.value, texts),
            self._leaks_type,
            _CHUNK_BYTES,
        )

    def leaks_by_block(self, docs: DataFrame, key: Column) -> DataFrame:
        """Return one row per leak with its document's ``key``. Each cogroup pairs a block with a bounded text shard."""
        prefilter_bc = docs.sparkSession.sparkContext.broadcast(
            _NgramPrefilter.of(self.items, self.search)
        )
        is_candidate = map_texts(
            "text",
            lambda texts: prefilter_bc.value.passes(texts),
            "boolean",
            _CHUNK_BYTES,
        )
        candidates = reliable_checkpoint(
            docs.where(is_candidate).select(
                key.alias("key"), clean_text("text").alias("text")
            )
        )
        n_shards = math.ceil(
            (candidates.agg(F.sum(F.length("text"))).first()[0] or 1)
            / (8 * _CHUNK_BYTES)
        )
        schema = StructType.fromDDL(
            f"{candidates.select('key').schema.toNullable().toDDL()}, leaks {self._leaks_type}"
        )
        leaks_type = to_arrow_type(schema["leaks"].dataType)

        def search_block(texts: pa.Table, serialized: pa.Table) -> pa.Table:
            block = [
                entry
                for index in serialized["index"]
                for entry in pickle.loads(index.as_buffer())
            ]
            batches = [
                texts["text"][chunk]
                for chunk in iter_chunk_slices(texts["text"], _CHUNK_BYTES)
            ]
            leaks = [
                text_leaks
                for batch in batches
                for text_leaks in _find_block_leaks(block, batch)
            ]
            return pa.table({"key": texts["key"], "leaks": pa.array(leaks, leaks_type)})

        shard = (
            f"int(pmod(xxhash64(monotonically_increasing_id()), {n_shards})) AS share"
        )
        texts = candidates.selectExpr("*", shard).selectExpr(
            "*", f"explode(sequence(0, {self.blocks - 1})) AS block"
        )
        indexes = self.indexes.selectExpr(
            "*", f"explode(sequence(0, {n_shards - 1})) AS share"
        )
        cogrouped = texts.groupBy("block", "share").cogroup(
            indexes.groupBy("block", "share")
        )
        return cogrouped.applyInArrow(search_block, schema).selectExpr(
            "key", "inline(leaks)"
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, edits, item_words, start, end, trivial`` for each benchmark item found in a document.

    ``start`` and ``end`` are code point offsets of the closest match, with ties going to the first. Texts are never
    truncated. Null and empty texts never match, and empty input on either side returns no rows. Null ids are
    preserved. Duplicate documents are each reported, while benchmark items are deduplicated. Columns other than
    ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    indexed = _Benchmark.of(benchmark, config)
    if indexed.blocks == 1:
        return docs.select("doc_id", F.inline(indexed.leaks_in_place()))
    return indexed.leaks_by_block(docs, F.col("doc_id")).withColumnRenamed(
        "key", "doc_id"
    )


def drop_leaked_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    also_trivial: bool = False,
) -> DataFrame:
    """Drop rows matched by ``find_leaks``, keeping all columns. Trivial matches count only with ``also_trivial``."""
    indexed = _Benchmark.of(benchmark, config)
    drop_trivial = F.lit(also_trivial)
    if indexed.blocks == 1:
        return docs.where(
            ~F.exists(
                indexed.leaks_in_place(), lambda leak: drop_trivial | ~leak.trivial
            )
        )
    digest = F.unhex(F.sha2(clean_text("text"), 256))
    leaked_keys = Lookup.of(
        indexed.leaks_by_block(docs, digest)
        .where(drop_trivial | ~F.col("trivial"))
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(digest.alias("key"), F.struct("*").alias("row"))
    return leaked_keys.attach_to(keyed_docs, ["key"], "left_anti").select("row.*")
