"""Build a corpus vocabulary table with the count and class of every word.

The most frequent words are clustered by running the exchange algorithm to convergence on corpus-wide bigram counts.
Each remaining word is then assigned, on the executors, to the class with the highest gain given its neighbours. Only
the fixed-size bigram matrix of the frequent words is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfold.llm.arrays import (
    SPACE,
    change_mask,
    concat_bytes,
    list_array,
    hash_spans,
    find_true_runs,
)
from tabfold.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    gains_per_neighbour,
)
from tabfold.llm.udfs import iter_chunk_slices, clean_text, ship_library, to_utf8_bytes
from tabfold.operators.reshape import agg_exprs
from tabfold.session import create_local_df
from tabfold.sources.storage import reliable_checkpoint

# The end-of-text token and the two reserved classes that clustering never assigns: one for that token, and one for
# words that are unclassified or not yet classified.
END = 0
END_CLASS, NO_CLASS = 0, 1
_RESERVED_IDS = 2

TEXT_CHUNK_BYTES = 1 << 20
# Approximate number of tokens a task pre-aggregates before emitting partial counts.
_TOKEN_BATCH_SIZE = 1 << 21

_VOCABULARY_SCHEMA = "word bigint, occurrences bigint, word_class int"


@dataclass(frozen=True)
class ClusteringConfig:
    """The number of word ``classes`` and the number of top ``frequent_words`` used to fit them."""

    classes: int = 48
    frequent_words: int = 1536

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= 256 - _RESERVED_IDS or self.frequent_words < 1:
            raise ValueError(f"cannot cluster with {self}")

    @property
    def states(self) -> int:
        """The number of classes, including the two reserved ones."""
        return self.classes + _RESERVED_IDS


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a small batch of texts, returning a flat token array and each text's offset into it.

    Texts are split on ASCII whitespace with A-Z lowercased. Each yields its 64-bit word hashes followed by ``END``.
    """
    data, text_offsets = concat_bytes(
        [text.lower() for text in to_utf8_bytes(texts)], b" "
    )
    starts, ends = find_true_runs(
        (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    )
    offsets = np.searchsorted(starts, text_offsets)
    word_hashes = hash_spans(data, starts, ends).view(np.int64)
    return np.insert(word_hashes, offsets[1:], END), offsets + np.arange(len(offsets))


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield bounded token batches of whole texts. With wraparound, every text has ``END`` before and after it."""
    buffer = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], TEXT_CHUNK_BYTES):
            buffer.append(tokenize_texts(batch["text"][chunk])[0])
            if sum(map(len, buffer)) >= _TOKEN_BATCH_SIZE:
                tokens, buffer = np.concatenate(buffer), []
                yield tokens
    if buffer:
        yield np.concatenate(buffer)


def _count(
    docs: DataFrame, count_fn: Callable[[np.ndarray], dict], schema: str
) -> DataFrame:
    """Apply ``count_fn`` to each batch of the documents' tokens and return its output columns as a DataFrame."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(count_fn(tokens)) for tokens in _stretches(batches))

    return docs.select(clean_text("text").alias("text")).mapInArrow(
        count_partition, schema
    )


def _totals(docs: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Return ``key, occurrences`` for the keys that ``key_fn`` derives from the tokens."""

    def count_keys(tokens: np.ndarray) -> dict:
        return dict(
            zip(("key", "occurrences"), np.unique(key_fn(tokens), return_counts=True))
        )

    partial_counts = _count(docs, count_keys, "key bigint, occurrences bigint")
    return agg_exprs(partial_counts.groupBy("key"), {"occurrences": "sum(occurrences)"})


@dataclass(frozen=True)
class _FrequentWordIndex:
    """Maps tokens to ids: one for ``END``, one shared by all rare words, then one per frequent word."""

    words: pd.Index

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(
            tokens == END, END_CLASS, self.words.get_indexer(tokens) + _RESERVED_IDS
        )

    def bigrams(self, docs: DataFrame) -> np.ndarray:
        """Return the bigram count matrix, indexed by preceding and following token id."""
        size = len(self.words) + _RESERVED_IDS

        def encode_bigrams(tokens: np.ndarray) -> np.ndarray:
            token_ids = self.numbers(tokens)
            return np.roll(token_ids, 1) * size + token_ids

        bigram_ids, counts = (
            column.to_numpy()
            for column in _totals(docs, encode_bigrams).toArrow().columns
        )
        return np.bincount(bigram_ids, counts, size * size).reshape(size, size)

    def neighbours_of_others(
        self, docs: DataFrame, classes: np.ndarray, num_states: int
    ) -> DataFrame:
        """Return each rare word's ``neighbours`` per token batch, encoded as ``count * num_contexts + context``.

        A context is the class of the preceding token, or ``num_states`` plus the class of the following token.
        """
        num_contexts, classes = 2 * num_states, classes.astype(np.int16)

        def count_neighbours(tokens: np.ndarray) -> dict:
            token_classes = classes[self.numbers(tokens)]
            rare_idx = np.flatnonzero(token_classes == NO_CLASS)
            codes, words = pd.factorize(tokens[rare_idx])
            keys = np.concatenate(
                [
                    codes * num_contexts + token_classes[rare_idx - 1],
                    codes * num_contexts + num_states + token_classes[rare_idx + 1],
                ]
            )
            keys, counts = np.unique(keys, return_counts=True)
            offsets = np.searchsorted(keys, np.arange(len(words) + 1) * num_contexts)
            return {
                "word": words,
                "neighbours": list_array(
                    counts * num_contexts + keys % num_contexts, offsets
                ),
            }

        return _count(docs, count_neighbours, "word bigint, neighbours array<bigint>")


def _assign_best_classes(neighbours: DataFrame, gains: np.ndarray) -> DataFrame:
    """Sum each rare word's neighbour counts and assign the class with the highest gain; ties go to the lowest id."""
    num_contexts = len(gains)
    # Fixed-point gains make the sums exact, so ties resolve the same way regardless of batching.
    gains = np.round(np.maximum(gains[:, _RESERVED_IDS:], -1e3) * 2**16)

    def classify_batch(words: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        classes = _RESERVED_IDS + (totals @ gains).argmax(axis=1).astype(np.int32)
        occurrences = totals.sum(axis=1).astype(np.int64) // 2
        return pa.record_batch(
            {"word": words, "occurrences": occurrences, "word_class": classes}
        )

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry over the last word of each batch, since its rows may continue in the next one.
        pending_word = np.zeros(0, np.int64)
        pending_totals = np.zeros((0, num_contexts))
        for batch in batches:
            words = np.append(pending_word, batch["word"].to_numpy())
            is_first = change_mask(words)
            word_idx = np.repeat(
                np.cumsum(is_first)[len(pending_word) :] - 1,
                batch["neighbours"].value_lengths().to_numpy(),
            )
            counts, contexts = np.divmod(
                batch["neighbours"].flatten().to_numpy(), num_contexts
            )
            totals = np.bincount(
                word_idx * num_contexts + contexts,
                counts,
                is_first.sum() * num_contexts,
            ).reshape(-1, num_contexts)
            totals[: len(pending_word)] += pending_totals
            pending_word = words[-1:]
            pending_totals = totals[-1:]
            yield classify_batch(words[is_first][:-1], totals[:-1])
        yield classify_batch(pending_word, pending_totals)

    return (
        neighbours.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(classify_partition, _VOCABULARY_SCHEMA)
    )


def classify_words(
    docs: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Return ``word, occurrences, word_class`` for each distinct token that ``tokenize_texts`` finds in ``text``.

    Counts are pre-aggregated within each task, so even the most frequent word shuffles only one row per token batch.
    The result depends only on the texts, not on their order or partitioning.
    """
    ship_library()
    word_counts = _totals(docs, lambda tokens: tokens[tokens != END])
    top_words = (
        word_counts.orderBy(F.desc("occurrences"), "key")
        .limit(config.frequent_words)
        .toArrow()
    )
    word_index = _FrequentWordIndex(pd.Index(top_words["key"].to_numpy()))
    bigrams = word_index.bigrams(docs)
    classes = run_exchange_clustering(bigrams, config.states, _RESERVED_IDS)

    gains = gains_per_neighbour(count_class_bigrams(bigrams, classes, config.states))
    rare_words_df = _assign_best_classes(
        word_index.neighbours_of_others(docs, classes, config.states), gains
    )
    occurrences = bigrams.sum(axis=0).astype(np.int64)
    entries = zip(
        [END, None, *word_index.words.tolist()], occurrences.tolist(), classes.tolist()
    )
    observed = [entry for entry in entries if entry[0] is not None and entry[1]]
    return reliable_checkpoint(
        rare_words_df.union(
            create_local_df(docs.sparkSession, observed, _VOCABULARY_SCHEMA)
        )
    )
