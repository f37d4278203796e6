"""Language identification with unigram models marginalised over segmentations (Kudo, "Subword Regularization", 2018).

All languages share one fixed byte-level vocabulary and differ only in their subword piece probabilities. The forward
algorithm computes a text's likelihood as the sum over all its segmentations, and expectation maximisation (EM) fits
the probabilities on the same lattices. Pieces never cross word boundaries, so each distinct word is scored only once
per chunk of texts.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.llm.arrays import (
    SPACE,
    code_points,
    normalize_code_points,
    lengths_to_offsets,
    hash_spans,
    find_true_runs,
)
from tabfold.llm.sampling import SampleLimits, sample_labelled_documents
from tabfold.llm.udfs import iter_chunk_slices, map_texts, ship_library

UNDETERMINED = "und"

# Maximum word length for the vectorised forward pass, which advances all words one byte per step.
# Longer words would stall the batch, so they are processed individually.
_LOCKSTEP_BYTES = 256

_CHUNK_BYTES = 1 << 22
# Maximum number of lattices (words times languages) held in memory at once.
_LATTICE_CELLS = 1 << 16


@dataclass(frozen=True)
class WordBatch:
    """The distinct words in a batch of texts, as spans of UTF-8 ``data``, lower-cased and each with a leading space.

    ``occurrences`` lists the word indices of all texts in order, and ``offsets`` marks where each text starts in it.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    occurrences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> WordBatch:
        """Tokenise texts into words, defined as runs of letters."""
        points, text_offsets = code_points(["", *texts], " ")
        points = normalize_code_points(points, digits=False)
        offsets = np.searchsorted(find_true_runs(points != SPACE)[0], text_offsets[1:])
        data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
        starts, ends = find_true_runs(data != SPACE)
        starts = starts - 1
        occurrences, hashes = pd.factorize(hash_spans(data, starts, ends))
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[occurrences] = np.arange(len(occurrences))
        return cls(
            data,
            starts[unique_indices],
            (ends - starts)[unique_indices],
            occurrences,
            offsets,
        )

    def long_ones(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and bytes of each word that is too long for the vectorised forward pass."""
        for word_idx in np.flatnonzero(self.lengths > _LOCKSTEP_BYTES):
            yield word_idx, self.data[self.starts[word_idx] :][: self.lengths[word_idx]]


def _forward_log_probs(
    sources: np.ndarray, targets: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return the log of the total probability of all paths from position 0 to each position of a lattice."""
    order = np.argsort(targets, stable=True)
    log_alpha = [0.0] + [-math.inf] * int(targets.max())
    for chunk in np.array_split(order, len(order) // _LATTICE_CELLS + 1):
        for source, target, log_prob in zip(
            *(values[chunk].tolist() for values in (sources, targets, log_probs))
        ):
            current = log_alpha[target]
            incoming = log_alpha[source] + log_prob
            log_alpha[target] = max(current, incoming) + math.log1p(
                math.exp(-abs(current - incoming))
            )
    return np.array(log_alpha)


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary trie. ``steps[i]`` is the transition into node ``i + 1``, encoded as ``256 * parent + byte``."""

    steps: pd.Index
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie from distinct pieces, which must include every single byte so that any text can be segmented."""
        if sum(len(piece) == 1 for piece in pieces) != 256:
            raise ValueError("the vocabulary must hold all 256 single bytes")
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        piece_at = np.full(len(nodes), -1)
        piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(
            pd.Index([256 * nodes[path[:-1]] + path[-1] for path in nodes if path]),
            piece_at,
            len(pieces),
        )

    @classmethod
    def read(cls, rank_file: Path | str) -> PieceTrie:
        """Read a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(rank_file).read_bytes().splitlines()
            ]
        )

    def _lattice(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a word's lattice edges (source, target, piece), matching from all start positions at once."""
        sources = np.arange(len(word))
        nodes = np.zeros(len(word), np.int64)
        length = 0
        edges = []
        while len(sources):
            nodes = self.steps.get_indexer(256 * nodes + word[sources + length]) + 1
            length = length + 1
            is_terminal = self.piece_at[nodes] >= 0
            edges.append(
                (
                    sources[is_terminal],
                    sources[is_terminal] + length,
                    self.piece_at[nodes[is_terminal]],
                )
            )
            can_extend = (nodes > 0) & (sources + length < len(word))
            sources = sources[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*edges)))

    def _forward(
        self, words: WordBatch, chunk: slice, log_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run the vectorised forward algorithm on a slice of the words, for each row of ``log_probs``.

        Returns the log-probability of every prefix, each word's offset among the prefixes, and the lattice edges
        (source, target, piece) in step order. Words longer than ``_LOCKSTEP_BYTES`` are treated as empty.
        """
        starts = words.starts[chunk]
        lengths = words.lengths[chunk] * (words.lengths[chunk] <= _LOCKSTEP_BYTES)
        offsets = lengths_to_offsets(lengths + 1)
        log_alphas = np.zeros((len(log_probs), offsets[-1]))
        edges = []
        active = np.arange(len(starts))
        word_ids = match_starts = nodes = np.zeros(0, np.int64)
        for byte_idx in range(lengths.max(initial=0)):
            can_extend = lengths[active] > byte_idx
            open_matches = np.flatnonzero((nodes > 0) & can_extend[word_ids])
            active = active[can_extend]
            positions = offsets[active] + byte_idx
            word_ids = np.concatenate(
                [
                    (np.cumsum(can_extend) - 1)[word_ids[open_matches]],
                    np.arange(len(active)),
                ]
            )
            match_starts = np.concatenate([match_starts[open_matches], positions])
            parents = np.concatenate(
                [nodes[open_matches], np.zeros(len(active), np.int64)]
            )
            nodes = (
                self.steps.get_indexer(
                    256 * parents + words.data[starts[active] + byte_idx][word_ids]
                )
                + 1
            )

            terminals = np.flatnonzero(self.piece_at[nodes] >= 0)
            edge_words = word_ids[terminals]
            sources = match_starts[terminals]
            pieces = self.piece_at[nodes[terminals]]
            edges.append((sources, positions[edge_words] + 1, pieces))
            for log_alpha, log_prob in zip(log_alphas, log_probs):
                scale = log_alpha[positions]
                log_alpha[positions + 1] = scale + np.log(
                    np.bincount(
                        edge_words,
                        np.exp(
                            log_alpha[sources] + log_prob[pieces] - scale[edge_words]
                        ),
                    )
                )
        return log_alphas, offsets, edges

    def log_likelihoods(
        self, texts: Sequence[str], log_probs: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of each text (columns) under each language's piece probabilities (rows)."""
        words = WordBatch.of(texts)
        word_scores = np.empty((len(log_probs), len(words.starts)))
        chunk_size = max(_LATTICE_CELLS // len(log_probs), 1)
        for start in range(0, len(words.starts), chunk_size):
            log_alphas, offsets, _ = self._forward(
                words, slice(start, start + chunk_size), log_probs
            )
            word_scores[:, start : start + chunk_size] = log_alphas[:, offsets[1:] - 1]
        for idx, word in words.long_ones():
            sources, targets, pieces = self._lattice(word)
            word_scores[:, idx] = [
                _forward_log_probs(sources, targets, log_prob[pieces])[-1]
                for log_prob in log_probs
            ]
        text_ids = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        return np.array(
            [
                np.bincount(text_ids, row[words.occurrences], len(texts))
                for row in word_scores
            ],
            float,
        )

    def expected_counts(self, texts: Sequence[str], log_prob: np.ndarray) -> np.ndarray:
        """Return each piece's expected count in the texts under one language, using the forward-backward algorithm."""
        words = WordBatch.of(texts)
        counts = np.zeros(self.size)
        frequencies = np.bincount(words.occurrences)
        for start in range(0, len(words.starts), _LATTICE_CELLS):
            chunk = slice(start, start + _LATTICE_CELLS)
            (log_alpha,), offsets, edges = self._forward(words, chunk, log_prob[None])
            node_counts = np.zeros(len(log_alpha))
            node_counts[offsets[1:] - 1] = frequencies[chunk]
            for source, target, piece in reversed(edges):
                edge_counts = node_counts[target] * np.exp(
                    log_alpha[source] + log_prob[piece] - log_alpha[target]
                )
                node_counts[source] += edge_counts
                np.add.at(counts, piece, edge_counts)
        for idx, word in words.long_ones():
            sources, targets, pieces = self._lattice(word)
            forward = _forward_log_probs(sources, targets, log_prob[pieces])
            backward = _forward_log_probs(
                len(word) - targets, len(word) - sources, log_prob[pieces]
            )[::-1]
            edge_counts = np.exp(
                forward[sources] + log_prob[pieces] + backward[targets] - forward[-1]
            )
            np.add.at(counts, pieces, frequencies[idx] * edge_counts)
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a log prior and piece log-probabilities for each language."""

    pieces: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its posterior probability for each text in a small batch."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = (
                self.pieces.log_likelihoods(texts.to_pylist(), self.log_probs)
                + self.log_priors[:, None]
            )
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(0)[has_letters]
            ]
            scores[has_letters] = (
                1 / np.exp(log_joint - log_joint.max(0)).sum(0)[has_letters]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "score"]
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct column of the predicted ``language`` and its posterior probability, ``score``.

        Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no letters, or if the
        model has no languages. Ties are broken alphabetically. Only the text column is read, so duplicate rows get the
        same prediction and empty input gives empty output. The broadcast size is bounded by the vocabulary size times
        the number of languages.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        result_type = "struct<language: string, score: double>"
        return map_texts(
            text, lambda texts: model.value.identify(texts), result_type, _CHUNK_BYTES
        )


def _expected_counts(examples: DataFrame, current_model: LanguageModel) -> np.ndarray:
    """Run the E-step over the examples in Spark and return one row of expected piece counts per language."""
    model = examples.sparkSession.sparkContext.broadcast(current_model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.value.log_probs.shape)
        for batch in batches:
            for language_idx, language in enumerate(model.value.languages):
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                    log_prob = model.value.log_probs[language_idx]
                    counts[language_idx] += model.value.pieces.expected_counts(
                        texts[chunk].to_pylist(), log_prob
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts.ravel()[cells]})

    totals = (
        examples.mapInArrow(count_pieces, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    table = totals.toArrow()
    counts = np.zeros(current_model.log_probs.shape)
    # Round away floating-point differences caused by the order in which task results are summed.
    counts.flat[table["cell"].to_numpy()] = table["uses"].to_numpy().round(4)
    model.unpersist()
    return counts


def fit_language_model(
    docs: DataFrame,
    pieces: PieceTrie,
    label_col: str = "lang",
    limits: SampleLimits = SampleLimits(max_documents=2000, max_chars=10_000_000),
    tolerance: float = 1e-3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities on a sample of language-labelled documents (``doc_id, text``), capped by ``limits``.

    The sample is balanced across languages, while the priors use all labelled rows. Rows with a null id or label are
    ignored, and languages whose examples contain no letters are dropped. Empty input gives a model with no languages.
    ``smoothing`` is the fraction of each language's probability mass that is spread uniformly over all pieces. EM stops
    when the relative improvement in expected log-likelihood is at most ``tolerance``.
    """
    ship_library()
    labels = docs.select("doc_id", F.col(label_col).cast("string"))
    sample = sample_labelled_documents(docs, labels, label_col, limits, balanced=True)
    languages = np.array(sorted(sample.label_counts), object)
    log_priors = np.log([sample.label_counts[language] for language in languages])
    log_probs = np.full((len(languages), pieces.size), -np.log(pieces.size))
    while True:
        counts = _expected_counts(
            sample.rows, LanguageModel(pieces, tuple(languages), log_priors, log_probs)
        )
        seen = counts.any(1)
        languages, log_priors, counts, prev_log_probs = (
            languages[seen],
            log_priors[seen],
            counts[seen],
            log_probs[seen],
        )
        log_probs = np.log(
            (1 - smoothing) * counts / counts.sum(1, keepdims=True)
            + smoothing / pieces.size
        )
        if (counts * (log_probs - prev_log_probs)).sum() <= -tolerance * (
            counts * log_probs
        ).sum():
            return LanguageModel(pieces, tuple(languages), log_priors, log_probs)
