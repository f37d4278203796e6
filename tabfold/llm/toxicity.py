"""Bag-of-subwords toxicity classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).

Each word is split into character n-grams, with a boundary marker at each end. The n-gram embeddings are averaged over
the full text and a linear softmax layer maps the mean to a probability; both are trained jointly. An unseen misspelling
still shares some n-grams, and therefore some embeddings, with the intended word. To make that overlap sufficient,
the training data is augmented with a copy of each text that has most of its n-grams dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.llm.arrays import (
    SPACE,
    batch_by_weight,
    code_points,
    normalize_code_points,
    list_array,
)
from tabfold.llm.optimize import minimize, sigmoid
from tabfold.llm.sampling import SampleLimits, sample_labelled_documents
from tabfold.llm.udfs import map_texts

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5
BUCKET_BITS = 21

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Pad each bag with this many zero vectors so that a single n-gram cannot flag a very short text as toxic.
_PADDING = 256
# Cap each n-gram's weight in the mean so that a heavily repeated word cannot dominate it.
_MAX_NGRAM_FREQUENCY = 0.005
# Fraction of n-grams kept after dropout, roughly what a short word retains after one typo.
_THINNING_FRACTION = 0.3
# An informative n-gram makes up about 0.1% of a text, so frequencies are rescaled to this unit for training.
_FREQUENCY_UNIT = 1e-3
# Initial size of the active set of nonzero embeddings, which at most doubles on each later pass.
_INITIAL_ACTIVE_BUCKETS = 256
_ENTRY_BATCH_SIZE = 1 << 20


def _ngram_buckets(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at every position, a within-word mask, and the text offsets."""
    codepoints, offsets = code_points([f" {text}" for text in texts], " ")
    codepoints = np.concatenate(
        [normalize_code_points(codepoints), np.full(LONGEST_NGRAM, SPACE, np.uint32)]
    )
    size = offsets[-1]
    is_word_char = codepoints != SPACE
    hashes = codepoints[:size] * _HASH_MULTIPLIER
    within_word = np.ones(size, bool)
    for shift in range(1, LONGEST_NGRAM):
        hashes += codepoints[shift : shift + size]
        hashes *= _HASH_MULTIPLIER
        if shift + 1 >= SHORTEST_NGRAM:
            yield hashes >> np.uint32(32 - BUCKET_BITS), within_word, offsets
        within_word = within_word & is_word_char[shift : shift + size]


@dataclass(frozen=True)
class Vocabulary:
    """The n-gram buckets that have a stored embedding. All other buckets have an implicit zero embedding."""

    buckets: np.ndarray

    @cached_property
    def _slot_of(self) -> np.ndarray:
        slots = np.zeros(2**BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        slots[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return slots

    def bags(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of text index, embedding index and capped relative frequency, sorted by text."""
        keys = []
        totals = np.full(len(texts), _PADDING)
        vocab_size = max(len(self.buckets), 1)
        for buckets, within_word, offsets in _ngram_buckets(texts):
            slots = self._slot_of.take(buckets)
            positions = np.flatnonzero((slots != 0) & within_word)
            keys.append(
                (np.searchsorted(offsets, positions, "right") - 1) * vocab_size
                + slots[positions]
                - 1
            )
            totals += np.add.reduceat(
                within_word.view(np.uint8), offsets[:-1], dtype=np.uint32
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_idx, slots = np.divmod(keys, vocab_size)
        return (
            text_idx,
            slots,
            np.minimum(counts / totals[text_idx], _MAX_NGRAM_FREQUENCY),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding per vocabulary entry, and the weights and biases of a softmax over (clean, toxic)."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the toxicity probability of each text in a small batch."""
        text_idx, slots, freqs = self.vocabulary.bags(texts)
        # Averaging commutes with the linear layer, so each embedding is projected first.
        ngram_logits = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        return sigmoid(
            np.bincount(text_idx, freqs * ngram_logits[slots], len(texts))
            + self.biases[1]
            - self.biases[0]
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the toxicity probability of each text, without truncation.

        A text that is null or has no words has an empty bag and is scored from the biases alone. No other column is
        read or modified, so duplicate rows get the same score and an empty DataFrame stays empty.
        """
        return map_texts(
            text, lambda texts: self.probabilities(texts.to_pylist()), "double"
        )


@cache
def _full_vocabulary() -> Vocabulary:
    return Vocabulary(np.arange(2**BUCKET_BITS, dtype=np.int32))


def _build_ngram_bags(texts: pa.Array) -> pa.ListArray:
    """Return each text's n-gram buckets and their relative frequencies."""
    text_idx, buckets, freqs = _full_vocabulary().bags(texts.to_pylist())
    entries = pa.StructArray.from_arrays(
        [buckets.astype(np.int32), freqs.astype(np.float32)], ["bucket", "share"]
    )
    return list_array(entries, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def _entries(bags: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, bucket, frequency) arrays, with frequencies in units of ``_FREQUENCY_UNIT``.

    Each text is emitted a second time with deterministic n-gram dropout and its index offset by ``len(bags)``.
    """
    lengths = bags.value_lengths().to_numpy()
    for chunk in batch_by_weight(lengths, _ENTRY_BATCH_SIZE):
        buckets, freqs = (field.to_numpy() for field in bags[chunk].flatten().flatten())
        text_idx = np.repeat(np.arange(chunk.start, chunk.stop), lengths[chunk])
        freqs = freqs / _FREQUENCY_UNIT
        sampled = np.flatnonzero(
            np.random.default_rng(chunk.start).random(len(text_idx), np.float32)
            < _THINNING_FRACTION
        )
        yield text_idx, buckets, freqs
        yield text_idx[sampled] + len(bags), buckets[sampled], freqs[sampled]


def _select_buckets(
    bags: pa.ListArray, active_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter entries to ``active_buckets``, replacing each bucket with its index in that array."""
    bucket_to_slot = np.full(2**BUCKET_BITS, -1)
    batches = []
    bucket_to_slot[active_buckets] = np.arange(len(active_buckets))
    for text_idx, buckets, freqs in _entries(bags):
        slots = bucket_to_slot.take(buckets)
        matched = np.flatnonzero(slots >= 0)
        batches.append((text_idx[matched], slots[matched], freqs[matched]))
    return tuple(map(np.concatenate, zip(*batches)))


def _optimize_parameters(
    init_params: tuple,
    entries: tuple,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    penalties: np.ndarray,
    decay: float,
) -> tuple[tuple, np.ndarray]:
    """Optimize (embeddings, weights, biases) from ``init_params``; return them with each text's weighted residual."""
    (text_idx, slots, freqs), (vocab_size, dimensions), contrast = (
        entries,
        init_params[0].shape,
        np.array([-1.0, 1.0]),
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, weights, biases = np.split(
            params, [vocab_size * dimensions, (vocab_size + 2) * dimensions]
        )
        return (
            embeddings.reshape(vocab_size, dimensions),
            weights.reshape(dimensions, 2),
            biases,
        )

    def compute_logits(
        embeddings: np.ndarray, weights: np.ndarray, biases: np.ndarray
    ) -> np.ndarray:
        ngram_logits = embeddings @ (weights @ contrast)
        return (
            np.bincount(text_idx, freqs * ngram_logits[slots], len(labels))
            + biases @ contrast
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        embeddings, weights, biases = unpack(params)
        logits = compute_logits(embeddings, weights, biases)
        residuals = sample_weight * (sigmoid(logits) - labels)
        slot_gradients = np.bincount(slots, freqs * residuals[text_idx], vocab_size)
        loss = sample_weight @ (
            np.logaddexp(0, logits) - labels * logits
        ) + decay / 2 * (params[:-2] @ params[:-2])
        norms = np.sqrt((embeddings**2).sum(1) + 1e-4)
        gradients = (
            np.outer(slot_gradients, weights @ contrast)
            + (decay + penalties / norms)[:, None] * embeddings,
            np.outer(slot_gradients @ embeddings, contrast) + decay * weights,
            residuals.sum() * contrast,
        )
        return loss + penalties @ norms, np.concatenate(
            [gradient.ravel() for gradient in gradients]
        )

    best_params = unpack(
        minimize(objective, np.concatenate([param.ravel() for param in init_params]))
    )
    return best_params, sample_weight * (sigmoid(compute_logits(*best_params)) - labels)


def _train(
    bags: pa.ListArray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    dimensions: int,
    penalty: float,
) -> ToxicityModel:
    """Jointly fit the bucket embeddings and the softmax layer by minimizing weighted cross-entropy.

    A group lasso penalty on the embedding norms suppresses uninformative n-grams, and weight decay is ``penalty / 3``.
    An n-gram's chance gain grows with the square root of its document frequency, so its penalty is scaled to match.
    Otherwise, common n-grams would displace the toxic terms of an underrepresented language.

    Training uses an active set. A zero embedding is optimal while its gradient norm does not exceed its penalty, so
    inactive embeddings are not stored. Each pass computes the gradients of all buckets, and training stops only when
    no inactive bucket violates this condition.
    """
    labels = np.tile(labels, 2)
    sample_weight = np.tile(sample_weight / 2, 2)
    doc_freqs = np.zeros(2**BUCKET_BITS)
    for text_idx, buckets, _ in _entries(bags):
        np.add.at(doc_freqs, buckets, sample_weight[text_idx])
    penalties = penalty * np.sqrt(np.maximum(doc_freqs, 1))

    rng = np.random.default_rng(0)
    active_buckets = np.zeros(0, np.int64)
    embeddings = np.zeros((0, dimensions))
    weights = rng.normal(0, 0.3, (dimensions, 2))
    biases = np.log(np.bincount(labels, sample_weight))
    residuals = sample_weight * (sigmoid(biases[1] - biases[0]) - labels)
    while True:
        gradients = np.zeros(2**BUCKET_BITS)
        for text_idx, buckets, freqs in _entries(bags):
            np.add.at(gradients, buckets, freqs * residuals[text_idx])
        grad_ratios = (
            np.abs(gradients)
            * np.linalg.norm(weights[:, 1] - weights[:, 0])
            / penalties
        )
        grad_ratios[active_buckets] = 0
        if not len(violators := np.flatnonzero(grad_ratios > 1)):
            return ToxicityModel(
                Vocabulary(active_buckets),
                embeddings / _FREQUENCY_UNIT,
                weights,
                biases,
            )
        new_buckets = violators[
            np.argsort(-grad_ratios[violators], kind="stable")[
                : max(_INITIAL_ACTIVE_BUCKETS, len(active_buckets))
            ]
        ]
        active_buckets = np.append(active_buckets, new_buckets)
        init_params = (
            np.concatenate(
                [embeddings, rng.normal(0, 0.01, (len(new_buckets), dimensions))]
            ),
            weights,
            biases,
        )
        best_params, residuals = _optimize_parameters(
            init_params,
            _select_buckets(bags, active_buckets),
            labels,
            sample_weight,
            penalties[active_buckets],
            penalty / 3,
        )
        embeddings, weights, biases = best_params


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(max_documents=6000, max_chars=30_000_000),
    dimensions: int = 8,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train on a sample, bounded by ``limits``, of the documents (``doc_id, text``) labelled 0 or 1 in ``labels``.

    The sample is class-balanced and then reweighted to the true class proportions. Rows with a null id, or a null or
    invalid label, are ignored. If either class has no examples, the model predicts the smoothed fraction of toxic
    examples for every text, which is zero if there are none.
    """
    valid_labels = labels.where(F.col(label_col).cast("int").isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int")
    )
    sample = sample_labelled_documents(
        docs, valid_labels, label_col, limits, balanced=True
    )
    sample_counts = {0: 0, 1: 0} | dict(sample.rows.groupBy("label").count().collect())
    if not all(sample_counts.values()):
        biases = np.log([sample_counts[0] + 1, sample_counts[1] + 1e-300])
        return ToxicityModel(
            Vocabulary(np.zeros(0, np.int64)),
            np.zeros((0, 1)),
            np.zeros((1, 2)),
            biases,
        )
    bag = map_texts(
        "text", _build_ngram_bags, "array<struct<bucket: int, share: float>>"
    )
    examples = (
        sample.rows.select("rank", "label", bag.alias("bag")).toArrow().sort_by("rank")
    )
    targets = examples["label"].to_numpy()
    sample_weight = np.array(
        [sample.label_counts[k] / sample_counts[k] for k in (0, 1)]
    )[targets]
    return _train(
        examples["bag"].combine_chunks(),
        targets,
        sample_weight / sample_weight.mean(),
        dimensions,
        penalty,
    )
