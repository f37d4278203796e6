"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its emission score depends on its own features and those of the adjacent lines, and
each label transition has a learned cost. Document quality is the expected fraction of characters in good lines,
computed from the forward-backward marginals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.llm.arrays import (
    all_characters,
    change_mask,
    code_points,
    list_array,
    mix64,
    lengths_to_offsets,
    hash_spans,
    find_true_runs,
)
from tabfold.llm.optimize import minimize, sigmoid
from tabfold.llm.sampling import SampleLimits, sample_labelled_documents
from tabfold.llm.udfs import map_texts
from tabfold.session import create_local_df

LINE_FEATURES = (
    "log_length",
    "upper_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "repeated_word_share",
    "repeated_pair_share",
    "stutter_share",
    "ends_sentence",
    "repeats_a_line",
)

_LETTER, _UPPER, _DIGIT, _BLANK, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
# Punctuation used in ordinary prose. All other marks are classified as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿¡…。、，？"
_SENTENCE_ENDS = [ord(mark) for mark in '.?!"”…。？！']

# Clip log-odds to avoid overflow. Probabilities have already saturated at this value.
_MAX_EMISSION_SCORE = 50.0
# Approximate fraction of training lines that get opposite-label lines (usually one or two) inserted before them.
_SPLICE_FRACTION = 0.1


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LETTER
    char_classes[np.strings.isupper(characters)] = _UPPER
    char_classes[np.strings.isdigit(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters)] = _BLANK
    char_classes[[ord(mark) for mark in _PROSE_PUNCTUATION]] = _PUNCTUATION
    return char_classes


def _count_repeated_hashes(
    line_ids: np.ndarray, hashes: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the duplicate hashes in each line, excluding first occurrences."""
    keys = np.sort(line_ids << 32 | (hashes >> np.uint64(32)).view(np.int64))
    return np.bincount(keys[~change_mask(keys)] >> 32, minlength=num_lines)


def extract_line_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's features and non-whitespace character count, and each text's line offset."""
    codepoints, text_offsets = code_points(texts, "\n")
    char_classes = _build_char_class_table().take(codepoints)
    symbols = codepoints.astype(np.uint16)
    line_ends = np.flatnonzero(codepoints == ord("\n"))
    lengths = np.diff(line_ends, prepend=-1)
    num_lines = len(line_ends)
    offsets = np.searchsorted(line_ends, text_offsets)
    class_counts = np.bincount(
        np.repeat(np.arange(num_lines) * len(_KINDS), lengths) + char_classes,
        minlength=num_lines * len(_KINDS),
    )
    class_counts = class_counts.reshape(num_lines, len(_KINDS))
    visible_counts = lengths - class_counts[:, _BLANK]

    word_starts, word_ends = find_true_runs(char_classes != _BLANK)
    word_hashes = hash_spans(symbols, word_starts, word_ends)
    cumulative_words = np.searchsorted(word_starts, line_ends)
    word_counts = np.diff(cumulative_words, prepend=0)
    line_ids = np.repeat(np.arange(num_lines), word_counts)
    same_line = line_ids[1:] == line_ids[:-1]
    repeat_counts = [
        _count_repeated_hashes(line_ids, word_hashes, num_lines),
        _count_repeated_hashes(
            line_ids[1:][same_line],
            (mix64(word_hashes[:-1]) + word_hashes[1:])[same_line],
            num_lines,
        ),
        np.bincount(
            line_ids[1:][same_line & (word_hashes[1:] == word_hashes[:-1])],
            minlength=num_lines,
        ),
    ]

    has_words = word_counts > 0
    ends_sentence = np.zeros(num_lines, bool)
    ends_sentence[has_words] = np.isin(
        codepoints[word_ends[cumulative_words[has_words] - 1] - 1], _SENTENCE_ENDS
    )
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    is_duplicate_line = has_words.copy()
    is_duplicate_line[
        np.unique(
            hash_spans(symbols, line_ends - lengths + 1, line_ends) ^ mix64(text_ids),
            True,
        )[1]
    ] = False

    # Smooth the ratios with character and word pseudocounts so that short lines give a weaker signal.
    columns = [
        np.log1p(visible_counts) / 5,
        class_counts[:, 1:] / (lengths[:, None] + 10),
        *(repeat_counts / (word_counts + 3)),
    ]
    return (
        np.column_stack([*columns, ends_sentence, is_duplicate_line]).astype(
            np.float32
        ),
        visible_counts,
        offsets,
    )


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first-line and last-line flags, and a bias term."""
    is_first = np.zeros((len(features), 1), bool)
    is_first[offsets[:-1]] = True
    is_last = np.roll(is_first, -1, 0)
    context_features = (
        np.roll(features, 1, 0) * ~is_first,
        np.roll(features, -1, 0) * ~is_last,
    )
    return np.hstack(
        [features, *context_features, is_first, is_last, np.ones(is_first.shape)]
    )


def _forward(
    emissions: np.ndarray, switch_weights: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the log-odds that each line is good, given all lines up to and including it.

    ``switch_weights`` holds the weight of a label change into each line, where 1 starts a new chain. Prefix products of
    the 2 x 2 transfer matrices use recursive doubling, so the number of steps is logarithmic in the longest chain.
    """
    odds = np.exp(emissions)
    product = np.array(
        [[np.ones_like(odds), switch_weights * odds], [switch_weights, odds]]
    )
    stride = 1
    while stride < max_length:
        left = product[..., :-stride]
        right = product[..., stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        product[..., stride:] = combined / (combined[0, 0] + combined[0, 1])
        stride *= 2
    return np.log(product[0, 1] / product[0, 0])


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, switch_cost: float
) -> tuple[np.ndarray, float, float]:
    """Return each line's probability of being good, the expected label change count, and the log partition function.

    Chains start at ``offsets``. The score of a label sequence is the sum of its good lines' emission scores minus
    ``switch_cost`` for each label change.
    """
    has_prev = np.ones(len(emissions), bool)
    has_prev[offsets[:-1]] = False
    switch_weights = np.where(has_prev, np.exp(-switch_cost), 1.0)
    max_length = np.diff(offsets).max()
    forward_logits = _forward(emissions, switch_weights, max_length)
    backward_logits = _forward(
        emissions[::-1], np.roll(switch_weights, -1)[::-1], max_length
    )[::-1]
    prev_good, prev_bad = (
        np.exp(-np.logaddexp(0, sign * np.roll(forward_logits, 1))) for sign in (-1, 1)
    )
    change_mass = switch_weights * (prev_good + prev_bad * np.exp(backward_logits))
    expected_changes = (
        change_mass / (change_mass + prev_bad + prev_good * np.exp(backward_logits))
    )[has_prev].sum()
    log_partition = np.log(
        prev_bad
        + prev_good * switch_weights
        + np.exp(emissions) * (prev_good + prev_bad * switch_weights)
    ).sum()
    return (
        sigmoid(forward_logits + backward_logits - emissions),
        expected_changes,
        log_partition,
    )


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: weights for the line and context features, and the cost of a label change.

    Both scoring methods read only the text column and never truncate it. Duplicate rows get the same score, and empty
    input produces empty output. Null text is treated as an empty string, which has one blank line.
    """

    weights: np.ndarray
    switch_cost: float

    def marginals(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-line P(good) and non-whitespace character counts, and per-text line offsets, for a small batch."""
        features, visible_counts, offsets = extract_line_features(texts)
        emissions = np.clip(
            _add_context_features(features, offsets) @ self.weights,
            -_MAX_EMISSION_SCORE,
            _MAX_EMISSION_SCORE,
        )
        return (
            forward_backward(emissions, offsets, self.switch_cost)[0].round(9),
            visible_counts,
            offsets,
        )

    def line_scores(self, text: Column | str = "text") -> Column:
        """Return the probability that each line of ``split(text, '\\n')`` is good."""
        return map_texts(
            text,
            lambda texts: list_array(*self.marginals(texts.to_pylist())[::2]),
            "array<double>",
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the expected fraction of non-whitespace characters that are in good lines, or 0 for blank text."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            good_probs, visible_counts, offsets = self.marginals(texts.to_pylist())
            return np.add.reduceat(
                good_probs * visible_counts, offsets[:-1]
            ) / np.add.reduceat(visible_counts, offsets[:-1]).clip(1)

        return map_texts(text, score_batch, "double")


def splice_lines(offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Return each document's line indexes with short runs from opposite-label documents spliced in.

    Labels are document-level, so the model needs this augmentation to learn that adjacent lines can differ in label.
    """
    rng, spliced_docs = np.random.default_rng(0), []
    lines_by_doc = np.split(np.arange(offsets[-1]), offsets[1:-1])
    opposite_label_docs = [np.flatnonzero(labels != label) for label in (0, 1)]
    for doc_lines, label in zip(lines_by_doc, labels):
        segments = []
        for segment in np.split(
            doc_lines, np.flatnonzero(rng.random(len(doc_lines) + 1) < _SPLICE_FRACTION)
        ):
            source_lines = lines_by_doc[rng.choice(opposite_label_docs[label])]
            segments += [
                segment,
                source_lines[rng.integers(len(source_lines)) :][: rng.geometric(0.6)],
            ]
        spliced_docs.append(np.concatenate(segments[:-1]))
    return spliced_docs


def train_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> QualityModel:
    """Maximize the L2-regularized conditional likelihood of the line labels. ``offsets`` marks document boundaries."""
    inputs = _add_context_features(features, offsets)
    label_changes = change_mask(labels)
    label_changes[offsets[:-1]] = False

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.clip(
            inputs @ params[:-1], -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE
        )
        switch_cost = np.clip(params[-1], -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
        marginals, expected_changes, log_partition = forward_backward(
            emissions, offsets, switch_cost
        )
        loss = (
            log_partition
            - emissions @ labels
            + switch_cost * label_changes.sum()
            + l2_penalty / 2 * (params @ params)
        )
        return (
            loss,
            np.append(
                (marginals - labels) @ inputs, label_changes.sum() - expected_changes
            )
            + l2_penalty * params,
        )

    fitted_params = minimize(objective, np.zeros(inputs.shape[1] + 1), tolerance=1e-4)
    return QualityModel(fitted_params[:-1], float(fitted_params[-1]))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = SampleLimits(max_documents=3000, max_chars=15_000_000),
    max_lines: int = 200_000,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Train on a sample of the documents (``doc_id, text``) labelled 1 (good) or 0 (bad) in ``labels_df``.

    Samples as many whole documents as fit within ``limits`` and ``max_lines``. Each line inherits its document's
    label, and the documents are then augmented with ``splice_lines``. Rows with a null id or a null or invalid label
    are ignored. If either class is missing from the sample, the returned model classifies every line as good.
    """
    valid_labels_df = labels_df.where(F.col(label_col).cast("int").isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int")
    )
    sample_df = sample_labelled_documents(
        docs_df, valid_labels_df, label_col, limits, balanced=False
    ).rows
    line_count = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    sample_df = sample_df.where(F.col("text").rlike(r"\S"))
    remaining_lines = max_lines
    ranks = []
    for rank, num_lines in sorted(
        sample_df.groupBy("rank").agg(F.sum(line_count)).collect()
    ):
        if num_lines <= remaining_lines:
            remaining_lines -= num_lines
            ranks.append((rank,))
    sample_df = sample_df.join(
        F.broadcast(create_local_df(docs_df.sparkSession, ranks, "rank double")),
        "rank",
        "left_semi",
    )

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        features, _, offsets = extract_line_features(texts.to_pylist())
        return list_array(features.ravel(), offsets * len(LINE_FEATURES))

    features_col = map_texts("text", extract_flat_features, "array<float>").alias(
        "features"
    )
    examples = sample_df.select("rank", "label", features_col).toArrow().sort_by("rank")
    if len(examples["label"].unique()) < 2:
        return QualityModel(
            np.append(np.zeros(3 * len(LINE_FEATURES) + 2), _MAX_EMISSION_SCORE), 0.0
        )
    feature_lists = examples["features"].combine_chunks()
    num_lines = feature_lists.value_lengths().to_numpy() // len(LINE_FEATURES)
    features = feature_lists.flatten().to_numpy().reshape(-1, len(LINE_FEATURES))
    doc_labels = examples["label"].to_numpy()
    spliced_docs = splice_lines(lengths_to_offsets(num_lines), doc_labels)
    line_order = np.concatenate(spliced_docs)
    return train_crf(
        features[line_order],
        lengths_to_offsets(list(map(len, spliced_docs))),
        np.repeat(doc_labels, num_lines)[line_order],
        l2_penalty,
    )
