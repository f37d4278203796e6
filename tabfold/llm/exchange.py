"""Exchange clustering (Kneser and Ney, 1993): move each word to the class that maximizes class bigram likelihood."""

from __future__ import annotations

import numpy as np

# Minimum gain for a move, as a fraction of the total bigram count. Set well above floating-point rounding error.
_MIN_GAIN = 1e-10


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into an ``n_classes`` by ``n_classes`` matrix of class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the model's log-likelihood, given the class bigram ``counts``."""
    return (
        _n_log_n(counts).sum()
        - _n_log_n(counts.sum(axis=0)).sum()
        - _n_log_n(counts.sum(axis=1)).sum()
    )


def _likelihood_gains(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the gain in ``log_likelihood`` from adding an unassigned word to each class.

    ``left`` and ``right`` count the word's neighbours by class, and ``self_count`` is how often it follows itself.
    """
    terms = _n_log_n(counts)
    diagonal = np.diag(counts)
    gains = (_n_log_n(counts + right) - terms).sum(axis=1) + (
        _n_log_n(counts + left[:, None]) - terms
    ).sum(axis=0)
    gains += _n_log_n(diagonal + left + right + self_count) + np.diag(terms)
    gains -= _n_log_n(diagonal + left) + _n_log_n(diagonal + right)
    for marginals, added in (
        (counts.sum(axis=1) + left, right),
        (counts.sum(axis=0) + right, left),
    ):
        gains -= _n_log_n(marginals + added.sum() + self_count) - _n_log_n(marginals)
    return gains


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, fixed: int
) -> np.ndarray:
    """Assign each word to one of ``n_classes`` classes, iterating until no single move improves the likelihood.

    ``bigrams[v, w]`` counts how often v is followed by w. The first ``fixed`` words stay in singleton classes matching
    their indices. The rest should be sorted by descending frequency and are initially assigned round-robin to the
    remaining classes.
    """
    words = np.arange(len(bigrams))
    classes = np.where(
        words < fixed, words, fixed + (words - fixed) % (n_classes - fixed)
    )
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    min_gain = _MIN_GAIN * bigrams.sum()
    self_counts = np.diag(bigrams)
    successors = bigrams - np.diag(self_counts)
    predecessors = successors.T.copy()

    moved = True
    while moved:
        moved = False
        for word in words[fixed:]:
            left, right = (
                np.bincount(classes, counts[word], n_classes)
                for counts in (predecessors, successors)
            )
            old_class = classes[word]
            class_bigrams[old_class] -= right
            class_bigrams[:, old_class] -= left
            class_bigrams[old_class, old_class] -= self_counts[word]
            gains = _likelihood_gains(class_bigrams, left, right, self_counts[word])
            if gains[fixed:].max() > gains[old_class] + min_gain:
                classes[word], moved = fixed + gains[fixed:].argmax(), True
            new_class = classes[word]
            class_bigrams[new_class] += right
            class_bigrams[:, new_class] += left
            class_bigrams[new_class, new_class] += self_counts[word]
    return classes


def gains_per_neighbour(counts: np.ndarray) -> np.ndarray:
    """Return the gain per neighbour from assigning a rare word to each class, or ``-inf`` for an empty class.

    Rows are the left neighbour's classes followed by the right neighbour's classes. A word that is rare relative to a
    class barely changes the class counts, so its gain is linear in its neighbours and independent of how other rare
    words are assigned.
    """
    class_sizes = counts.sum(axis=0)
    smoothed = (
        np.vstack([counts, counts.T])
        + np.tile((class_sizes + 1) / (class_sizes + 1).sum(), 2)[:, None]
    )
    return np.where(class_sizes > 0, np.log(smoothed / (class_sizes + 1)), -np.inf)
