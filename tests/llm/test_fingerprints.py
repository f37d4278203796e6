"""Test similarity digests against a sliding-window reference implementation of feature selection."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tabfold.llm.arrays import hash_spans
from tabfold.llm.fingerprints import WINDOW, Fingerprinter, likeness, digest_similarity
from tests.llm.corpus import documents, generate_prose


def entropy_class(window):
    return sum(
        round(6 * count * math.log2(count)) for count in Counter(window).values()
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return [generate_prose(rng, num_lines) for num_lines in (1, 3, 9)]


@pytest.fixture(scope="module")
def fingerprinter(spark, corpus):
    return Fingerprinter.fit(documents(spark, enumerate([*corpus, None, "", "short"])))


def test_entropy_classes_are_ranked_by_window_frequency(fingerprinter, corpus):
    counts = Counter(
        entropy_class(text[i : i + WINDOW])
        for text in corpus
        for i in range(len(text) - WINDOW + 1)
    )
    counts_by_rank = [counts[class_id] for class_id in np.argsort(fingerprinter.ranks)]
    assert counts_by_rank == sorted(counts_by_rank)


def test_features_are_windows_with_frequent_local_minimum_rank(fingerprinter, corpus):
    doc_indices, hashes = fingerprinter.features([text.encode() for text in corpus])
    for doc_index, text in enumerate(corpus):
        ranks = [
            fingerprinter.ranks[entropy_class(text[i : i + WINDOW])]
            for i in range(len(text) - WINDOW + 1)
        ]
        rank_windows = (
            range(max(i, 0), min(i + WINDOW, len(ranks)))
            for i in range(1 - WINDOW, len(ranks))
        )
        argmin_counts = Counter(
            min(positions, key=ranks.__getitem__) for positions in rank_windows
        )
        starts = np.array(
            [position for position, count in argmin_counts.items() if count >= 16]
        )
        expected = hash_spans(
            np.frombuffer(text.encode(), np.uint8), starts, starts + WINDOW
        )
        assert hashes[doc_indices == doc_index].tolist() == expected.tolist()


def test_similarity_increases_with_overlap_regardless_of_position(fingerprinter):
    rng = random.Random(1)
    text = generate_prose(rng, 400)
    other = generate_prose(rng, 400)
    variants = [
        other[: len(text) - overlap] + text[:overlap]
        for overlap in (len(text) * k // 4 for k in range(5))
    ]
    digests = fingerprinter.digests([variant.encode() for variant in variants])
    scores = digest_similarity(digests, [digests[-1]] * 5)
    assert scores[0] < 0.02 and (np.diff(scores) > 0.05).all() and scores[-1] == 1
    np.testing.assert_allclose(digest_similarity([digests[-1]] * 5, digests), scores)


def test_fingerprints_edge_case_texts(spark, fingerprinter):
    long = generate_prose(random.Random(2), 8000)
    pairs = [
        (None, ""),
        ("a", "a"),
        ("a", "b"),
        ("a", None),
        ("-" * 999, "-" * 999),
        (long, long),
        (long, long[:-900]),
    ]
    docs = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "i int, text string, other string"
    )
    left, right = map(fingerprinter.fingerprint, ("text", "other"))
    rows = sorted(
        docs.select(
            "i", left, likeness(left, right), fingerprinter.compare("text", "other")
        ).collect()
    )
    assert (
        [row[2] for row in rows[:6]] == [1, 1, 0, 0, 1, 1]
        and 0.99 < rows[6][2] < 1
        and rows[0][1] == ""
    )
    assert all(
        row[3][0] == (row[1], 1) and row[3][1].likeness == row[2] for row in rows
    )


def test_fit_on_empty_table_returns_usable_fingerprinter(spark):
    empty_df = documents(spark, [])
    assert empty_df.select(Fingerprinter.fit(empty_df).fingerprint()).collect() == []
