"""Test word clustering and the class-based bigram model against reference implementations on synthetic text."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabfold.llm import class_model, jobs
from tabfold.llm.class_model import (
    DISCOUNT,
    ClassModel,
    fit_class_model,
    score_documents,
)
from tabfold.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    log_likelihood,
)
from tabfold.llm.word_classes import ClusteringConfig, classify_words, tokenize_texts
from tabfold.operators import skew
from tests.brute_force import read
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_prose

ROLES = {"det": 3, "adj": 40, "noun": 60, "verb": 30}


def tokens(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        "",
    ]


def generate_sentences(rng, count):
    """Generate sentences with a fixed part-of-speech order and Zipf-distributed words for each part of speech."""
    choices = [
        (role, range(size), [1 / (i + 1) for i in range(size)])
        for role, size in ROLES.items()
    ] * count
    return " ".join(
        f"{role}{rng.choices(word_ids, weights)[0]}"
        for role, word_ids, weights in choices
    )


def classes_by_word(vocabulary_df, words):
    class_lookup = {row.word: row.word_class for row in vocabulary_df.collect()}
    assert len(class_lookup) == len(words)
    return {
        word: class_lookup[tokenize_texts(pa.array([word]))[0][0]] for word in words
    }


def reference_unigram_scores(texts, counts):
    total = counts.total()
    for doc_tokens in map(tokens, texts):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, base_score


def reference_bigram_scores(texts, train_texts, classes):
    counts = Counter(token for text in train_texts for token in tokens(text))
    bigrams = Counter(
        (classes[a], classes[b])
        for text in train_texts
        for a, b in pairwise(["", *tokens(text)])
    )
    totals = Counter(classes[token] for token in counts.elements())
    vocab_sizes = Counter(classes.values())
    successor_counts = Counter(prev for prev, _ in bigrams)
    transitions = Counter()
    for prev, curr in product(totals, totals):
        smoothed = (
            bigrams[prev, curr] + successor_counts[prev] * totals[curr] / counts.total()
        )
        transitions[prev, curr] = smoothed / (totals[prev] + successor_counts[prev])
        transitions[None, curr] += (
            transitions[prev, curr] * vocab_sizes[prev] / len(counts)
        )

    def probability(prev, token):
        if token in counts:
            return (
                transitions[classes.get(prev), classes[token]]
                * (counts[token] - DISCOUNT)
                / totals[classes[token]]
            )
        return sum(
            transitions[classes.get(prev), c] * DISCOUNT * vocab_sizes[c] / totals[c]
            for c in totals
        )

    return [
        sum(math.log10(probability(*pair)) for pair in pairwise(["", *tokens(text)]))
        for text in texts
    ]


def test_exchange_clustering_reaches_local_optimum():
    token_ids = np.random.default_rng(0).zipf(1.4, 3000) % 25
    bigrams = (
        np.bincount(np.roll(token_ids, 1) * 25 + token_ids, minlength=625)
        .reshape(25, 25)
        .astype(float)
    )
    classes = run_exchange_clustering(bigrams, 6, fixed=2)
    assert list(classes[:2]) == [0, 1] and classes[2:].min() == 2
    for word, target_class in product(range(2, 25), range(2, 6)):
        reassigned = np.where(np.arange(25) == word, target_class, classes)
        assert (
            np.subtract(
                *(
                    log_likelihood(count_class_bigrams(bigrams, c, 6))
                    for c in (reassigned, classes)
                )
            )
            < 1e-6
        )


def test_frequent_and_rare_words_cluster_by_part_of_speech(spark):
    rng = random.Random(0)
    texts = [generate_sentences(rng, 5) for _ in range(400)]
    words = {token for text in texts for token in tokens(text)}
    docs = documents(spark, enumerate(texts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        classes = classes_by_word(
            classify_words(docs.repartition(9), ClusteringConfig(4, 40)), words
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert classes == classes_by_word(
        classify_words(docs, ClusteringConfig(4, 40)), words
    )
    assert (
        len({(word.rstrip("0123456789"), label) for word, label in classes.items()})
        == len({*classes.values()})
        == 5
    )


@pytest.mark.parametrize("broadcast_words", [5, 10**6])
def test_scores_match_reference_model(
    spark, monkeypatch, no_broadcast, broadcast_words
):
    monkeypatch.setattr(class_model, "_BROADCAST_WORDS", broadcast_words)
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)
    rng = random.Random(1)
    config = ClusteringConfig(6, 30)
    rows = [(i, generate_prose(rng, 2)) for i in range(60)] + [
        (3 * i, "only-held-out") for i in range(100, 1500)
    ]
    rows += [
        (61, None),
        (62, ""),
        (63, None),
        (64, " \t\x0b\r\n"),
        (65, "ÄB äb c \x00 😀 BA ba"),
        (None, "ba ko"),
    ]
    rows += [
        rows[1],
        rows[3],
        (1, "another text"),
        (67, "ba ko mi " * 150_000 + "x" * 5000),
        (66, "ko " * 999 + "new"),
    ]
    docs = documents(spark, rows)
    holdout_mask = [i is not None and i % 3 == 0 for i, _ in rows]
    texts = [text for _, text in rows]
    train = [text for (_, text), held_out in zip(rows, holdout_mask) if not held_out]

    counts = Counter(token for text in train for token in tokens(text))
    classes = classes_by_word(
        classify_words(documents(spark, enumerate(train)), config), counts
    )
    scored = zip(
        rows,
        holdout_mask,
        reference_unigram_scores(texts, counts),
        reference_bigram_scores(texts, train, classes),
    )
    expected = [
        (row[0], held_out, *base, score, 10 ** (-score / base[0]))
        for row, held_out, base, score in scored
    ]
    assert_same_rows(
        score_documents(docs, F.col("doc_id") % 3 == 0, config).collect(), expected
    )


def test_model_is_normalized_and_prefers_training_word_order(spark):
    rng = random.Random(2)
    model = fit_class_model(
        documents(spark, [(i, generate_sentences(rng, 3)) for i in range(99)]),
        ClusteringConfig(9, 40),
    )
    weights = np.zeros(len(model.members))
    for row in model.vocabulary.collect():
        weights[row.word_class] += row.occurrences - DISCOUNT
    weights[1] = 1
    assert 10 ** model.step_scores() @ weights == pytest.approx(1)

    text = generate_sentences(rng, 10)
    forward, reverse = sorted(
        model.score(
            documents(spark, enumerate([text, " ".join(text.split()[::-1])]))
        ).collect()
    )
    assert (
        forward.base_score == pytest.approx(reverse.base_score)
        and 50 * forward.perplexity < reverse.perplexity
    )


def test_save_and_load_preserve_scores_after_interrupted_save(spark, tmp_path):
    rng, path = random.Random(3), tmp_path / "model"
    model = fit_class_model(
        documents(spark, [(i, generate_sentences(rng, 3)) for i in range(30)]),
        ClusteringConfig(5, 20),
    )
    path.mkdir()
    with pytest.raises(FileNotFoundError):
        ClassModel.load(spark, str(path))
    model.save(str(path))
    test_docs = documents(
        spark, enumerate([generate_sentences(rng, 9), "never seen", "", None])
    )
    assert_same_rows(
        ClassModel.load(spark, str(path)).score(test_docs).collect(),
        model.score(test_docs).collect(),
    )


def test_handles_empty_input_and_empty_training_vocabulary(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
    docs = documents(spark, [(0, None), (1, "two words")])
    expected_untrained = [
        (0, True, 1, 0, 0, 0.0, 0.0, 1.0),
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(score_documents(docs, F.lit(True)).collect(), expected_untrained)
    _, held_out = sorted(score_documents(docs, F.col("doc_id") == 1).collect())
    assert held_out[2:5] == (3, 1, 1) and held_out.score == pytest.approx(
        math.log10(DISCOUNT**2 * (1 - DISCOUNT))
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    df = (
        jobs.perplexity_scores(spark, data_dir)
        .toPandas()
        .merge(read(data_dir, "documents"))
    )
    assert list(df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in df.doc_id
    ]
    counts = Counter(token for text in df.text[~df.held_out] for token in tokens(text))
    baseline = df[["n_tokens", "n_known", "train_tokens", "base_score"]].to_numpy()
    assert np.allclose(
        baseline, list(reference_unigram_scores(df.text, counts)), rtol=1e-10
    )
    assert df.score[df.held_out].sum() > df.base_score[df.held_out].sum()
