"""Test benchmark leak detection against dynamic-programming edit distance on synthetic items and corrupted copies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tabfold.llm import decontamination
from tabfold.llm.arrays import lengths_to_offsets
from tabfold.llm.cgk import PassageIndex, find_best_substring_match, apply_random_edits
from tabfold.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    drop_leaked_documents,
    tokenize_and_hash,
)
from tabfold.session import create_local_df
from tests.llm.corpus import documents, generate_prose, count_python_passes, words


def edit_distances_by_end(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (
            rng.choices(range(4), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        distances = edit_distances_by_end(pattern, text)
        assert find_best_substring_match(pattern, text) == (
            min(distances),
            np.argmin(distances),
        )


def test_index_meets_target_recall_at_edit_threshold_without_false_positives():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    tokens, offsets, _, _ = tokenize_and_hash(
        [" ".join(words(rng, count)) for count in [*range(5, 60, 2), 70, 150]]
    )
    items = np.split(tokens, offsets[1:-1])
    index = PassageIndex(items, 0.2, 0.98)
    texts = []
    expected = set()
    for item_id in list(range(len(items))) * 12:
        item = items[item_id]
        corrupted = apply_random_edits(
            item, len(item) // 5 + (len(texts) % 7 == 0), np_rng
        )
        texts.append(
            np.concatenate(
                [
                    np_rng.choice(tokens, np_rng.integers(9)),
                    corrupted,
                    np_rng.choice(tokens, 3),
                ]
            )
        )
        if (
            distance := min(edit_distances_by_end(item.tolist(), texts[-1].tolist()))
        ) <= len(item) // 5:
            expected.add((len(texts) - 1, item_id, distance))
    actual = {
        match[:3]
        for match in index.matches(
            np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
        )
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 280


def test_locates_leaks_regardless_of_case_and_formatting(spark):
    rng = random.Random(2)
    item = "Weiße Rosen, große Straße: " + " ".join(words(rng, 6))
    other = " ".join(words(rng, 40))
    items = [
        (1, item),
        (1, item),
        (None, other),
        (3, None),
        (4, ""),
        (5, "ba ko"),
        (6, "春眠不覺曉處處聞啼鳥"),
    ]
    benchmark = create_local_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "0 AS doc_id"
    )
    filler = generate_prose(rng, 8000)
    reformatted = item.upper().replace(" ", " |\n")
    with_insertions = other.replace(" ", " x ", 3)
    contaminated = [
        (1, f"😀ß {item}. {item}"),
        (2, reformatted),
        (2, reformatted),
        (None, f"{filler} {with_insertions}"),
    ]
    clean = [
        (6, filler),
        (7, other[: len(other) // 2]),
        (8, other[len(other) // 2 :]),
        (9, ""),
        (10, None),
    ]
    docs = documents(spark, [*contaminated, (5, "詩曰春眠不知曉，處處聞啼鳥"), *clean])

    leaks_df = find_leaks(docs, benchmark)
    assert count_python_passes(leaks_df) == 1
    null_id, *with_ids = (
        leaks_df.where("NOT trivial").drop("trivial").orderBy("doc_id").collect()
    )
    assert null_id[:4] == (None, None, 3, 40) and len(
        filler
    ) < null_id.start < null_id.end == len(contaminated[3][1])
    assert with_ids == [
        (1, 1, 0, 10, 3, 3 + len(item)),
        *[(2, 1, 0, 10, 0, len(reformatted))] * 2,
        (5, 6, 1, 10, 2, 13),
    ]
    filtered_df = drop_leaked_documents(
        docs, benchmark, LeakSearchConfig(block_chars=1000)
    )
    assert (
        filtered_df.columns == docs.columns
        and sorted(row[:2] for row in filtered_df.collect()) == clean
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_chars=600)]
)
def test_finds_short_items_and_flags_shortest_as_trivial(spark, search):
    items = [
        (1, "Grifuta wensal dorpe"),
        (2, "Salrendorwengri"),
        (3, "ba ko"),
        (4, None),
        (5, "grifuta wensal"),
    ]
    benchmark = create_local_df(
        spark, [*items, (6, "What is 17*23?")], "item_id bigint, text string"
    )
    contaminated = [
        (1, "Mi GRIFUTA,\nwensal dorpe; grifuta wensal dorpe"),
        (2, "salrendorwengri"),
        (7, "So what is 17*23?"),
    ]
    clean = [
        (3, "ba ko grifuta"),
        (4, "wensal dorpe"),
        (5, "grifuta mi dorpe salrendorwengrifu"),
        (6, None),
    ]
    docs = documents(spark, contaminated + clean)
    assert sorted(find_leaks(docs.coalesce(1), benchmark, search).collect()) == [
        (1, 1, 0, 3, 3, 24, False),
        (1, 5, 0, 2, 3, 18, False),
        (2, 2, 0, 1, 0, 15, False),
        (3, 3, 0, 2, 0, 5, True),
        (7, 6, 0, 4, 3, 16, False),
    ]
    assert (
        sorted(
            row[:2] for row in drop_leaked_documents(docs, benchmark, search).collect()
        )
        == clean
    )
    assert (
        drop_leaked_documents(docs, benchmark, also_trivial=True).count()
        == len(clean) - 1
    )


def test_multi_block_benchmark_scans_corpus_once_and_prefilter_keeps_all_leaks(spark):
    rng = random.Random(4)
    rows_scanned = spark.sparkContext.accumulator(0)
    items = [words(rng, count) for count in (5, 7, 9, 10, 15, 16, 33, 70, 300)]
    texts = [generate_prose(rng) for _ in range(30)]
    for item in items:
        corrupted = [
            word if i % 5 != 2 or i >= len(item) // 5 * 5 else "x"
            for i, word in enumerate(item)
        ]
        texts += [" ".join(corrupted), f"{generate_prose(rng)} {' '.join(item)}"]

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs = documents(spark, enumerate(texts))
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), "item_id bigint, text string"
    )
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark,
        LeakSearchConfig(block_chars=2000),
    ).collect()
    assert rows_scanned.value == len(texts) and {31 + 2 * i for i in range(9)} <= {
        row.doc_id for row in leaks
    }
    assert (
        all((row.doc_id - 30) // 2 == row.item_id for row in leaks) and len(leaks) > 14
    )
    prefilter = decontamination._NgramPrefilter.of(benchmark, LeakSearchConfig())
    is_candidate = prefilter.passes(pa.array(texts))
    assert is_candidate[30:].all() and is_candidate[:30].mean() < 0.3


def test_finds_substring_leaks_in_scripts_without_spaces(spark):
    rng = random.Random(3)
    items = []
    texts = []
    expected = []
    for i, base_char in enumerate("กນကក"):
        # Generate a random string of Thai, Lao, Myanmar or Khmer letters and a corrupted copy of it.
        text = "".join(chr(ord(base_char) + rng.randrange(7)) for _ in range(80))
        items += [(i, text[10:50]), (i + 10, text[60:75]), (i + 20, text[:6])]
        texts += [(i, text), (i + 10, text[:30] + text[31:60])]
        expected += [(i, i, 0, 40, 10, 50), (i, i + 10, 0, 15, 60, 75)]
        expected.append((i + 10, i, 1, 40, 10, 49))
    leaks_df = find_leaks(
        documents(spark, texts),
        create_local_df(spark, items, "item_id bigint, text string"),
    )
    assert sorted(leaks_df.where("NOT trivial").drop("trivial").collect()) == sorted(
        expected
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    benchmark = create_local_df(
        spark, [(1, "one two three four five")], "item_id bigint, text string"
    )
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert (
        drop_leaked_documents(
            documents(spark, [(1, "one two three four five")]), benchmark.limit(0)
        ).count()
        == 1
    )
    assert drop_leaked_documents(documents(spark, [(1, None)]), benchmark).count() == 1
