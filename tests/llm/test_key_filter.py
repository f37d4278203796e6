"""Tests for the Bloom filter that drops rows with unmatched keys before a shuffle."""

import pytest

from tabfold.llm import key_filter


@pytest.mark.parametrize(
    ("keys", "most_words", "most_others"),
    [(0, 1024, 0), (2000, 1024, 360), (2000, 4, 18_000)],
)
def test_no_false_negatives_and_few_false_positives_until_saturated(
    spark, monkeypatch, keys, most_words, most_others
):
    monkeypatch.setattr(key_filter, "_MOST_WORDS", most_words)
    condition = key_filter.bloom_filter_condition(spark.range(keys), "id")
    matched_ids = {
        row.id for row in spark.range(0, 20_000, 1, 2).where(condition).collect()
    }
    assert matched_ids >= set(range(keys)) and len(matched_ids) <= keys + most_others
