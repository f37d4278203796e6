"""Tests for token ID parity with the tokenizer, token store round trips, and sequence packing."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from tabfold.llm.packing import SEQUENCE_COSTS, pack_best_fit_decreasing, pack_documents
from tabfold.llm.token_store import read_token_store, write_token_store
from tabfold.llm.tokens import TokenEncoder
from tabfold.llm.vocabularies import resolve_tokenizer_path
from tabfold.session import create_local_df
from tests.llm.corpus import documents, generate_prose

CHARACTERS = "aaAbJéÉİßΣж×中1.,!?='- \n\t\xa0\x1c\x00\u0301\u030c\u0338😀"
FRAGMENTS = [*CHARACTERS, "'s", " the", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder.load(spark, resolve_tokenizer_path("word_bpe_49k.json"), 2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    token_encoder = TokenEncoder.load(spark, resolve_tokenizer_path(name), 2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    batches = (
        token_encoder.ids([text.encode() for text in texts[start : start + 500]])
        for start in range(0, 3000, 500)
    )
    assert [ids.tolist() for batch in batches for ids in batch] == encode_texts(
        name, texts
    )


def test_token_store_round_trips_documents_in_order(spark, encoder, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "store")
    rows = [
        (None, "no id"),
        (-(2**62), None),
        (-1, ""),
        (0, "twice"),
        (0, "twice"),
        (1, generate_prose(rng, 3000)),
    ]
    rows += [(i * i, generate_prose(rng, 1)) for i in range(2, 600)]
    write_token_store(
        documents(spark, rng.sample(rows, len(rows))),
        path,
        encoder,
        dictionary_bytes=4096,
    )

    expected, start = [], 0
    for (doc_id, _), ids in zip(
        rows, encode_texts("word_bpe_49k.json", [text for _, text in rows])
    ):
        expected.append((doc_id, start, ids))
        start += len(ids)
    assert read_token_store(spark, path).orderBy("start").collect() == expected
    assert sorted(read_token_store(spark, path, [4, 5, 599**2]).collect()) == [
        expected[6],
        expected[-1],
    ]

    short_doc_blocks = pq.read_table(
        f"{path}/blocks", filters=[("first_doc_id", ">", 1)]
    ).to_pylist()
    per_doc_payloads = map(
        zstandard.compress,
        encoder.ids(
            [
                dict(rows)[i].encode()
                for block in short_doc_blocks
                for i in block["doc_ids"]
            ]
        ),
    )
    assert sum(len(block["payload"]) for block in short_doc_blocks) < 0.8 * sum(
        map(len, per_doc_payloads)
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), path, encoder)


def test_empty_store_is_readable_and_rejects_mismatched_dictionary(
    spark, encoder, tmp_path
):
    path = tmp_path / "store"
    write_token_store(documents(spark, []), str(path), encoder)
    assert read_token_store(spark, str(path)).collect() == []
    (path / ".dictionary.zdict.crc").unlink()
    (path / "dictionary.zdict").write_bytes(b"deliberately corrupted")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(path))


def test_packing_uses_best_fit_and_shrinks_sequences():
    assert pack_best_fit_decreasing([7, 5, 4, 1], {10: 10}) == (
        [0, 1, 1, 1],
        [0, 0, 5, 9],
        [10, 10],
    )
    # Here the 5 opens a long sequence based on the total size of both 3s. Only one fits, so the sequence shrinks.
    assert pack_best_fit_decreasing([5, 3, 3], {4: 6, 8: 9, 10: 10}) == (
        [0, 0, 1],
        [0, 5, 0],
        [8, 4],
    )


def test_packing_selects_length_with_lowest_cost_per_token():
    assert pack_best_fit_decreasing([4] * 4, {4: 4, 8: 7, 16: 20})[2] == [8, 8]
    assert pack_best_fit_decreasing([4] * 4, {4: 4, 8: 7, 16: 12})[2] == [16]


def reference_pack_best_fit(sizes, costs):
    free_space, used_space, sequence_ids = [], [], []
    for chunk_index, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            remaining_sizes, candidates = sizes[chunk_index + 1 :], []
            for length in (length for length in costs if length >= size):
                eligible_tokens = sum(
                    other_size
                    for other_size in remaining_sizes
                    if other_size <= length - size
                )
                estimated_fill = min(
                    length - size,
                    eligible_tokens,
                    max(sum(remaining_sizes) - sum(free_space), 0),
                )
                candidates.append((costs[length] / (size + estimated_fill), length))
            free_space.append(min(candidates)[1])
            used_space.append(0)
        sequence_ids.append(
            min(
                (free, sequence_id)
                for sequence_id, free in enumerate(free_space)
                if free >= size
            )[1]
        )
        free_space[sequence_ids[-1]] -= size
        used_space[sequence_ids[-1]] += size
    return sequence_ids, [
        min((length for length in costs if length >= used), key=costs.get)
        for used in used_space
    ]


def test_packing_matches_brute_force_reference():
    rng = random.Random(1)
    for _ in range(200):
        sizes = sorted(
            (int(8192 ** rng.random()) for _ in range(rng.randrange(40))), reverse=True
        )
        assert pack_best_fit_decreasing(sizes, SEQUENCE_COSTS)[
            ::2
        ] == reference_pack_best_fit(sizes, SEQUENCE_COSTS)


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = random.Random(2)
    rows = [(i, int(rng.lognormvariate(6, 1)) + 1) for i in range(2000)]
    rows += [(-1, 300)] * 1000 + [
        (None, 70),
        (-2, 1_000_000),
        (-3, 0),
        (-4, None),
        (-5, -7),
    ]
    lengths_df = create_local_df(
        spark, rows, "doc_id bigint, n_tokens bigint"
    ).selectExpr("*", "1 AS total", "2 AS group")
    chunks = (
        pack_documents(lengths_df, group_pieces=1000).toPandas().fillna({"doc_id": 0.5})
    )
    expected = Counter()
    for doc_id, length in rows:
        expected[0.5 if doc_id is None else doc_id] += max(length or 0, 0)
    assert chunks.groupby("doc_id").n_tokens.sum().to_dict() == expected
    assert sorted(chunks.token_start[chunks.doc_id == -2]) == list(
        range(0, 1_000_000, 8192)
    )
    assert list(chunks.sequence_id.isna()) == list(chunks.n_tokens == 0)

    packed = chunks.dropna().sort_values("sequence_offset")
    end_offsets = packed.groupby("sequence_id").n_tokens.cumsum()
    assert (end_offsets == packed.sequence_offset + packed.n_tokens).all() and (
        end_offsets <= packed.sequence_length
    ).all()
    sequence_lengths = packed.groupby("sequence_id").sequence_length.first()
    assert (
        set(sequence_lengths) <= set(SEQUENCE_COSTS)
        and packed.n_tokens.sum() > 0.99 * sequence_lengths.sum()
    )
    assert (packed.sequence_id[packed.doc_id == -1] // 2**32).value_counts().max() < 400
    repacked = (
        pack_documents(lengths_df.repartition(3), group_pieces=1000)
        .toPandas()
        .fillna({"doc_id": 0.5})
        .dropna()
    )
    assert Counter(map(tuple, repacked.values)) == Counter(map(tuple, packed.values))
    assert pack_documents(lengths_df.limit(0)).collect() == []
