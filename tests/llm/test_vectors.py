"""Compare hard negative mining and product quantization with reference implementations on synthetic vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tabfold.llm import jobs, product_codes
from tabfold.llm.gnat import QueryBatch, GnatTree
from tabfold.llm.hard_negatives import (
    IndexLayout,
    MiningConfig,
    ScoreIndex,
    mine_hard_negatives,
)
from tabfold.llm.product_codes import (
    Codebooks,
    QuantizationConfig,
    compress_vectors,
    find_nearest_centroids,
)
from tabfold.llm.vectors import QuantizedVectors, quantize_embeddings
from tabfold.plans.registry import sql_definition
from tabfold.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_corpus_sql

EDGE_CASE_ROWS = [
    (900, None, 1),
    (901, [0.5, None, 0.5], 1),
    (902, [0.5, math.nan], 2),
    (903, [math.inf], 0),
    (904, [0.5] * 6, None),
    (905, [], 1),
    (910, [0.0] * 6, 2),
    (915, [0.9, -0.2], 0),
    (-5, [3.0] * 6, 1),
    (None, [0.1] * 6, 1),
]


def embeddings(spark, rows, num_partitions=3):
    df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(num_partitions)
    return df.selectExpr(
        "*",
        *(
            f"'kept' AS {name}"
            for name in ("vector", "component", "row", "score", "cell")
        ),
    )


def make_edge_case_embeddings(count=240):
    """Build coarse vectors with many tied scores, a third of them identical, plus edge-case and duplicate rows."""
    rng = random.Random(3)
    vectors = [[rng.randrange(-4, 5) / 4 for _ in range(6)] for _ in range(count)]
    rows = [
        (i, vectors[0 if i % 3 == 0 else i], rng.randrange(3)) for i in range(count)
    ]
    return [*rows, *EDGE_CASE_ROWS, *rows[:7], (10, vectors[11], 0)]


def integers(rows, scale, dim):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    return [
        (i, [math.floor(scale * x) for x in vector] + [0] * (dim - len(vector)), label)
        for i, vector, label in valid_rows
    ]


def reference_mine_triplets(rows, is_anchor, config):
    rows_by_id = {}
    for i, vector, label in integers(rows, config.scale, 6):
        if i is not None and label is not None:
            rows_by_id[i] = min(rows_by_id.get(i, (label, vector)), (label, vector))
    for anchor in filter(is_anchor, rows_by_id):
        label, query = rows_by_id[anchor]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, rows_by_id[i][1])), i)
            for i in rows_by_id
            if i != anchor
        )
        for positive_distance, positive in [
            pair for pair in ranked if rows_by_id[pair[1]][0] == label
        ][: config.positives]:
            low, high = (
                -positive_distance * config.low_percent,
                -positive_distance * config.high_percent,
            )
            candidates = [
                (distance, i)
                for distance, i in ranked
                if rows_by_id[i][0] != label and low <= -100 * distance <= high
            ]
            for rank, (distance, negative) in enumerate(
                candidates[: config.negatives], start=1
            ):
                yield anchor, positive, rank, negative, -positive_distance, -distance


def make_clustered_embeddings(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 16))[rng.integers(12, size=count)] + 0.1 * rng.normal(
        size=(count, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True), rng.integers(
        3, size=count
    )


@pytest.mark.parametrize(
    ("mining", "layout"),
    [
        (MiningConfig(), IndexLayout(leaf_rows=4)),
        (
            MiningConfig(3, 4, 0, 100, scale=2**28),
            IndexLayout(degree=2, leaf_rows=2, shard_rows=4, block_queries=64),
        ),
    ],
)
def test_hard_negatives_match_brute_force_reference(spark, mining, layout):
    rows = make_edge_case_embeddings()
    df = embeddings(spark, rows)
    expected = list(reference_mine_triplets(rows, lambda i: i % 5 == 0, mining))
    assert len(expected) > 300
    assert_same_rows(
        mine_hard_negatives(df, df.where("vec_id % 5 = 0"), mining, layout).collect(),
        expected,
    )


def test_tree_search_is_exact_and_prunes_most_clustered_rows():
    points, labels = make_clustered_embeddings(4000)
    vectors = np.floor(256 * points).astype(np.int64)
    ids = np.arange(4000)
    tree = GnatTree.grow(
        vectors,
        ids,
        labels,
        np.linalg.norm(vectors, axis=1).max(),
        degree=6,
        leaf_rows=20,
    )
    for low, high in ((-(2**62), 2**62), (15_000, 30_000)):
        bounds = (np.full(50, bound) for bound in (high, low - 1, -1))
        ranking = tree.search(
            QueryBatch(vectors[:50], ids[:50], labels[:50], *bounds),
            10,
            same_label=False,
        )
        query_indices, neighbor_ids, _ = ranking.found()
        for query_index, scores in enumerate(vectors[:50] @ vectors.T):
            eligible_ids = ids[
                (labels != labels[query_index]) & (low <= scores) & (scores <= high)
            ]
            assert (
                list(neighbor_ids[query_indices == query_index])
                == sorted(eligible_ids, key=lambda i: -scores[i])[:10]
            )
        assert ranking.rows_scored < 0.35 * 50 * 4000


def test_duplicates_are_sharded_and_routing_prunes_distant_cells(spark):
    points, labels = make_clustered_embeddings(600)
    rows = [(i, points[i if i % 3 else 0].tolist(), int(labels[i])) for i in range(600)]
    vectors = QuantizedVectors.of(quantize_embeddings(embeddings(spark, rows), 256))
    index = ScoreIndex.build(vectors, IndexLayout(degree=12, shard_rows=50))
    assert max(index.shard_counts) >= 4
    queries_df = vectors.rows.selectExpr(
        "*", "99999L AS ceiling", "60000L AS bar_score", "0L AS bar_id"
    )
    assert 600 <= index._routed(queries_df).count() < 2 * 600


def test_shard_is_replicated_only_for_queries_routed_to_its_cell(spark):
    points, labels = make_clustered_embeddings(600)
    vectors = QuantizedVectors.of(
        quantize_embeddings(
            embeddings(spark, zip(range(600), points.tolist(), labels.tolist())), 256
        )
    )
    index = ScoreIndex.build(vectors, IndexLayout(degree=12, block_queries=30))
    queries_df = vectors.rows.selectExpr(
        "*", "99999L AS ceiling", "60000L AS bar_score", "0L AS bar_id"
    )
    # Replicating every shard to every query block would take 240 replicas for all queries, and 12 for a single query.
    for batch_df, min_replicas, max_replicas in (
        (queries_df, 20, 52),
        (queries_df.where("vec_id = 0"), 1, 3),
    ):
        assert (
            min_replicas
            <= index._copies(range(1), index._blocks(index._routed(batch_df))).count()
            <= max_replicas
        )


def reference_quantize(rows, config):
    rows = sorted(
        integers(rows, config.scale, 8),
        key=lambda row: (row[0] is None, row[0], row[1]),
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.hsplit(np.array([row[1] for row in rows]), config.parts):
        centroids = subvectors[: config.entries].copy()
        for iteration in range(config.rounds + 1):
            distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            for cluster in (
                set(distances.argmin(axis=1)) if iteration < config.rounds else ()
            ):
                members = subvectors[distances.argmin(axis=1) == cluster]
                centroids[cluster] = members.sum(axis=0) // len(members)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
        codebooks.append(centroids.tolist())
    return [
        (i, label, bytes(code), error)
        for (i, _, label), *code, error in zip(rows, *codes, errors.tolist())
    ], codebooks


@pytest.mark.parametrize(
    ("count", "compression", "partitions"),
    [
        (40, QuantizationConfig(), 1),
        (400, QuantizationConfig(), 3),
        (300, QuantizationConfig(entries=5, rounds=2, scale=2**24), 20),
    ],
)
def test_codes_match_reference_quantization(spark, count, compression, partitions):
    rows = make_edge_case_embeddings(count)
    encoded_df, codebooks = compress_vectors(
        embeddings(spark, rows, partitions), compression
    )
    expected_rows, expected_codebooks = reference_quantize(rows, compression)
    assert codebooks.entries.tolist() == expected_codebooks
    assert_same_rows(
        [
            (i, label, bytes(code), error)
            for i, label, code, error in encoded_df.collect()
        ],
        expected_rows,
    )


def test_centroid_search_splits_high_cardinality_blocks(monkeypatch):
    subvectors, centroids = np.split(
        np.random.default_rng(0).integers(-(10**6), 10**6, (700, 3)), [690]
    )
    monkeypatch.setattr(product_codes, "_TABLE_CELLS", 2000)
    distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(
        find_nearest_centroids(subvectors, centroids),
        [distances.argmin(axis=1), distances.min(axis=1)],
    )


def test_saved_codebooks_reproduce_reported_reconstruction_error(
    spark, data_dir, tmp_path
):
    report = jobs.vector_codes(
        spark, data_dir, f"{tmp_path}/codebooks.json"
    ).selectExpr("*", "unhex(code) AS raw")
    codebooks = Codebooks.load(spark, f"{tmp_path}/codebooks.json")
    original_df = quantize_embeddings(
        jobs.read_corpus(spark, data_dir, "embeddings"), 1024
    )
    decoded_df = original_df.join(
        report.where("vec_id > 0"), "vec_id", "left"
    ).withColumn("back", codebooks.decode("raw"))
    for row in decoded_df.collect():
        assert (
            row.back is None
            if row.vec_id == 0
            else (np.subtract(row.vector, row.back) ** 2).sum() == row.error
        )


def test_trained_codebooks_encode_new_batches_consistently(spark):
    rows = make_edge_case_embeddings(60)
    config = QuantizationConfig(entries=9, rounds=1)
    encoded_df, codebooks = compress_vectors(embeddings(spark, rows), config)
    short_vectors_df = embeddings(
        spark, [row for row in rows if row[0] in (900, 902, 905, 915)]
    )
    reencoded_df = codebooks.compress(short_vectors_df, config.scale)
    assert sorted(reencoded_df.collect()) == sorted(
        encoded_df.where("vec_id IN (905, 915)").collect()
    )
    assert codebooks.compress(short_vectors_df.limit(0), config.scale).collect() == []
    with pytest.raises(ValueError, match="8 components"):
        codebooks.compress(embeddings(spark, [(1, [0.5] * 9, 0)]), config.scale)


def test_label_error_aggregates_null_labels_as_one_group(spark, tmp_path, no_broadcast):
    rows = [(i, [i / 7, 1 / (i + 1)], None if i % 2 else 1) for i in range(20)]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    report = jobs.vector_codes(
        spark, str(tmp_path), compression=QuantizationConfig(2, 3)
    ).toPandas()
    assert list(report.label_error) == list(
        report.groupby(report.vec_id % 2).error.transform("sum")
    )
    assert len(report) == 20 and report.label_error.min() > 0


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    df = embeddings(spark, rows)
    assert (
        mine_hard_negatives(df, df).collect() == compress_vectors(df)[0].collect() == []
    )


def test_mining_returns_no_rows_without_anchors_or_positives(spark):
    df = embeddings(spark, [(0, [1.0], 0), (1, [0.5], 1)])
    assert (
        mine_hard_negatives(df, df).collect()
        == mine_hard_negatives(df, df.limit(0)).collect()
        == []
    )


def test_rejects_vectors_that_overflow_int64(spark):
    df = embeddings(spark, [(0, [1e30], 0)])
    for operator in (
        compress_vectors,
        lambda vectors_df: mine_hard_negatives(vectors_df, vectors_df),
    ):
        with pytest.raises(OverflowError):
            operator(df)


@pytest.mark.parametrize("job", [jobs.hard_negative_triplets, jobs.vector_codes])
def test_job_matches_sql_definition(spark, data_dir, job):
    result, (columns, expected) = job(spark, data_dir), run_corpus_sql(
        sql_definition(job), data_dir
    )
    assert result.columns == columns and expected
    assert_same_rows(result.collect(), expected)
