"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

All rows are indexed in a single tree (see ``gnat``). Only the root is kept on the driver, and Spark partitions the rows
by the root's cells. A cell too large for one task, such as one full of duplicates, is hash-partitioned into shards, and
each shard is stored as a serialized subtree in one row. Queries are routed to the shards that the root cannot prune.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfold.functions.literals import literal_array
from tabfold.llm.arrays import list_array, lengths_to_offsets
from tabfold.llm.gnat import (
    NodeSplit,
    QueryBatch,
    TopKResults,
    GnatTree,
    pairwise_angles,
    project_to_sphere,
    select_split_points,
)
from tabfold.llm.udfs import ship_library
from tabfold.llm.vectors import (
    QuantizedVectors,
    as_matrix,
    quantize_embeddings,
    check_int64_bound,
)
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.session import create_local_df
from tabfold.sources.storage import reliable_checkpoint

# Approximate sample size for selecting the root's split points. The selection affects performance, never results.
_CANDIDATE_POINTS = 4096
_MAX_CELLS = 256
# Each search round multiplies the total number of shards covered per cell by this factor.
_ROUND_GROWTH_FACTOR = 16

_MIN_LONG_LITERAL = f"{-(2**63)}L"
_QUERY_KEY_COLUMNS = ["vec_id", "window"]
_MATCH_SCHEMA = "vec_id bigint, window bigint, found_id bigint, score bigint"
_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing parameters, which never affect results. Each task holds about one shard and one block of queries."""

    degree: int = 8
    leaf_rows: int = 512
    shard_rows: int = 32_768
    block_queries: int = 16_384


def _to_query_batch(rows: pa.Table | pa.RecordBatch, dim: int) -> QueryBatch:
    scalar_columns = (
        rows[name].to_numpy()
        for name in ("vec_id", "label", "ceiling", "bar_score", "bar_id")
    )
    return QueryBatch(as_matrix(rows["vector"], dim), *scalar_columns)


@dataclass(frozen=True)
class ScoreIndex:
    """A distributed inner-product index: the root, per-cell shard counts, and shards as ``cell, shard, tree`` rows."""

    vectors: QuantizedVectors
    layout: IndexLayout
    root: NodeSplit
    shard_counts: list[int]
    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: QuantizedVectors, layout: IndexLayout = IndexLayout()
    ) -> ScoreIndex:
        """Build an index over ``vectors``, which must be non-empty and have unique integer ids and integer labels."""
        ship_library()
        dim, radius = vectors.width, vectors.radius
        is_sampled = F.pmod(F.xxhash64("vec_id"), vectors.count) < _CANDIDATE_POINTS
        sample = vectors.rows.where(is_sampled).toArrow().sort_by("vec_id")
        degree = min(max(layout.degree, vectors.count // layout.shard_rows), _MAX_CELLS)
        points = select_split_points(
            project_to_sphere(as_matrix(sample["vector"], dim), radius), degree
        )

        def assign_cells(column: pa.Array) -> pa.Array:
            return pa.array(
                (project_to_sphere(as_matrix(column, dim), radius) @ points.T).argmax(
                    axis=1
                ),
                pa.int32(),
            )

        def build_shard(rows: pa.Table) -> pa.Table:
            matrix = as_matrix(rows["vector"], dim)
            ids = rows["vec_id"].to_numpy()
            labels = rows["label"].to_numpy()
            tree = GnatTree.grow(
                matrix, ids, labels, radius, layout.degree, layout.leaf_rows
            )
            split_angles = pairwise_angles(project_to_sphere(matrix, radius), points)
            angle_bounds = {
                "nearest": [split_angles.min(axis=0)],
                "farthest": [split_angles.max(axis=0)],
            }
            shard_key = {name: rows[name][:1] for name in ("cell", "shard")}
            return pa.table({**shard_key, "tree": [pickle.dumps(tree)], **angle_bounds})

        assigned = vectors.rows.withColumn(
            "cell", F.arrow_udf(assign_cells, "int")("vector")
        )
        cell_sizes = dict(assigned.groupBy("cell").count().collect())
        shard_counts = [
            math.ceil(cell_sizes.get(cell, 1) / layout.shard_rows)
            for cell in range(len(points))
        ]
        sharded = with_columns(
            assigned,
            {
                "shard": f"int(pmod(xxhash64(vec_id), {literal_array(shard_counts, 'int')}[cell]))"
            },
        )
        schema = "cell int, shard int, tree binary, nearest array<double>, farthest array<double>"
        shards = reliable_checkpoint(
            sharded.groupBy("cell", "shard").applyInArrow(build_shard, schema)
        )

        root = NodeSplit(
            points,
            *(
                np.full((len(points), len(points)), fill_value)
                for fill_value in (np.inf, -np.inf)
            ),
        )
        shard_bounds = shards.selectExpr(
            "cell", "posexplode(arrays_zip(nearest, farthest)) AS (point, angles)"
        )
        aggregations = {
            "nearest": "min(angles.nearest)",
            "farthest": "max(angles.farthest)",
        }
        for point, cell, nearest, farthest in agg_exprs(
            shard_bounds.groupBy("point", "cell"), aggregations
        ).collect():
            root.nearest[point, cell], root.farthest[point, cell] = nearest, farthest
        return cls(
            vectors, layout, root, shard_counts, shards.select("cell", "shard", "tree")
        )

    def _routed(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and ``cell`` whose angle bounds overlap its annulus; ``home`` is its nearest cell."""
        root = self.root
        dim = self.vectors.width
        radius = self.vectors.radius

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = TopKResults(_to_query_batch(batch, dim), radius)
                cell_mask = results.meets(
                    np.arange(len(batch))[:, None],
                    *root.ranges_from(results.directions),
                )
                cells = list_array(
                    np.nonzero(cell_mask)[1].astype(np.int32),
                    lengths_to_offsets(cell_mask.sum(axis=1)),
                )
                nearest_cells = pa.array(root.closest(results.directions), pa.int32())
                yield batch.append_column("home", nearest_cells).append_column(
                    "cells", cells
                )

        routed = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, home int, cells array<int>"
        )
        return reliable_checkpoint(routed).selectExpr(
            "* EXCEPT (cells)", "explode(cells) AS cell"
        )

    def _blocks(self, routed: DataFrame) -> str:
        """Return a SQL expression for the number of blocks needed to hold the queries routed to each ``cell``."""
        query_counts = dict(routed.groupBy("cell").count().collect())
        cells = range(len(self.shard_counts))
        block_counts = [
            math.ceil(query_counts.get(cell, 0) / self.layout.block_queries)
            for cell in cells
        ]
        return f"{literal_array(block_counts, 'int')}[cell]"

    def _copies(self, shard_range: range, num_blocks_expr: str) -> DataFrame:
        """Replicate each cell's shards in ``shard_range`` once per query ``block``, skipping cells with no queries."""
        selected_shards = self.shards.where(
            f"shard >= {shard_range.start} AND shard < {shard_range.stop} AND {num_blocks_expr} > 0"
        )
        return selected_shards.selectExpr(
            "*", f"explode(sequence(0, {num_blocks_expr} - 1)) AS block"
        )

    def _visit(
        self,
        shard_queries: DataFrame,
        shard_range: range,
        num_blocks_expr: str,
        count: int,
        same_label: bool,
    ) -> DataFrame:
        """Find each query's top matches in every ``cell, shard`` it is routed to, processing the queries in blocks."""
        dim = self.vectors.width
        group_keys = ["cell", "shard", "block"]

        def search_shard(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
            query_idx = ids = scores = np.zeros(0, np.int64)
            if len(query_table) and len(shard_table):
                tree = pickle.loads(shard_table["tree"][0].as_buffer())
                query_idx, ids, scores = tree.search(
                    _to_query_batch(query_table, dim), count, same_label
                ).found()
            return pa.table(
                {
                    **{
                        name: query_table[name].take(query_idx)
                        for name in _QUERY_KEY_COLUMNS
                    },
                    "found_id": ids,
                    "score": scores,
                }
            )

        queries = with_columns(
            shard_queries,
            {"block": f"int(pmod(xxhash64(vec_id, window), {num_blocks_expr}))"},
        )
        return (
            queries.groupBy(*group_keys)
            .cogroup(self._copies(shard_range, num_blocks_expr).groupBy(*group_keys))
            .applyInArrow(search_shard, _MATCH_SCHEMA)
        )

    def search(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return each query's top ``count`` matches as ``vec_id, window, found_id, score, rank``.

        ``queries`` has columns ``vec_id, window, vector, label, low, high``. A query matches other rows that score from
        ``low`` to ``high``, where null means unbounded, and have the same label (or a different one if ``same_label``
        is false). Matches are ranked by score, then by id. ``window`` distinguishes queries with the same ``vec_id``.

        Shards are searched in rounds, starting with one shard in the query's own cell. Later rounds only look for rows
        that outrank the current results, so the annuli narrow and few rows are returned regardless of the shard count.
        """
        score_bounds = {
            "ceiling": f"coalesce(high, ~{_MIN_LONG_LITERAL})",
            "bar_score": f"coalesce(low - 1, {_MIN_LONG_LITERAL})",
        }
        bounded_queries = reliable_checkpoint(
            with_columns(queries, {**score_bounds, "bar_id": _MIN_LONG_LITERAL}).drop(
                "low", "high"
            )
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_QUERY_KEY_COLUMNS)} ORDER BY score DESC, found_id)"

        def select_top_k(matches: DataFrame) -> DataFrame:
            return reliable_checkpoint(
                with_columns(matches, {"rank": rank_expr}).where(f"rank <= {count}")
            )

        initial_queries = with_columns(
            self._routed(bounded_queries).where("cell = home"), {"shard": "0"}
        )
        top_k = select_top_k(
            self._visit(
                initial_queries,
                range(1),
                self._blocks(initial_queries),
                count,
                same_label,
            )
        )
        num_shards_expr = f"{literal_array(self.shard_counts, 'int')}[cell]"
        shard_range = range(_ROUND_GROWTH_FACTOR)
        while shard_range.start < max(self.shard_counts):
            cutoffs = {
                "bar_score": "coalesce(score, bar_score)",
                "bar_id": "coalesce(found_id, bar_id)",
            }
            narrowed = with_columns(
                bounded_queries.join(
                    top_k.where(f"rank = {count}"), _QUERY_KEY_COLUMNS, "left"
                ),
                cutoffs,
            ).select(bounded_queries.columns)
            routed = self._routed(narrowed).where(
                f"{num_shards_expr} > {shard_range.start}"
            )
            shard_queries = with_columns(
                routed,
                {
                    "shard": f"explode(sequence({shard_range.start}, least({num_shards_expr}, {shard_range.stop}) - 1))"
                },
            )
            pending_queries = shard_queries.where("cell != home OR shard > 0")
            matches = self._visit(
                pending_queries, shard_range, self._blocks(routed), count, same_label
            )
            top_k = select_top_k(top_k.drop("rank").union(matches))
            shard_range = range(
                shard_range.stop, shard_range.stop * _ROUND_GROWTH_FACTOR
            )
        return top_k


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters, including the number of positives per anchor and negatives per positive.

    A negative must score from ``low_percent`` to ``high_percent`` of its positive's score. Each vector component x is
    quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(f"cannot mine with {self}")


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor ``vec_id``.

    ``embeddings`` has columns ``vec_id, embedding, label``; any others are ignored. Scores are integer inner products,
    ranked in descending order with ties broken by the smaller id. Positives are the top other rows with the anchor's
    label. Negatives are the top rows with a different label within the score range, which is empty if the positive
    scores below 0. The result is identical to a brute-force comparison of every anchor with every row.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the one with the smallest label and vector. Shorter and empty vectors are zero-padded. Empty input
    produces empty output.
    """
    valid_by_id = (
        quantize_embeddings(embeddings, config.scale)
        .dropna()
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    )
    deduplicated = agg_exprs(valid_by_id, {"row": "min(struct(label, vector))"})
    vectors = QuantizedVectors.of(
        deduplicated.selectExpr("vec_id", "xxhash64(row.label) AS label", "row.vector")
    )
    if not vectors.count:
        return create_local_df(embeddings.sparkSession, [], _TRIPLET_SCHEMA)
    check_int64_bound(vectors.radius**2)
    index = ScoreIndex.build(vectors, layout)

    anchor_vectors = reliable_checkpoint(
        vectors.rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    )
    positive_queries = with_columns(
        anchor_vectors, {"window": "0L", "low": "bigint(NULL)", "high": "bigint(NULL)"}
    )
    positives = index.search(positive_queries, config.positives, same_label=True)
    positives = positives.selectExpr(
        "vec_id", "found_id AS window", "score AS positive_score"
    )

    one_percent_expr = "CAST(positive_score AS decimal(20, 0)) / 100"
    score_bounds = {
        "low": f"ceil({one_percent_expr} * {config.low_percent})",
        "high": f"floor({one_percent_expr} * {config.high_percent})",
    }
    score_ranges = with_columns(
        positives, {name: f"bigint({bound})" for name, bound in score_bounds.items()}
    ).where("low <= high")
    negatives = index.search(
        anchor_vectors.join(score_ranges.drop("positive_score"), "vec_id"),
        config.negatives,
        same_label=False,
    )
    return negatives.join(positives, _QUERY_KEY_COLUMNS).selectExpr(
        "vec_id AS anchor_id",
        "window AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
