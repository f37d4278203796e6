"""An exact similarity join in the metric space of Jaccard distance (Jacox and Samet, 2008; Silva and Reed, 2012).

Pivots partition a region into Voronoi cells. If two similar texts fall into different cells, the triangle inequality
puts each within twice the similarity radius of being nearest to the other's pivot, so texts in that boundary window are
replicated across the boundary, in one direction. Cells are partitioned recursively: Spark splits regions that are too
large for one task, and each task keeps splitting locally until its regions are small enough for pairwise comparison.

Pivots cannot split a dense cluster of near-duplicates. Such a region is hash-partitioned into chunks, with one task per
pair of chunks. This is rarely necessary when only connected components are needed: texts found to be connected to the
same anchor while computing pivot distances do not have to be compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.llm.components import local_roots
from tabfold.llm.shingles import ShingleSimilarity
from tabfold.llm.udfs import to_utf8_bytes
from tabfold.operators.skew import Lookup
from tabfold.sources.storage import reliable_checkpoint

# A task compares up to this many texts pairwise; for larger regions it first samples this many pivot candidates.
_LEAF_SIZE = 8
# Target number of pivot and anchor candidates sampled from a region that Spark splits.
_SAMPLE_SIZE = 64
# Fixed per-text overhead added to the shingle count when estimating a task's load.
_TEXT_LOAD = 512
# A split must reduce the pairwise comparisons to at most this fraction.
_MAX_COST_RATIO = 0.8


def choose_pivots(distances: np.ndarray, radius: float) -> list[int]:
    """Greedily select pivots more than ``2 * radius`` apart from a candidate distance matrix, densest first."""
    is_near, pivots = distances <= 2 * radius, []
    for candidate in np.argsort(-is_near.sum(1), stable=True).tolist():
        if not is_near[candidate, pivots].any():
            pivots.append(candidate)
    return pivots


def assign_cells(pivot_distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a text-by-cell mask assigning each text to its nearest cell and to earlier cells whose window contains it.

    The last cell holds the texts that are not near any pivot. It acts as a virtual pivot at a fixed distance from
    every text, so the triangle inequality still holds.
    """
    distances = np.column_stack(
        [pivot_distances, np.full(len(pivot_distances), 1.5 * radius)]
    )
    in_window = distances <= distances.min(1, keepdims=True) + 2 * radius
    return in_window & (np.arange(distances.shape[1]) <= distances.argmin(1)[:, None])


def _should_split(cells: np.ndarray) -> bool:
    return (cells.sum(0) ** 2).sum() <= _MAX_COST_RATIO * len(cells) ** 2


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], similarity: ShingleSimilarity
) -> np.ndarray:
    """Return all similar pairs among one task's shingle sets as a 2 x N index array. Pairs may be duplicated."""
    regions = [np.arange(len(shingle_sets))]
    pairs = [np.zeros((2, 0), np.int64)]
    while regions:
        members = regions.pop()
        region_sets = [shingle_sets[i] for i in members]
        if len(members) > _LEAF_SIZE:
            candidates = np.linspace(0, len(members) - 1, _LEAF_SIZE).astype(int)
            distances, _ = similarity.compare(
                region_sets, [region_sets[i] for i in candidates]
            )
            cells = assign_cells(
                distances[:, choose_pivots(distances[candidates], similarity.radius)],
                similarity.radius,
            )
            if _should_split(cells):
                regions += [
                    members[in_cell] for in_cell in cells.T if in_cell.sum() > 1
                ]
                continue
        pairs.append(
            members[
                np.array(
                    np.nonzero(
                        np.triu(similarity.compare(region_sets, region_sets)[1], 1)
                    )
                )
            ]
        )
    return np.hstack(pairs)


@dataclass(frozen=True)
class MetricJoin:
    """Similarity self-join within each region of a ``region, node, n_shingles, text`` table; ``node`` is a struct.

    With ``every_link``, the result contains every similar pair. Otherwise it is a sparse graph with the same connected
    components. A task holds at most about ``2 * task_shingles`` shingles, or two texts if they exceed that limit.
    """

    similarity: ShingleSimilarity
    every_link: bool
    task_shingles: int

    def edges(self, members: DataFrame) -> DataFrame:
        """Return the edges as ``node, other`` rows, possibly with duplicates."""
        members = members.withColumn(
            "anchor", F.lit(None).cast(members.schema["node"].dataType)
        )
        load = F.col("n_shingles") + _TEXT_LOAD
        load_aggs = F.sum(load).alias("load"), F.sum(
            load * F.isnull("anchor").cast("int")
        ).alias("open_load")
        is_oversized = F.coalesce("open_load", F.lit(0)) > self.task_shingles
        finished_dfs = []
        anchor_edges = []
        cost = math.inf
        while True:
            members = reliable_checkpoint(members)
            anchor_edges.append(members.select("node", "anchor").dropna())
            region_sizes = members.groupBy("region").agg(
                F.count("*").alias("texts"), *load_aggs
            )
            large_regions = Lookup.of(
                region_sizes.where(F.col("load") > self.task_shingles)
            )
            cost_df = large_regions.table.where(is_oversized).agg(
                F.sum(F.col("open_load").cast("double") * F.col("load"))
            )
            previous_cost = cost
            cost = cost_df.first()[0] or 0
            sized_df = large_regions.attach_to(members, ["region"])
            if not 0 < cost <= _MAX_COST_RATIO * previous_cost:
                break
            finished_dfs.append(sized_df.where(~is_oversized))
            members = self._cut_regions(sized_df.where(is_oversized), members.columns)
        return reduce(
            DataFrame.union,
            anchor_edges[1:],
            self._join_chunks(reduce(DataFrame.union, finished_dfs, sized_df)),
        )

    def _chunks(self, load: Column) -> Column:
        return F.least(F.ceil(load / self.task_shingles), "texts")

    def _cut_regions(self, sized_df: DataFrame, columns: list[str]) -> DataFrame:
        """Split regions into cells. All chunks of a region get the same sample, so they select the same pivots."""
        num_chunks = self._chunks(F.col("load"))
        sample_hash = F.xxhash64("node", "region")
        stride = F.greatest(F.ceil(F.col("texts") / _SAMPLE_SIZE), num_chunks)
        chunked_df = sized_df.select(
            *columns,
            F.pmod(F.xxhash64("node"), num_chunks).alias("chunk"),
            F.lit(False).alias("sampled"),
        )
        chunk_ids = F.explode(F.sequence(F.lit(0).cast("long"), num_chunks - 1))
        sample_df = sized_df.where(F.pmod(sample_hash, stride) == 0).select(
            *columns, chunk_ids, F.lit(True)
        )
        schema = sized_df.select(*columns).schema.toNullable().add("cell", "long")

        def split_chunk(chunk: pa.Table) -> pa.Table:
            rows, sample = (
                chunk.filter(pc.equal(chunk["sampled"], flag)).select(columns)
                for flag in (False, True)
            )
            return self._cut_chunk(rows, sample.sort_by("text"))

        cells_df = (
            chunked_df.union(sample_df)
            .groupBy("region", "chunk")
            .applyInArrow(split_chunk, schema)
        )
        return cells_df.withColumn("region", F.xxhash64("region", "cell")).select(
            columns
        )

    def _cut_chunk(self, rows: pa.Table, sample: pa.Table) -> pa.Table:
        """Replicate each row to its cells, tagged with the anchor it is known to be connected to in each cell."""
        combined = pa.concat_tables([sample, rows])
        sample_size = len(sample)
        radius = self.similarity.radius
        shingle_sets = self.similarity.sets(to_utf8_bytes(combined["text"]))
        distances, connected = self.similarity.compare(
            shingle_sets, shingle_sets[:sample_size]
        )
        cells = assign_cells(
            distances[:, choose_pivots(distances[:sample_size], radius)], radius
        )
        if not _should_split(cells[:sample_size]):
            cells = np.ones((len(combined), 1), bool)

        # All anchored texts in a region share the same anchor.
        is_anchored = combined["anchor"].is_valid().to_numpy()
        connected |= np.outer(is_anchored, is_anchored[:sample_size])
        roots = local_roots(sample_size, *np.nonzero(connected[:sample_size]))
        cell_tables = []
        for cell, in_cell in enumerate(cells.T):
            cell_rows = rows.filter(in_cell[sample_size:])
            if not self.every_link and in_cell[:sample_size].any():
                root = np.bincount(roots[in_cell[:sample_size]]).argmax()
                in_component = connected[sample_size:][in_cell[sample_size:]][
                    :, roots == root
                ].any(1)
                anchors = sample["node"].take(
                    pa.array(np.full(len(cell_rows), root), mask=~in_component)
                )
                cell_rows = cell_rows.set_column(
                    cell_rows.schema.get_field_index("anchor"), "anchor", anchors
                )
            cell_tables.append(
                cell_rows.append_column("cell", pa.array(np.full(len(cell_rows), cell)))
            )
        return pa.concat_tables(cell_tables)

    def _join_chunks(self, sized_df: DataFrame) -> DataFrame:
        """Join a small region in one task, and a large one in one task per chunk pair unless both are anchored."""
        unanchored_chunks = F.coalesce(self._chunks(F.col("open_load")), F.lit(1))
        anchored_chunks = F.coalesce(
            self._chunks(F.col("load") - F.col("open_load")), F.lit(0)
        )
        is_unanchored = F.isnull("anchor") | F.isnull("load")
        node_hash = F.xxhash64("node")
        chunk = F.when(is_unanchored, F.pmod(node_hash, unanchored_chunks)).otherwise(
            unanchored_chunks + F.pmod(node_hash, anchored_chunks)
        )
        last_partner = (
            F.when(is_unanchored, unanchored_chunks + anchored_chunks).otherwise(
                unanchored_chunks
            )
            - 1
        )
        chunked_df = sized_df.where(unanchored_chunks > 0).withColumn("chunk", chunk)
        paired_df = chunked_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), last_partner))
        )
        paired_df = paired_df.where(
            (F.col("chunk") != F.col("partner"))
            | (unanchored_chunks + anchored_chunks == 1)
        )
        tasks_df = paired_df.selectExpr(
            "region",
            "least(chunk, partner) low",
            "greatest(chunk, partner) high",
            "node",
            "text",
        )

        def join_chunk_pair(group: pa.Table) -> pa.Table:
            group = group.sort_by(
                [
                    (pc.field("node", field.name), "ascending")
                    for field in group["node"].type
                ]
            )
            left, right = find_similar_pairs(
                self.similarity.sets(to_utf8_bytes(group["text"])), self.similarity
            )
            if not self.every_link:
                roots = local_roots(len(group), left, right)
                right = np.flatnonzero(roots != np.arange(len(group)))
                left = roots[right]
            return pa.table(
                {"node": group["node"].take(left), "other": group["node"].take(right)}
            )

        schema = tasks_df.select(
            "node", F.col("node").alias("other")
        ).schema.toNullable()
        return tasks_df.groupBy("region", "low", "high").applyInArrow(
            join_chunk_pair, schema
        )
