"""A geometric near-neighbour access tree (Brin, "Near Neighbor Search in Large Metric Spaces", 1995) for inner products.

The inner product is not a metric, so each vector gets an extra component that projects all vectors onto one sphere.
There, the angle to a query decreases as the score increases, and a score range maps to an annulus around the query.
Angles are only used to prune subtrees; rows in the remaining leaves get exact integer scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabfold.llm.arrays import lengths_to_offsets

# Well above the floating-point error of an angle, even near zero.
_TOLERANCE = 1e-6
_SCORE_BATCH_SIZE = 1 << 20


def project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with norm at most ``radius`` to unit vectors with one extra component."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _safe_arccos(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the angle between each unit vector in ``left`` and each unit vector in ``right``."""
    return _safe_arccos(left @ right.T)


def select_split_points(points: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to ``max_points`` distinct points by farthest-first traversal."""
    selected = [0]
    min_angles = pairwise_angles(points, points[0])
    while len(selected) < max_points and min_angles.max() > _TOLERANCE:
        selected.append(int(min_angles.argmax()))
        min_angles = np.minimum(
            min_angles, pairwise_angles(points, points[selected[-1]])
        )
    return points[selected]


class NodeSplit(NamedTuple):
    """A node's split points and, at ``[i, j]``, the minimum and maximum angle from point i to any row in subtree j."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def closest(self, directions: np.ndarray) -> np.ndarray:
        """Return the index of the subtree whose split point is nearest to each direction."""
        return (directions @ self.points.T).argmax(axis=1)

    def ranges_from(self, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bound the angle from each direction to the rows of each subtree using the triangle inequality."""
        split_angles = pairwise_angles(directions, self.points)
        min_angles = np.zeros_like(split_angles)
        max_angles = np.full_like(split_angles, np.pi)
        for angles, nearest, farthest in zip(
            split_angles.T[:, :, None], self.nearest, self.farthest
        ):
            min_angles = np.maximum(
                min_angles, np.maximum(nearest - angles, angles - farthest)
            )
            max_angles = np.minimum(max_angles, angles + farthest)
        return min_angles - _TOLERANCE, max_angles + _TOLERANCE


class QueryBatch(NamedTuple):
    """A batch of queries, each matching rows that score at most ``ceiling`` and rank ahead of ``bar_score, bar_id``.

    A query never matches its own row. Rows are ranked by score descending, then by id ascending.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    ceilings: np.ndarray
    bar_scores: np.ndarray
    bar_ids: np.ndarray


class TopKResults:
    """The top ``count`` rows found so far for each query. A query's search annulus narrows as its results improve."""

    def __init__(self, queries: QueryBatch, radius: float, count: int = 1) -> None:
        norms = np.maximum(np.linalg.norm(queries.vectors, axis=1), 1)
        self.probes, self._unit = queries, norms * radius
        self.directions = np.column_stack(
            [queries.vectors / norms[:, None], np.zeros(len(norms))]
        )
        self.scores, self.ids = (
            np.tile(cutoff[:, None], count)
            for cutoff in (queries.bar_scores, queries.bar_ids)
        )
        self.rows_scored = 0

    def meets(
        self, query_idx: np.ndarray, min_angles: np.ndarray, max_angles: np.ndarray
    ) -> np.ndarray:
        """Return whether the search annuli of the selected queries intersect the given angle ranges."""
        score_bounds = self.probes.ceilings, self.scores[:, -1]
        inner, outer = (
            _safe_arccos(bound[query_idx] / self._unit[query_idx])
            for bound in score_bounds
        )
        return (min_angles <= outer) & (max_angles >= inner)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge each candidate row into its query's results if it outranks the current lowest-ranked result."""
        last_scores = self.scores[query_idx, -1]
        last_ids = self.ids[query_idx, -1]
        is_better = (scores > last_scores) | (
            (scores == last_scores) & (ids < last_ids)
        )
        updated_idx = np.unique(query_idx[is_better])
        count = self.scores.shape[1]
        merged_query_idx = np.concatenate(
            [query_idx[is_better], np.repeat(updated_idx, count)]
        )
        scores = np.append(scores[is_better], self.scores[updated_idx])
        ids = np.append(ids[is_better], self.ids[updated_idx])
        order = np.lexsort((ids, ~scores, merged_query_idx))
        top_k_idx = order[
            np.searchsorted(merged_query_idx[order], updated_idx)[:, None]
            + np.arange(count)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and score of every result."""
        is_filled = (self.scores != self.probes.bar_scores[:, None]) | (
            self.ids != self.probes.bar_ids[:, None]
        )
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


@dataclass
class _Node:
    """A contiguous range of a tree's rows. Internal nodes also hold a split and the indices of their children."""

    start: int
    stop: int
    fork: NodeSplit | None = None
    children: range = range(0)


@dataclass
class GnatTree:
    """A search tree whose rows are ordered so that each subtree covers a contiguous range."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    radius: float
    nodes: list[_Node] = field(default_factory=list)

    @classmethod
    def grow(
        cls,
        vectors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        radius: float,
        degree: int,
        leaf_rows: int,
    ) -> GnatTree:
        """Partition rows by nearest split point until each leaf has at most ``leaf_rows`` rows or only duplicates."""
        points = project_to_sphere(vectors, radius)
        order = np.argsort(ids)
        nodes = [_Node(0, len(ids))]
        for node in nodes:
            row_idx = order[node.start : node.stop]
            if (
                len(row_idx) <= leaf_rows
                or len(split_points := select_split_points(points[row_idx], degree)) < 2
            ):
                continue
            split_angles = pairwise_angles(points[row_idx], split_points)
            cells = split_angles.argmin(axis=1)
            cell_order, offsets = np.argsort(cells, kind="stable"), lengths_to_offsets(
                np.bincount(cells)
            )
            angle_bounds = (
                ufunc.reduceat(split_angles[cell_order], offsets[:-1]).T
                for ufunc in (np.minimum, np.maximum)
            )
            node.fork, node.children = NodeSplit(split_points, *angle_bounds), range(
                len(nodes), len(nodes) + len(split_points)
            )
            row_idx[:] = row_idx[cell_order]
            nodes.extend(
                _Node(start, stop)
                for start, stop in pairwise((node.start + offsets).tolist())
            )
        storage_dtype = np.min_scalar_type(-int(np.abs(vectors).max()) - 1)
        return cls(
            vectors[order].astype(storage_dtype),
            ids[order],
            labels[order],
            radius,
            nodes,
        )

    def _scan(
        self, leaf: _Node, results: TopKResults, query_idx: np.ndarray, same_label: bool
    ) -> None:
        queries = results.probes
        batch_size = max(_SCORE_BATCH_SIZE // len(query_idx), 1)
        query_vectors = queries.vectors[query_idx]
        # Matrix multiplication is much faster in float64 than in int64, and exact as long as every sum fits in 53 bits.
        dtype = (
            np.float64
            if np.linalg.norm(query_vectors, axis=1).max() * self.radius < 2**52
            else np.int64
        )
        for start in range(leaf.start, leaf.stop, batch_size):
            rows = self.vectors[start : min(start + batch_size, leaf.stop)]
            scores = (query_vectors.astype(dtype) @ rows.T.astype(dtype)).astype(
                np.int64
            )
            in_range = (scores >= results.scores[query_idx, -1:]) & (
                scores <= queries.ceilings[query_idx, None]
            )
            query_pos, row_pos = np.nonzero(in_range)
            matched_query_idx = query_idx[query_pos]
            ids = self.ids[start + row_pos]
            labels = self.labels[start + row_pos]
            is_eligible = (
                (labels == queries.labels[matched_query_idx]) == same_label
            ) & (ids != queries.ids[matched_query_idx])
            results.offer(
                matched_query_idx[is_eligible],
                scores[query_pos, row_pos][is_eligible],
                ids[is_eligible],
            )
            results.rows_scored += scores.size

    def search(self, queries: QueryBatch, count: int, same_label: bool) -> TopKResults:
        """Find each query's top ``count`` rows with the same label, or with a different one if ``same_label`` is false.

        Queries traverse the tree as a batch. Each scans the leaf of its own cell first, which narrows its annulus most.
        """
        results = TopKResults(queries, self.radius, count)
        all_query_idx = np.arange(len(queries.ids))
        assigned_nodes = np.zeros(len(all_query_idx), np.int64)
        for node_idx, node in enumerate(self.nodes):
            query_idx = np.flatnonzero(assigned_nodes == node_idx)
            if node.fork:
                assigned_nodes[query_idx] = node.children.start + node.fork.closest(
                    results.directions[query_idx]
                )
            elif len(query_idx):
                self._scan(node, results, query_idx, same_label)

        stack = [(0, all_query_idx, 0.0, np.pi)]
        while stack:
            node_idx, query_idx, min_angles, max_angles = stack.pop()
            node, query_idx = (
                self.nodes[node_idx],
                query_idx[
                    results.meets(query_idx, min_angles, max_angles)
                    & (assigned_nodes[query_idx] != node_idx)
                ],
            )
            if len(query_idx) and node.fork:
                min_angles, max_angles = node.fork.ranges_from(
                    results.directions[query_idx]
                )
                stack.extend(
                    (child, query_idx, *bounds)
                    for child, *bounds in zip(node.children, min_angles.T, max_angles.T)
                )
            elif len(query_idx):
                self._scan(node, results, query_idx, same_label)
        return results
