"""Connected components, computed in memory for small graphs or distributed for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfold.operators.skew import find_hot_keys, salted_join
from tabfold.sources.storage import reliable_checkpoint


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, given zero-based edge endpoints ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return reliable_checkpoint(oriented.where("node != root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr("node", "1 AS up", "0 AS down").union(
        edges.selectExpr("root", "0", "1")
    )
    return (
        not roles.groupBy("node")
        .agg(F.expr("sum(up) + max(down) AS roles"))
        .where("roles > 1")
        .count()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in the component.

    ``edges`` must have two columns of the same orderable type. Large-star and small-star steps (Kiveris et al., 2014)
    flatten the graph in a polylogarithmic number of iterations. Joins on high-degree nodes are salted to avoid skew.
    """

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("root").alias("lowest"))

    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        root_parents = get_min_neighbours(edges).withColumnRenamed("node", "root")
        joined = salted_join(
            edges, root_parents, ["root"], "left", find_hot_keys(edges, ["root"])
        )
        relinked = joined.select("node", F.coalesce("lowest", "root").alias("root"))
        joined = salted_join(
            relinked,
            get_min_neighbours(relinked),
            ["node"],
            "inner",
            find_hot_keys(edges, ["node"]),
        )
        edges = _orient_edges(
            joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest")
        )
    return edges
