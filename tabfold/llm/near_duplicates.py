"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Exact duplicates are treated as one text. ``neighbourhoods`` builds the candidate blocks, ``voronoi`` runs the join
within them, and ``components`` finds the connected components. No step drops matches or caps results, and edges and
groups stay on the cluster.

All functions take documents with an integer ``doc_id`` and a ``text``, and handle edge cases the same way. Texts are
never truncated. Null, empty and blank texts match nothing. The similarity threshold is inclusive. Rows are keyed by
their text, so null and duplicate ids are safe, and a repeated row is an ordinary duplicate. Other columns do not affect
matching, whatever their names, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.llm.components import connected_components
from tabfold.llm.key_filter import bloom_filter_condition
from tabfold.llm.neighbourhoods import (
    build_shingle_prefixes,
    build_candidate_blocks,
    text_digest,
)
from tabfold.llm.shingles import ShingleSimilarity
from tabfold.llm.udfs import clean_text
from tabfold.llm.voronoi import MetricJoin
from tabfold.operators.skew import Lookup, find_hot_keys, salted_join
from tabfold.sources.storage import reliable_checkpoint

SHINGLES_PER_TASK = 1 << 19

# Graph node for a distinct text. The field order ensures a component's minimum node has its lowest non-null id, if any.
_NODE_SCHEMA = "struct<unnamed: boolean, first_id: bigint, digest: binary>"


def _node_struct() -> Column:
    return F.struct(F.isnull("first_id"), "first_id", "digest").cast(_NODE_SCHEMA)


def _build_edges(
    docs: DataFrame, prefixes: DataFrame, metric_join: MetricJoin
) -> DataFrame:
    keyed = docs.select(
        "doc_id", text_digest().alias("digest"), clean_text("text").alias("text")
    )
    blocks = reliable_checkpoint(
        build_candidate_blocks(prefixes, metric_join.similarity)
    )
    candidates = keyed.where(bloom_filter_condition(blocks, "digest"))
    texts = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("text").alias("text")
    )
    members = texts.join(blocks, "digest")
    return metric_join.edges(
        members.select("region", _node_struct().alias("node"), "n_shingles", "text")
    )


def _distinct_texts(prefixes: DataFrame) -> DataFrame:
    by_digest = prefixes.where("n_shingles > 0").groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )


def _with_component_roots(
    docs: DataFrame, similarity: ShingleSimilarity, shingles_per_task: int
) -> DataFrame:
    """Return ``doc_id, digest, n_shingles, root_id, root_digest`` for each row.

    The root is the minimum node of the row's component, and is null for rows with no duplicates.
    """
    prefixes = build_shingle_prefixes(docs, similarity)
    components = connected_components(
        _build_edges(docs, prefixes, MetricJoin(similarity, False, shingles_per_task))
    )
    texts = _distinct_texts(prefixes).join(
        components.select("node.digest", "root"), "digest", "left"
    )
    roots = texts.where("copies > 1 OR root IS NOT NULL").select(
        "digest", F.coalesce("root", _node_struct()).alias("root")
    )
    root_lookup = Lookup.of(
        roots.selectExpr(
            "digest", "root.first_id AS root_id", "root.digest AS root_digest"
        )
    )
    return root_lookup.attach_to(
        prefixes.select("doc_id", "digest", "n_shingles"), ["digest"]
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, where ``component_id`` is the lowest id in its group."""
    with_roots = _with_component_roots(docs, similarity, shingles_per_task)
    return with_roots.select(
        "doc_id", "n_shingles", F.coalesce("root_id", "doc_id").alias("component_id")
    )


def deduplicate_documents(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Keep the lowest-id row of each group, with all its columns. Rows with the same id and text are kept once."""

    def build_key(digest: Column) -> Column:
        return F.concat(digest, F.concat_ws("", "doc_id").cast("binary")).alias("key")

    with_roots = reliable_checkpoint(
        _with_component_roots(docs, similarity, shingles_per_task).select(
            "*", build_key(F.col("digest"))
        )
    )
    duplicates = with_roots.where(
        "root_digest IS NOT NULL AND NOT (digest = root_digest AND doc_id <=> root_id)"
    )
    rows = docs.select(build_key(text_digest()), F.struct("*").alias("row"))
    drop_keys = reliable_checkpoint(duplicates.select("key").distinct())
    maybe_duplicate = bloom_filter_condition(drop_keys, "key")
    false_positives = salted_join(
        rows.where(maybe_duplicate),
        drop_keys.hint("merge"),
        ["key"],
        "left_anti",
        find_hot_keys(with_roots, ["key"]),
    )
    deduplicated = rows.where(~maybe_duplicate).unionByName(false_positives)
    n_duplicate_keys = with_roots.groupBy("key").count().where("count > 1").count()
    return (
        deduplicated.dropDuplicates(["key"]) if n_duplicate_keys else deduplicated
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (``digest, other_digest``) and each row's digest (``doc_id, digest``).

    Exact duplicates are not expanded into pairs. The pair count is still quadratic in the number of near-duplicates
    of a text, so use ``near_duplicate_groups`` unless the pairs themselves are needed.
    """
    prefixes = build_shingle_prefixes(docs, similarity)
    edges = _build_edges(
        docs, prefixes, MetricJoin(similarity, True, shingles_per_task)
    )
    return edges.selectExpr(
        "node.digest", "other.digest AS other_digest"
    ).distinct(), prefixes.select("doc_id", "digest")
