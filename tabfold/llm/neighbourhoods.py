"""Lossless blocking for the similarity join: any two matching texts share at least one candidate block.

Unrelated texts are all at Jaccard distance 1, so pivot-based partitioning cannot separate them. Blocking instead uses
the fact that they share no shingles. Under a global shingle ordering, two matching texts must share several shingles in
their prefixes (prefix filtering, extended as in Wang, Li and Feng, 2012). Each shared prefix shingle maps to a block
(the ``region`` column) keyed by the first text that contains it, so the many shingles shared by a group of
near-duplicates map to the same few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfold.llm.arrays import change_mask, list_array, lengths_to_offsets
from tabfold.llm.key_filter import (
    HashFilter,
    hash_filter_to_condition,
    build_bloom_filter,
)
from tabfold.llm.shingles import ShingleSimilarity
from tabfold.llm.udfs import clean_text, map_texts, to_utf8_bytes
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.operators.skew import Lookup
from tabfold.session import shuffle_partitions
from tabfold.sources.storage import reliable_checkpoint, workspace, write_table

# Prefixes are extended beyond their minimum length by the required overlap divided by this value.
_PREFIX_SLACK = 12

_SAMPLE_SHARE = 0.01
_MAX_FREQUENT_SHINGLES = 1 << 21
_POSTINGS_PER_BUCKET = 1 << 19
_PROBES_PER_SPLIT = 256


def text_digest() -> Column:
    """Return a 16-byte hash of ``text``, used as the key for exact deduplication."""
    return F.substring(F.unhex(F.sha2(clean_text("text"), 256)), 1, 16)


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
    )


@dataclass(frozen=True)
class _FrequentShingles:
    """Shingles with a high document frequency, least frequent first, and the block that each maps to.

    They sort last in the global ordering and are never shuffled, so boilerplate creates no hot keys. Frequencies are
    estimated from a sample. Every ordering gives the same matches, so sampling only affects how rows are partitioned.
    """

    shingles: pd.Index
    regions: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, similarity: ShingleSimilarity) -> _FrequentShingles:
        shingles = map_texts(
            "text",
            lambda texts: _to_list_array(similarity.sets(to_utf8_bytes(texts))),
            "array<bigint>",
        )
        sampled = (
            docs.select("text")
            .sample(_SAMPLE_SHARE, seed=0)
            .withColumn("holder", F.xxhash64("text"))
        )
        by_shingle = sampled.select(
            "holder", F.explode(shingles).alias("shingle")
        ).groupBy("shingle")
        shingle_stats = agg_exprs(
            by_shingle,
            {"seen": "count(1)", "region": "min(holder)", "last_holder": "max(holder)"},
        )
        shared_shingles = reliable_checkpoint(
            shingle_stats.where("region != last_holder").drop("last_holder")
        )
        histogram = sorted(
            shared_shingles.groupBy("seen").count().collect(), reverse=True
        )
        top_freqs = [
            row.seen
            for row, total in zip(histogram, accumulate(n for _, n in histogram))
            if total <= _MAX_FREQUENT_SHINGLES
        ]
        table = shared_shingles.where(
            F.col("seen") >= min(top_freqs, default=math.inf)
        ).toArrow()
        table = table.sort_by([("seen", "ascending"), ("shingle", "ascending")])
        return cls(pd.Index(table["shingle"].to_numpy()), table["region"].to_numpy())

    def prefixes(self, texts: pa.Array, similarity: ShingleSimilarity) -> pa.Array:
        """Return each text's shingle count, its rare prefix shingles and the blocks of its frequent prefix shingles."""
        shingle_sets, (numerator, denominator) = (
            similarity.sets(to_utf8_bytes(texts)),
            similarity.ratio,
        )
        sizes = np.array(list(map(len, shingle_sets)))
        min_overlap = -(-sizes * numerator // denominator)
        ranks = np.split(
            self.shingles.get_indexer(np.concatenate(shingle_sets)),
            lengths_to_offsets(sizes)[1:-1],
        )
        rare, block_ids = [], []
        for shingles, rank, length in zip(
            shingle_sets,
            ranks,
            (sizes - min_overlap + 1 + min_overlap // _PREFIX_SLACK).tolist(),
        ):
            rare.append(shingles[rank < 0][:length])
            n_frequent = length - len(rare[-1])
            block_ids.append(
                self.regions[
                    np.sort(rank[rank >= 0])[:n_frequent] if n_frequent else slice(0)
                ]
            )
        return pa.StructArray.from_arrays(
            [sizes, _to_list_array(rare), _to_list_array(block_ids)],
            ["n_shingles", "rare", "regions"],
        )


def build_shingle_prefixes(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Materialise ``row, doc_id, digest, n_shingles`` and each row's prefix. ``row`` is unique even for duplicates."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_FrequentShingles.of(docs, similarity))
    result_type = (
        "struct<n_shingles: bigint, rare: array<bigint>, regions: array<bigint>>"
    )
    prefix = map_texts(
        "text", lambda texts: frequent.value.prefixes(texts, similarity), result_type
    )
    with_prefix = docs.select(
        "doc_id", text_digest().alias("digest"), prefix.alias("prefix")
    )
    rows = with_prefix.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "digest", "prefix.*"
    )
    return write_table(
        rows.withColumn("n_rare", F.size("rare")),
        f"{workspace(spark, None)}/shingle_prefixes",
    )


@dataclass(frozen=True)
class _Prefixes:
    """Prefix rows (``row, rare, code``) with a deferred filter: keep rows whose ``code`` is null or not in ``suspect``.

    The consuming task applies the filter itself. A separate upstream filter would need a second Python worker per
    core, and executors keep all workers alive, along with whatever later stages load into them.
    """

    rows: DataFrame
    suspect: HashFilter


def _drop_exact_duplicates(prefixes: DataFrame) -> tuple[DataFrame, _Prefixes]:
    """Return ``row, digest, n_shingles, n_rare`` and the prefix for one row per distinct text.

    This stops a shingle from counting as shared just because its text is duplicated. Only the prefixes of possible
    duplicates are shuffled.
    """
    digest_counts = agg_exprs(
        prefixes.groupBy("digest"), {"copies": "count(1)", "first_row": "min(row)"}
    )
    duplicates = Lookup.of(digest_counts.where("copies > 1").drop("copies"))

    def keep_first(rows: DataFrame) -> DataFrame:
        return duplicates.attach_to(rows, ["digest"], sampled=prefixes).where(
            "first_row IS NULL OR first_row = row"
        )

    bloom_filter = build_bloom_filter(duplicates.table, "digest")
    deduplicated = reliable_checkpoint(
        keep_first(
            prefixes.where(hash_filter_to_condition(bloom_filter, "digest"))
        ).select("row", "rare")
    )
    rows = prefixes.select(
        "row", "rare", F.xxhash64("digest").alias("code")
    ).unionByName(deduplicated, allowMissingColumns=True)
    return keep_first(prefixes).select(
        "row", "digest", "n_shingles", "n_rare"
    ), _Prefixes(rows, bloom_filter)


def _block_by_rare_shingles(prefixes: _Prefixes, n_postings: int) -> DataFrame:
    """Return ``row, region`` for each rare prefix shingle that also appears in another prefix.

    Postings are shuffled as one array per batch and shingle bucket, which is far cheaper than one row per posting.
    """
    n_buckets = max(
        math.ceil(n_postings / _POSTINGS_PER_BUCKET),
        2 * shuffle_partitions(prefixes.rows.sparkSession),
    )
    bloom_filter = prefixes.suspect

    def drop_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(
            pc.or_(
                batch["code"].is_null(),
                pc.invert(bloom_filter(batch["code"].fill_null(0))),
            )
        )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(drop_duplicates, batches):
            shingles = batch["rare"].flatten().to_numpy()
            row_ids = np.repeat(
                batch["row"].to_numpy(), batch["rare"].value_lengths().to_numpy()
            )
            bucket = (shingles % n_buckets).astype(np.min_scalar_type(n_buckets))
            order = np.argsort(bucket, stable=True)
            starts = np.flatnonzero(change_mask(bucket[order]))
            lists = [
                list_array(values[order], np.append(starts, len(order)))
                for values in (shingles, row_ids)
            ]
            yield pa.record_batch(
                [bucket[order[starts]].astype(np.int64), *lists],
                ["bucket", "shingles", "rows"],
            )

    def assign_blocks(bucket: pa.Table) -> pa.Table:
        shingles, row_ids = (
            bucket[name].combine_chunks().flatten().to_numpy()
            for name in ("shingles", "rows")
        )
        codes, unique_shingles = pd.factorize(shingles)
        min_row_ids = np.full(len(unique_shingles), np.iinfo(np.int64).max)
        np.minimum.at(min_row_ids, codes, row_ids)
        is_shared = np.bincount(codes)[codes] > 1
        return pa.table(
            {"row": row_ids[is_shared], "region": min_row_ids[codes[is_shared]]}
        )

    postings = prefixes.rows.mapInArrow(
        partition_postings, "bucket bigint, shingles array<bigint>, rows array<bigint>"
    )
    return postings.groupBy("bucket").applyInArrow(
        assign_blocks, "row bigint, region bigint"
    )


def _drop_singleton_blocks(members: DataFrame) -> DataFrame:
    """Drop blocks that contain only one text. Other blocks may be huge, so join on a unique key to avoid skew."""
    keyed = members.withColumn("member", F.xxhash64("digest"))
    block_sizes = keyed.groupBy("region").agg(
        F.count("*").alias("texts"), F.min("member").alias("member")
    )
    return keyed.join(
        block_sizes.where("texts = 1"), ["region", "member"], "left_anti"
    ).drop("member")


def _split_skewed_blocks(members: DataFrame) -> DataFrame:
    """Salt skewed blocks: hash probe rows into splits and replicate build rows (``host``) to every split.

    Each split gets roughly as many probe rows as build rows, or more, so the row count at most doubles.
    """
    n_splits_expr = (
        f"ceil(count_if(NOT host) / greatest(count_if(host), {_PROBES_PER_SPLIT}))"
    )
    skewed_blocks = Lookup.of(
        agg_exprs(members.groupBy("region"), {"parts": n_splits_expr}).where(
            "parts > 1"
        )
    )
    with_splits = skewed_blocks.attach_to(members, ["region"]).fillna(1, "parts")
    salted = with_splits.selectExpr(
        "*",
        "explode(IF(host, sequence(0L, parts - 1), array(pmod(hash(digest), parts)))) part",
    )
    return with_columns(salted, {"region": "xxhash64(region, part)"})


def _prune_by_overlap_bound(
    members: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Prune candidates to avoid an all-pairs comparison of documents that share only boilerplate.

    ``sharable`` is an upper bound on a text's shingle overlap with any other. It is known in frequent-shingle blocks,
    since those texts have all their rare shingles in their prefixes, and is null elsewhere. A build row (``host``) has
    a bound high enough to match a text of its own size, which must hold for the shorter text of any matching pair. The
    rest are probe rows: they never match each other, and are dropped if they cannot match even the shortest build row.
    """
    numerator, denominator = similarity.ratio

    def can_match(other_size: str) -> str:
        return f"sharable * {numerator + denominator} >= {numerator} * (n_shingles + {other_size})"

    bounded = with_columns(
        members.where("sharable IS NOT NULL"), {"host": can_match("n_shingles")}
    )
    min_build_sizes = Lookup.of(
        agg_exprs(
            bounded.where("host").groupBy("region"), {"shortest": "min(n_shingles)"}
        )
    )
    candidates = _split_skewed_blocks(
        min_build_sizes.attach_to(bounded, ["region"]).where(can_match("shortest"))
    )
    return (
        members.where("sharable IS NULL")
        .union(candidates.select(members.columns))
        .drop("sharable")
    )


def build_candidate_blocks(
    prefixes: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``region, digest, n_shingles`` for the distinct texts of each block that has more than one.

    The prefix overlap of two matching texts exceeds the smaller text's prefix slack. Each text can therefore skip the
    blocks that the fewest of its shingles map to, up to half that slack in total, and the pair will still share a
    block. This removes nearly all candidates that share a phrase by chance.
    """
    texts, distinct_prefixes = _drop_exact_duplicates(prefixes)
    n_postings = prefixes.agg(F.sum("n_rare")).first()[0] or 0
    rare_assignments = _block_by_rare_shingles(
        distinct_prefixes, n_postings
    ).withColumn("frequent", F.lit(False))
    assignments = rare_assignments.union(
        prefixes.select("row", F.explode("regions"), F.lit(True))
    )
    shingle_counts = assignments.groupBy("row", "region", "frequent").count()
    weighted_assignments = shingle_counts.join(texts, "row")

    def min_overlap(size: str) -> str:
        return f"(({size} * {similarity.ratio[0]} + {similarity.ratio[1] - 1}) DIV {similarity.ratio[1]})"

    count_window = Window.partitionBy("row").orderBy("count", "region")
    is_required = F.sum("count").over(count_window) > F.expr(
        f"{min_overlap(min_overlap('n_shingles'))} DIV {2 * _PREFIX_SLACK}"
    )
    max_overlap = F.expr(
        "IF(frequent, n_shingles - n_rare + sum(IF(frequent, 0, count)) OVER (PARTITION BY row), NULL)"
    )
    candidates = weighted_assignments.withColumns(
        {"essential": is_required, "sharable": max_overlap}
    ).where("essential")
    members = reliable_checkpoint(
        candidates.select("region", "digest", "n_shingles", "sharable")
    )
    return _drop_singleton_blocks(_prune_by_overlap_bound(members, similarity))
