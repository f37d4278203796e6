"""Pack documents into training sequences with a fixed set of allowed lengths.

Uses best-fit decreasing for variable cost and size bin packing (Crainic et al., 2011). Each chunk is assigned to the
sequence where it leaves the least free capacity. If it fits in none, a new sequence is opened at the length with the
lowest estimated cost per token. Finally, each sequence is resized to the cheapest length that fits its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfold.llm.udfs import ship_library
from tabfold.sources.storage import reliable_checkpoint

# Sequence cost in tokens: fixed overhead + token count + a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

_COPY_BATCH_SIZE = 1 << 16


def pack_best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks sorted by descending size. Return each chunk's sequence id and offset, and each sequence's length."""
    suffix_sums = list(accumulate(reversed(sizes), initial=0))[::-1]
    open_bins, total_free, used_tokens, sequence_ids, offsets = [], 0, [], [], []

    def estimate_cost_per_token(length: int, chunk_idx: int) -> float:
        """Return the cost of a new sequence divided by the number of tokens it is expected to hold."""
        capacity = length - sizes[chunk_idx]
        eligible_tokens = suffix_sums[
            bisect_left(sizes, -capacity, lo=chunk_idx + 1, key=neg)
        ]
        overflow_tokens = max(suffix_sums[chunk_idx + 1] - total_free, 0)
        return costs[length] / (
            sizes[chunk_idx] + min(capacity, eligible_tokens, overflow_tokens)
        )

    for chunk_idx, size in enumerate(sizes):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            capacity, sequence_id = open_bins.pop(best_fit_idx)
        else:
            capacity = min(
                (estimate_cost_per_token(length, chunk_idx), length)
                for length in costs
                if length >= size
            )[1]
            sequence_id, total_free = len(used_tokens), total_free + capacity
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        total_free -= size
        if capacity > size:
            insort(open_bins, (capacity - size, sequence_id))
    lengths = [
        min((cost, length) for length, cost in costs.items() if length >= used)[1]
        for used in used_tokens
    ]
    return sequence_ids, offsets, lengths


def _explode_range(start: Column | int, stop: Column, step: int = 1) -> Column:
    return F.explode(
        F.sequence(F.lit(start).cast("long"), stop - 1, F.lit(step).cast("long"))
    )


def pack_documents(
    lengths_df: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_pieces: int = 4096,
) -> DataFrame:
    """Assign all tokens of the documents (``doc_id, n_tokens``) to sequences whose lengths are keys of ``costs``.

    Returns ``doc_id, token_start, n_tokens, sequence_id, sequence_offset, sequence_length`` for each chunk. Only
    documents over the maximum length are split, into chunks of that length plus a remainder. Chunks are hashed into
    groups of about ``group_pieces`` that are packed independently, which avoids skew from the source or any other key
    and makes the result independent of the input partitioning. Ties in chunk size are broken by id.

    A null, zero or negative length yields one row with zero tokens and null sequence columns. Null ids and all copies
    of duplicate rows are packed normally. Other columns are dropped, and empty input produces empty output.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "give at least one sequence length; lengths and costs must be positive"
        )
    ship_library()
    max_length = max(costs)
    total_tokens = F.col("total")
    totals_df = lengths_df.select(
        "doc_id", F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total")
    )
    counts_df = reliable_checkpoint(
        totals_df.groupBy("doc_id", "total").agg(F.count("*").alias("copies"))
    )
    num_groups = math.ceil(
        (
            counts_df.agg(
                F.sum(F.col("copies") * F.ceil(total_tokens / max_length))
            ).first()[0]
            or 1
        )
        / group_pieces
    )

    # Salt duplicates with a copy index to spread them across groups. Explode in two steps to keep the arrays small.
    batches_df = counts_df.withColumn(
        "first", _explode_range(0, F.col("copies"), _COPY_BATCH_SIZE)
    )
    copies_df = batches_df.withColumn(
        "copy",
        _explode_range(
            F.col("first"), F.least("copies", F.col("first") + _COPY_BATCH_SIZE)
        ),
    )
    split_df = copies_df.where(total_tokens > 0).withColumn(
        "token_start", _explode_range(0, total_tokens, max_length)
    )
    chunks_df = split_df.select(
        "doc_id",
        "token_start",
        F.least(total_tokens - F.col("token_start"), F.lit(max_length)).alias(
            "n_tokens"
        ),
        F.pmod(F.xxhash64("doc_id", "total", "token_start", "copy"), num_groups).alias(
            "group"
        ),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        sequence_ids, offsets, lengths = map(
            np.array, pack_best_fit_decreasing(group["n_tokens"].to_pylist(), costs)
        )
        sequence_cols = [
            group["group"].to_numpy() << 32 | sequence_ids,
            offsets,
            lengths[sequence_ids],
        ]
        return pa.table([*group.columns[:3], *sequence_cols], column_names)

    null_sequence_cols = [
        F.lit(None).cast("long").alias(f"sequence_{suffix}")
        for suffix in ("id", "offset", "length")
    ]
    empty_docs_df = copies_df.where(total_tokens == 0).select(
        "doc_id",
        total_tokens.alias("token_start"),
        total_tokens.alias("n_tokens"),
        *null_sequence_cols,
    )
    column_names = empty_docs_df.columns
    return (
        chunks_df.groupBy("group")
        .applyInArrow(pack_group, empty_docs_df.schema.toNullable())
        .union(empty_docs_df)
    )
