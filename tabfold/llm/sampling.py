"""Deterministic, size-limited training samples that do not depend on the input partitioning."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfold.llm.udfs import clean_text
from tabfold.session import create_local_df
from tabfold.sources.storage import reliable_checkpoint

MAX_LABELS = 500

# Number of sample partitions. Fixed because the sample size does not grow with the corpus.
_SAMPLE_TASKS = 12
# Per-row overhead in characters, so that the character budget also limits the row count.
_ROW_CHARS = 64


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total characters in a training sample. Documents are never truncated."""

    max_documents: int
    max_chars: int


@dataclass(frozen=True)
class Sample:
    """Sampled documents (``rank, label, text``) and the row count per label in the full label table.

    ``rank`` is a hash between 0 and 1 that gives the rows a deterministic pseudorandom order.
    """

    rows: DataFrame
    label_counts: dict


def sample_labelled_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    limits: SampleLimits,
    balanced: bool,
) -> Sample:
    """Draw a stratified sample of the documents with a non-null label in ``labels_df``, joined on non-null ``doc_id``.

    The limits are split equally across labels if ``balanced``, and by label frequency otherwise. Duplicate label rows
    are sampled at most once; a document with two labels is an example of both. Only the selected ids are broadcast, so
    the corpus is scanned once and never shuffled.
    """
    spark = docs_df.sparkSession
    labelled_df = labels_df.select("doc_id", F.col(label_col).alias("label")).dropna()
    label_counts = dict(
        labelled_df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    fractions = {
        label: 1 / len(label_counts) if balanced else count / sum(label_counts.values())
        for label, count in label_counts.items()
    }

    def select_within_budget(budget: int, rows: list, cost_fn) -> list:
        used_budget, selected = Counter(), []
        for row in sorted(rows, key=lambda row: row.rank):
            if used_budget[row.label] + cost_fn(row) <= fractions[row.label] * budget:
                used_budget[row.label] += cost_fn(row)
                selected.append(row)
        return selected

    # Prefilter by a per-label rank threshold that almost certainly keeps the rows needed, so few extras are collected.
    thresholds = [
        (label, (1.25 * fractions[label] * limits.max_documents + 50) / count)
        for label, count in label_counts.items()
    ]
    thresholds_df = create_local_df(
        spark,
        thresholds,
        f"{labelled_df.select('label').schema.toDDL()}, rank_limit double",
    )
    ranked_df = labelled_df.withColumn(
        "rank", F.shiftrightunsigned(F.xxhash64("doc_id", "label"), 11) / 2.0**53
    )
    candidates_df = (
        ranked_df.join(F.broadcast(thresholds_df), "label")
        .where("rank < rank_limit")
        .select(ranked_df.columns)
    )
    selected_rows = select_within_budget(
        limits.max_documents, candidates_df.distinct().collect(), lambda row: 1
    )

    selected_df = F.broadcast(
        create_local_df(spark, selected_rows, ranked_df.schema.toDDL())
    )
    texts_df = docs_df.select("doc_id", clean_text("text").alias("text"))
    sample_df = reliable_checkpoint(
        texts_df.join(selected_df, "doc_id")
        .select("rank", "label", "text")
        .repartition(_SAMPLE_TASKS)
    )
    doc_sizes = (
        sample_df.groupBy("rank", "label")
        .agg(F.sum(F.length("text") + _ROW_CHARS).alias("chars"))
        .collect()
    )
    rows_within_budget = select_within_budget(
        limits.max_chars, doc_sizes, lambda row: row.chars
    )
    if len(rows_within_budget) < len(doc_sizes):
        ranks_df = create_local_df(
            spark, [(row.rank,) for row in rows_within_budget], "rank double"
        )
        sample_df = sample_df.join(F.broadcast(ranks_df), "rank", "left_semi")
    return Sample(sample_df, label_counts)
