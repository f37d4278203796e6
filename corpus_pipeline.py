"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, regardless of their names. All stages process text without truncation, accept nulls
in any column, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.llm.decontamination import drop_leaked_documents
from tabfold.llm.jobs import QUALITY_THRESHOLD, pack_texts, read_corpus
from tabfold.llm.near_duplicates import deduplicate_documents
from tabfold.llm.quality import fit_quality_model
from tabfold.llm.secret_scan import redacted
from tabfold.sources.storage import workspace, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a line-level quality model on ``labels`` and keep documents that score at or above the threshold.

    Null, empty and blank texts are dropped, and duplicate rows get the same result. If there are no positive and
    negative examples to train on, all remaining documents are kept.
    """
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(model.score() >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID from each group.

    Texts with no words never match other documents and are kept.
    """
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, ignoring incidental one- or two-word matches.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_leaked_documents(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for those rows. Other rows pass through as is."""
    scanned_df = docs.select(F.struct("*").alias("row"), redacted().alias("clean"))
    redacted_cols = {"text": F.col("clean"), "n_chars": F.length("clean")}
    original_cols = {name: F.col("row")[name] for name in docs.columns}
    return scanned_df.select(
        [
            F.coalesce(redacted_cols.get(name, col), col).alias(name)
            for name, col in original_cols.items()
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and EOS token into sequences, one output row per chunk (see ``pack_documents``).

    Null or empty text produces only the EOS token. Duplicate rows are each packed.
    """
    return pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to a new directory in the shared workspace."""
    output_dir = workspace(spark, None)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
