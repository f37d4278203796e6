"""Small synthetic test corpora, generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tabfold.session import create_local_df

SYLLABLES = "ba ko mi tu ren sal dor pe li an os wen gri fu ta".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "rank",
    "label",
    "score",
    "row",
    "key",
    "digest",
    "region",
    "node",
    "clean",
    "n_tokens",
    "group",
    "shard",
)


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random, num_lines: int = 4, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate text with one random sentence per line."""
    sentences = (words(rng, rng.randint(8, 30), syllables) for _ in range(num_lines))
    return "\n".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that collide with the operators' internal names."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def count_python_passes(df: DataFrame) -> int:
    """Count the Python UDF evaluations (``ArrowEvalPython`` nodes) in the optimized plan."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")


def run_corpus_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the embeddings in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()
