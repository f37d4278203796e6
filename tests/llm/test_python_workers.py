"""Check that each Jaccard join task uses a single Python worker rather than chained workers."""

from tabfold.llm import neighbourhoods
from tabfold.llm.shingles import ShingleSimilarity


def test_deduplication_and_prefix_blocking_share_one_python_worker(spark, capsys):
    # Synthetic texts: three exact duplicates, a near duplicate of them, and two copies of an unrelated text.
    base_text, unrelated_text = (
        " ".join(f"{prefix}{i}" for i in range(60)) for prefix in ("a", "b")
    )
    texts = [
        base_text,
        base_text,
        base_text,
        f"{base_text} end",
        unrelated_text,
        unrelated_text,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prefixes_df = neighbourhoods.build_shingle_prefixes(docs, ShingleSimilarity())
    candidates_df = neighbourhoods._block_by_rare_shingles(
        neighbourhoods._drop_exact_duplicates(prefixes_df)[1], 100
    )
    candidates_df.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    candidate_ids = sorted(
        row.doc_id
        for row in prefixes_df.join(candidates_df, "row", "left_semi").collect()
    )
    assert len(candidate_ids) == 2 and candidate_ids[1] == 3
