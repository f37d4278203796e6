"""Tests for the corpus jobs on the supplied tables and for the pipeline on a small corpus with known defects."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabfold import cli
from tabfold.llm import jobs
from tabfold.session import create_local_df
from tests.brute_force import auc, read
from tests.llm.corpus import documents, generate_prose, count_python_passes
from tests.llm.test_tokens import encode_texts


@pytest.mark.parametrize(
    ("job", "label", "modulus", "remainder", "threshold", "least_auc"),
    [
        (jobs.toxicity_scores, "toxic", 4, 2, 0.3, 0.98),
        (jobs.quality_scores, "quality", 3, 1, 0.5, 0.995),
    ],
)
def test_scores_meet_min_auc_on_holdout_set(
    spark, job, label, modulus, remainder, threshold, least_auc
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = job(spark, data_dir).toPandas()
    assert len(rows) == 10_000 and list(rows.predicted) == list(rows.score >= threshold)
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % modulus == remainder
        for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out].merge(read(data_dir, "labels"))
    assert (
        auc(held_out.score, held_out[label]) > least_auc
        and rows.score.between(0, 1).all()
    )


def test_language_predictions_are_accurate_on_holdout_set(spark, data_dir):
    rows = (
        jobs.language_predictions(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(read(data_dir, "documents"))
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.98


def test_token_checksums_match_tokenizer(spark, data_dir):
    rows = jobs.token_files(spark, data_dir).toPandas().sort_values("doc_id")
    expected = encode_texts(
        jobs.TOKENIZER, read(data_dir, "documents").sort_values("doc_id").text
    )
    assert list(rows.ids_crc32) == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected
    ]
    assert list(rows.start + rows.n_tokens) == list(np.cumsum(list(map(len, expected))))


def test_secret_report_runs_from_cli(spark, tmp_path):
    # The credentials are fake.
    docs = documents(spark, [(1, f"token={'a' * 32} xoxb-0000000000"), (2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    arguments = [
        "secret_report",
        "--data-dir",
        str(tmp_path),
        "--result",
        f"{tmp_path}/report",
    ]
    cli.main(arguments, {job.__name__: job for job in jobs.JOBS})
    assert sorted(spark.read.parquet(f"{tmp_path}/report").collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(b"assign:0:38,hex:6:38").hexdigest(),
            "assign:0:38,hex:6:38,slack_token:39:54",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write 60 clean documents, 20 low-quality ones and, from ID 100 on, a synthetic case for each stage."""
    rng = random.Random(0)
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_text = generate_prose(rng, 2)
    clean_texts = [generate_prose(rng, 8) for _ in range(60)]
    rows = list(
        enumerate(
            clean_texts
            + [generate_prose(rng).upper().replace(" ", "$$$ ") for _ in range(20)]
        )
    )
    rows += [
        (100, clean_texts[0]),
        (101, f"Indeed. {clean_texts[1]}"),
        rows[2],
        (102, f"{generate_prose(rng)} {benchmark_text}"),
        (103, None),
    ]
    rows += [
        (104, f"{generate_prose(rng)} password=made-up-one {generate_prose(rng)}"),
        (None, generate_prose(rng, 1000)),
        (105, ""),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels = create_local_df(
        spark, [(i, int(i < 60)) for i in range(80)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{output_dir}/labels.parquet")
    create_local_df(
        spark, [(0, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return output_dir


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "workspace", lambda *_: str(tmp_path))
    packed_df, input_df, dropped_ids = (
        corpus_pipeline.run(spark, corpus_dir),
        jobs.read_corpus(spark, corpus_dir),
        [],
    )
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert output_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(row.doc_id for row in input_df.exceptAll(output_df).collect())
        )
        input_df = output_df
    assert dropped_ids == [[*range(60, 80), 103, 105], [2, 100, 101], [102], [104]]
    [redacted_row] = input_df.where("doc_id = 104").collect()
    assert " [SECRET] " in redacted_row.text and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert {row.doc_id for row in packed_df.collect()} == {*range(60), 104, None}
    assert (
        count_python_passes(corpus_pipeline.redact_secrets(spark, input_df, corpus_dir))
        == 1
    )


def test_redaction_and_packing_handle_null_empty_and_duplicate_texts(spark, corpus_dir):
    # The credential is fake.
    docs = documents(spark, [(1, None), (2, ""), *[(3, "token=made-up-one")] * 2])
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, corpus_dir)
    assert sorted(row[:2] for row in redacted_df.collect()) == [
        (1, None),
        (2, ""),
        *[(3, "[SECRET]")] * 2,
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert sorted(row.doc_id for row in packed_df.collect()) == [1, 2, 3, 3]


def test_score_equal_to_threshold_predicts_positive(spark):
    [row] = jobs._apply_threshold(
        documents(spark, [(1, "")]), F.lit(False), F.lit(0.3), 0.3
    ).collect()
    assert row.predicted == 1


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus_dir).collect() == []
