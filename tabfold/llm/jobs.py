"""Corpus jobs. Each applies one operator to the full ``documents`` or ``embeddings`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.llm.class_model import score_documents
from tabfold.llm.decontamination import LeakSearchConfig, find_leaks
from tabfold.llm.fingerprints import Fingerprinter
from tabfold.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tabfold.llm.language import PieceTrie, fit_language_model
from tabfold.llm.licenses import scan_licenses
from tabfold.llm.near_duplicates import near_duplicate_groups
from tabfold.llm.packing import pack_documents
from tabfold.llm.product_codes import QuantizationConfig, compress_vectors
from tabfold.llm.quality import fit_quality_model
from tabfold.llm.secret_scan import BASE_RULES, secret_spans
from tabfold.llm.shingles import ShingleSimilarity
from tabfold.llm.token_store import token_checksums, write_token_store
from tabfold.llm.tokens import TokenEncoder
from tabfold.llm.toxicity import fit_toxicity_model
from tabfold.llm.vocabularies import resolve_tokenizer_path
from tabfold.llm.word_classes import ClusteringConfig
from tabfold.operators.reshape import with_columns, agg_exprs
from tabfold.operators.skew import Lookup
from tabfold.sources.storage import (
    reliable_checkpoint,
    load_or_compute_value,
    workspace,
)
from tabfold.sources.tables import resolve_path

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents`` (``doc_id, text, ...``), ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(resolve_path(spark, data_dir, f"{table_name}.parquet"))


def held_out(modulus: int, remainder: int) -> Column:
    """Return whether a document is in the holdout set, based on the CRC-32 of its id cast to a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def _apply_threshold(
    docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted``, predicting 1 for scores at or above the threshold."""
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each document's toxicity with a subword model, holding out a quarter of the labels for evaluation."""
    docs = read_corpus(spark, data_dir)
    is_held_out = held_out(4, 2)
    model = fit_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").where(~is_held_out)
    )
    return _apply_threshold(docs, is_held_out, model.score(), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality from its lines, holding out a third of the labels for evaluation."""
    docs = read_corpus(spark, data_dir)
    is_held_out = held_out(3, 1)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~is_held_out)
    )
    return _apply_threshold(docs, is_held_out, model.score(), threshold)


def language_predictions(
    spark: SparkSession, data_dir: str, vocabulary: str = LANGUAGE_VOCABULARY
) -> DataFrame:
    """Predict each document's language from its text, holding out a third of the documents for evaluation."""
    docs = read_corpus(spark, data_dir)
    is_held_out = held_out(3, 1)
    model = fit_language_model(
        docs.where(~is_held_out), PieceTrie.read(resolve_tokenizer_path(vocabulary))
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict().alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.language AS lang_pred", "best.score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, reporting counts and a digest for the three base kinds and spans for all kinds."""
    findings = read_corpus(spark, data_dir).select(
        "doc_id", secret_spans().alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document and their most restrictive terms."""
    return scan_licenses(read_corpus(spark, data_dir))


def benchmark_leaks(
    spark: SparkSession, data_dir: str, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Find exact and near-exact matches of benchmark items in each document, along with their positions."""
    return find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), search
    )


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    similarity: ShingleSimilarity = ShingleSimilarity(),
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return near_duplicate_groups(read_corpus(spark, data_dir), similarity)


def document_fingerprints(
    spark: SparkSession, data_dir: str, ranks_dir: str | None = None
) -> DataFrame:
    """Compute a similarity digest for each document, so documents can be compared without their text.

    Digests from two corpora are only comparable if both runs share a ``ranks_dir``; the first run saves its ranks there.
    """
    docs = read_corpus(spark, data_dir)
    ranks = load_or_compute_value(
        spark,
        f"{workspace(spark, ranks_dir)}/ranks",
        lambda: Fingerprinter.fit(docs).ranks,
    )
    return docs.select(
        "doc_id", Fingerprinter(tuple(ranks)).fingerprint().alias("fingerprint")
    )


def pack_texts(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Pack documents into sequences by token count, counting the same token ids that ``token_files`` writes."""
    encoder = TokenEncoder.load(
        docs.sparkSession, resolve_tokenizer_path(tokenizer), END_ID
    )
    return pack_documents(docs.select("doc_id", encoder.count().alias("n_tokens")))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Plan how to pack every token of every document into training sequences of several lengths with little padding."""
    return pack_texts(read_corpus(spark, data_dir), tokenizer)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
    end_id: int = END_ID,
) -> DataFrame:
    """Write each document's token ids to ``tokens``, then read back their location, length and CRC-32 checksum."""
    path = f"{workspace(spark, output_dir)}/tokens"
    write_token_store(
        read_corpus(spark, data_dir),
        path,
        TokenEncoder.load(spark, resolve_tokenizer_path(tokenizer), end_id),
    )
    return token_checksums(spark, path)


def perplexity_scores(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Score each document with a class-based bigram model, holding out a seventh of the documents for evaluation."""
    return score_documents(read_corpus(spark, data_dir), held_out(7, 2), clustering)


def hard_negative_triplets(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 100,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine positives and their hard negatives for each embedding whose id is a multiple of ``anchor_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        embeddings, embeddings.where(F.col("vec_id") % anchor_every == 0), mining
    )


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    codebook_file: str | None = None,
    compression: QuantizationConfig = QuantizationConfig(),
) -> DataFrame:
    """Product-quantize each embedding to one byte per subvector, and report the squared error per row and per label.

    Codes are hex-encoded. If ``codebook_file`` is given, the codebooks needed to decode them are written there.
    """
    encoded, codebooks = compress_vectors(
        read_corpus(spark, data_dir, "embeddings"), compression
    )
    if codebook_file:
        codebooks.save(spark, codebook_file)
    encoded = reliable_checkpoint(
        with_columns(encoded, {"label": "to_json(array(label))"})
    )
    label_errors = Lookup.of(
        agg_exprs(encoded.groupBy("label"), {"label_error": "sum(error)"})
    )
    return label_errors.attach_to(encoded, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256}' AS codebooks_sha256",
    )


JOBS = (
    quality_scores,
    toxicity_scores,
    language_predictions,
    near_duplicate_components,
    document_fingerprints,
    benchmark_leaks,
    secret_report,
    license_report,
    token_files,
    packed_sequences,
    perplexity_scores,
    hard_negative_triplets,
    vector_codes,
)
