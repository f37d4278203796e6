"""Score texts with a class-based bigram model (Brown et al., "Class-Based n-gram Models of Natural Language", 1992).

A token's probability is P(class | previous class) * P(token | class). Class transitions fit in one small matrix. The
vocabulary remains a DataFrame: its most frequent words are broadcast and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfold.functions.literals import literal
from tabfold.llm.arrays import change_mask, concat_bytes, list_array, lengths_to_offsets
from tabfold.llm.udfs import iter_chunk_slices, clean_text, ship_library
from tabfold.llm.word_classes import (
    END_CLASS,
    NO_CLASS,
    TEXT_CHUNK_BYTES,
    ClusteringConfig,
    classify_words,
    tokenize_texts,
)
from tabfold.operators.reshape import agg_exprs, disable_broadcast
from tabfold.operators.skew import find_hot_keys, salted_join
from tabfold.sources.storage import (
    reliable_checkpoint,
    find_completed_output,
    read_json,
    write_json,
    write_once,
)

# Absolute discount subtracted from every word count. The freed mass in each class goes to out-of-vocabulary words.
DISCOUNT = 0.75

# Maximum number of words to broadcast, at 17 bytes each. Affects performance only, never the result.
_BROADCAST_WORDS = 1 << 19

# Terms summed over a text's in-vocabulary tokens, computed from each token's training count.
_SUM_EXPRS = {
    "n_known": "1D",
    "log_added": "log10(occurrences + 1)",
    "log_discounted": f"log10(occurrences - {DISCOUNT}D)",
}


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _get_most_frequent_words(vocabulary: DataFrame) -> pa.Table:
    """Collect the top frequency buckets that fit the broadcast limit. Unlike a sort, this shuffles no other words."""
    bucket = F.expr("int(4 * log2(occurrences))")
    histogram = sorted(vocabulary.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total <= _BROADCAST_WORDS
    ]
    return vocabulary.where(bucket >= min(top_buckets, default=math.inf)).toArrow()


def _tag_common_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``carried, tags`` and the sums for broadcast words only; ``rare`` lists other words and their positions."""
    top_words = _get_most_frequent_words(vocabulary)
    # Append a sentinel entry for all words that are not broadcast.
    classes = np.append(top_words["word_class"].to_numpy(), NO_CLASS).astype(np.uint8)
    lookup = (
        pd.Index(top_words["word"].to_numpy()),
        np.append(top_words["occurrences"].to_numpy(), 0),
        classes,
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(lookup)

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, classes = lookup_bc.value
        terms = [
            (counts > 0) * 1.0,
            np.log10(counts + 1),
            np.log10(np.where(counts, counts - DISCOUNT, 1)),
        ]
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], TEXT_CHUNK_BYTES):
                tokens, offsets = tokenize_texts(batch["text"][chunk])
                indices = words.get_indexer(tokens)
                sums = {
                    name: np.add.reduceat(term[indices], offsets[:-1])
                    for name, term in zip(_SUM_EXPRS, terms)
                }
                tags = _to_binary_array(classes[indices], offsets)
                rare = _group_token_positions(tokens, offsets, indices < 0)
                yield pa.record_batch(
                    {
                        "carried": batch["carried"][chunk],
                        "tags": tags,
                        **sums,
                        "rare": rare,
                    }
                )

    sums_ddl = ", ".join(f"{name} double" for name in _SUM_EXPRS)
    rare_ddl = "array<struct<word: bigint, places: array<int>>>"
    return docs.mapInArrow(
        tag_batches,
        f"{docs.select('carried').schema.toDDL()}, tags binary, {sums_ddl}, rare {rare_ddl}",
    )


def _group_token_positions(
    tokens: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """For each text, return the distinct tokens selected by ``mask`` and their positions within the text."""
    positions = np.flatnonzero(mask)
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    positions = positions[np.lexsort((tokens[positions], text_ids))]
    starts = np.flatnonzero(change_mask(tokens[positions]) | change_mask(text_ids))
    position_lists = list_array(
        (positions - offsets[text_ids]).astype(np.int32),
        np.append(starts, len(positions)),
    )
    entries = pa.StructArray.from_arrays(
        [pa.array(tokens[positions[starts]]), position_lists], ["word", "places"]
    )
    return list_array(
        entries,
        lengths_to_offsets(np.bincount(text_ids[starts], minlength=len(offsets) - 1)),
    )


def _apply_tag_patches(tags: pa.Array, patches: pa.Array) -> pa.Array:
    """Return ``tags`` with ``patches`` applied. Each patch is encoded as ``256 * position + class``."""
    data, offsets = concat_bytes(tags.to_pylist())
    positions, classes = np.divmod(patches.flatten().to_numpy(), 256)
    data = data.copy()
    data[
        np.repeat(offsets[:-1], patches.value_lengths().fill_null(0).to_numpy())
        + positions
    ] = classes
    return _to_binary_array(data, offsets)


def tag_texts(
    docs: DataFrame, vocabulary: DataFrame, *carried: Column | str
) -> DataFrame:
    """Return each row's ``carried`` columns as a struct, ``tags`` (one class byte per token) and ``_SUM_EXPRS`` sums.

    The raw texts are never shuffled. Only their rare words, deduplicated per text, are joined with the vocabulary.
    Words that appear in very many texts are salted to avoid skew.
    """
    ship_library()
    texts = docs.select(
        F.struct(*carried).alias("carried"), clean_text("text").alias("text")
    )
    partial = reliable_checkpoint(
        _tag_common_words(texts, vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare = partial.selectExpr("row", "inline(rare)")
    matched = salted_join(
        rare,
        vocabulary.hint("shuffle_hash"),
        ["word"],
        "inner",
        find_hot_keys(rare, ["word"]),
    )
    patches_expr = (
        "flatten(collect_list(transform(places, place -> 256L * place + word_class)))"
    )
    rare_sum_exprs = {
        f"more_{name}": f"sum(size(places) * {term})"
        for name, term in _SUM_EXPRS.items()
    }
    rare_updates = agg_exprs(
        matched.repartition("row").groupBy("row"),
        {"patches": patches_expr, **rare_sum_exprs},
    )
    return (
        partial.drop("rare")
        .join(disable_broadcast(rare_updates), "row", "left")
        .select(
            "carried",
            F.arrow_udf(_apply_tag_patches, "binary")("tags", "patches").alias("tags"),
            *(
                F.expr(f"{name} + coalesce(more_{name}, 0) AS {name}")
                for name in _SUM_EXPRS
            ),
        )
    )


def _transition_indices(tags: pa.Array, n_states: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's flat transition matrix index and the text offsets. Texts start from ``END_CLASS``."""
    classes, offsets = concat_bytes(tags.to_pylist())
    prev_classes = np.roll(classes, 1).astype(np.int32)
    prev_classes[offsets[:-1]] = END_CLASS
    return prev_classes * n_states + classes, offsets


def _count_transitions(tagged: DataFrame, n_states: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_states * n_states, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["tags"], TEXT_CHUNK_BYTES):
                counts += np.bincount(
                    _transition_indices(batch["tags"][chunk], n_states)[0],
                    minlength=len(counts),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "steps": counts[counts > 0]}
        )

    totals = (
        tagged.select("tags")
        .mapInArrow(count_partition, "cell bigint, steps bigint")
        .groupBy("cell")
        .sum("steps")
    )
    indices, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(indices, counts, n_states * n_states).reshape(n_states, n_states)


@dataclass(frozen=True)
class ClassModel:
    """A class bigram model: the ``classify_words`` vocabulary, transition counts and distinct word counts per class."""

    vocabulary: DataFrame
    transitions: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, tagged: DataFrame, n_states: int) -> ClassModel:
        """Build a model from a vocabulary and the class transitions in its tagged training texts."""
        sizes = dict(vocabulary.groupBy("word_class").count().collect())
        return cls(
            vocabulary,
            _count_transitions(tagged, n_states),
            np.array([sizes.get(i, 0) for i in range(n_states)]),
        )

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet and the class counts as JSON, unless a complete copy already exists."""
        spark = self.vocabulary.sparkSession
        counts = {
            "transitions": self.transitions.tolist(),
            "members": self.members.tolist(),
        }

        def write_model(model_dir: str) -> None:
            self.vocabulary.write.parquet(f"{model_dir}/vocabulary")
            write_json(spark, f"{model_dir}/classes.json", counts)

        write_once(spark, path, write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        """Load a saved model to score other corpora on the same scale. Raise if it is missing or incomplete."""
        if (model_dir := find_completed_output(spark, path)) is None:
            raise FileNotFoundError(f"there is no finished model in {path}")
        counts = {
            name: np.array(values)
            for name, values in read_json(spark, f"{model_dir}/classes.json").items()
        }
        return cls(spark.read.parquet(f"{model_dir}/vocabulary"), **counts)

    def step_scores(self) -> np.ndarray:
        """Return a token's log10 probability minus log10 of its discounted count, indexed by (previous class, class).

        Transitions are interpolated with the class unigram distribution using Witten-Bell smoothing. An unknown word
        can come from any class, using that class's discounted mass. Transitions out of an unknown word are those of a
        uniformly random vocabulary word.
        """
        token_counts = self.transitions.sum(axis=0)
        if not token_counts.any():
            return np.zeros_like(self.transitions)
        n_successors = np.maximum(np.count_nonzero(self.transitions, axis=1), 1)[
            :, None
        ]
        probs = self.transitions + n_successors * token_counts / token_counts.sum()
        probs /= probs.sum(axis=1, keepdims=True)
        probs[NO_CLASS] = self.members @ probs / self.members.sum()
        probs /= np.maximum(token_counts, 1)
        probs[:, NO_CLASS] = probs @ (DISCOUNT * self.members)
        return np.log10(np.where(probs > 0, probs, 1))

    def score_tagged(self, tagged: DataFrame) -> DataFrame:
        """Score tagged texts, returning their ``carried`` columns and the metrics described in ``score_documents``."""
        scores = self.step_scores()
        train_tokens = int(self.transitions.sum())

        def sum_scores(tags: pa.Array) -> pa.Array:
            steps = (
                _transition_indices(tags[chunk], len(scores))
                for chunk in iter_chunk_slices(tags, TEXT_CHUNK_BYTES)
            )
            sums = [
                np.add.reduceat(scores.take(indices), offsets[:-1])
                for indices, offsets in steps
            ]
            return pa.array(np.concatenate(sums))

        log_normalizer = literal(math.log10(train_tokens + self.members.sum() + 1))
        return tagged.withColumn(
            "score", F.arrow_udf(sum_scores, "double")("tags") + F.col("log_discounted")
        ).selectExpr(
            "carried.*",
            "bigint(length(tags)) AS n_tokens",
            "bigint(n_known) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"log_added - length(tags) * {log_normalizer} AS base_score",
            "score",
            "pow(10, -score / length(tags)) AS perplexity",
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents (``doc_id, text``) with the same metrics as ``score_documents``."""
        return self.score_tagged(tag_texts(docs, self.vocabulary, "doc_id"))


def fit_class_model(
    docs: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> ClassModel:
    """Fit a model on the full ``text`` of every row."""
    vocabulary = classify_words(docs, config)
    return ClassModel.of(
        vocabulary, tag_texts(docs, vocabulary, F.lit(0)), config.states
    )


def score_documents(
    docs: DataFrame, held_out: Column, config: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Train on the documents (``doc_id, text``) where ``held_out`` is false or null, then score all documents.

    Each output row has ``doc_id``, ``held_out``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens), the text's log10 probability under an add-one unigram model
    (``base_score``) and under the class model (``score``), and its per-token ``perplexity``. All unknown words are
    treated as the same word.

    Texts are never truncated. A null or empty text contains only the end token. Null ids are preserved, and duplicate
    rows are each trained on and scored. Frequency ties are broken by word hash, and a word that fits two classes
    equally well keeps its current class or takes the lower one. With no training rows, every token is unknown and both
    scores are 0. Other columns are ignored, and empty input returns no rows.
    """
    flagged = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    vocabulary = classify_words(flagged.where("NOT held_out"), config)
    tagged = reliable_checkpoint(tag_texts(flagged, vocabulary, "doc_id", "held_out"))
    return ClassModel.of(
        vocabulary, tagged.where("NOT carried.held_out"), config.states
    ).score_tagged(tagged)
