"""Scan texts for credentials using a trigram inverted index.

Each rule's regex is converted to a Boolean trigram query. Posting lists are intersected to find candidate texts, and
the regex runs only on those; a rule with no required trigrams runs on every text. The index is partitioned by document
into segments co-located with their texts, so scanning needs no shuffle. It can be persisted to run new rules later.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfold.llm.arrays import list_array
from tabfold.llm.trigrams import (
    SEGMENT_TEXTS,
    TrigramQuery,
    IndexSegment,
    build_trigram_query,
)
from tabfold.llm.udfs import (
    iter_chunk_slices,
    clean_text,
    map_texts,
    ship_library,
    to_utf8_bytes,
)

_SEGMENT_BYTES = 1 << 20
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds the leftmost, non-overlapping matches of ``pattern`` under ``re.ASCII``.

    Matches whose capture group ``value_group`` is shorter than ``min_length`` are discarded but still consume input.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0

    @cached_property
    def query(self) -> TrigramQuery:
        """The trigram query that any matching text must satisfy."""
        return build_trigram_query(self.pattern)

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the kind, start and exclusive end of each full match. Offsets are in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if (
                match.end(self.value_group) - match.start(self.value_group)
                >= self.min_length
            ):
                yield self.kind, *match.span()


# Assignments to credential-like names, AWS access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
_KEY_LINE = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Separators between the lines of a private key in a plain file, JSON, a comment or source code.
_KEY_BREAK = r"""(?:[\s"',#>*]|\\+[nrt]|[+/]{1,2}\s|\\\s)"""
# If the END line is missing, match the headers, the long base64 lines that follow, and an optional short final line.
_KEY_BODY = (
    rf"(?:{_KEY_BREAK}*+(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]*+|(?:[A-Za-z0-9+/=]|\\/){{16,}}+))*+"
    rf"""(?:{_KEY_BREAK}*+[A-Za-z0-9+/=]++(?=[\r\n\\"']|\.\.\.|\Z))?"""
)
# Rules for other credentials with publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LINE}(?:(?s:(?!-----BEGIN ).)*?-----END {_KEY_LINE}|{_KEY_BODY})",
    ),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule(
        "url_password",
        r"\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s:/@]{1,64}:[^\s/@]{3,128}@",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def _iter_segments(texts: pa.Array) -> Iterator[tuple[slice, IndexSegment]]:
    for chunk in iter_chunk_slices(texts, _SEGMENT_BYTES):
        for start in range(chunk.start, chunk.stop, SEGMENT_TEXTS):
            row_slice = slice(start, min(start + SEGMENT_TEXTS, chunk.stop))
            yield row_slice, IndexSegment.of(to_utf8_bytes(texts[row_slice]))


def _search_segment(
    segment: IndexSegment, texts: pa.Array, rules: Sequence[Rule]
) -> list[list[Span]]:
    spans_by_text = [[] for _ in range(segment.size)]
    for rule in rules:
        for text_idx in segment.candidates(rule.query):
            spans_by_text[text_idx] += rule.spans(texts[text_idx].as_py())
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def _scan(texts: pa.Array, rules: Sequence[Rule]) -> list[list[Span]]:
    return [
        spans
        for row_slice, segment in _iter_segments(texts)
        for spans in _search_segment(segment, texts[row_slice], rules)
    ]


def secret_spans(text: Column | str = "text", rules: Sequence[Rule] = RULES) -> Column:
    """Return ``kind, start, end`` for every secret in the full text, sorted by start offset and then by rule order.

    Spans of different kinds may overlap. Null or empty text has no spans. Only the text column is read, so duplicate
    rows get the same spans and empty input produces empty output.
    """
    return map_texts(
        text, lambda texts: _scan(texts, rules), _SPANS_SCHEMA, _SEGMENT_BYTES
    )


def redacted(
    text: Column | str = "text",
    rules: Sequence[Rule] = RULES,
    placeholder: str = "[SECRET]",
) -> Column:
    """Replace each secret with ``placeholder``, merging overlapping spans. Return null if the text has no secrets.

    The full text is scanned regardless of length. Null or empty text yields null, and duplicates get the same result.
    """

    def replace_spans(text: str, spans: list[Span]) -> str:
        fragments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                fragments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*fragments, text[cursor:]])

    def redact(texts: pa.Array) -> list[str | None]:
        return [
            replace_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, _scan(texts, rules))
        ]

    return map_texts(text, redact, "string", _SEGMENT_BYTES)


def build_index(docs_df: DataFrame) -> DataFrame:
    """Build a persistable index of documents (``doc_id, text``), where each row holds one segment and its texts.

    All rows are indexed, even with null or duplicate ids. Null text is treated as empty, and other columns are dropped.
    """
    ship_library()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, segment in _iter_segments(batch["text"]):
                arrays = [
                    batch["doc_id"][row_slice],
                    batch["text"][row_slice],
                    segment.trigrams,
                    segment.offsets,
                ]
                columns = [
                    list_array(values, np.array([0, len(values)])) for values in arrays
                ]
                yield pa.record_batch(
                    [*columns, pa.array([segment.postings.tobytes()])], schema.names
                )

    schema = StructType.fromDDL(
        f"doc_ids array<{docs_df.schema['doc_id'].dataType.simpleString()}>, texts array<string>, "
        "trigrams array<int>, offsets array<bigint>, postings binary"
    )
    return docs_df.select("doc_id", clean_text("text").alias("text")).mapInArrow(
        index_partition, schema
    )


def search_index(index_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id, spans`` for the indexed documents that contain a secret. Spans match ``secret_spans``."""
    ship_library()
    schema = StructType.fromDDL(
        f"doc_id {index_df.schema['doc_ids'].dataType.elementType.simpleString()}, spans {_SPANS_SCHEMA}"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts, trigrams, offsets, postings in zip(*batch.columns):
                arrays = trigrams.values.to_numpy(), offsets.values.to_numpy()
                segment = IndexSegment(
                    len(doc_ids), *arrays, np.frombuffer(postings.as_buffer(), np.uint8)
                )
                doc_spans = zip(
                    doc_ids.as_py(), _search_segment(segment, texts.values, rules)
                )
                rows = [
                    {"doc_id": doc_id, "spans": spans}
                    for doc_id, spans in doc_spans
                    if spans
                ]
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return index_df.select(
        "doc_ids", "texts", "trigrams", "offsets", "postings"
    ).mapInArrow(search_partition, schema)
