"""Trigram inverted indexes and Boolean queries derived from regexes (Cox, "Regular Expression Matching with a
Trigram Index", 2012).

A trigram is three UTF-8 bytes with A-Z lowercased. Queries never produce false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

import numpy as np

from tabfold.llm.arrays import change_mask, distinct, concat_bytes

# A text's index within its segment must fit in one byte.
SEGMENT_TEXTS = 256

# A subpattern with more literal variants than this is treated as matching anything.
_MAX_VARIANTS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    parts: frozenset[TrigramQuery | bytes]


# Query for a pattern with no required trigrams.
MATCH_ALL = TrigramQuery(True, frozenset())


def _and_query(operands: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(operands) - {MATCH_ALL})


def _or_query(operands: Iterable[TrigramQuery]) -> TrigramQuery:
    operands = frozenset(operands)
    return MATCH_ALL if MATCH_ALL in operands else TrigramQuery(False, operands)


def _as_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _or_query(
        _and_query(variant[i : i + 3] for i in range(len(variant) - 2))
        for variant in known
    )


def _analyze_sequence(items: Iterable) -> set[bytes] | TrigramQuery:
    """Return a regex sequence's literal variants if there are few, otherwise a query that every match satisfies."""
    variants, required = {b""}, []
    for result in map(_analyze_item, items):
        if isinstance(result, TrigramQuery):
            required += [_as_query(variants), result]
            variants = {b""}
        elif len(variants) * len(result) > _MAX_VARIANTS:
            required.append(_as_query(variants))
            variants = result
        else:
            variants = {prefix + suffix for prefix in variants for suffix in result}
    return _and_query([*required, _as_query(variants)]) if required else variants


def _analyze_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_VARIANTS
    ):
        return set().union(*branches)
    return _or_query(map(_as_query, branches))


def _analyze_item(item: tuple) -> set[bytes] | TrigramQuery:
    match item:
        case syntax.LITERAL, codepoint:
            return {chr(codepoint).encode().lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_VARIANTS:
            return {
                chr(codepoint).encode().lower() for codepoint in range(low, high + 1)
            }
        case syntax.IN, members:
            return _analyze_alternation([_analyze_item(member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, added_flags, _, subpattern) if (
            not added_flags & re.UNICODE
        ):
            return _analyze_sequence(subpattern)
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _:
            return {b""}
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            0,
            1,
            subpattern,
        ):
            return _analyze_alternation([{b""}, _analyze_sequence(subpattern)])
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            min_repeats,
            _,
            subpattern,
        ):
            return _as_query(_analyze_sequence(list(subpattern) * min(min_repeats, 3)))
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a prefilter query for ``pattern`` under ``re.ASCII``, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(regex_parser.parse(pattern, re.ASCII)))


@dataclass(frozen=True)
class IndexSegment:
    """Inverted index over a batch of texts: ``trigrams[i]`` maps to ``postings[offsets[i] : offsets[i + 1]]``."""

    size: int
    trigrams: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> IndexSegment:
        """Index every trigram of at most ``SEGMENT_TEXTS`` texts."""
        if len(texts) > SEGMENT_TEXTS:
            raise ValueError(f"a segment holds at most {SEGMENT_TEXTS} texts")
        # 0xFF never occurs in UTF-8, so trigrams that cross a text boundary are never queried.
        data, offsets = concat_bytes(
            [*(text.lower() for text in texts), b""], b"\xff\xff\xff"
        )
        entries = np.ndarray(offsets[-2], ">u4", data, strides=(1,)) & np.uint32(
            0xFFFFFF00
        )
        entries |= np.repeat(
            np.arange(len(texts), dtype=np.uint32), np.diff(offsets[:-1])
        )
        entries = distinct(entries)
        trigrams = (entries >> 8).view(np.int32)
        starts = np.flatnonzero(change_mask(trigrams))
        return cls(
            len(texts),
            trigrams[starts],
            np.append(starts, len(entries)),
            entries.astype(np.uint8),
        )

    def candidates(self, query: TrigramQuery | bytes) -> set[int]:
        """Return the indices of texts that satisfy ``query``, using posting list intersections and unions."""
        if isinstance(query, bytes):
            trigram = np.int32(int.from_bytes(query))
            start, end = self.trigrams.searchsorted(np.array([trigram, trigram + 1]))
            return set(self.postings[self.offsets[start] : self.offsets[end]].tolist())
        if query == MATCH_ALL:
            return set(range(self.size))
        return reduce(
            set.intersection if query.needs_all else set.union,
            map(self.candidates, query.parts),
        )
