"""Licence detection by sentence matching (German et al., "A Sentence-Matching Method for Automatic License
Identification", 2010), using only built-in Spark functions.

Each text is split into normalised sentences. Every legal sentence is mapped to the identifiers of the known sentences
it contains, or to ``?`` if there are none. Ordered rules then rewrite identifier sequences into licences. The most
specific rule runs first, so the clauses of one licence are not matched again for a shorter one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_SENTENCE = "?"

# Keywords that mark a sentence as legal text. Multi-word cues match with any separator between their words.
# Every known sentence must contain a cue.
LEGAL_CUES = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "advertising",
    "gpl",
    "commons",
    "cc0",
    "cc by",
)

_NEGATIONS = ("not", "n t", "never", "no longer", "not yet", "formerly", "previously")
_NOTICE_PREFIX = "".join(f"(?<!{negation} )" for negation in _NEGATIONS) + (
    r"(?:licensed|released|distributed|available|published|provided|modify it) under (?:the terms of )?(?:the |an? )?"
)
_GNU_VERSION_PREFIX = (
    r"(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_GPL = rf"{_NOTICE_PREFIX}(?:gnu )?(?:general public license(?: gpl)?|gpl) ?{_GNU_VERSION_PREFIX}"
_LGPL = rf"{_NOTICE_PREFIX}(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl) ?{_GNU_VERSION_PREFIX}"
_AGPL = rf"{_NOTICE_PREFIX}(?:gnu )?(?:affero general public license(?: agpl)?|agpl) ?{_GNU_VERSION_PREFIX}"

# Creative Commons attribution licences: the pattern for each SPDX suffix, and the supported versions.
_CC_TERMS = {
    "": "",
    "-SA": "(?:sa|share ?alike) ",
    "-ND": "(?:nd|no ?deriv[a-z]*) ",
    "-NC": "(?:nc|non ?commercial) ",
    "-NC-SA": "(?:nc|non ?commercial) (?:sa|share ?alike) ",
    "-NC-ND": "(?:nc|non ?commercial) (?:nd|no ?deriv[a-z]*) ",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_CC_NOTICES = {
    f"CC-BY{suffix}-{version}": f"{_NOTICE_PREFIX}(?:cc by|creative commons attribution) {terms}{version.replace('.', ' ')}"
    for suffix, terms in _CC_TERMS.items()
    for version in _CC_VERSIONS
}

# Patterns over normalised text for notices that name a licence explicitly, keyed by SPDX identifier.
_NOTICES = {
    "MIT": rf"{_NOTICE_PREFIX}mit",
    "ISC": rf"{_NOTICE_PREFIX}isc",
    "Apache-2.0": rf"{_NOTICE_PREFIX}apache (?:software )?(?:license )?(?:version |v ?)?2",
    "BSD-3-Clause": rf"{_NOTICE_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD-2-Clause": rf"{_NOTICE_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "MPL-2.0": rf"(?:{_NOTICE_PREFIX}|subject to the terms of the )(?:mozilla public license|mpl) (?:version |v ?)?2",
    "GPL-2.0": rf"{_GPL}2",
    "GPL-3.0": rf"{_GPL}3",
    "LGPL-2.1": rf"{_LGPL}2 1",
    "LGPL-3.0": rf"{_LGPL}3",
    "AGPL-3.0": rf"{_AGPL}3",
    "CC0-1.0": rf"{_NOTICE_PREFIX}(?:cc0|creative commons (?:zero|cc0))",
    "Unlicense": rf"{_NOTICE_PREFIX}unlicense|free and unencumbered software released into the public domain",
    **_CC_NOTICES,
}
_GNU_LICENSES = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")

# Titles at the start of full licence texts.
_TITLES = {
    "Apache-2.0": "apache license version 2 0 january 2004",
    "MPL-2.0": "^mozilla public license version 2 0",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
}

# Captures each licence in an SPDX expression. Applied before normalisation, which would conflate MIT and MIT-0.
_SPDX_ID_PATTERN = r"(?:spdx-licen[cs]e-identifier:|\G(?!^)[ )]+(?:and|or)\b)[ \t(]*([a-z0-9.-]*[a-z0-9]\+?)(?: with [a-z0-9.-]+)?"
# Licences that are recognised only by their SPDX identifier.
_SPDX_ONLY = ("MIT-0", "0BSD", "Zlib", "BSL-1.0", "EPL-2.0")
_GNU_SUFFIXES = {"-only": "", "+": " or_later", "-or-later": " or_later"}
SPDX_SENTENCES = {
    **{name.lower(): f"notice:{name}" for name in (*_NOTICES, *_SPDX_ONLY)},
    **{
        name.lower() + suffix: f"notice:{name}{tag}"
        for name in _GNU_LICENSES
        for suffix, tag in _GNU_SUFFIXES.items()
    },
}

# Patterns by sentence identifier: licence notices, plus distinctive phrases from common licence texts.
SENTENCE_PATTERNS = {
    **{f"notice:{name}": pattern for name, pattern in _NOTICES.items()},
    **{
        f"notice:{name}": f"{_NOTICES[name]}|{title}" for name, title in _TITLES.items()
    },
    "or_later": r"any later version|(?<=[0-9] )or later",
    "copyright": r"copyright (?:c )?[0-9]{4}",
    "rights_reserved": r"all rights reserved",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": r"copyright notice and this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_no_endorsement": r"endorse or promote products derived from this software without specific prior written",
    "as_is": r"software is provided (?:by [a-z0-9 ]{1,80})?as is",
}

# (licence, pattern over sentence identifiers) pairs. Order matters: each rule consumes the identifiers it matches.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        r"bsd_grant bsd_source bsd_binary bsd_advertising bsd_no_endorsement(?: as_is)?",
    ),
    ("BSD-3-Clause", r"bsd_grant bsd_source bsd_binary bsd_no_endorsement(?: as_is)?"),
    ("BSD-2-Clause", r"bsd_grant bsd_source bsd_binary(?: as_is)?"),
    ("MIT", r"mit_grant mit_keep_notice(?: as_is)?"),
    ("ISC", r"isc_grant as_is"),
    *((f"{name}-or-later", f"notice:{name} or_later") for name in _GNU_LICENSES),
    *((f"{name}-only", f"notice:{name}") for name in _GNU_LICENSES),
    *(
        (name, f"notice:{name}")
        for name in (*_NOTICES, *_SPDX_ONLY)
        if name not in _GNU_LICENSES
    ),
    # Next to a licence grant, "all rights reserved" is boilerplate rather than a restriction.
    (
        "LicenseRef-All-Rights-Reserved",
        r"(?<!> )(?<!> copyright )(?<!> \? )rights_reserved(?!(?: [^< ]+){0,8} <)",
    ),
)

# A sentence ends at a blank line, or at terminal punctuation followed by whitespace (except after an abbreviation).
_SENTENCE_END = (
    r"[.!?\n](?:(?<=[.!?])(?<!\b(?:v|ver|inc|ltd|no)\.)\s|(?<=\n)[ \t\r#*/;-]*\n)"
)
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def _has_legal_cue(lower_text: Column, cues: Sequence[str]) -> Column:
    def contains_cue(words: list[str]) -> Column:
        return (
            lower_text.rlike(_WORD_SEPARATOR.join(map(re.escape, words)))
            if words[1:]
            else lower_text.contains(words[0])
        )

    return reduce(or_, (contains_cue(cue.split()) for cue in cues))


def _normalize_sentence(lower_text: Column) -> Column:
    expanded = F.regexp_replace(
        lower_text, r"""\blicen[cs]e["']? *[:=]""", " licensed under "
    )
    words = F.trim(F.regexp_replace(expanded, _WORD_SEPARATOR, " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _match_known_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the identifiers of matching patterns by position. Lists and headers often match several at once."""
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    ]
    return F.sort_array(F.filter(F.array(*matches), lambda entry: entry.place > 0))[
        "name"
    ]


def _match_prose_and_spdx(lower_text: Column, patterns: Mapping[str, str]) -> Column:
    """Return a sentence's identifiers: prose matches first, then licences named in SPDX expressions."""
    spdx_map = F.create_map(
        *(F.lit(text) for entry in SPDX_SENTENCES.items() for text in entry)
    )
    names = F.regexp_extract_all(lower_text, F.lit(_SPDX_ID_PATTERN))
    spdx_matches = F.transform(
        names,
        lambda name: F.coalesce(
            F.try_element_at(spdx_map, name), F.lit(UNKNOWN_SENTENCE)
        ),
    )
    prose = F.array(
        _normalize_sentence(F.regexp_replace(lower_text, _SPDX_ID_PATTERN, " "))
    )
    matches = F.concat(
        F.transform(prose, lambda words: _match_known_sentences(words, patterns))[0],
        spdx_matches,
    )
    return F.regexp_replace(F.array_join(matches, " "), "^$", UNKNOWN_SENTENCE)


def sentence_identifiers(
    text: Column | str = "text",
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    cues: Sequence[str] = LEGAL_CUES,
) -> Column:
    """Return the identifiers of a text's legal sentences, in order, as a space-separated string."""

    def extract_identifiers(lower_text: Column) -> Column:
        legal_sentences = F.filter(
            F.split(lower_text, _SENTENCE_END),
            lambda sentence: _has_legal_cue(sentence, cues),
        )
        identifiers = F.transform(
            legal_sentences, lambda sentence: _match_prose_and_spdx(sentence, patterns)
        )
        return F.when(
            _has_legal_cue(lower_text, cues), F.array_join(identifiers, " ")
        ).otherwise("")

    # Bind the lower-cased text to a lambda variable via a one-element array so it is not recomputed for each cue.
    return F.transform(F.array(F.lower(text)), extract_identifiers)[0]


def match_licenses(
    identifiers: Column, rules: Sequence[tuple[str, str]] = LICENSE_RULES
) -> Column:
    """Apply the rules to a sequence of identifiers and return the distinct licences in order of appearance."""
    for name, pattern in rules:
        identifiers = F.regexp_replace(
            identifiers, rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>"
        )
    return F.array_distinct(F.regexp_extract_all(identifiers, F.lit("<([^>]+)>")))


def strictest_license_terms(licenses: Column) -> Column:
    """Return the strictest licence category: ``reserved``, ``restricted``, ``copyleft``, ``permissive`` or ``none``.

    ``restricted`` licences forbid commercial use or derivative works.
    """
    names = F.array_join(licenses, " ")
    return (
        F.when(names.contains("All-Rights-Reserved"), "reserved")
        .when(names.rlike("-NC-|-ND-"), "restricted")
        .when(names.rlike("GPL-|MPL-|EPL-|-SA-"), "copyleft")
        .when(names != "", "permissive")
        .otherwise("none")
    )


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = LICENSE_RULES,
    cues: Sequence[str] = LEGAL_CUES,
) -> DataFrame:
    """Return ``doc_id, licenses, terms, sentence_ids, n_unknown`` for each input row (``doc_id, text``).

    ``n_unknown`` counts unrecognised legal sentences, which may need manual review. Texts are never truncated, and
    null or empty texts have no licence. Null and duplicate ids pass through unchanged, other columns are dropped, and
    empty input gives empty output. No shuffle is required.
    """
    identified = docs.select(
        "doc_id", sentence_identifiers("text", patterns, cues).alias("identifiers")
    )
    matched = identified.select(
        "doc_id",
        match_licenses(F.col("identifiers"), rules).alias("licenses"),
        F.array_remove(F.split("identifiers", " "), "").alias("sentence_ids"),
    )
    n_unknown = F.size(F.filter("sentence_ids", lambda name: name == UNKNOWN_SENTENCE))
    terms = strictest_license_terms(F.col("licenses"))
    return matched.select(
        "doc_id",
        "licenses",
        terms.alias("terms"),
        "sentence_ids",
        n_unknown.alias("n_unknown"),
    )
