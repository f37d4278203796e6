"""Tests for the secret and license scans. All credentials here are fake and grant no access."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabfold.llm.licenses import scan_licenses
from tabfold.llm.secret_scan import (
    RULES,
    Rule,
    build_index,
    redacted,
    search_index,
    secret_spans,
)
from tabfold.llm.trigrams import MATCH_ALL, IndexSegment, build_trigram_query
from tests.llm.corpus import documents

REGEX_ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "é",
        "abB",
        "bab",
        "[ab]",
        "[^a]",
        ".",
        r"\b",
        "(?i:B)",
        "(?=ab)",
        "(?!b)",
    ]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{2,4}"])
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(REGEX_PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aabbBé ", k=rng.randrange(12))) for _ in range(256)]
    candidates = IndexSegment.of([text.encode() for text in texts]).candidates(
        build_trigram_query(pattern)
    )
    assert {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= candidates


def test_only_rules_without_required_trigrams_need_full_scan():
    segment = IndexSegment.of(
        [b"plain words", b"my API_Key", b"pass, sword", b"", b"AKIA"]
    )
    candidates = {rule.kind: segment.candidates(rule.query) for rule in RULES}
    assert [rule.kind for rule in RULES if rule.query == MATCH_ALL] == ["hex"]
    assert {kind: indices for kind, indices in candidates.items() if indices} == {
        "assign": {1},
        "access": {4},
        "hex": set(range(5)),
    }


SECRET_CASES = {
    f'é😀 Token": "{"ab" * 16}"': [("assign", 3, 44), ("hex", 12, 44)],
    "secret=token=1 passwd: short": [],
    "ſecret=12345678": [],
    f"AKIA{'Z' * 11} AKIA{'Z' * 12}": [("access", 16, 32)],
    f"{'0' * 31} {'0' * 70}": [("hex", 32, 102)],
    f"ghp_{'X' * 36} mysql://user:madeup@host": [
        ("github_token", 0, 40),
        ("url_password", 41, 61),
    ],
    "-----BEGIN EC PRIVATE KEY-----\nmadeup\n-----END EC PRIVATE KEY-----": [
        ("private_key", 0, 66)
    ],
    "word " * 400_000 + "apikey=made-up-1": [("assign", 2_000_000, 2_000_016)],
    "": [],
    None: [],
}


def test_spans_use_code_point_offsets_and_skip_short_values(spark):
    texts = [*SECRET_CASES, *["apikey=made-up-1", "clean"] * 300]
    results = (
        documents(spark, enumerate(texts)).select("doc_id", secret_spans()).collect()
    )
    assert [spans for _, spans in sorted(results)] == [
        *SECRET_CASES.values(),
        *[[("assign", 0, 16)], []] * 300,
    ]
    assert documents(spark, []).select(secret_spans()).collect() == []


def test_overlapping_secrets_merge_into_one_placeholder(spark):
    docs = documents(
        spark, enumerate([f"a token={'ab' * 16}X b {'c' * 32}", "clean", None])
    )
    assert dict(docs.select("doc_id", redacted()).collect()) == {
        0: "a [SECRET] b [SECRET]",
        1: None,
        2: None,
    }


def test_private_keys_are_fully_redacted(spark):
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    body = ["Made/Up+" * 8, "Made/Up+" * 8, "Up=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    layouts = product(
        ("\n", "\r\n", "\\n", '\\n" +\n  "', "\n# "),
        (body, headers + body),
        ([end], []),
    )
    texts = [
        f'key: "{separator.join([begin, *lines, *footer])}" and more words'
        for separator, lines, footer in layouts
    ]
    redacted_rows = (
        documents(spark, enumerate(texts)).select(redacted()).distinct().collect()
    )
    assert redacted_rows == [('key: "[SECRET]" and more words',)]


def test_base_rule_spans_match_brute_force_scan(spark):
    rng = random.Random(0)
    patterns = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    parts = ["Token", "passwd", "API_KEY", "secret=", ": ", "=", '"', " ", "é😀"]
    parts += ["AKIA", "Z9" * 3, "0a" * 8, "1" * 16]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(900)]

    def reference_scan(text):
        for kind, (pattern, group, min_length) in patterns.items():
            yield from (
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            )

    expected = [
        sorted(reference_scan(text), key=lambda span: span[1]) for text in texts
    ]
    assert {kind for spans in expected for kind, _, _ in spans} == set(patterns)
    spans_df = documents(spark, enumerate(texts)).select("doc_id", secret_spans())
    assert sorted(spans_df.collect()) == list(enumerate(expected))


def test_persisted_index_supports_new_rules(spark, tmp_path):
    rows = [*enumerate(SECRET_CASES), (None, "ticket-1234"), (None, "ticket-1234")]
    build_index(documents(spark, rows)).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert dict(search_index(index).collect()) == {
        i: spans for i, spans in enumerate(SECRET_CASES.values()) if spans
    }
    assert (
        search_index(index, [Rule("ticket", r"ticket-\d+")]).collect()
        == [(None, [("ticket", 0, 11)])] * 2
    )


BSD_CLAUSES = [
    "Copyright (c) 2001 Nobody Inc. All rights reserved.\n"
    " * Redistribution and use in source and binary forms, with or\n"
    " * without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n * copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software without specific prior written "
    "permission.",
]
LICENSE_CASES = {
    "\n * ".join(BSD_CLAUSES): (["BSD-3-Clause"], "permissive"),
    "\n * ".join(BSD_CLAUSES[:3]): (["BSD-2-Clause"], "permissive"),
    " ".join([BSD_CLAUSES[0], BSD_CLAUSES[2], BSD_CLAUSES[1]]): (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation; either version 2 of the License, or (at your option) any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Licensed under GPLv2 or later.": (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: LGPL-2.1-only": (["LGPL-2.1-only"], "copyleft"),
    "This is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE. Licensed under CC BY-NC-SA 4.0.": (
        ["MIT", "CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "Some words. " * 100_000
    + "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "Copyright 2020 Nobody. All rights reserved.\nLicensed under the Apache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "License: MIT\n\nCopyright (c) 2020 Nobody. All rights reserved.": (
        ["MIT"],
        "permissive",
    ),
    "# SPDX-License-Identifier: MIT AND GPL-3.0-only\nimport os": (
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT-0 */": (
        ["GPL-2.0-or-later", "MIT-0"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT-CMU": ([], "none"),
    "  GNU LESSER GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007": (
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    "It is no longer licensed under the MIT License. All rights reserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "This is not licensed under the MIT License. She lost her licence.": ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_licenses_from_sentence_order(spark):
    scanned_df = scan_licenses(
        documents(spark, enumerate([*LICENSE_CASES, *LICENSE_CASES])).selectExpr(
            "*", "1 AS licenses"
        )
    )
    results = sorted(scanned_df.collect())
    assert [(row.licenses, row.terms) for row in results] == [
        *LICENSE_CASES.values()
    ] * 2
    assert [row.n_unknown for row in results[-3:]] == [2, 0, 0]
    assert not re.search(
        "Python|Arrow|Exchange",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_license_scan_handles_empty_input_and_null_ids(spark, rows):
    assert scan_licenses(documents(spark, rows)).collect() == [
        (None, [], "none", [], 0)
    ] * len(rows)
