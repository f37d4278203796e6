"""Compare the license scan with a reference sentence-sequence matcher on synthetic headers."""

from __future__ import annotations

import random
import textwrap

from tabfold.llm.licenses import scan_licenses
from tests.llm.corpus import documents

# Sample sentences keyed by their expected sentence IDs; ordinary prose has no ID.
SAMPLE_TEXTS = {
    "": "The kettle stood on the stove.",
    "?": "Nobody asked about the warranty.",
    "copyright": "Copyright (c) 2004 Nobody Inc. and friends.",
    "rights_reserved": "All rights reserved.",
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "mit_keep_notice": "The above copyright notice and this permission notice shall be included in all copies.",
    "isc_grant": "Permission to use, copy, modify and/or distribute this software for any purpose with or without fee.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "bsd_source": "Redistributions of source code must retain the above copyright notice.",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice.",
    "bsd_advertising": "All advertising materials mentioning features or use of this software must say so.",
    "bsd_no_endorsement": "No name may endorse or promote products derived from this software without specific prior "
    "written permission.",
    "as_is": 'The software is provided "as is", without warranty.',
    "notice:Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "notice:GPL-3.0": "Released under the GNU General Public License version 3.",
    "notice:GPL-3.0 or_later": "Released under the GPL v3 or later.",
    "notice:CC-BY-ND-4.0": "Available under CC BY-ND 4.0.",
}
BSD_CLAUSES = ["bsd_grant", "bsd_source", "bsd_binary"]
LICENSE_CLAUSES = {
    "BSD-4-Clause": [*BSD_CLAUSES, "bsd_advertising", "bsd_no_endorsement"],
    "BSD-3-Clause": [*BSD_CLAUSES, "bsd_no_endorsement"],
    "BSD-2-Clause": BSD_CLAUSES,
    "MIT": ["mit_grant", "mit_keep_notice"],
    "ISC": ["isc_grant", "as_is"],
    "GPL-3.0-or-later": ["notice:GPL-3.0 or_later"],
    "GPL-3.0-only": ["notice:GPL-3.0"],
    "Apache-2.0": ["notice:Apache-2.0"],
    "CC-BY-ND-4.0": ["notice:CC-BY-ND-4.0"],
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def reference_detect_licenses(sentences):
    """Take the first license that matches at each position, then add "all rights reserved" if no license is nearby."""
    items, remaining = [], sentences
    while remaining:
        name = next(
            (
                name
                for name, clauses in LICENSE_CLAUSES.items()
                if remaining[: len(clauses)] == clauses
            ),
            None,
        )
        items.append(name or remaining[0])
        remaining = remaining[len(LICENSE_CLAUSES[name]) if name else 1 :]
    licenses = []
    for index, item in enumerate(items):
        preceding = items[:index]
        preceding = (
            preceding[-2:]
            if preceding[-1:] in (["copyright"], ["?"])
            else preceding[-1:]
        )
        if item in LICENSE_CLAUSES:
            licenses.append(item)
        elif item == "rights_reserved" and not LICENSE_CLAUSES.keys() & {
            *preceding,
            *items[index + 1 : index + 10],
        }:
            licenses.append(ALL_RIGHTS_RESERVED)
    return list(dict.fromkeys(licenses))


def generate_sentences(rng):
    """Generate sentence IDs for complete licenses, licenses with missing or reordered clauses, and random sentences."""
    sentences = []
    for _ in range(rng.randrange(6)):
        clauses = rng.choice(list(LICENSE_CLAUSES.values()))
        shuffled = rng.sample(clauses, rng.randint(1, len(clauses)))
        sentences += rng.choice(
            [
                clauses,
                shuffled,
                rng.choices(list(SAMPLE_TEXTS), k=3),
                ["rights_reserved"],
            ]
        )
    return sentences


def format_license_header(rng, sentences):
    text = rng.choice([str, str.upper, str.lower])(
        " ".join(SAMPLE_TEXTS[name] for name in sentences)
    )
    lines = textwrap.wrap(text, rng.randint(30, 100), break_on_hyphens=False)
    return rng.choice(["\n", "\r\n", "\n * ", "\n# ", "\n// "]).join(lines)


def test_scan_matches_reference_regardless_of_header_formatting(spark):
    rng = random.Random(0)
    samples = [generate_sentences(rng) for _ in range(400)]
    docs = documents(
        spark,
        [
            (doc_id, format_license_header(rng, sentences))
            for doc_id, sentences in enumerate(samples)
        ],
    )
    results = sorted(scan_licenses(docs).collect())
    for row, sentences in zip(results, samples, strict=True):
        assert row.sentence_ids == " ".join(sentences).split()
        assert row.licenses == reference_detect_licenses(
            [name for name in sentences if name]
        )
        assert row.n_unknown == sentences.count("?")
    assert {name for row in results for name in row.licenses} == {
        *LICENSE_CLAUSES,
        ALL_RIGHTS_RESERVED,
    }
