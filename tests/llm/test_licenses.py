"""Test patience diff alignment and license scanning."""

import random

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, random_words, read_table_rows, table
from wakeline.llm import jobs
from wakeline.llm.license_templates import TEMPLATES, LicenseTemplate
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.patience import align

MIT_GRANT = next(
    t.text for t in TEMPLATES if t.text.startswith("Permission is hereby")
).split()


def longest_common_subsequence(a: list, b: list) -> int:
    lengths = [0] * (len(b) + 1)
    for word_a in a:
        prev = lengths[:]
        for j, word_b in enumerate(b):
            lengths[j + 1] = (
                prev[j] + 1 if word_a == word_b else max(lengths[j], prev[j + 1])
            )
    return lengths[-1]


def test_alignment_is_optimal_for_unique_words():
    rng = random.Random(0)
    for _ in range(300):
        a, b = (rng.sample(range(30), rng.randrange(25)) for _ in range(2))
        assert len(align(a, b)) == longest_common_subsequence(a, b)


def test_alignment_with_repeated_words_is_a_common_subsequence():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randrange(25)) for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and bool(pairs) == bool(
            set(a) & set(b)
        )
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_gaps_are_aligned_on_locally_unique_words():
    pairs = align("x the cat y the dog z".split(), "the cat the dog".split())
    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 3)]


def test_each_template_matches_only_its_own_license(spark):
    filler = " ".join(random_words(40, seed=0))
    docs = [
        (n, f"{filler}\n{t.text.upper()}\n{filler}") for n, t in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(table(spark, docs, DOCUMENTS_SCHEMA)).collect():
        [match] = row.matches
        assert match.license == TEMPLATES[row.doc_id].license
        assert (match.coverage, match.start) == (1, 40)


def test_scan_handles_edited_interleaved_and_edge_case_texts(spark):
    edited = [word if i % 10 else "altered" for i, word in enumerate(MIT_GRANT, 1)]
    interleaved = [
        word
        for group in zip(MIT_GRANT, random_words(99, 1), random_words(99, 2))
        for word in group
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(edited)),
        (4, " ".join(interleaved)),
        (5, " ".join(reversed(MIT_GRANT))),
        (6, " ".join(random_words(50_000, seed=3) + MIT_GRANT + MIT_GRANT)),
        (7, "Code under the MIT license. Pictures: all rights reserved."),
        (8, "All of our rights were reserved for later."),
        (None, "CC BY-NC 4.0"),
        (None, "CC BY-NC 4.0"),
    ]
    rows = scan_licenses(table(spark, docs, DOCUMENTS_SCHEMA)).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs) and by_id[None].terms == "restricted"
    assert all(by_id[n][1:] == (None, None, 0.0, []) for n in (1, 2, 4, 5, 8))
    assert by_id[3].license == "MIT" and 0.85 < by_id[3].coverage < 0.95
    assert [(m.coverage, m.start >= 50_000) for m in by_id[6].matches] == [
        (1, True)
    ] * 2
    assert [match.license for match in by_id[7].matches] == [
        "All-Rights-Reserved",
        "MIT",
    ]


def test_name_version_and_spdx_expression_determine_license_at_any_length(spark):
    def get_notice(license_id, prefix):
        return next(
            t.text
            for t in TEMPLATES
            if t.license == license_id and t.text.startswith(prefix)
        )

    apache = get_notice("Apache-2.0", "Licensed")
    gnu = get_notice("GPL-2.0", "free")
    # Acme and its license are fictional.
    expected_by_text = {
        apache.replace("Apache", "Acme Proprietary"): [],
        apache.replace("2.0", "1.1"): [],
        gnu.replace("version 2", "version 1"): ["GPL-1.0"],
        gnu.replace("GNU", "GNU Library"): ["LGPL-2.0"],
        gnu.replace("version 2", "version 7"): [],
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["LGPL-3.0"],
        "Released under Apache License, Version 2.0": ["Apache-2.0"],
        "under the Acme License, Version 2.0": [],
        "# SPDX-License-Identifier: MPL-2.0\nthis OR MIT": ["MPL-2.0"],
        "SPDX-License-Identifier: MIT AND (GPL-3.0-or-later OR ISC)": [
            "GPL-3.0",
            "MIT",
            "ISC",
        ],
        " ".join(MIT_GRANT * 2000): ["MIT"] * 2000,
    }
    rows = (
        scan_licenses(table(spark, enumerate(expected_by_text), DOCUMENTS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.license for match in row.matches] for row in rows] == list(
        expected_by_text.values()
    )


def test_scan_matches_brute_force_alignment(spark):
    rng = random.Random(2)
    template_words = "a b c a d e f b g h".split()
    texts = []
    for _ in range(300):
        edited = [
            rng.choice([[word]] * 6 + [[], [word, "x"], ["b"]])
            for word in template_words
        ]
        texts.append(
            rng.choices("abchx", k=6) + sum(edited, []) + rng.choices("abchx", k=6)
        )

    def score_alignments(words):
        starts = (start for start, word in enumerate(words) if word in template_words)
        alignments = (
            align(words[start : start + 15], template_words) for start in starts
        )
        return [
            3 * len(p) - (p[-1][0] + 1 - p[0][0]) for p in alignments if len(p) >= 8
        ]

    docs_df = table(spark, enumerate(map(" ".join, texts)), DOCUMENTS_SCHEMA)
    for row in scan_licenses(
        docs_df, [LicenseTemplate("Made-Up", "copyleft", " ".join(template_words))]
    ).collect():
        scores = [
            round(30 * match.coverage) - (match.end - match.start)
            for match in row.matches
        ]
        assert max(scores, default=None) == max(
            score_alignments(texts[row.doc_id]), default=None
        )


def test_empty_input(spark):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert scan_licenses(docs_df).collect() == []
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(docs_df, [LicenseTemplate("Blank", "permissive", "...")])


def test_job_detects_exactly_the_declared_licenses(spark, small_dir):
    license_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    expected = {
        doc_id: ",".join(
            name for name, phrase in license_phrases.items() if phrase in text.lower()
        )
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    rows = jobs.document_licenses(spark, small_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.licenses for row in rows} == expected
    )
