"""Tests for quality metrics against brute force, and for the vote model against held-out labels."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    random_words,
    runs_python,
    split_on_whitespace,
    read_table_rows,
    table,
)
from wakeline.llm import jobs
from wakeline.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    VoteModel,
    assess_quality,
    drop_low_quality,
)
from wakeline.llm.quality_signals import compute_quality_signals

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(
        word if n % 4 else f"the {word}"
        for n, word in enumerate(random_words(n_words, seed))
    )


DOCS = [
    (1, None),
    (2, ""),
    (3, "a b"),
    (4, "a a a a"),
    (5, "x y z, x y z x y\nz\u00a0\U0001f600 <#>"),
    (6, "line\n \nline\n \nline\r\nLine\nline"),
    (7, make_text(50_000, seed=0) + " the end of it, the end of it"),
    (8, make_text(100, seed=1)),
    (8, make_text(100, seed=1)),
    (8, "spam " * 100),
    (None, make_text(100, seed=2)),
    (9, " | ".join(f"{word.upper()}###" for word in random_words(100, seed=3))),
    (10, " ".join(random_words(100, seed=4))),
]


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_and_classification_of_edge_case_rows(spark):
    rows = assess_quality(table(spark, DOCS, DOCUMENTS_SCHEMA)).collect()
    actual = Counter(
        tuple(row[name] for name in [*COUNT_COLUMNS, "base_failed"]) for row in rows
    )
    assert actual == Counter(reference_quality_metrics(*doc) for doc in DOCS)
    assert Counter(row.doc_id for row in rows if row.kept) == {
        7: 1,
        8: 2,
        None: 1,
        10: 1,
    }
    # Document 10 has no stop words, but the other votes outweigh that single BAD vote.
    assert next(row for row in rows if row.doc_id == 10).votes.count(BAD) == 1


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = table(spark, DOCS, DOCUMENTS_SCHEMA)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and not runs_python(
        compute_quality_signals(docs_df, "doc_id")
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        DOCS[n] for n in (6, 7, 8, 10, 12)
    )
    assert drop_low_quality(docs_df.limit(0)).collect() == []


def test_vote_model_estimates_accuracies_without_labels():
    true_accuracies = [(0.95, 0.9), (0.9, 0.7), (0.98, 0.6), (0.8, 0.8), (0.5, 0.5)]
    rng, pattern_counts = random.Random(0), Counter()
    for _ in range(30_000):
        label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            label if rng.random() < accuracies[label == BAD] else -label
            for accuracies in true_accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = VoteModel.fit(pattern_counts, len(true_accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for estimate, expected in zip(model.accuracies, true_accuracies):
        assert estimate == pytest.approx(expected, abs=0.03)
    assert model.posterior([ABSTAIN] * 5) == pytest.approx(model.good_share)


def test_job_matches_reference_metrics_and_labels(spark, small_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.document_quality(spark, small_dir).collect()
    }
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert {row[:7] for row in rows_by_id.values()} == {
        reference_quality_metrics(*doc) for doc in docs
    }
    labels = read_table_rows(small_dir, "labels", "doc_id", "quality")
    confusion = Counter(
        (label, rows_by_id[n].kept)
        for n, label in labels
        if not rows_by_id[n].base_failed
    )
    assert (
        confusion[1, True] >= 99 * confusion[1, False]
        and confusion[0, False] >= 19 * confusion[0, True]
    )
    assert confusion[0, False] > 0
