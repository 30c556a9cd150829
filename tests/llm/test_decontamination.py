"""Test benchmark decontamination against a brute-force reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    random_words,
    runs_python,
    read_table_rows,
    table,
)
from wakeline.limits import MAX_BROADCAST_BYTES
from wakeline.llm import decontamination, jobs
from wakeline.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    remove_benchmark_spans,
)

BENCHMARK_SCHEMA = "item_id LONG, text STRING"

QUESTION = random_words(20, seed=1)

BENCHMARK = [
    (9, " ".join(QUESTION)),
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:])),
    (11, "Wer hat Ärger?"),
    (14, "same id"),
    (15, " ".join(QUESTION[:8]) + " differs"),
    (12, None),
    (13, " ?! "),
    (None, "item without an id"),
]

DOCS = [
    (1, None),
    (2, ""),
    (3, "Intro: " + ", ".join(QUESTION).upper() + "! Outro."),
    (4, " ".join(QUESTION[:12])),
    (5, "WER hat Ärger, wer hat ärger; wer hat Ärger"),
    (6, " ".join(random_words(247, seed=2) + QUESTION[:13])),
    (7, " ".join(random_words(248, seed=2) + QUESTION[:13])),
    (8, " ".join(random_words(50_000, seed=3) + QUESTION)),
    (9, "-- an item without an id"),
    (9, "-- an item without an id"),
    (9, "another text under the same id"),
    (9, "and a clean one"),
    (None, "wer hat Ärger"),
    (None, "clean"),
]


def reference_contamination(docs: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        if item_words := tokenize(text):
            for start in range(max(1, len(item_words) - 12)):
                ngram_index[item_words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    result = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if matched_ids := ngram_index.get(words[start : start + n]):
                    hit_positions.update(range(start, start + n))
                    item_ids |= matched_ids
        sorted_ids = tuple(sorted(map(str, item_ids - {None})))
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return result


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2000])
def test_report_matches_reference_with_broadcast_or_filter(
    spark, set_limit, broadcast_bytes
):
    set_limit(MAX_BROADCAST_BYTES, broadcast_bytes)
    report_df = build_contamination_report(
        table(spark, DOCS, DOCUMENTS_SCHEMA), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    rows = report_df.collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows
    ]
    assert Counter(actual) == Counter(reference_contamination(DOCS, BENCHMARK))
    by_id = {row.doc_id: row for row in rows}
    assert by_id[5].spans == [(0, 3), (6, 9)] and by_id[3]["items"] == ["10", "9"]
    assert by_id[6].contaminated and not by_id[7].contaminated


@pytest.mark.parametrize(("n_slots", "n_scans"), [(100, 1), (1, 3)])
def test_large_benchmark_uses_one_scan_per_filter(
    spark, set_limit, monkeypatch, n_slots, n_scans
):
    materialized_dfs = []
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        materialized_dfs.append(df)
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "_FEWEST_SLOTS", n_slots)
    set_limit(MAX_BROADCAST_BYTES, 0)
    report_df = build_contamination_report(
        table(spark, DOCS, DOCUMENTS_SCHEMA), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    actual = [
        (*row[:3], tuple(row["items"]), row.contaminated) for row in report_df.collect()
    ]
    assert Counter(actual) == Counter(reference_contamination(DOCS, BENCHMARK))
    assert sum("passage" in df.columns for df in materialized_dfs) == n_scans
    assert not any(map(runs_python, [*materialized_dfs, report_df]))


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = table(spark, DOCS, DOCUMENTS_SCHEMA)
    clean_df = drop_contaminated(docs_df, table(spark, BENCHMARK, BENCHMARK_SCHEMA))
    expected = [
        doc
        for doc, result in zip(DOCS, reference_contamination(DOCS, BENCHMARK))
        if not result[-1]
    ]
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(expected)


def test_benchmark_spans_are_removed_from_original_text(spark):
    docs_df = table(spark, DOCS, DOCUMENTS_SCHEMA)
    clean_df = remove_benchmark_spans(
        docs_df, table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    texts = {row.doc_id: row.text for row in clean_df.collect()}
    assert clean_df.columns == docs_df.columns
    assert [texts[n] for n in (1, 2, 3, 5)] == [
        None,
        "",
        "Intro: Outro.",
        "wer hat ärger; ",
    ]
    assert texts[4] == DOCS[3][1] and texts[8].split() == random_words(50_000, seed=3)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = table(spark, DOCS[:5], DOCUMENTS_SCHEMA)
    benchmark_df = table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    assert [
        r.n_hit
        for r in build_contamination_report(docs_df, benchmark_df.limit(0)).collect()
    ] == [0] * 5
    assert build_contamination_report(docs_df.limit(0), benchmark_df).collect() == []


def test_job_matches_reference(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    reference_rows = reference_contamination(
        docs, read_table_rows(small_dir, "benchmark", "item_id", "text")
    )
    expected = {
        (
            *counts,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for *counts, items, contaminated in reference_rows
    }
    assert any(row[-1] for row in expected)
    assert (
        set(map(tuple, jobs.benchmark_contamination(spark, small_dir).collect()))
        == expected
    )
