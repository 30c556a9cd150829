"""End-to-end tests for the corpus pipeline, using documents that trigger each filtering stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import random_words, table
from wakeline.storage import COMMIT_MARKER, Location


def make_clean_text(seed: int) -> str:
    return " ".join(
        word if n % 4 else f"the {word}"
        for n, word in enumerate(random_words(120, seed))
    )


def test_pipeline_applies_all_stages_and_resumes_from_uncommitted_stage(
    spark, tmp_path
):
    clean = {n: make_clean_text(n) for n in range(60)}
    low_quality = {100: None, 101: "too short", 102: "spam " * 99}
    duplicates = {110: clean[0], 111: clean[1] + " and more"}
    contaminated = {120: make_clean_text(120)}
    texts = clean | low_quality | duplicates | contaminated
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in texts.items()]
    docs_df = table(spark, rows, "doc_id LONG, text STRING, source STRING")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = table(
        spark, [(1, contaminated[120][:200])], "item_id LONG, text STRING"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    output_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    def count_stage_ids(stage: str) -> Counter:
        stage_df = Location(
            spark, str(tmp_path / "out" / "stages" / stage)
        ).read_table()
        assert stage_df.dtypes == docs_df.dtypes
        return Counter(row.doc_id for row in stage_df.collect())

    assert count_stage_ids("quality_rules") == Counter(
        [*clean, *duplicates, *contaminated]
    )
    assert count_stage_ids("near_duplicates") == Counter([*clean, *contaminated])
    assert count_stage_ids("decontamination") == Counter([*clean])
    mixed_counts = count_stage_ids("source_mixing")
    assert Counter(n % 3 for n in mixed_counts.elements()) == {0: 40, 1: 33, 2: 17}
    ids_in_file_order = [
        row.doc_id for row in sorted(output_rows, key=lambda row: row.start)
    ]
    assert ids_in_file_order == sorted(mixed_counts.elements())

    (tmp_path / "out" / "stages" / "source_mixing" / "v000001" / COMMIT_MARKER).unlink()
    rerun_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    rerun_stages = {
        version.parent.name
        for version in (tmp_path / "out" / "stages").rglob("v000002")
    }
    assert sorted(rerun_rows) == sorted(output_rows) and rerun_stages == {
        "source_mixing",
        "token_files",
    }


def test_output_is_empty_when_all_documents_are_low_quality(spark, tmp_path):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", "a"),
        (2, "spam " * 200_000, "a"),
    ]
    docs_df = table(spark, rows, "doc_id LONG, text STRING, source STRING")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "item_id LONG, text STRING").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
