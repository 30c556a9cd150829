"""Tests for per-source mixture targets and pivotal rounding."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from tests.llm.corpora import split_on_whitespace, read_table_rows, table
from wakeline.llm import jobs
from wakeline.llm.mixing import Mixture, mix_documents, plan_mixture

SOURCE_DOCS_SCHEMA = "doc_id LONG, text STRING, source STRING"


def expected_targets(docs: list[tuple]) -> dict:
    """Allocate 150% of the total word count across sources using cyclic weights 5, 2, 1.

    Cap each target at twice its source's size and redistribute the excess until none is over the cap.
    """
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_on_whitespace(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped_targets = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(capped_targets.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_meets_targets(plan: list[Row], docs: list[tuple]) -> None:
    targets = expected_targets(docs)
    rows_by_source = defaultdict(list)
    sizes = Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in docs
    )
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / row.source_size if row.size else 0
        assert row.copies in (math.floor(rate), math.ceil(rate)) and row.copies <= 2
        assert row.taken == row.copies * row.size
    for source, rows in rows_by_source.items():
        assert rows[0].source_size == sum(row.size for row in rows)
        rounding_error = abs(sum(row.taken for row in rows) - targets[source])
        row_counts = Counter((row.doc_id, row.size) for row in rows)
        assert (
            rounding_error
            <= max(size * n for (_, size), n in row_counts.items()) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def odd_docs() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 30 + ["B", "a", "", "\uff21", "\U0001f600", None]
    docs = [(n, "w\t" * rng.randrange(1, 60), rng.choice(sources)) for n in range(6000)]
    return docs + [
        (-1, None, "hot"),
        (-2, " \n", "blank"),
        (-3, "w " * 50_000, "long"),
        (None, "no id", "a"),
        *[(-4, "a repeated row", "B")] * 3,
    ]


def test_plan_meets_targets_regardless_of_partitioning(spark, odd_docs):
    docs_df = table(spark, odd_docs, SOURCE_DOCS_SCHEMA)
    plan = plan_mixture(docs_df, jobs.TRAINING_MIXTURE).collect()
    assert_meets_targets(plan, odd_docs)

    mixed_df = mix_documents(docs_df.repartition(5, "text"), jobs.TRAINING_MIXTURE)
    assert mixed_df.dtypes == docs_df.dtypes
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_rounding_is_not_biased_by_document_length(spark):
    docs = [(n, "w " * (5 if n % 2 else 200), "kept") for n in range(8000)] + [
        (-1, "w", "unnamed")
    ]
    plan_df = plan_mixture(
        table(spark, docs, SOURCE_DOCS_SCHEMA),
        Mixture({"kept": 1}, total_share=0.3, seed=4),
    )
    sampling_rates = dict(plan_df.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx({1: 0, 5: 0.3, 200: 0.3}, abs=0.025)


def test_empty_table_and_invalid_weights(spark):
    assert (
        plan_mixture(
            table(spark, [], SOURCE_DOCS_SCHEMA), jobs.TRAINING_MIXTURE
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights=(1, -1))


def test_job_meets_targets(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(jobs.source_mixture(spark, small_dir).collect(), docs)
