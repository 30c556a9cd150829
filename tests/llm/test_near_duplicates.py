"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    random_words,
    split_on_whitespace,
    read_table_rows,
    table,
)
from wakeline.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from wakeline.llm import jobs, tiles
from wakeline.llm.components import connected_components
from wakeline.llm.near_duplicates import (
    MAX_PAIRWISE_DOCUMENTS,
    drop_near_duplicates,
    group_near_duplicates,
)
from wakeline.llm.scratch import ScratchDirectory
from wakeline.llm.shingles import MinHashConfig, sketch_documents


def reference_components(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None) -> set:
    words = split_on_whitespace(ascii_lower(text))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def reference_clusters(docs: list[tuple]) -> Counter:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}

    def is_near_duplicate(a: set, b: set) -> bool:
        similar_size = a and 3 * len(a) <= 4 * len(b) and 3 * len(b) <= 4 * len(a)
        return bool(similar_size) and 175 * len(a & b) >= 75 * (len(a) + len(b))

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = reference_components(list(shingle_sets), edges)
    return Counter(
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n, _ in docs
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_words = random_words(300, seed=1)
    shared_passage = random_words(80, seed=2)
    long_doc = random_words(30_000, seed=3)
    texts = [[], ["one"], ["ONE"], ["one", "two"], ["two", "one"], ["Ä"], ["ä"]]
    texts += [
        ["x"] * 9,
        ["x"] * 5,
        long_doc,
        long_doc[:-100],
        long_doc[:15_000] + random_words(15_000, seed=4),
    ]
    # One pair exactly at the similarity threshold, and one pair a single shingle below it.
    texts += [
        random_words(104, 5),
        random_words(79, 5),
        random_words(104, 6),
        random_words(78, 6),
    ]
    # A transitive chain of near duplicates whose first and last documents do not overlap.
    texts += [
        random_words(600, seed=7)[start : start + 100] for start in range(0, 500, 10)
    ]
    # Exact duplicates, and edited copies with similarities above and below the threshold.
    texts += [base_words] * 100
    for seed in range(150):
        edits = dict(
            zip(
                rng.sample(range(0, 200, 7), rng.randrange(2, 8)),
                random_words(9, 100 + seed),
            )
        )
        texts.append(
            [edits.get(n, word) for n, word in enumerate(random_words(200, seed=8))]
        )
    # A shared passage only makes documents match if they have little other text.
    # Also add near-duplicate pairs among the remaining documents.
    for seed in range(100):
        suffix = random_words(rng.randrange(10, 60), seed=1000 + seed)
        texts += [shared_passage + suffix] + [shared_passage + suffix[:-3]] * (
            seed % 5 == 0
        )
    ids = rng.sample(range(-500, 5000), len(texts))
    docs = [
        (n, rng.choice([" ", "\n", " \t"]).join(words)) for n, words in zip(ids, texts)
    ]
    return docs + [
        docs[20],
        (6000, None),
        (6001, None),
        (6002, " \r\n"),
        (2**40, " one "),
    ]


def test_groups_match_brute_force(spark):
    docs = make_edge_case_corpus()
    actual = group_near_duplicates(table(spark, docs, DOCUMENTS_SCHEMA)).collect()
    assert Counter(map(tuple, actual)) == reference_clusters(docs)


def make_templated_docs(n_docs: int, seed: int, first_id: int = 0) -> list[tuple]:
    """Generate copies of a 400-word template, each with words replaced at 10 of 80 positions.

    Few pairs meet the similarity threshold.
    """
    rng = random.Random(seed)
    template = random_words(400, seed)
    replacements = random_words(400, seed + 1)
    edits = (set(rng.sample(range(2, 400, 5), 10)) for _ in range(n_docs))
    texts = (
        " ".join((replacements if n in positions else template)[n] for n in range(400))
        for positions in edits
    )
    return list(enumerate(texts, first_id))


def test_groups_match_brute_force_with_small_tiles_and_no_broadcasts(spark, set_limit):
    set_limit(MAX_BROADCAST_BYTES, 0)
    set_limit(MAX_GROUP_ROWS, 300)
    set_limit(MAX_PAIRWISE_DOCUMENTS, 3)
    set_limit(tiles.MAX_BLOCK_DOCUMENTS, 64)
    docs = (
        make_edge_case_corpus()
        + make_templated_docs(500, 20, 10_000)
        + make_templated_docs(60, 30, 20_000)
    )
    docs += docs[-70:-50]
    expected = reference_clusters(docs)
    assert (
        100
        < sum(10_000 <= n < 10_500 and not is_kept for n, _, _, is_kept in expected)
        < 400
    )
    actual = group_near_duplicates(table(spark, docs, DOCUMENTS_SCHEMA)).collect()
    assert Counter(map(tuple, actual)) == expected


@pytest.mark.parametrize("dense_share", [0, 0.02, 1])
def test_dense_and_sparse_intersection_sizes_match(monkeypatch, dense_share):
    monkeypatch.setattr(tiles, "DENSE_SHARE", dense_share)
    monkeypatch.setattr(tiles, "FACTOR_CELLS", 500)
    rng = random.Random(0)
    shingle_sets = [
        {int(rng.expovariate(0.02)) - 20 for _ in range(n % 40)} for n in range(70)
    ]
    left, right = shingle_sets[:30], shingle_sets[25:]
    arrays = (pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right))
    assert tiles.compute_intersection_sizes(*arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_tile_emits_one_edge_per_component_merge():
    shingle_sets = pa.array([[*range(30), 100 + n] for n in range(200)] + [[], [], [7]])
    row_indices = np.arange(len(shingle_sets))
    edges = list(
        tiles.find_spanning_edges(
            shingle_sets, np.maximum(row_indices, 49), row_indices, row_indices, 75
        )
    )
    component_ids = reference_components(
        row_indices.tolist(), edges + [(0, n) for n in range(50)]
    )
    assert len(edges) == 150 and set(component_ids.values()) == {0, 200, 201, 202}


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (3, "same"),
        (2, "Same"),
        (2, "Same"),
        (None, "same"),
        (5, None),
        (6, None),
        (7, "own"),
    ]
    rows += [(7, "another text under that id"), (None, "same")]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(rows[2:])


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    docs = [
        (n, " ".join(random_words(404 - n % 2 * 100, seed=n // 2))) for n in range(200)
    ]
    sketches = sorted(
        sketch_documents(
            table(spark, docs, DOCUMENTS_SCHEMA), MinHashConfig()
        ).collect()
    )
    estimates = [
        sum(x == y for x, y in zip(a.signature, b.signature)) / MinHashConfig().n_minima
        for a, b in zip(sketches[::2], sketches[1::2])
    ]
    assert abs(sum(estimates) / len(estimates) - 0.75) < 0.01 and 0.63 < min(estimates)


def test_components_of_path_star_and_random_graphs_without_broadcasts(spark, set_limit):
    set_limit(MAX_BROADCAST_BYTES, 0)
    set_limit(MAX_GROUP_ROWS, 50)
    rng = random.Random(0)
    path = rng.sample(range(20), 20)
    edges = list(zip(path, path[1:])) + [(1000, n) for n in range(700, 1000)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(80)] + [
        (5, 5)
    ]
    with ScratchDirectory(spark, "components") as scratch:
        edges_df = spark.createDataFrame(edges + [(None, 3)], "a LONG, b LONG")
        actual = connected_components(edges_df, scratch).collect()
    component_ids = reference_components(
        [node for edge in edges for node in edge], edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_job_matches_reference(spark, small_dir):
    expected = reference_clusters(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(map(tuple, jobs.duplicate_groups(spark, small_dir).collect()))
        == expected
    )
