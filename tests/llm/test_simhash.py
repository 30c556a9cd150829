"""Tests for SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    random_words,
    split_on_whitespace,
    read_table_rows,
    table,
)
from wakeline import limits
from wakeline.llm import golay, hamming_links, jobs, simhash
from wakeline.llm.scratch import ScratchDirectory
from wakeline.llm.simhash import group_fingerprints, simhash_groups

FINGERPRINTS_SCHEMA = "doc_id LONG, fingerprint LONG"


def fingerprint_of(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_components(ids, fingerprints, max_distance=3):
    values = np.array(fingerprints).astype(np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = next_labels
    return dict(zip(ids, labels.tolist()))


def flip_bits(fingerprint, bits):
    return fingerprint ^ np.bitwise_or.reduce(np.int64(1) << np.array(bits, np.int64))


def test_golay_words_decode_within_three_bits_and_share_an_index_with_neighbours():
    # The code is linear, so one word per syndrome covers all cases; the random words vary the order.
    words = np.append(
        np.arange(2**11), np.random.default_rng(0).integers(2**23, size=5000)
    )
    codewords = np.zeros(1, int)
    for shift in range(12):
        codewords = np.append(codewords, codewords ^ golay.GENERATOR << shift)
    hasher = golay.GolayHash()
    indices = hasher.indices(words)
    assert np.bitwise_count(np.sort(codewords)[indices[:, 0]] ^ words).max() == 3
    for bit in range(23):
        matches = hasher.indices(words ^ 1 << bit)[:, :, None] == indices[:, None, :]
        assert (matches & (indices[:, None, :] >= 0)).any(axis=(1, 2)).all()


@pytest.mark.parametrize(
    "fingerprint", [0, -1, *np.random.PCG64(1).random_raw(6).view("i8")]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(fingerprint):
    error_masks = [
        sum(1 << bit for bit in bits) % 2**64 for bits in combinations(range(66), 3)
    ]
    neighbours = fingerprint ^ np.array(error_masks, "u8").view("i8")
    hasher = golay.GolayHash()
    neighbour_indices, keys = hasher.keys(neighbours)
    query_keys = hasher.keys(np.array([fingerprint]))[1]
    assert len(set(query_keys)) == len(query_keys) <= 6**3 + 6 * 6
    assert len(np.unique(neighbour_indices[np.isin(keys, query_keys)])) == len(
        neighbours
    )


def make_fingerprint_clusters(seed):
    """Generate IDs and fingerprints forming a dense cluster, several chains and singletons.

    Steps along each chain fall on both sides of the Hamming distance threshold.
    """
    rng = random.Random(seed)
    fingerprints = [np.int64(rng.getrandbits(64) - 2**63) for _ in range(100)]
    variable_bits = rng.sample(range(64), 26)
    fingerprints += [
        flip_bits(fingerprints[0], rng.sample(variable_bits, rng.randrange(8)))
        for _ in range(700)
    ]
    for start in fingerprints[1:6]:
        fingerprints.append(start)
        for _ in range(12):
            fingerprints.append(
                flip_bits(
                    fingerprints[-1], rng.sample(range(64), rng.choice([1, 3, 3, 4]))
                )
            )
    return rng.sample(range(-500, 500), len(fingerprints)), [
        int(value) for value in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 10_000), (1, 10_000), (3, 150)]
)
def test_groups_match_brute_force(
    spark, monkeypatch, set_limit, max_distance, bucket_rows
):
    monkeypatch.setattr(hamming_links, "KEY_BUCKET_ROWS", bucket_rows // 10)
    monkeypatch.setattr(hamming_links, "SPLIT_BUCKET_ROWS", bucket_rows)
    if max_distance == 1:
        set_limit(limits.MAX_BROADCAST_BYTES, 0)
    ids, fingerprints = make_fingerprint_clusters(max_distance)
    actual = group_fingerprints(
        table(spark, zip(ids, fingerprints), FINGERPRINTS_SCHEMA), max_distance
    ).collect()
    expected = reference_components(ids, fingerprints, max_distance)
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert sorted(row.doc_id for row in actual if row.kept) == sorted(
        set(expected.values())
    )


def test_dense_cluster_has_bounded_bucket_size_and_edge_count(spark, monkeypatch):
    original_span = hamming_links._span

    def span_with_size_check(buckets, fingerprints, max_distance):
        if np.unique(buckets, return_counts=True)[1].max(initial=0) > 2_048:
            raise AssertionError("a task was given a crowded bucket")
        return original_span(buckets, fingerprints, max_distance)

    # Each 14-bit fingerprint is within Hamming distance 3 of 469 others.
    monkeypatch.setattr(hamming_links, "_span", span_with_size_check)
    with ScratchDirectory(spark, "test") as scratch:
        edges_df = hamming_links.find_spanning_edges(
            spark.range(2**14).toDF("fingerprint"), scratch, 3
        )
        n_edges, n_source_nodes = edges_df.selectExpr(
            "count(DISTINCT a, b)", "count(DISTINCT a)"
        ).first()
    assert n_source_nodes == 2**14 - 1 and n_edges < 10 * 2**14


def test_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_SHINGLES", 1000)
    long_doc = random_words(60_000, seed=1)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "one  TWO",
        "one\ntwo three",
        "ONE two three",
        "É é",
    ]
    texts += [
        "a b c d",
        "a b\x1cc\x85 d\0",
        "x y z " * 9,
        " ".join(long_doc),
        " ".join(long_doc[1:]),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[3]), (3, texts[8])]
    actual = simhash_groups(table(spark, rows, DOCUMENTS_SCHEMA)).collect()

    component_ids = [0, 0, 0, 3, 4, 5, 5, 7, 3, 9, 10, 11, 11, 5, None, 3]
    expected = [
        (n, fingerprint_of(text), root, n == root)
        for (n, text), root in zip(rows, component_ids)
    ]
    actual_unsigned = [
        (row.doc_id, row.fingerprint % 2**64, *row[2:]) for row in actual
    ]
    assert sorted(actual_unsigned, key=str) == sorted(expected, key=str)


def test_empty_table_and_invalid_max_distance(spark):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert simhash_groups(empty_df).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash_groups(empty_df, max_distance=4)


def test_job_matches_reference(spark, small_dir):
    ids, texts = zip(*read_table_rows(small_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(fingerprint_of, texts))
    component_ids = reference_components(ids, np.array(fingerprints, np.uint64))
    expected = [
        (n, f"{value:016x}", component_ids[n]) for n, value in zip(ids, fingerprints)
    ]
    actual = [row[:3] for row in jobs.fingerprint_groups(spark, small_dir).collect()]
    assert sorted(actual) == sorted(expected) and len(
        set(component_ids.values())
    ) < len(ids)
