"""Tests for the k-NN join and k-NN voting classifiers against brute-force search."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_by_key, frame
from wakeline import limits
from wakeline.functions.arrays import from_matrix, to_matrix
from wakeline.learning import neighbour_votes
from wakeline.learning.draws import bootstrap_counts
from wakeline.learning.neighbour_votes import (
    BaggingParams,
    bagged_neighbour_fold_scores,
)
from wakeline.operators import cell_index, packs
from wakeline.operators.cell_index import CellIndex
from wakeline.operators.neighbours import NeighbourIndex, nearest_neighbours
from wakeline.operators.recall import calibrate_probes
from wakeline.operators.sketches import Projection, sketch_radii


def sort_by_distance(query, candidates, ids):
    distances = np.sqrt(np.square(candidates - query).sum(axis=1))
    order = np.lexsort((ids, distances))
    return order, distances[order]


def join(spark, queries, candidates, k, probes=None):
    queries_df = frame(
        spark, enumerate(queries.tolist()), "ship BIGINT, features ARRAY<DOUBLE>"
    )
    candidates_df = frame(
        spark,
        enumerate(candidates.tolist()),
        "neighbour BIGINT, features ARRAY<DOUBLE>",
    )
    return collect_by_key(
        nearest_neighbours(queries_df, candidates_df, k, probes), "ship", "rank"
    )


@pytest.mark.parametrize("block_rows", [10, 10_000])
def test_join_is_exact_with_ties_duplicates_and_outliers(spark, set_limit, block_rows):
    set_limit(limits.MAX_GROUP_ROWS, block_rows)
    rng = np.random.default_rng(0)
    grid_points = rng.integers(0, 4, (200, 3))
    gaussian_points = rng.normal(size=(200, 3))
    candidates = rng.permutation(
        np.vstack([grid_points, gaussian_points, np.ones((200, 3)), [[1e5, 0, 0]]])
    )
    queries = np.vstack(
        [rng.integers(0, 8, (60, 3)) / 2, np.ones((30, 3)), [[0, -1e5, 3]]]
    )
    actual = join(spark, queries, candidates, k=5)
    assert len(actual) == 5 * len(queries)
    for ship, query in enumerate(queries):
        order, distances = sort_by_distance(
            query, candidates, np.arange(len(candidates))
        )
        neighbours = [actual[ship, rank] for rank in range(1, 6)]
        assert [row.neighbour for row in neighbours] == order[:5].tolist()
        np.testing.assert_allclose([row.distance for row in neighbours], distances[:5])


@pytest.mark.parametrize("n_candidates", [0, 1, 3])
def test_join_returns_all_candidates_when_fewer_than_k(spark, n_candidates):
    assert (
        len(join(spark, np.zeros((2, 3)), np.eye(3)[:n_candidates], k=5))
        == 2 * n_candidates
    )


def test_identical_candidates_are_ranked_by_id(spark):
    actual = join(spark, np.zeros((1, 3)), np.ones((50, 3)), k=9)
    assert [actual[0, rank].neighbour for rank in range(1, 10)] == list(range(9))


def test_scanned_fraction_decreases_with_candidate_count(spark, set_limit):
    set_limit(limits.MAX_GROUP_ROWS, 256)
    rng = np.random.default_rng(1)
    # Derive 20 features from 6 latent factors to mimic the low intrinsic dimension of real tracks.
    mixing_matrix = rng.normal(size=(6, 20))
    scan_fractions = []
    queries = rng.normal(size=(100, 6)) @ mixing_matrix
    for n_candidates in (2_000, 20_000):
        candidates = rng.normal(size=(n_candidates, 6)) @ mixing_matrix
        kth_distances = [
            sort_by_distance(query, candidates, np.arange(n_candidates))[1][4]
            for query in queries
        ]
        members_df = frame(
            spark, zip(candidates, repeat(0)), "features ARRAY<DOUBLE>, cell BIGINT"
        )
        index = CellIndex.build(members_df)
        schema = "features ARRAY<DOUBLE>, radius DOUBLE, cell BIGINT"
        leaves_df = index.leaves_within(
            frame(spark, zip(queries, kth_distances, repeat(0)), schema)
        )
        cell_sizes = dict(index.members.groupBy("cell").count().collect())
        assert max(cell_sizes.values()) <= 256
        scan_fractions.append(
            sum(cell_sizes[row.cell] for row in leaves_df.collect())
            / (100 * n_candidates)
        )
    assert scan_fractions[1] < scan_fractions[0] / 2

    neighbours = join(spark, queries, candidates, k=5, probes=16).values()
    assert (
        sum(row.distance <= kth_distances[row.ship] + 1e-9 for row in neighbours)
        >= 0.9 * 500
    )


def vectors(spark, id_col, features):
    table = pa.table(
        {id_col: np.arange(len(features)), "features": from_matrix(features)}
    )
    return spark.createDataFrame(table)


def test_sketch_distance_is_lower_bound_on_vector_distance(spark):
    features = np.random.default_rng(4).standard_cauchy((300, 30)) + 1e4
    features[1], features[2] = features[0] + 1e-9, 1e40
    df = vectors(spark, "ship", features)
    sketch_table = df.select(
        "ship", Projection.fit(df, 300).sketch("features")
    ).toArrow()
    sketches = to_matrix(sketch_table.sort_by("ship").column(1)).astype(float)
    bounds, distances = (
        np.linalg.norm(matrix[:, None] - matrix, axis=2)
        for matrix in (sketches, features)
    )
    assert (
        sketches.shape == (300, 16)
        and (bounds <= sketch_radii(sketches, distances)).all()
    )


def test_exact_search_does_not_materialize_all_query_leaf_pairs(spark, monkeypatch):
    # Unstructured features defeat pruning, so every query visits nearly every leaf.
    queries, candidates = np.split(
        np.random.default_rng(5).normal(size=(1_100, 30)), [100]
    )
    index = NeighbourIndex.build(vectors(spark, "neighbour", candidates), 5, 200)
    original_materialize = cell_index.materialize
    row_counts = []

    def materialize_and_count(df):
        df = original_materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(cell_index, "materialize", materialize_and_count)
    monkeypatch.setattr(packs, "PACK_ROWS", 400)
    actual = (
        index.exact(vectors(spark, "ship", queries))
        .toPandas()
        .sort_values(["ship", "rank"])
    )
    expected = [
        sort_by_distance(query, candidates, np.arange(len(candidates)))[0][:5]
        for query in queries
    ]
    assert actual.neighbour.tolist() == np.concatenate(expected).tolist()
    assert max(row_counts) <= 3 * len(queries)


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(0, 3), (3, 0)])
def test_calibration_is_empty_without_queries_or_candidates(
    spark, n_queries, n_candidates
):
    index = NeighbourIndex.build(
        vectors(spark, "neighbour", np.eye(3)[:n_candidates]), 5, 100
    )
    assert calibrate_probes(
        index, vectors(spark, "ship", np.eye(3)[:n_queries]), 1.0
    ).isEmpty()


def test_bagged_votes_match_brute_force_search_per_bootstrap_sample(spark):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(130, 2))
    ids = np.arange(120)
    # Folds occupy separate regions, so most nearest neighbours share the query's fold and are excluded.
    labels = rng.integers(0, 3, 120)
    folds = (features[:120, 0] > 0.5).astype(int)
    rows = [("train", int(i), int(labels[i]), int(folds[i]), features[i]) for i in ids]
    rows += [("test", i, None, None, features[120 + i]) for i in range(10)]
    schema = "source STRING, ship BIGINT, label INT, fold INT, features ARRAY<DOUBLE>"
    scores_df = bagged_neighbour_fold_scores(
        frame(spark, rows, schema), BaggingParams(n_samples=4), depth=5
    )
    actual = collect_by_key(scores_df, "source", "ship", "fit_fold")
    id_hashes = (
        spark.range(120).selectExpr("xxhash64(id)").toArrow().column(0).to_numpy()
    )

    assert len(actual) == 120 + 10 * 2
    for (source, ship, fold), row in actual.items():
        query = features[ship + 120 * (source == "test")]
        votes = np.zeros(3)
        for sample in range(4):
            sampled_ids = np.repeat(
                ids, bootstrap_counts(id_hashes, 0, fold, sample) * (folds != fold)
            )
            nearest_ids = sampled_ids[
                sort_by_distance(query, features[sampled_ids], sampled_ids)[0][:5]
            ]
            votes += np.bincount(labels[nearest_ids], minlength=3)
        np.testing.assert_allclose([row.p0, row.p1, row.p2], votes / 20)


def test_same_fold_neighbours_do_not_require_candidate_replication(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [
        ("train", n, n % 3, n % 2, rng.normal(100 * (n % 2), size=2))
        for n in range(100)
    ]
    schema = "source STRING, ship BIGINT, label INT, fold INT, features ARRAY<DOUBLE>"
    vessels_df = frame(spark, rows, schema)
    monkeypatch.delattr(neighbour_votes, "_nearest_in_samples")
    shallow_df, full_df = (
        bagged_neighbour_fold_scores(vessels_df, depth=depth) for depth in (40, 100)
    )
    assert (
        sorted(shallow_df.collect()) == sorted(full_df.collect())
        and full_df.count() == 100
    )
