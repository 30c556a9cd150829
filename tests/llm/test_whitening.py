"""Test rank-one updates and whitening against NumPy's dense eigendecomposition."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import read_table_rows, table
from wakeline.llm import jobs, whitening
from wakeline.llm.secular import rank_one_update
from wakeline.llm.whitening import Spectrum, fit_whitening, identity_error

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"

EDGE_CASE_SPECTRA = {
    "spread": np.linspace(0, 5, 24),
    "zero": np.zeros(24),
    "repeated": np.repeat([1.0, 2.0, 7.0], 8),
    "clustered": 1 + np.arange(24) * 1e-14,
    "graded": np.logspace(-20, 3, 24),
    "single": np.ones(1),
}


@pytest.mark.parametrize("name", EDGE_CASE_SPECTRA)
@pytest.mark.parametrize("size", [0, 1e-9, 1e-3, 1, 1e8])
def test_rank_one_update_matches_dense_eigendecomposition(name, size):
    values = EDGE_CASE_SPECTRA[name]
    rng = np.random.default_rng(0)
    for decades in (0, 8, 30) * 5:
        vectors = np.linalg.qr(rng.normal(size=(len(values),) * 2)).Q
        weights = rng.normal(size=len(values)) * 0.1 ** rng.uniform(
            0, decades, len(values)
        )
        update = size * vectors @ weights
        matrix = vectors * values @ vectors.T + np.outer(update, update)
        eigvals, eigvecs = rank_one_update(values, vectors, update)
        tolerance = 1e-13 * np.linalg.norm(matrix, 2)
        np.testing.assert_allclose(
            eigvals, np.linalg.eigvalsh(matrix), rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            eigvecs * eigvals @ eigvecs.T, matrix, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(len(values)), atol=1e-13)


def test_incremental_batch_and_merged_spectra_match():
    rows = 1e6 + np.random.default_rng(1).normal(size=(300, 12)) * np.logspace(0, 2, 12)
    empty = Spectrum.empty(12)
    expected = 300 * np.cov(rows.T, bias=True)
    incremental = reduce(Spectrum.with_rows, rows[:, None], empty)
    merged = reduce(Spectrum.merged, map(empty.with_rows, np.split(rows, [1, 5, 200])))
    for actual in (incremental, empty.with_rows(rows), merged):
        assert actual.n == 300 and actual.mean == pytest.approx(
            rows.mean(axis=0), abs=1e-8
        )
        scatter = actual.vectors * actual.values @ actual.vectors.T
        np.testing.assert_allclose(scatter, expected, atol=1e-5)


@pytest.mark.parametrize("n_partitions", [1, 11])
def test_fit_is_accurate_with_large_mean_for_any_partitioning(
    spark, monkeypatch, n_partitions
):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    rng = np.random.default_rng(2)
    rows = 1e9 + rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20))
    rows[:150] = rows[0]
    df = table(spark, enumerate(rows.tolist()), EMBEDDINGS_SCHEMA)
    model = fit_whitening(df.repartition(n_partitions, "embedding"), n_components=4)

    values, basis = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(rows.T - 1e9, bias=True))
    )
    np.testing.assert_allclose(model.variances, values[:4], rtol=1e-10)
    np.testing.assert_allclose(model.explained, values[:4] / values.sum(), rtol=1e-7)
    np.testing.assert_allclose(
        abs(model.components.T @ basis[:, :4]), np.eye(4), atol=1e-6
    )
    assert (
        model.n == 400
        and (model.components.max(axis=0) > -model.components.min(axis=0)).all()
    )
    assert (
        identity_error(df.select(model.whiten("embedding").alias("w")), "w", 4) < 1e-10
    )


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    # The corners of a square give two equal eigenvalues, and the third dimension has zero variance.
    corners = [[x, y, 5.0] for x in (-2.0, 2.0) for y in (1.0, 5.0)]
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [np.nan] * 3,
        [np.inf, 0.0, 0.0],
        [1.0],
        [1.0] * 4000,
    ]
    df = table(
        spark, [(None, vector) for vector in corners + invalid], EMBEDDINGS_SCHEMA
    )
    model = fit_whitening(
        df.withColumnRenamed("embedding", "a.b"), "a.b", n_components=9
    )
    assert (
        model.n == 4
        and model.variances == pytest.approx([4, 4, 0])
        and model.variances[2] == 0
    )

    actual = [row[0] for row in df.select(model.whiten("embedding")).collect()]
    whitened = np.array([vector for vector in actual if vector is not None])
    assert actual.count(None) == len(invalid)
    np.testing.assert_allclose(
        whitened.T @ whitened / 4, np.diag([1, 1, 0]), atol=1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "n_rows"),
    [
        ([], 0),
        ([None, []], 0),
        ([[np.nan, 1.0]], 0),
        ([[0.5, 1.0], [3e38, 0.0], [1.0], None], 2),
    ],
)
def test_job_handles_zero_or_one_valid_vector(spark, tmp_path, vectors, n_rows):
    ids = np.arange(len(vectors))
    columns = ids, pa.array(vectors, pa.list_(pa.float32())), ids
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding", "x"]), tmp_path / "embeddings.parquet"
    )
    actual = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == [
        (0, c, 1, 0, 0, 0, 1) for c in range(1, n_rows + 1)
    ]


def test_job_matches_dense_eigendecomposition(spark, small_dir):
    ids, vectors = zip(
        *sorted(read_table_rows(small_dir, "embeddings", "vec_id", "embedding"))
    )
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n = len(ids)
    centred = (n * x - x.sum(axis=0)) / n
    values, basis = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = (centred @ basis / np.sqrt(values))[:, :32]

    pdf = jobs.whitened_embeddings(spark, small_dir).toPandas()
    pdf = pdf.sort_values(["vec_id", "component"])
    actual = {name: column.to_numpy().reshape(n, 32) for name, column in pdf.items()}
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["deviation"].T == np.square(n * x - x.sum(axis=0)).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-8)
    np.testing.assert_allclose(
        actual["explained"] / (values[:32] / values.sum()), 1, rtol=1e-9
    )
    assert set(pdf.n) == {n} and pdf.identity_error.nunique() == 1
    assert pdf.identity_error.max() < 1e-10
