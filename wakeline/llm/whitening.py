"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

1. Each partition maintains the eigendecomposition of its mean-centred scatter matrix, adding new
   vectors through centred rank-one updates.
2. A tree reduction merges these spectra, applying each eigenpair of one as an update to the other.
3. A Rayleigh-Ritz pass removes accumulated rounding error: Spark aggregates the covariance of all
   vectors within the leading subspace, and its eigenvectors give the final components.

Vectors are never shuffled. They are centred before any multiplication, so no precision is lost when
the mean is far larger than the spread. The driver only holds matrices sized by the dimension.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.arrays import flatten_to_numpy, from_matrix
from wakeline.functions.formulas import quoted
from wakeline.llm.batches import Batches
from wakeline.llm.secular import rank_one_update
from wakeline.workspace import materialize

# Maximum number of spectra merged by one task.
FAN_IN = 8

_SPECTRUM_SCHEMA = "part LONG, n LONG, spectrum BINARY"


@dataclass(frozen=True)
class Spectrum:
    """The ``mean`` of ``n`` vectors and their scatter matrix's eigenpairs, in ascending order."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> "Spectrum":
        """Return the spectrum of an empty set of vectors."""
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return the spectrum updated with a batch of vectors.

        A QR decomposition first reduces the centred batch to at most one row per dimension. This
        preserves the scatter matrix and bounds the number of updates regardless of batch size.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return self._updated(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Return the combined spectrum of both sets of vectors."""
        return self._updated(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _updated(
        self, n: int, mean: np.ndarray, updates: Iterable[np.ndarray]
    ) -> "Spectrum":
        n_total = self.n + n
        delta = mean - self.mean
        eigenpairs = (self.values, self.vectors)
        for update in (*updates, math.sqrt(self.n * n / n_total) * delta):
            eigenpairs = rank_one_update(*eigenpairs, update)
        return Spectrum(n_total, self.mean + delta * (n / n_total), *eigenpairs)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted by ``fit_whitening`` on ``n`` vectors.

    Attributes:
        components: Unit eigenvectors of the covariance as columns, ordered by descending
            ``variances``. The largest-magnitude entry of each is positive.
        variances: The eigenvalues, with divisor ``n``; values within rounding error are set to 0.
        total_variance: The trace of the covariance, over all dimensions.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component; 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1)

    def whiten(self, vectors: Column | str) -> Column:
        """Centre each vector, project it onto the components and scale it to unit variance.

        Zero-variance components yield 0. Vectors that ``fit_whitening`` would skip yield null.
        """
        stddevs, mean = np.sqrt(self.variances), self.mean
        whitening_matrix = self.components / np.where(stddevs > 0, stddevs, np.inf)

        def project(list_array: pa.Array) -> pa.Array:
            is_valid, matrix = _extract_valid_vectors(list_array, len(mean))
            indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
            return from_matrix((matrix - mean) @ whitening_matrix).take(indices)

        return F.arrow_udf(project, "array<double>")(vectors)


def fit_whitening(
    rows: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``n_components`` (all by default) on the valid vectors of an array column.

    A vector is skipped if it is null, has a null or non-finite entry, or differs from the most
    common length (ties go to the longest). Duplicate rows each count, and other columns are
    ignored regardless of their names. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace. If no vectors are valid, ``n`` is 0 and the model has no components.
    """
    vectors_df = rows.select(F.col(quoted(column)).alias("vector"))
    [dimension] = vectors_df.selectExpr(
        "-mode(nullif(-array_size(vector), 0), true)"
    ).first()
    spectrum = _compute_merged_spectrum(vectors_df, dimension) if dimension else None
    if spectrum is None or spectrum.n == 0:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)

    # Oversample the basis 2x so the last components stay accurate even with clustered eigenvalues.
    n_components = min(n_components or dimension, dimension)
    basis = np.linalg.qr(spectrum.vectors[:, ::-1][:, : 2 * n_components]).Q
    eigenpairs = np.linalg.eigh(
        compute_covariance(vectors_df, "vector", spectrum.mean, basis)
    )
    variances, rotation = (array[..., ::-1][..., :n_components] for array in eigenpairs)
    components = basis @ rotation
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(n_components)]
    )

    tolerance = dimension * np.finfo(float).eps
    is_noise = (
        variances
        <= tolerance * variances[0] + np.square(tolerance * spectrum.mean).max()
    )
    variances = np.where(is_noise, 0.0, variances)
    trace = float(spectrum.values.sum() / spectrum.n)
    return WhiteningModel(spectrum.n, spectrum.mean, components, variances, trace)


def compute_covariance(
    rows: DataFrame, column: str, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the population covariance of the valid vectors projected onto the basis columns.

    ``centre`` is subtracted first and should be near the mean; any residual offset is corrected.
    """
    size = basis.shape[1] + 1

    def accumulate_moments(matrices: Iterator[np.ndarray]) -> dict:
        moment_sums = np.zeros((size, size))
        for matrix in matrices:
            coordinates = np.column_stack(
                [np.ones(len(matrix)), (matrix - centre) @ basis]
            )
            moment_sums += coordinates.T @ coordinates
        return {"place": np.arange(moment_sums.size), "value": moment_sums.ravel()}

    vectors_df = rows.select(quoted(column))
    partials_df = _summarize_partitions(
        vectors_df, len(centre), accumulate_moments, "place LONG, value DOUBLE"
    )
    sums_table = partials_df.groupBy("place").sum("value").toArrow().sort_by("place")
    moment_sums = sums_table.column(1).to_numpy().reshape(size, size)
    moments = moment_sums / max(moment_sums[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def identity_error(rows: DataFrame, column: str, dimension: int) -> float:
    """Return the maximum absolute deviation of the whitened covariance from the identity."""
    identity = np.eye(dimension)
    return float(
        np.abs(
            compute_covariance(rows, column, np.zeros(dimension), identity) - identity
        ).max()
    )


def _compute_merged_spectrum(vectors_df: DataFrame, dimension: int) -> Spectrum:
    def serialize(partition_id: int, spectrum: Spectrum) -> dict:
        payload = np.vstack(
            [spectrum.mean, spectrum.values, spectrum.vectors]
        ).tobytes()
        return {"part": [partition_id], "n": [spectrum.n], "spectrum": [payload]}

    def deserialize(row: dict) -> Spectrum:
        matrix = np.frombuffer(row["spectrum"]).reshape(-1, dimension)
        return Spectrum(row["n"], matrix[0], matrix[1], matrix[2:])

    def decompose(matrices: Iterator[np.ndarray]) -> dict:
        spectrum = reduce(Spectrum.with_rows, matrices, Spectrum.empty(dimension))
        return serialize(TaskContext.get().partitionId(), spectrum)

    def merge_spectra(group: pa.Table) -> pa.Table:
        first, *others = map(deserialize, group.sort_by("part").to_pylist())
        merged = reduce(Spectrum.merged, (other for other in others if other.n), first)
        return pa.table(serialize(group["part"][0].as_py() // FAN_IN, merged))

    spectra_df = materialize(
        _summarize_partitions(vectors_df, dimension, decompose, _SPECTRUM_SCHEMA)
    )
    n_partitions = spectra_df.count()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        groups = spectra_df.withColumn("group", F.expr(f"int(part div {FAN_IN})"))
        groups = groups.repartitionById(n_partitions, "group").groupBy("group")
        spectra_df = groups.applyInArrow(merge_spectra, _SPECTRUM_SCHEMA)
    [merged_row] = spectra_df.collect()
    return deserialize(merged_row.asDict())


def _summarize_partitions(
    vectors_df: DataFrame,
    dimension: int,
    summarize: Callable[[Iterator[np.ndarray]], dict],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to each partition's valid vectors, streamed as one matrix per batch."""

    def process_partition(batches: Batches) -> Batches:
        matrices = (
            _extract_valid_vectors(batch.column(0), dimension)[1] for batch in batches
        )
        yield pa.record_batch(summarize(filter(len, matrices)))

    return vectors_df.mapInArrow(process_partition, schema)


def _extract_valid_vectors(
    list_array: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and a matrix of the lists that consist of ``dimension`` finite numbers."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    is_valid = (lengths == dimension) & (lengths > 0)
    matrix = (
        flatten_to_numpy(list_array.filter(is_valid))
        .astype(float)
        .reshape(is_valid.sum(), dimension)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]
