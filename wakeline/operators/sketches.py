"""Low-dimensional sketches of feature vectors, whose distances lower-bound the true distances.

A sketch holds a vector's coordinates on a few principal axes and the norm of the residual. The axes
are fitted on median-centred vectors normalised to unit length, so that a few outlier tracks cannot
dominate them. The choice of axes affects only how tight the bounds are, not their validity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.arrays import from_matrix, to_matrix

N_AXES = 15

# The axes are fitted on a random sample of about this many vectors.
SAMPLE_ROWS = 2_048

# Clipping limit and conservative relative error bound for storing sketches as float32.
_LARGEST, _ROUNDING = 1e30, 1e-6


@dataclass(frozen=True)
class Projection:
    """A projection onto orthonormal ``axes`` (one per column) with its origin at ``centre``."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_rows: int) -> "Projection":
        """Fit on ``features`` sampled from ``n_rows`` input rows. Empty input yields no axes."""
        sampled_df = df.filter(f"pmod(xxhash64(*), {max(n_rows, 1)}L) < {SAMPLE_ROWS}")
        sample = sampled_df.select("features").toArrow()["features"]
        if len(sample) == 0:
            return cls(np.zeros(1), np.zeros((0, 0)))
        centre = np.median(to_matrix(sample), axis=0)
        centred = to_matrix(sample) - centre
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        directions = centred / np.where(norms > 0, norms, 1)
        return cls(
            centre, np.linalg.eigh(directions.T @ directions).eigenvectors[:, -N_AXES:]
        )

    def sketch(self, vectors: Column | str) -> Column:
        """Compute the sketch of each vector."""

        def project(batch: pa.Array) -> pa.Array:
            centred = to_matrix(batch) - self.centre
            axes = self.axes.reshape(centred.shape[1], self.axes.shape[1])
            coords = centred @ axes
            sketches = np.column_stack(
                [coords, np.linalg.norm(centred - coords @ axes.T, axis=1)]
            )
            return from_matrix(sketches.clip(-_LARGEST, _LARGEST).astype(np.float32))

        return F.arrow_udf(project, "array<float>")(vectors)


def sketch_radii(sketches: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Pad ``radii`` for rounding error so that a search over sketches has no false negatives."""
    return radii + _ROUNDING * (radii + np.linalg.norm(sketches, axis=1))
