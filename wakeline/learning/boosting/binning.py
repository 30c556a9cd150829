"""Feature binning: candidate split thresholds shared by all shards of a fit."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions.arrays import to_matrix
from wakeline.learning.boosting.settings import MAX_BINS, FitSpec

# Bin indices per feature: one for missing values and ``MAX_BINS`` for the rest.
BIN_SLOTS = MAX_BINS + 1

# Values this close differ only by floating-point summation error, so no threshold separates them.
_NOISE_TOLERANCE = 1e-9

# Thresholds sit just above the midpoint, so a value at the midpoint goes left despite rounding.
_MIDPOINT_FRACTION = 0.5 + 2**-24

# Number of features whose quantiles are computed together in one task.
_FEATURES_PER_TASK = 8


class Binning(NamedTuple):
    """Parameters that determine a fit's thresholds. The held-out ``fold`` is excluded."""

    fold: int
    bins: int
    bin_rows: int

    @classmethod
    def of(cls, fit: FitSpec) -> "Binning":
        """Return the binning parameters for ``fit``."""
        return cls(fit.fold, fit.settings.bins, fit.settings.bin_rows)


def find_thresholds(
    labelled_df: DataFrame, binnings: Iterable[Binning], n_vessels: int
) -> dict[Binning, np.ndarray]:
    """Compute ``BIN_SLOTS`` ascending thresholds per binning and feature, padded with infinity.

    All binnings are computed in a single pass, with the features distributed across tasks.
    """
    binnings = sorted(set(binnings))

    def compute_slice_thresholds(table: pa.Table) -> pa.Table:
        folds = table["fold"].to_numpy()
        sample_keys = table["ticket"].to_numpy()
        sample_masks = [
            (folds != fold) & (sample_keys < bin_rows) for fold, _, bin_rows in binnings
        ]
        thresholds = []
        for column in np.fmax(to_matrix(table["some"]).T, -np.inf):
            order = column.argsort()
            for binning, mask in zip(binnings, sample_masks):
                thresholds.append(
                    _compute_thresholds(column[order[mask[order]]], binning.bins)
                )
        return pa.table(
            {
                "first": table["first"][:1],
                "thresholds": [np.stack(thresholds).tobytes()],
            }
        )

    sample_key_expr = f"pmod(xxhash64(ship, 'bins'), {n_vessels}L) AS ticket"
    start_expr = f"explode(sequence(1, size(features), {_FEATURES_PER_TASK})) AS first"
    slice_expr = f"slice(features, first, {_FEATURES_PER_TASK}) AS some"
    sample_df = labelled_df.selectExpr("fold", "features", sample_key_expr)
    sample_df = sample_df.filter(
        f"ticket < {max(binning.bin_rows for binning in binnings)}"
    )
    sliced_df = sample_df.selectExpr("*", start_expr).selectExpr(
        "first", "fold", "ticket", slice_expr
    )
    rows = (
        sliced_df.groupBy("first")
        .applyInArrow(compute_slice_thresholds, "first INT, thresholds BINARY")
        .collect()
    )
    thresholds = np.frombuffer(b"".join(row.thresholds for row in sorted(rows)))
    return dict(
        zip(
            binnings,
            thresholds.reshape(-1, len(binnings), BIN_SLOTS).transpose(1, 0, 2),
        )
    )


def assign_bins(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the bin index per vessel and feature: the number of thresholds the value exceeds."""
    columns = zip(thresholds, np.fmax(values.T, -np.inf))
    return np.column_stack(
        [edges.searchsorted(column).astype(np.uint8) for edges, column in columns]
    )


def _compute_thresholds(sorted_values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between distinct sorted values, only at quantiles if there are too many."""
    boundaries = (
        np.flatnonzero(
            ~np.isclose(
                sorted_values[:-1],
                sorted_values[1:],
                rtol=_NOISE_TOLERANCE,
                atol=_NOISE_TOLERANCE,
            )
        )
        + 1
    )
    n_missing = sorted_values.searchsorted(-np.inf, side="right")
    if np.count_nonzero(boundaries > n_missing) >= n_bins:
        ranks = np.linspace(n_missing, len(sorted_values), n_bins, endpoint=False)
        boundaries = np.unique(
            boundaries.take(boundaries.searchsorted(ranks[ranks > 0]), mode="clip")
        )
    lower = sorted_values[boundaries - 1]
    upper = sorted_values[boundaries]
    thresholds = np.full(BIN_SLOTS, np.inf)
    midpoints = lower * (1 - _MIDPOINT_FRACTION) + upper * _MIDPOINT_FRACTION
    thresholds[: len(boundaries)] = np.fmin(midpoints, np.nextafter(upper, -np.inf))
    return thresholds
