"""Per-node gradient histograms by feature and bin, mergeable across shards, and split finding."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wakeline.learning.boosting.binning import BIN_SLOTS
from wakeline.learning.boosting.gradients import COUNT, CURVATURE, loss_reduction
from wakeline.learning.boosting.settings import BoostingParams

# A gain below this fraction of the unsplit node's loss reduction is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


class Histogram(NamedTuple):
    """A sparse histogram with one column of ``sums`` per cell.

    ``cells`` holds ascending IDs, encoded as ``feature * BIN_SLOTS + bin``.
    """

    cells: np.ndarray
    sums: np.ndarray

    def occupied(self) -> "Histogram":
        """Return a copy without the empty cells."""
        [indices] = (self.sums[COUNT] > 0).nonzero()
        return Histogram(self.cells[indices], self.sums.take(indices, axis=1))


class Cut(NamedTuple):
    """A node's best split point: bins up to ``last_bin`` go left. Small children cannot split again."""

    gain: float
    feature: int
    last_bin: int
    left_is_small: bool
    right_is_small: bool


class Split(NamedTuple):
    """A cut together with the sums of its left and right children."""

    cut: Cut
    sides: np.ndarray


def merge_histograms(histograms: Sequence[Histogram]) -> Histogram:
    """Sum partial histograms, dropping empty cells."""
    total = np.zeros(
        (
            len(histograms[0].sums),
            max(histogram.cells[-1] for histogram in histograms) + 1,
        )
    )
    for cells, sums in histograms:
        for row, values in zip(total, sums):
            np.add.at(row, cells, values)
    return Histogram(np.arange(total.shape[1]), total).occupied()


def best_split(histogram: Histogram, settings: BoostingParams) -> Split | None:
    """Return the valid split with the highest gain, if any. Ties go to the lowest feature and bin."""
    cells, sums = histogram
    if len(cells) == 0:
        return None
    features = cells // BIN_SLOTS
    feature_starts = (features[1:] != features[:-1]).nonzero()[0] + 1
    node_total = sums[:, : feature_starts[0] if len(feature_starts) else None].sum(
        axis=1, keepdims=True
    )
    # Each feature's cells sum to the node total, so subtracting it resets the cumulative sum.
    left = sums.copy()
    left[:, feature_starts] -= node_total
    return best_among(cells, left.cumsum(axis=1, out=left), node_total, settings)


def best_among(
    cells: np.ndarray, left: np.ndarray, whole: np.ndarray, settings: BoostingParams
) -> Split | None:
    """Return the best valid split among the candidate ``cells``, if any.

    ``left`` holds each candidate's left-child sums and ``whole`` holds the node total.
    """
    reductions = saved_by_cuts(left, whole, settings)
    best, [unsplit_reduction] = reductions.argmax(), loss_reduction(
        np.ascontiguousarray(whole), settings
    )
    gain = float(reductions[best] - unsplit_reduction)
    if gain <= _min_split_gain(unsplit_reduction, settings):
        return None
    child_sums = np.array([left[:, best], whole[:, 0] - left[:, best]])
    too_small = (bool(_is_too_small_to_split(sums, settings)) for sums in child_sums)
    return Split(
        Cut(gain, *divmod(int(cells[best]), BIN_SLOTS), *too_small), child_sums
    )


def saved_by_cuts(
    left: np.ndarray, whole: np.ndarray, settings: BoostingParams
) -> np.ndarray:
    """Return the combined loss reduction of each cut's children, or 0 for an invalid cut."""
    child_sums = np.concatenate([left, whole - left], axis=1)
    is_valid = (child_sums[COUNT] >= settings.min_leaf_rows) & (
        child_sums[CURVATURE] >= settings.min_leaf_weight
    )
    reductions = loss_reduction(child_sums, settings)
    n = left.shape[1]
    return (reductions[:n] + reductions[n:]) * (is_valid[:n] & is_valid[n:])


def best_splits_for_nodes(
    cells: np.ndarray,
    reductions: np.ndarray,
    left: np.ndarray,
    whole: np.ndarray,
    settings: BoostingParams,
) -> list[Split | None]:
    """Compute ``best_split`` for many nodes, given each node's best cell and its loss reduction."""
    # Keep each node's sums contiguous in memory so that rounding matches the single-node path.
    unsplit_reduction = loss_reduction(np.asfortranarray(whole), settings)
    gains = reductions - unsplit_reduction
    child_sums = np.array([left, whole - left])
    fields = (
        gains,
        *np.divmod(cells, BIN_SLOTS),
        *(_is_too_small_to_split(sums, settings) for sums in child_sums),
    )
    splits = map(
        Split,
        map(Cut, *(field.tolist() for field in fields)),
        child_sums.transpose(2, 0, 1),
    )
    exceeds_min_gain = (gains > _min_split_gain(unsplit_reduction, settings)).tolist()
    return [
        split if accepted else None for split, accepted in zip(splits, exceeds_min_gain)
    ]


def _min_split_gain(
    unsplit_reduction: np.ndarray, settings: BoostingParams
) -> np.ndarray:
    return settings.min_gain + _ROUNDING_TOLERANCE * (1 + unsplit_reduction)


def _is_too_small_to_split(sums: np.ndarray, settings: BoostingParams) -> np.ndarray:
    too_few_rows = sums[COUNT] < 2 * settings.min_leaf_rows
    return too_few_rows | (sums[CURVATURE] < 2 * settings.min_leaf_weight)
