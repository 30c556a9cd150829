"""Cumulative node sums at every threshold, and pruning of split candidates.

Unlike per-bin histograms, cumulative sums need no extra pass after sibling subtraction. They are
equally exact, so the resulting split matches an exhaustive search.
"""

import math
from collections.abc import Callable, Sequence
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

from wakeline.learning.boosting.gradients import COUNT, CURVATURE, l2_penalty
from wakeline.learning.boosting.settings import BoostingParams

# Empty cells are dropped when at most this fraction of the cells would remain.
_FILLED_SHARE = 0.75

# Safety margin well above the relative rounding error of a loss reduction bound.
_TOLERANCE = 1e-12

# Packed sums are exact as long as n_rows ** 2 * n_classes is below this limit.
PACKING_RANGE = 2**50


class Packing(NamedTuple):
    """A packed row encoding of sums that omits the last residual when there are several.

    A row's residuals sum to zero up to rounding error. The remainder is stored in the fractional
    part of the count, scaled by ``unit``, so the last residual can be restored bit for bit.
    Approximating it as the negated sum of the others is off by less than ``noise`` for any subset
    of the rows.
    """

    n_classes: int
    unit: float
    noise: float

    @classmethod
    def pack(
        cls,
        sums: np.ndarray,
        all_reduce: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> tuple["Packing", np.ndarray]:
        """Return the encoding and packed rows for ``sums``, which has one column per vessel.

        ``all_reduce`` turns local totals into totals over all rows that will be aggregated together.
        """
        residuals = sums[:CURVATURE]
        error_bound = _TOLERANCE * np.abs(residuals).sum()
        if len(residuals) == 1:
            return cls(1, 0.0, *all_reduce(np.array([error_bound]))), np.column_stack(
                sums
            )
        remainders = residuals.sum(axis=0)
        error_bound, remainder_bound = all_reduce(
            np.array([error_bound, np.abs(remainders).sum()])
        )
        unit = 2.0 ** (math.frexp(remainder_bound)[1] + 2)
        rows = np.column_stack(
            [*residuals[:-1], sums[CURVATURE], sums[COUNT] + remainders / unit]
        )
        return cls(len(residuals), unit, error_bound + remainder_bound), rows

    def unpack(self, rows: np.ndarray) -> np.ndarray:
        """Decode each aggregated packed row into a column of unpacked sums."""
        sums = np.empty((self.n_classes + 2, len(rows)))
        n_stored = rows.shape[1] + CURVATURE
        sums[:n_stored], sums[CURVATURE] = rows.T[:n_stored], rows[:, CURVATURE]
        np.rint(rows[:, COUNT], out=sums[COUNT])
        if n_stored < self.n_classes:
            sums[n_stored] = (rows[:, COUNT] - sums[COUNT]) * self.unit - sums[
                :n_stored
            ].sum(axis=0)
        return sums


def as_complex_views(rows: np.ndarray) -> list[np.ndarray]:
    """View each pair of columns as one complex column, halving the number of additions."""
    n_paired = rows.shape[1] // 2 * 2
    return [*rows[:, :n_paired].view(complex).T, *rows[:, n_paired:].T]


class RunningSums(NamedTuple):
    """Packed inclusive prefix sums within each feature, one row for each of the sorted ``cells``."""

    cells: np.ndarray
    left: np.ndarray

    @classmethod
    def of(
        cls, cells: np.ndarray, cell_sums: np.ndarray, starts: np.ndarray
    ) -> "RunningSums":
        """Accumulate ``cell_sums`` in place, resetting at each feature offset in ``starts``."""
        for column in as_complex_views(cell_sums):
            # Each feature's cells sum to the node total, so subtracting it resets the cumulative sum.
            column[starts[1:]] -= column[: starts[1] if len(starts) > 1 else None].sum()
            column.cumsum(out=column)
        return cls(cells, cell_sums)

    def thinned(self, starts: np.ndarray) -> "RunningSums":
        """Drop empty cells if there are many, always keeping each feature's first cell."""
        counts = self.left[:, COUNT]
        keep_mask = np.empty(len(self.cells), bool)
        np.not_equal(counts[1:], counts[:-1], out=keep_mask[1:])
        keep_mask[starts] = True
        if np.count_nonzero(keep_mask) > _FILLED_SHARE * len(keep_mask):
            return self
        [indices] = keep_mask.nonzero()
        return RunningSums(
            self.cells[indices], self.left.take(indices, axis=0, mode="clip")
        )

    def contenders(self, packing: Packing, settings: BoostingParams) -> np.ndarray:
        """Return the sorted indices of a few candidate cells, including all with the maximum gain.

        Ignoring the L1 penalty, children with residuals l and r and regularized Hessians a and b
        reduce the loss by half of (|l + r|^2 + |l (a + b) - (l + r) a|^2 / ab) / (a + b). Its square
        root is a norm in l and r, so the triangle inequality bounds the effect of the penalty and
        of rounding error.
        """
        node_total = self.left[-1]
        l2 = l2_penalty(settings)
        reg_hessian = node_total[CURVATURE] + 2 * l2
        transform = _residual_basis(packing.n_classes).copy("F")
        newton_step = transform[:CURVATURE] @ node_total / reg_hessian
        transform[:CURVATURE, CURVATURE] = -newton_step
        sums = transform @ self.left.T

        left_hessian = sums[CURVATURE]
        right_hessian = node_total[CURVATURE] - sums[CURVATURE]
        is_valid = (left_hessian >= settings.min_leaf_weight) & (
            right_hessian >= settings.min_leaf_weight
        )
        if settings.min_leaf_rows > 1 or not settings.min_leaf_weight:
            min_count = settings.min_leaf_rows - 0.5
            is_valid &= (sums[COUNT] > min_count) & (
                sums[COUNT] < round(node_total[COUNT]) - min_count
            )
        left_hessian += l2
        right_hessian += l2
        left_hessian *= right_hessian
        sums[:CURVATURE] -= l2 * newton_step[:, None]
        gains = np.einsum(
            "cn,cn->n", sums[:CURVATURE], sums[:CURVATURE], out=right_hessian
        )
        gains /= left_hessian
        np.copyto(gains, -np.inf, where=~is_valid)

        best = gains.argmax()
        if not is_valid[best]:
            return np.empty(0, np.intp)
        baseline = newton_step @ newton_step
        lower_bound = math.sqrt(reg_hessian * (baseline + gains[best])) * (
            1 - _TOLERANCE
        )
        lower_bound -= settings.l1 * math.sqrt(
            packing.n_classes * reg_hessian / left_hessian[best]
        )
        lower_bound -= (
            2 * packing.noise * math.sqrt(2 / (settings.min_leaf_weight + l2))
        )
        return (gains >= max(lower_bound, 0) ** 2 / reg_hessian - baseline).nonzero()[0]


def contenders_of_nodes(
    lefts: Sequence[np.ndarray],
    packing: Packing,
    settings: BoostingParams,
    n_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``RunningSums.contenders`` for many nodes that share the same cells.

    Works in chunks of about ``n_bytes``. Returns each candidate's node, cell index and packed sums.
    """
    (n_cells, width), l2 = lefts[0].shape, l2_penalty(settings)
    node_totals = np.array([left[-1] for left in lefts]).T
    reg_hessian = node_totals[CURVATURE] + 2 * l2
    newton_step = node_totals[:CURVATURE] / reg_hessian
    terms = np.vstack(
        [newton_step, node_totals[CURVATURE], np.rint(node_totals[COUNT])]
    )[:, :, None]

    chunk_size = n_bytes // (8 * width) + 1
    gains = np.empty((len(lefts), n_cells))
    cells_per_chunk = math.ceil(n_cells / math.ceil(n_cells / chunk_size))
    nodes_per_chunk = chunk_size // cells_per_chunk
    for node, cell in product(
        range(0, len(lefts), nodes_per_chunk), range(0, n_cells, cells_per_chunk)
    ):
        nodes = slice(node, node + nodes_per_chunk)
        cells = slice(cell, cell + cells_per_chunk)
        sums = np.empty((width, *gains[nodes, cells].shape))
        for index, left in enumerate(lefts[nodes]):
            sums[:, index] = left[cells].T
        _rate_roughly(
            sums, terms[:, nodes], packing.n_classes, settings, gains[nodes, cells]
        )

    best_indices = gains.argmax(axis=1)
    best_gains = np.maximum(gains[np.arange(len(lefts)), best_indices], 0)
    left_hessian = np.array(
        [left[best, CURVATURE] for left, best in zip(lefts, best_indices.tolist())]
    )
    hessian_product = (left_hessian + l2) * (node_totals[CURVATURE] - left_hessian + l2)
    baseline = _squared_length(
        newton_step, packing.n_classes, np.empty_like(reg_hessian)
    )
    lower_bound = np.sqrt(reg_hessian * (baseline + best_gains)) * (1 - _TOLERANCE)
    lower_bound -= settings.l1 * np.sqrt(
        packing.n_classes * reg_hessian / hessian_product
    )
    lower_bound -= 2 * packing.noise * math.sqrt(2 / (settings.min_leaf_weight + l2))
    gain_cutoffs = np.maximum(lower_bound, 0) ** 2 / reg_hessian - baseline
    nodes, indices = np.divmod(np.flatnonzero(gains >= gain_cutoffs[:, None]), n_cells)
    offsets = nodes.searchsorted(np.arange(len(lefts) + 1)).tolist()
    rows = [
        left.take(indices[start:end], axis=0)
        for left, start, end in zip(lefts, offsets, offsets[1:])
    ]
    return nodes, indices, np.concatenate(rows)


def _rate_roughly(
    sums: np.ndarray,
    terms: np.ndarray,
    n_classes: int,
    settings: BoostingParams,
    merits: np.ndarray,
) -> None:
    """Write approximate, scaled split gains to ``merits``, overwriting ``sums`` in the process.

    ``terms`` holds each node's Newton step, total Hessian and row count.
    """
    left_hessian = sums[CURVATURE]
    right_hessian = terms[CURVATURE] - sums[CURVATURE]
    scratch = sums[COUNT]
    is_invalid = (left_hessian < settings.min_leaf_weight) | (
        right_hessian < settings.min_leaf_weight
    )
    if settings.min_leaf_rows > 1 or not settings.min_leaf_weight:
        min_count = settings.min_leaf_rows - 0.5
        is_invalid |= (sums[COUNT] < min_count) | (
            sums[COUNT] > terms[COUNT] - min_count
        )
    left_hessian += l2_penalty(settings)
    right_hessian += l2_penalty(settings)
    right_hessian *= left_hessian
    for residuals, newton_step in zip(sums, terms[:CURVATURE]):
        residuals -= np.multiply(left_hessian, newton_step, out=scratch)
    np.divide(
        _squared_length(sums[:CURVATURE], n_classes, scratch), right_hessian, out=merits
    )
    np.copyto(merits, -np.inf, where=is_invalid)


def _squared_length(
    residuals: np.ndarray, n_classes: int, scratch: np.ndarray
) -> np.ndarray:
    """Return the squared norm of packed residuals, including the omitted one. Overwrites both arrays."""
    if n_classes == 1:
        return np.square(residuals[0], out=scratch)
    total = residuals[0]
    for residual in residuals[1:]:
        total = np.add(total, residual, out=scratch)
    np.square(total, out=scratch)
    for residual in residuals:
        scratch += np.square(residual, out=residual)
    return scratch


@cache
def _residual_basis(n_classes: int) -> np.ndarray:
    """Return a change of basis that gives packed residuals the norm of the full residual vector."""
    basis = np.eye(max(n_classes, 2) + 1)
    if n_classes > 1:
        basis[:CURVATURE, :CURVATURE] += (math.sqrt(n_classes) - 1) / (n_classes - 1)
    return basis
