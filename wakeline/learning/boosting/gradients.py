"""Gradient statistics aggregated across shards, and the leaf scores and gains derived from them.

For each tree in a round, a vessel contributes a column of statistics: its residual (one-hot label
minus probability) for each of the tree's classes, a Hessian (curvature) term, and a count of 1. The
Hessian term sums p(1 - p) over those classes; this trace bounds the full Hessian for all of them.

Statistics are quantized to a binary grid on which every total is exactly representable. Summation
is then exact in any order or grouping, so the trees do not depend on the number of shards.
"""

import math

import numpy as np

from wakeline.functions.arrays import softmax
from wakeline.learning.boosting.settings import BoostingParams

# Indices of the Hessian term and the count within the gradient statistics.
CURVATURE, COUNT = -2, -1

# Approximate number of scores per chunk, sized to fit in the CPU cache.
_CHUNK_SCORES = 24_576

# Replaces an L2 penalty of 0, to avoid division by zero when a leaf's Hessian is 0.
_MIN_L2_PENALTY = 1e-16


def quantize(values: np.ndarray, max_total: float) -> np.ndarray:
    """Round to the finest binary grid on which totals up to ``max_total`` are exact as doubles."""
    scale = 2.0 ** (52 - math.ceil(math.log2(max_total)))
    scaled = values * scale
    return np.multiply(np.rint(scaled, out=scaled), 1 / scale, out=scaled)


def compute_gradient_stats(
    scores: np.ndarray, labels: np.ndarray, settings: BoostingParams, n_vessels: int
) -> np.ndarray:
    """Compute gradient statistics from raw scores, with shape (tree, statistic, vessel).

    ``n_vessels`` is the total vessel count; ``scores`` may cover only a subset.
    """
    n_classes = scores.shape[1]
    n_trees = settings.trees_per_round(n_classes)
    chunk_size = _CHUNK_SCORES // n_classes + 1
    weights = np.array(settings.class_weights or np.ones(n_classes))
    stats = np.ones((n_trees, n_classes // n_trees + 2, len(labels)))
    for rows in (
        slice(start, start + chunk_size) for start in range(0, len(labels), chunk_size)
    ):
        probs = softmax(np.asfortranarray(scores[rows])).T
        per_tree_shape = n_trees, -1, probs.shape[1]
        chunk_stats = np.empty((n_trees, stats.shape[1] - 1, probs.shape[1]))
        chunk_stats[:, :-1] = (np.arange(n_classes)[:, None] == labels[rows]).reshape(
            per_tree_shape
        )
        chunk_stats[:, :-1] -= probs.reshape(per_tree_shape)
        probs *= 1 - probs
        probs.reshape(per_tree_shape).sum(axis=1, out=chunk_stats[:, -1])
        if settings.class_weights:
            chunk_stats *= weights[labels[rows]]
        stats[:, :COUNT, rows] = quantize(chunk_stats, n_vessels * weights.max())
    return stats


def leaf_scores(stats: np.ndarray, settings: BoostingParams) -> np.ndarray:
    """Return leaf scores per node and class: a clipped Newton step scaled by the learning rate."""
    steps = _soft_threshold_residuals(stats, settings) / _regularized_hessian(
        stats, settings
    )
    return settings.rate * steps.clip(-settings.max_step, settings.max_step).T


def loss_reduction(stats: np.ndarray, settings: BoostingParams) -> np.ndarray:
    """Return a second-order estimate of each leaf's loss reduction from a full Newton step."""
    residuals = _soft_threshold_residuals(stats, settings)
    return (
        np.einsum("cn,cn->n", residuals, residuals)
        / _regularized_hessian(stats, settings)
        * 0.5
    )


def l2_penalty(settings: BoostingParams) -> float:
    """Return the L2 regularization term added to a leaf's Hessian."""
    return settings.l2 or _MIN_L2_PENALTY


def _soft_threshold_residuals(
    stats: np.ndarray, settings: BoostingParams
) -> np.ndarray:
    """Shrink each class's residual towards zero by the L1 penalty."""
    residuals = stats[:CURVATURE]
    return (
        residuals - residuals.clip(-settings.l1, settings.l1)
        if settings.l1
        else residuals
    )


def _regularized_hessian(stats: np.ndarray, settings: BoostingParams) -> np.ndarray:
    return stats[CURVATURE] + l2_penalty(settings)
