"""Validate boosted trees against an exhaustive floating-point split search without binning."""

import numpy as np
import pandas as pd
import pytest

from wakeline.functions.arrays import softmax
from wakeline.learning.boosting.settings import BoostingParams
from wakeline.learning.draws import uniform

TOLERANCE = 1e-7


def assert_matches_exhaustive_search(
    nodes: pd.DataFrame,
    features: pd.DataFrame,
    labels: np.ndarray,
    params: BoostingParams,
    thresholds: dict[str, np.ndarray] | None = None,
) -> np.ndarray:
    """Validate one model's ``list_nodes`` output on its training vessels and return raw scores.

    ``features`` is indexed by ship. Unless ``thresholds`` is given, every distinct feature value is
    a candidate split. Each round's gradient statistics use the reported leaves of earlier rounds.
    """
    features, scores = features.fillna(-np.inf), np.zeros((len(labels), 3))
    thresholds = thresholds or {
        name: column.unique() for name, column in features.items()
    }
    masks_by_feature = {
        name: features[name].to_numpy() <= cuts[:, None]
        for name, cuts in thresholds.items()
    }
    weights = np.take(params.class_weights or (1, 1, 1), labels)[:, None]
    for round_idx, (_, trees) in enumerate(nodes.groupby("boost_round")):
        probs = softmax(scores)
        residuals = (np.eye(3)[labels] - probs) * weights
        hessians = probs * (1 - probs) * weights
        row_rand = uniform(
            features.index.to_numpy(), params.seed, round_idx // params.resample_every
        )
        permutation = np.random.default_rng([params.seed, round_idx]).permutation(
            len(features.columns)
        )
        sampled_cols = features.columns[
            permutation[: round(params.feature_sample * len(permutation))]
        ]
        left_masks = np.vstack(
            [
                masks_by_feature[name]
                for name in sampled_cols
                if name in masks_by_feature
            ]
        ).astype(float)
        for tree, tree_nodes in trees.groupby("tree"):
            classes = [tree] if params.per_class else [0, 1, 2]
            row_stats = np.c_[
                residuals[:, classes], hessians[:, classes].sum(1), np.ones(len(labels))
            ]
            row_stats *= (row_rand < params.row_sample)[:, None]
            assert set(tree_nodes.feature.dropna()) <= set(sampled_cols)
            scores[:, classes] += _replay_tree(
                tree_nodes, features, row_stats, left_masks, params
            )
    return scores


def _replay_tree(
    nodes: pd.DataFrame,
    features: pd.DataFrame,
    row_stats: np.ndarray,
    left_masks: np.ndarray,
    params: BoostingParams,
) -> np.ndarray:
    score_deltas = np.zeros_like(row_stats[:, :-2])
    node_masks = {1: np.ones(len(row_stats), bool)}
    best_gains = {}
    for node in nodes.sort_values("node").itertuples():
        in_node = node_masks.pop(node.node)
        masked_stats = row_stats * in_node[:, None]
        totals = row_stats[in_node].sum(axis=0)
        actual_stats = node.residual, node.cover, node.n_vessels
        assert actual_stats == pytest.approx(
            (totals[:-2].max(), *totals[-2:]), abs=TOLERANCE
        )
        can_split = node.node < 2**params.depth
        best_gains[node.node] = (
            _split_gains(left_masks @ masked_stats, totals, params).max()
            if can_split
            else 0
        )
        if node.feature is None:
            step = _step(totals, params).clip(-params.max_step, params.max_step)
            assert np.ravel(node.scores) == pytest.approx(
                params.rate * step, abs=TOLERANCE
            )
            score_deltas[in_node] = node.scores
        else:
            is_left = features[node.feature].to_numpy() <= node.threshold
            gains = [
                _split_gains(is_left @ masked_stats, totals, params),
                best_gains[node.node],
            ]
            assert (
                gains == pytest.approx([node.gain] * 2, abs=TOLERANCE) and node.gain > 0
            )
            node_masks |= {
                2 * node.node: in_node & is_left,
                2 * node.node + 1: in_node & ~is_left,
            }
    assert not node_masks

    leaves = {1}
    splits = set(nodes.node[nodes.feature.notna()])
    while splits & leaves:
        best_node = max(splits & leaves, key=best_gains.get)
        assert best_gains[best_node] >= max(map(best_gains.get, leaves)) - TOLERANCE
        leaves ^= {best_node, 2 * best_node, 2 * best_node + 1}
    assert len(leaves) <= (params.leaves or np.inf)
    assert len(leaves) == params.leaves or max(map(best_gains.get, leaves)) < TOLERANCE
    return score_deltas


def _step(stats: np.ndarray, params: BoostingParams) -> np.ndarray:
    shrunk_residuals = np.sign(stats[..., :-2]) * np.maximum(
        abs(stats[..., :-2]) - params.l1, 0
    )
    return shrunk_residuals / np.maximum(stats[..., -2:-1] + params.l2, 1e-30)


def _split_gains(
    left: np.ndarray, parent: np.ndarray, params: BoostingParams
) -> np.ndarray:
    def leaf_gain(stats: np.ndarray) -> np.ndarray:
        return (
            np.square(_step(stats, params)).sum(axis=-1)
            * (stats[..., -2] + params.l2)
            / 2
        )

    gains = leaf_gain(left) + leaf_gain(parent - left) - leaf_gain(parent)
    min_child_stats = np.minimum(left, parent - left)
    is_valid = (
        min_child_stats[..., -2:] >= (params.min_leaf_weight, params.min_leaf_rows)
    ).all(axis=-1)
    return np.where(is_valid & (gains > params.min_gain), gains, 0)
