"""Tests that a team's boosting rounds avoid redundant computation."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.test_boosting import random_shard
from wakeline.learning import presets
from wakeline.learning.boosting import forests, growing, running_sums, team_sums, teams


def grow(totals, shard):
    return growing._grow_trees(
        totals, {0: range(3)}, [shard.settings], shard.scores.shape[1]
    )


@pytest.fixture
def team(tmp_path):
    return teams.Team(f"file:{tmp_path}", 0, 1)


def test_member_updates_scores_without_tree_traversal(team, monkeypatch):
    shard = random_shard(presets.EARLY_STOP_ON_LOSS, 8000, 6)
    expected = grow(growing._SingleShardTotals(0, shard), shard)
    monkeypatch.setattr(forests, "_walk", None)
    assert grow(growing._TeamTotals(0, shard, team), shard) == expected


def test_team_expands_few_nodes_pruned_by_leaf_limit(team, monkeypatch):
    shard = random_shard(presets.STOPPED_ON_F1, 20_000, 6)
    expanded = []
    exchange = team_sums.TeamSums._exchange

    def spy_exchange(sums, nodes, cuts):
        expanded.extend(nodes)
        return exchange(sums, nodes, cuts)

    monkeypatch.setattr(team_sums.TeamSums, "_exchange", spy_exchange)
    actual = grow(growing._TeamTotals(0, shard, team), shard)
    n_expanded = len(expanded)
    levelwise_totals = growing._TeamTotals(0, shard, team)
    levelwise_totals.most_wanted = math.inf
    expanded.clear()
    assert grow(levelwise_totals, shard) == actual and n_expanded < 0.85 * len(expanded)


def test_wide_node_splits_are_scored_in_chunks_against_shared_bound(team, monkeypatch):
    shard = random_shard(replace(presets.SUBSAMPLED_WIDE, depth=1), 5000, 300)
    chunk_bytes, candidate_counts = [], []
    score_approx = running_sums._rate_roughly
    score_exact = team_sums.saved_by_cuts

    def spy_score_approx(sums, *args):
        chunk_bytes.append(sums.nbytes)
        score_approx(sums, *args)

    def spy_score_exact(left, *args):
        candidate_counts.append(left.shape[1])
        return score_exact(left, *args)

    monkeypatch.setattr(running_sums, "_rate_roughly", spy_score_approx)
    monkeypatch.setattr(team_sums, "saved_by_cuts", spy_score_exact)
    actual = grow(growing._TeamTotals(0, shard, team), shard)
    assert actual == grow(growing._SingleShardTotals(0, shard), shard)
    assert max(chunk_bytes) <= 2**19 and sum(candidate_counts) < len(chunk_bytes)


def test_features_with_identical_bins_share_one_histogram(team, monkeypatch):
    shard = random_shard(presets.SHALLOW, 2000, 10)
    feature_counts = []
    count_nodes = team_sums.count_nodes

    def spy_count_nodes(totals, *args):
        feature_counts.append(totals.shape[1])
        count_nodes(totals, *args)

    monkeypatch.setattr(team_sums, "count_nodes", spy_count_nodes)
    actual = grow(growing._TeamTotals(0, shard, team), shard)
    assert actual == grow(growing._SingleShardTotals(0, shard), shard)
    assert set(feature_counts) == {np.unique(shard.bins, axis=1).shape[1]} == {5}
