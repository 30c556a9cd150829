"""Tests that columnar leaf lookup assigns vessels to the same leaves as tree traversal."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.test_boosting import random_shard
from wakeline.learning import presets
from wakeline.learning.boosting import forests, growing
from wakeline.learning.boosting.settings import BoostingParams

LEARNERS = [
    presets.LEAFWISE,
    BoostingParams(depth=4, per_class=True),
    BoostingParams(min_gain=150.0, rate=1.0),
]


def grow_forest(shard, n_rounds=3):
    totals = growing._SingleShardTotals(0, shard)
    [nodes] = growing._grow_trees(totals, {0: range(n_rounds)}, [shard.settings], 3)
    return forests.from_node_rows(pa.table(nodes))


@pytest.mark.parametrize("learner", LEARNERS)
def test_small_trees_use_columnar_scoring_without_traversal(monkeypatch, learner):
    shard = random_shard(learner, 8000, 6)
    trees = grow_forest(shard)
    traversal_results = [shard.after(trees, round_idx) for round_idx in range(3)]
    monkeypatch.setattr(forests, "_walk", None)
    for round_idx, expected in enumerate(traversal_results):
        actual = shard.by_column().after(trees, round_idx)
        np.testing.assert_array_equal(actual.scores, expected.scores)
        np.testing.assert_equal(actual.tallies(), expected.tallies())


def test_prediction_counts_break_ties_by_lowest_class():
    shard = random_shard(BoostingParams(), 500, 4)
    shard = replace(shard, scores=shard.scores.round())
    actual = shard.by_column().tallies()
    expected = np.bincount(shard.scores.argmax(axis=1))
    np.testing.assert_array_equal(
        np.bincount(actual["pred_class"], actual["n"]), expected
    )
