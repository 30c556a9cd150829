"""Tests that teams of tasks match single-shard training without a Spark job per tree level."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.test_boosting import VARIED_LEARNERS, fit_all, fleet, random_shard
from wakeline import limits
from wakeline.learning import presets
from wakeline.learning.boosting import growing, shards, team_sums, teams
from wakeline.learning.boosting.settings import BoostingParams
from wakeline.storage import Location
from wakeline.workspace import get_shared_dir


@pytest.fixture(scope="module")
def vessels(spark):
    return fleet(spark, 600)


@pytest.fixture
def passes(monkeypatch):
    """Record the output schema of each pass over the shards."""
    schemas, original_map = [], shards.ShardTable.map

    def spy_map(table, func, active, schema):
        schemas.append(schema)
        return original_map(table, func, active, schema)

    monkeypatch.setattr(shards.ShardTable, "map", spy_map)
    return schemas


@pytest.fixture
def assert_team_agrees(tmp_path, monkeypatch):
    """Simulate a team with threads and assert that every member grows the single-shard trees."""
    monkeypatch.setattr(teams, "_PATIENCE", 30)

    def check(shard, size):
        def grow_trees(totals):
            return growing._grow_trees(
                totals, {0: range(2)}, [shard.settings], shard.scores.shape[1]
            )

        def run_member(rank):
            local_arrays = {
                name: getattr(shard, name)[rank::size] for name in shards._ARRAY_DTYPES
            }
            team = teams.Team(f"file:{tmp_path}", rank, size)
            return grow_trees(
                growing._TeamTotals(0, replace(shard, **local_arrays), team)
            )

        with ThreadPoolExecutor(size) as pool:
            actual = list(pool.map(run_member, range(size)))
        assert actual == [grow_trees(growing._SingleShardTotals(0, shard))] * size
        assert len(list(tmp_path.glob("*/*"))) == size

    return check


@pytest.mark.parametrize(("size", "n_features", "spread"), [(2, 6, 0), (5, 4, 30)])
@pytest.mark.parametrize(
    "learner", [*VARIED_LEARNERS, presets.LEAFWISE, BoostingParams(min_gain=1e9)]
)
def test_every_member_matches_single_shard_trees(
    assert_team_agrees, learner, size, n_features, spread
):
    assert_team_agrees(
        random_shard(replace(learner, depth=6), 4000, n_features, 3, spread), size
    )


def test_team_pools_classes_and_handles_member_without_training_vessels(
    assert_team_agrees,
):
    shard = random_shard(BoostingParams(depth=4, node_classes=3), 3000, 6, n_classes=7)
    assert_team_agrees(replace(shard, held_out=shard.ships % 3 == 1), 3)


def test_histogram_memory_limits_do_not_change_trees(assert_team_agrees, monkeypatch):
    monkeypatch.setattr(team_sums, "_SENT_BYTES", 0)
    monkeypatch.setattr(team_sums, "_KEPT_BYTES", 30_000)
    assert_team_agrees(random_shard(BoostingParams(depth=5), 3000, 6), 2)


def test_block_of_rounds_over_multiple_shards_takes_one_pass(
    spark, vessels, set_limit, passes
):
    learners = [
        replace(params, rounds=12, depth=4)
        for params in (*VARIED_LEARNERS, presets.HOLDOUT)
    ]
    expected = fit_all(vessels, *learners)
    passes.clear()
    set_limit(limits.MAX_SHARD_ROWS, 200)
    assert fit_all(vessels, *learners) == expected and len(passes) == 1
    assert Location(spark, get_shared_dir(spark)).names("teams-*") == []


def test_team_restarts_after_member_failure(vessels, set_limit, monkeypatch, tmp_path):
    learner = BoostingParams(rounds=12, depth=3)
    failure_marker = str(tmp_path / "death")
    expected = fit_all(vessels, learner)

    class FailOnceTeam(teams.Team):
        def gather(self, array):
            if (
                self.member == 1
                and self._step > 20
                and not Path(failure_marker).exists()
            ):
                Path(failure_marker).touch()
                raise RuntimeError("task lost on purpose")
            return super().gather(array)

    set_limit(limits.MAX_SHARD_ROWS, 300)
    monkeypatch.setattr(shards, "Team", FailOnceTeam)
    assert fit_all(vessels, learner) == expected and Path(failure_marker).exists()


def test_falls_back_to_pass_per_level_without_shared_storage(
    vessels, set_limit, monkeypatch, passes
):
    learners = [replace(params, rounds=10, depth=2) for params in VARIED_LEARNERS]
    expected = fit_all(vessels, *learners)
    passes.clear()
    set_limit(limits.MAX_SHARD_ROWS, 300)
    monkeypatch.setattr(
        Location, "make_folder", lambda location: f"unknown:/{location.name}"
    )
    assert fit_all(vessels, *learners) == expected and len(passes) == 20


def test_fit_on_single_large_shard_uses_idle_cores(vessels, monkeypatch, passes):
    learner = replace(presets.SUBSAMPLED_WIDE, rounds=12)
    expected = fit_all(vessels, learner)
    monkeypatch.setattr(shards, "MEMBER_ROWS", 200)
    assert fit_all(vessels, learner) == expected and passes == [
        growing.NODE_SCHEMA,
        shards._MEMBER_SHARD_SCHEMA,
    ]


def test_teams_of_concurrent_jobs_queue_for_cores(
    vessels, set_limit, monkeypatch, passes
):
    learners = [replace(presets.LEAFWISE, rounds=rounds) for rounds in (9, 10)]
    expected = fit_all(vessels, *learners)
    set_limit(limits.MAX_SHARD_ROWS, 120)
    monkeypatch.setattr("wakeline.learning.boosting.training.FITS_IN_STEP", 1)
    assert (
        fit_all(vessels, *learners) == expected
        and passes[1:] == [shards._MEMBER_SHARD_SCHEMA] * 2
    )


def test_team_early_stopping_and_curves_match_single_shard(
    vessels, set_limit, monkeypatch, passes
):
    early_stopping_presets = presets.STOPPED_ON_F1, presets.EARLY_STOP_ON_LOSS
    learners = [
        replace(params, rounds=20, patience=3) for params in early_stopping_presets
    ]
    expected = fit_all(vessels, *learners)
    set_limit(limits.MAX_SHARD_ROWS, 300)
    monkeypatch.setattr("wakeline.learning.boosting.training.BLOCK_ROUNDS", 15)
    assert (
        fit_all(vessels, *learners) == expected
        and passes[1:] == [shards._MEMBER_SHARD_SCHEMA] * 2
    )
    assert len(expected[0].log_loss) <= 15 < len(expected[1].log_loss)


def test_team_scores_nodes_of_deep_trees_in_batches(assert_team_agrees, monkeypatch):
    batch_sizes = []
    find_candidates = team_sums.contenders_of_nodes

    def spy_find_candidates(left_sums, *args):
        batch_sizes.append(len(left_sums))
        return find_candidates(left_sums, *args)

    monkeypatch.setattr(team_sums, "contenders_of_nodes", spy_find_candidates)
    assert_team_agrees(random_shard(presets.DEEP_PER_CLASS, 20_000, 6), 2)
    assert sum(batch_sizes) > 1000 and np.mean(batch_sizes) > 10


@pytest.mark.parametrize(("n_classes", "spread"), [(2, 1), (3, 0), (3, 30), (11, 1)])
@pytest.mark.parametrize(
    "learner", [presets.SUBSAMPLED, BoostingParams(l2=0.0, min_leaf_weight=0.0)]
)
def test_team_scores_wide_nodes_in_chunks(
    assert_team_agrees, monkeypatch, learner, n_classes, spread
):
    monkeypatch.setattr(team_sums, "_RATED_BYTES", 30_000)
    assert_team_agrees(random_shard(learner, 3000, 54, n_classes, spread), 3)


def test_features_identical_on_only_one_member_are_not_deduplicated(assert_team_agrees):
    shard = random_shard(BoostingParams(depth=4), 3000, 6)
    shard.bins[1::2, 1] = 100 * shard.labels[1::2]
    assert_team_agrees(shard, 2)


def test_fits_in_partial_final_wave_get_larger_teams(
    vessels, set_limit, monkeypatch, passes
):
    assert teams.plan_teams(range(2, 13), 10, 12) == {2: 6, 3: 4}
    assert teams.plan_teams(range(2, 13), 5, 12) == {2: 5}
    assert teams.plan_teams(range(2, 2), 5, 0) == {1: 5}
    learners = [
        replace(presets.SUBSAMPLED, rounds=rounds) for rounds in (9, 13, 10, 11, 12)
    ]
    expected = fit_all(vessels, *learners)
    set_limit(limits.MAX_SHARD_ROWS, 300)
    monkeypatch.setattr(shards, "MEMBER_ROWS", 100)
    assert (
        fit_all(vessels, *learners) == expected
        and passes[1:] == [shards._MEMBER_SHARD_SCHEMA] * 2
    )
