"""Tests for computing entropy across many partitions."""

import math
import re

import pytest

from tests.helpers import collect_by_key, physical_plan, make_points_df, make_track
from wakeline import limits
from wakeline.operators import entropy


def count_tasks_per_part(df):
    """Return the sorted partition counts of the explicit repartitions in the physical plan."""
    return sorted(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(df)))
    )


@pytest.mark.parametrize(("n_ships", "n_tasks"), [(20, 16), (60, 48)])
def test_partition_count_scales_with_input_size(spark, monkeypatch, n_ships, n_tasks):
    monkeypatch.setattr(entropy, "TASK_VALUES", 20)
    points_df = make_points_df(
        spark, *(make_track(n, x=[0.0, -0.0, 1.0, 2.0]) for n in range(n_ships))
    )
    result_df = entropy.compute_entropies(
        points_df, ["ship"], entropy.signal_variables("xyvd")
    )
    assert (
        count_tasks_per_part(result_df) == [n_tasks]
        and physical_plan(result_df).count("Exchange") == 1
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, 1.5, 0, 0, 0) for n in range(n_ships)
    ]


def test_position_entropy_spreads_hot_key_across_partitions(
    spark, set_limit, monkeypatch
):
    set_limit(limits.MAX_GROUP_ROWS, 10)
    monkeypatch.setattr(entropy, "TASK_VALUES", 15)
    hot_track = make_track(
        1, x=[0.0, -0.0, 1.0, 1.0, 2.0] * 20, y=[1.0, 2.0, 3.0, 3.0, None] * 20
    )
    small_tracks = (
        make_track(2, x=[1.0, 2.0, 3.0]),
        make_track(3, x=[None]),
        make_track(None, y=[1.0, 2.0]),
    )
    points_df = make_points_df(spark, hot_track, *small_tracks)
    result_df = entropy.compute_entropies(
        points_df, ["ship"], entropy.POSITION_VARIABLES
    )
    assert count_tasks_per_part(result_df) == [8, 20]
    expected = {1: (1, 1.5, 1.5), 2: (math.log2(3), 0, math.log2(3)), 3: (None,) * 3}
    expected[None] = 0, 1, 1
    actual = {ship: row[1:] for ship, row in collect_by_key(result_df, "ship").items()}
    assert actual == {
        ship: pytest.approx(values, abs=1e-12) for ship, values in expected.items()
    }
