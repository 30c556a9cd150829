"""Tests for jobs against hand-computed results on a small set of synthetic tracks."""

from math import inf, log, sqrt

import pytest

from tests.helpers import SEINE, TRAWL, collect_by_key, make_track, write_table
from wakeline.plans import evaluate, explore, tracks


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("fleet")
    reports = [
        *make_track(
            1,
            x=[3.0, -1.0, 3.0, 7.0],
            v=[2.0, 0.5, 4.0, 1.5],
            d=[90.0, 90.0, 270.0, 0.0],
        ),
        *make_track(2, x=[None, 5.0], v=[inf, 0.0], type=[SEINE, TRAWL]),
        *make_track(3, x=[9.0], type=[SEINE]),
    ]
    importances = [
        ("a", 0, 0, 10.0),
        ("a", 0, 0, 10.0),
        ("a", 0, 1, 20.0),
        ("B", 0, 0, 15.0),
    ]
    importances += [("B", 0, 1, None), ("c", 0, 0, 30.0), ("a", 1, 0, 0.0)]
    write_table(data_dir, "train_points", reversed(reports))
    write_table(
        data_dir, "test_points", [row[:-1] for row in make_track(1, x=[0.0, -0.0])]
    )
    write_table(data_dir, "fold_importances", importances)
    return str(data_dir)


def test_profile_point_tables(spark, fleet):
    rows = collect_by_key(
        explore.profile_point_tables(spark, fleet), "source", "column_name"
    )
    assert len(rows) == 15
    assert rows["train", "x"][2:] == (7, 8, 1, 5) and rows["train", "v"][2:] == (
        7,
        8,
        1,
        6,
    )
    assert rows["test", "x"][2:] == (2, 7, 0, 1)


def test_class_shares(spark, fleet):
    rows = collect_by_key(explore.class_shares(spark, fleet), "type")
    assert rows[TRAWL][1:] == pytest.approx((1, 4, 1 / 3, 4 / 7))
    assert rows[SEINE][1:] == pytest.approx((2, 3, 2 / 3, 3 / 7))


def test_speed_profiles(spark, fleet):
    rows = collect_by_key(explore.speed_profiles(spark, fleet), "ship", "seq")
    assert rows[1, 2][2:] == (2, 4.0, 270.0, 2.0, 2.5)
    assert rows[2, 0][2:] == (0, None, 4.0, 0.0, None)


def test_preview_points_and_gear_class_tracks(spark, fleet):
    preview = collect_by_key(
        explore.preview_points(spark, fleet), "source", "ship", "seq"
    )
    assert sorted(preview)[2:] == [
        *(("train", 1, seq) for seq in range(4)),
        ("train", 2, 0),
    ]
    trawl_points = explore.gear_class_tracks(spark, fleet).collect()
    assert sorted(row.ship for row in trawl_points) == [1, 1, 1, 1, 2, 2]


def test_signal_summary(spark, fleet):
    row = collect_by_key(tracks.signal_summary(spark, fleet), "ship", "signal")[1, "x"]
    assert row[2:10] == pytest.approx((1.5 * log(2), 2, 1, -0.4, 2, 3, 4, 6.4))
    assert row[10:] == pytest.approx((3, sqrt(8), 8, 3.5, 3, 1, 7, -1))


def test_importances(spark, fleet):
    ranked = (
        evaluate.rank_importances(spark, fleet)
        .filter("model = 0")
        .orderBy("rank")
        .collect()
    )
    assert [row[1:] for row in ranked] == [
        ("c", 1, 30, 1),
        ("B", 1, 15, 2),
        ("a", 2, 15, 3),
    ]
    shares = collect_by_key(evaluate.compare_importances(spark, fleet), "name")
    assert shares["a"][1:] == (0.25, None, None) and shares["c"][1:] == (
        0.5,
        None,
        None,
    )
