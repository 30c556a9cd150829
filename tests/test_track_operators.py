"""Tests for track features against hand-computed values, pandas and NumPy."""

from fractions import Fraction
from math import ceil, floor, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import (
    assert_tables_equal,
    collect_by_key,
    make_points_df,
    run_sql,
    make_track,
)
from wakeline import limits
from wakeline.operators import feature_sets
from wakeline.operators.features import compute_track_features
from wakeline.operators.long_spectrum import chirp
from wakeline.operators.quantiles import (
    PERCENTS,
    approximate_quantiles,
    exact_quantiles,
)
from wakeline.operators.reports import SHIP_KEY, clean_signals
from wakeline.operators.series import count_crossings
from wakeline.operators.skew import split_by_size
from wakeline.operators.spectrum import compute_spectra
from wakeline.plans import tracks
from wakeline.sources.tables import read_table

ALL_FEATURES = feature_sets.build_feature_set(
    "everything", feature_sets.ENTROPY.columns, feature_sets.QUANTILE.columns
)

TRACK_EXAMPLES = [
    (
        {"x": [1.0, 2.0, 3.0, 10.0]},
        {"x_mean": 4, "x_std": 4.082483, "x_skew": 1.763633, "x_5": 1.15, "x_25": 1.75},
    ),
    (
        {"x": [1.0, 2.0, 3.0, 10.0]},
        {
            "x_50": 2.5,
            "x_95": 8.95,
            "x_ent": 2,
            "x_preq_max": 8.246211,
            "x_preq_argmax": 1,
        },
    ),
    (
        {"x": [5.1] * 3},
        {"x_std": 0, "x_skew": 0, "x_ent": 0, "x_preq_max": 0, "x_preq_argmax": 0},
    ),
    (
        {"x": [5.0]},
        {"x_std": None, "x_skew": None, "x_5": 5, "x_preq": 0, "diff_second": 0},
    ),
    ({"x": [5.0, 7.0]}, {"x_var": 2, "x_skew": None}),
    (
        {"v": [0.0, 0.5, 0.5]},
        {
            "v_work_num": 0,
            "v_work_sum": 0,
            "v_work_mean": None,
            "v_work_50": None,
            "v_notwork_num": 3,
        },
    ),
    (
        {"v": [0.0, nan]},
        {"v_max": 0, "v_work_num": 0, "v_preq": None, "v_preq_sum": 0, "x_preq": 0},
    ),
    (
        {"x": [1.0, 1.0, 2.0, 2.0], "y": [1.0, 2.0, 3.0, 3.0]},
        {"x_y_condition_ent": 0.5, "y_x_condition_ent": 0, "x_y_grap_ent": 1},
    ),
    (
        {"time": [f"1110 0{hour}:00:00" for hour in (7, 7, 3, 3, 9)]},
        {"mode_hour": 3, "hour_nunique": 3, "date_nunique": 1, "hour": 7},
    ),
    (
        {"time": ["1110 11:58:19", "1107 12:09:28"]},
        {"weekday": 5, "diff_day": 2, "diff_second": 85731, "date_nunique": 2},
    ),
    (
        {"time": ["0101 00:00:00", "1231 23:59:59"]},
        {"diff_day": 364, "date_nunique": 2},
    ),
    ({"time": [None, ""]}, {"mode_hour": None, "hour_nunique": 0, "date_nunique": 0}),
    ({"seq": [9, 4], "x": [1.0, None]}, {"x": None, "x_count": 1}),
]


@pytest.fixture(scope="module")
def worked_features(spark):
    rows = [
        make_track(ship, **columns) for ship, (columns, _) in enumerate(TRACK_EXAMPLES)
    ]
    return collect_by_key(
        compute_track_features(make_points_df(spark, *rows), ALL_FEATURES), "ship"
    )


@pytest.mark.parametrize("ship", range(len(TRACK_EXAMPLES)))
def test_features_match_hand_computed_values(worked_features, ship):
    expected = TRACK_EXAMPLES[ship][1]
    assert {name: worked_features[ship][name] for name in expected} == pytest.approx(
        expected
    )


def test_feature_sets_have_expected_column_counts():
    column_counts = [
        len(feature_set.columns) for feature_set in feature_sets.FEATURE_SETS
    ]
    assert column_counts == [44, 80, 111, 223, 307, 289]


def test_unknown_feature_set_raises():
    with pytest.raises(ValueError, match="choose from basic"):
        feature_sets.get_feature_set("fancy")


def test_features_do_not_depend_on_row_order_or_partitions(spark, tiny_dir):
    points = read_table(spark, tiny_dir, "train_points")
    shuffled = points.repartition(5).sortWithinPartitions("d", "v")
    assert_tables_equal(
        compute_track_features(shuffled, ALL_FEATURES),
        compute_track_features(points, ALL_FEATURES),
        1e-7,
    )


@given(
    st.lists(
        st.lists(
            st.none() | st.integers(-40, 40).map(lambda n: n / 4),
            min_size=1,
            max_size=30,
        ),
        min_size=8,
        max_size=20,
    )
)
def test_statistics_match_pandas(spark, speeds):
    names = ["v_mean", "v_std", "v_skew", "v_sum", "v_work_35", "v_notwork_80", "v_ent"]
    points = make_points_df(
        spark, *(make_track(ship, v=v) for ship, v in enumerate(speeds))
    )
    features = collect_by_key(
        compute_track_features(points, ALL_FEATURES.narrowed(names)), "ship"
    )
    for ship, values in enumerate(speeds):
        v = pd.Series(values, dtype=float)
        probabilities = v.value_counts(normalize=True)
        entropy = -(probabilities * np.log2(probabilities)).sum(min_count=1)
        quantiles = [v[v > 0.5].quantile(0.35), v[v <= 0.5].quantile(0.8)]
        expected = [v.mean(), v.std(), v.skew(), v.sum(), *quantiles, entropy]
        actual = np.array([features[ship][name] for name in names], float)
        np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize("group_rows", [1, 100, 10_000])
def test_spectra_of_any_length_match_numpy(spark, set_limit, group_rows):
    set_limit(limits.MAX_GROUP_ROWS, group_rows)
    rng = np.random.default_rng(0)
    lengths = [1, 2, 3, 4, 5, 8, 31] if group_rows == 1 else [7, 101, 128, 450, 2003]
    series = {n: 6e6 + rng.normal(size=n).cumsum() for n in lengths}
    rows = [
        make_track(n, x=x, v=[1.0] * (n - 1) + [nan], y=[0.1] * n)
        for n, x in series.items()
    ]
    tracks_by_size = split_by_size(
        clean_signals(make_points_df(spark, *rows)), SHIP_KEY
    )
    bins = compute_spectra(tracks_by_size).toPandas().sort_values("bin")
    for n, x in series.items():
        spectrum = bins[bins.ship == n]
        assert spectrum.bin.tolist() == list(range(n))
        np.testing.assert_allclose(
            spectrum.x_preq, np.r_[0, abs(np.fft.fft(x - x[0]))[1:]], atol=1e-8
        )
        assert (spectrum.y_preq == 0).all() and spectrum.v_preq.isna().all()


def test_chirp_keeps_precision_for_a_trillion_reports():
    n = 10**12 + 39
    positions = [0, 1, 3_037_000_500, n - 1, n, 987_654_321_987]
    expected = [
        np.exp(1j * np.pi * float(Fraction(p * p % (2 * n), n))) for p in positions
    ]
    np.testing.assert_allclose(chirp(np.array(positions), n), expected, atol=1e-14)


@pytest.mark.parametrize("group_rows", [150, 10_000])
def test_exact_quantiles_match_numpy(spark, set_limit, group_rows):
    set_limit(limits.MAX_GROUP_ROWS, group_rows)
    rng = np.random.default_rng(1)
    series = [
        rng.normal(size=1001),
        rng.integers(0, 3, 700) / 2,
        rng.normal(size=21),
        np.ones(1),
    ]
    rows = [make_track(ship, x=x) for ship, x in enumerate(series)] + [
        make_track(9, x=[None] * 200)
    ]
    percents = [0, 1, 33, 50, 99, 100]
    groups = split_by_size(make_points_df(spark, *rows), SHIP_KEY)
    actual = collect_by_key(exact_quantiles(groups, {"x": "x"}, percents), "ship")
    for ship, x in enumerate(series):
        np.testing.assert_allclose(
            actual[ship][1:], np.percentile(x, percents), atol=1e-12
        )
    assert set(actual[9][1:]) == {None}


def test_exact_quantiles_of_track_spanning_many_partitions(spark):
    series = {
        "rising": "id",
        "spiky": "pow(xxhash64(id) % 1000003, 5)",
        "steps": "id * 7 % 4",
    }
    series |= {
        f"one_in_{n}": f"if(id % {n} = 0, sqrt(id), NULL)"
        for n in (79, 81, 997, 150_000)
    }
    columns = [f"double({expr}) AS {name}" for name, expr in series.items()]
    df = spark.range(0, 400_003, 1, 200).selectExpr("0 AS ship", *columns)
    actual = exact_quantiles(
        split_by_size(df, SHIP_KEY), {name: name for name in series}
    ).first()
    expected = np.nanpercentile(df.drop("ship").toArrow().to_pandas(), PERCENTS, axis=0)
    np.testing.assert_allclose(actual[1:], expected.T.ravel(), rtol=1e-10)


def assert_within_one_percent(quantiles, sorted_values):
    n = len(sorted_values)
    assert quantiles == sorted(quantiles) and len(quantiles) == len(PERCENTS)
    for percent, quantile in zip(PERCENTS, quantiles):
        low = floor((percent - 1) * n / 100)
        high = ceil((percent + 1) * n / 100 + 1)
        assert (
            sorted_values[max(low, 1) - 1]
            <= quantile
            <= sorted_values[min(high, n) - 1]
        )


def test_approximate_quantiles_of_edge_case_tracks(spark, awkward_dir):
    actual = collect_by_key(
        tracks.approx_track_quantiles(spark, awkward_dir), "ship", "signal"
    )
    for signal in "xyd":
        sql = f"""SELECT ship, list({signal} ORDER BY {signal}) FILTER (isfinite({signal})) sorted
            FROM train_points GROUP BY ship"""
        for row in run_sql(awkward_dir, sql).to_pylist():
            actual_row = actual.pop((row["ship"], signal))
            assert actual_row.n_values == len(row["sorted"] or [])
            if actual_row.n_values:
                assert_within_one_percent(actual_row.quantiles, row["sorted"])
            else:
                assert actual_row.quantiles is None
    assert not actual


def test_approximate_quantiles_of_long_track(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "0 AS ship", "double(id * 7919 % 200000) AS x"
    )
    actual = approximate_quantiles(df, SHIP_KEY, ["x"]).first()
    assert_within_one_percent(actual.quantiles, range(200_000))


def test_crossings_skip_nulls(spark):
    points = make_points_df(spark, make_track(1, v=[-1.0, None, 3.0, 4.0, None, 0.0]))
    row = collect_by_key(count_crossings(points), "signal")["v"]
    assert (row.n_values, row.zero_crossings, row.mean_crossings) == (4, 2, 2)
