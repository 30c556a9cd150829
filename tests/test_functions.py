"""Tests for row-level functions against hand-calculated values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import INVALID_TIMES
from tests.helpers import GILLNET, SEINE, TRAWL, frame, make_points_df, make_track
from wakeline.functions import geometry, scores
from wakeline.functions.formulas import as_columns, double_literal, quoted
from wakeline.functions.gear import gear_label, gear_name
from wakeline.functions.motion import velocity
from wakeline.operators.reports import with_calendar


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def literals(*numbers):
    return [F.lit(float(number)) for number in numbers]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/St_Johns"])
def test_timestamps_parse_as_year_1900_in_any_session_timezone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = with_calendar(
            make_points_df(spark, make_track(1, time=["1110 23:58:19"]))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.ts, row.report_date) == (
        datetime(1900, 11, 10, 23, 58, 19),
        date(1900, 11, 10),
    )
    assert (row.month, row.day, row.hour, row.weekday) == (11, 10, 23, 5)


def test_invalid_times_are_null(spark):
    parsed_df = with_calendar(make_points_df(spark, make_track(1, time=INVALID_TIMES)))
    assert [row.ts for row in parsed_df.collect()] == [None] * len(INVALID_TIMES)


def test_leap_day_parses_in_leap_year(spark):
    parsed_df = with_calendar(
        make_points_df(spark, make_track(1, time=["0229 11:58:19"])), year=2020
    )
    assert parsed_df.first().ts == datetime(2020, 2, 29, 11, 58, 19)


def test_velocity_tangent_is_bounded_when_heading_due_west(spark):
    df = frame(spark, [(4.0, 270.0)], "v DOUBLE, d DOUBLE")
    row = df.select(as_columns(velocity("v", "d"))).first()
    assert (row.v_sin, row.v_cos, row.d_tan) == pytest.approx((-4, 0, -1000), abs=1e-12)
    assert df.select(as_columns(velocity("v", "d", zero_within=0))).first().d_tan > 1e15


def test_zero_width_bounding_box_has_large_finite_slope(spark):
    bounds_df = frame(
        spark, [(1.0, 1.0, 0.0, 2.0)], ", ".join(f"{b} DOUBLE" for b in geometry.BOUNDS)
    )
    box = bounds_df.select(as_columns(geometry.box_shape())).first()
    assert (box.slope, box.area, box.diagonal_length, box.x_y_sum) == (2000, 0, 2, 4)


def test_midpoints_bisect_intervals_around_mean(spark):
    stats_df = frame(
        spark, [(0.0, 4.0, 12.0)], "x_min DOUBLE, x_mean DOUBLE, x_max DOUBLE"
    )
    formulas = geometry.quarter_points("x") | geometry.eighth_points("x")
    assert tuple(stats_df.select(as_columns(formulas)).first()) == (2, 8, 1, 3, 6, 10)


def test_gear_names_match_exactly(spark):
    names_df = frame(
        spark,
        [(n,) for n in (SEINE, GILLNET, TRAWL, f"{TRAWL} ", "", None)],
        "n STRING",
    )
    rows = names_df.select(
        gear_label(F.col("n")), gear_name(gear_label(F.col("n")))
    ).collect()
    assert list(map(tuple, rows)) == [
        (0, SEINE),
        (1, GILLNET),
        (2, TRAWL),
        *[(None, None)] * 3,
    ]


def test_formulas_escape_column_names_and_preserve_precision(spark):
    df = spark.range(1).select(as_columns({"a `b`.c": double_literal(0.1 + 0.2)}))
    assert df.selectExpr(quoted("a `b`.c")).first()[0] == 0.1 + 0.2


def test_ties_favour_lowest_class_in_argmax_and_highest_in_top_two(spark):
    tied_scores = literals(0.4, 0.4, 0.2)
    assert value(spark, scores.argmax(tied_scores)) == 0
    assert [value(spark, column) for column in scores.top_two_classes(tied_scores)] == [
        1,
        0,
    ]


def test_argmax_supports_tolerance_and_any_number_of_classes(spark):
    close_scores = literals(0.1, 0.3, 0.0, 0.3 + 1e-13, 0.3)
    assert value(spark, scores.argmax(close_scores)) == 3
    assert value(spark, scores.argmax(close_scores, scores.TIE_TOLERANCE)) == 1


@pytest.mark.parametrize(
    ("values", "expected"),
    [((0.44, 0.10, 0.46), 0), ((0.10, 0.44, 0.46), 1), ((0.1, 0.2, 0.7), 2)],
)
def test_low_margin_predictions_resolve_to_lower_class(spark, values, expected):
    score_cols = literals(*values)
    top, second = scores.top_two_classes(score_cols)
    margin = scores.get_class_score(score_cols, top) - scores.get_class_score(
        score_cols, second
    )
    assert (
        value(spark, scores.settle_close_call(top, second, margin, F.lit(0.05)))
        == expected
    )


@pytest.mark.parametrize(("alpha", "expected"), [(0.5, 0), (0.6, 1)])
def test_cascade_uses_first_model_only_above_alpha(spark, alpha, expected):
    model_scores = [
        literals(0.6, 0.3, 0.1),
        literals(0.1, 0.8, 0.1),
        literals(0.2, 0.7, 0.1),
    ]
    assert value(spark, scores.cascade(model_scores, F.lit(alpha))) == expected


def test_sigmoid_saturates_without_nan(spark):
    assert [value(spark, scores.sigmoid(z)) for z in literals(-5000, 0, 5000)] == [
        0,
        0.5,
        1,
    ]
