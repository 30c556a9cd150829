"""DuckDB SQL equivalents of the jobs in ``features``."""

from wakeline.plans import tracks_sql as blocks
from wakeline.plans.tracks_sql import format_each, clean_reports

_MAIN_STATISTICS = ("max", "min", "mean", "std", "skew", "sum")
_FIRST_REPORT_COLUMNS = (
    "x, y, v, d, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday"
)
_QUARTERS = "({0}_min + {0}_mean) / 2 AS {0}_0_25, ({0}_max + {0}_mean) / 2 AS {0}_0_75"
_EIGHTHS = """({0}_min + {0}_0_25) / 2 AS {0}_0_12_5, ({0}_mean + {0}_0_25) / 2 AS {0}_0_37_5,
    ({0}_mean + {0}_0_75) / 2 AS {0}_0_62_5, ({0}_max + {0}_0_75) / 2 AS {0}_0_87_5"""
_BASIC_BOX_COLUMNS = "x_max_x_min, y_max_y_min, y_max_x_min, x_max_y_min, slope, area"

VESSEL_LABELS = blocks.get_first_reports(
    "train_points",
    "CASE type WHEN '围网' THEN 0 WHEN '刺网' THEN 1 WHEN '拖网' THEN 2 END AS label",
)

LATEST_MESSAGES = """SELECT * FROM report_feed
    QUALIFY row_number() OVER (PARTITION BY ship, seq ORDER BY received_at DESC, msg_id DESC) = 1"""

UPDATED_TEST_POINTS = f"""
SELECT ship, seq, x, y, v, d, time, msg_id FROM ({LATEST_MESSAGES})
UNION ALL BY NAME SELECT * FROM test_points ANTI JOIN report_feed USING (ship, seq)"""


def _join_on_ship(base_query: str, *other_queries: str) -> str:
    return f"({base_query})" + "".join(
        f" JOIN ({query}) USING (ship)" for query in other_queries
    )


def unpivot(query: str, keys: str = "ship") -> str:
    """Build a query that unpivots every column except ``keys`` into ``name`` and ``value`` rows."""
    return f"""SELECT * FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE ({keys}))))"""


def basic_features(table: str) -> str:
    """Build a query for the 44 basic features of a point table."""
    reports = clean_reports(table)
    return "SELECT * FROM " + _join_on_ship(
        blocks.get_first_reports(reports, _FIRST_REPORT_COLUMNS),
        blocks.signal_moments(reports, statistics=_MAIN_STATISTICS),
        blocks.signal_moments(reports, ["x"], ["count"]),
        f"SELECT ship, {_BASIC_BOX_COLUMNS} FROM ({blocks.bounding_box(reports, with_interactions=False)})",
        f"""SELECT * EXCLUDE (diff_second_025, diff_second_05, diff_second_075)
            FROM ({blocks.time_profile(reports)})""",
    )


def velocity_features(table: str, with_interactions: bool) -> str:
    """Build a query for the 307 velocity features of a point table (289 without interactions)."""
    reports = f"(SELECT * REPLACE (d_rad AS d) FROM {blocks.with_velocity_components(clean_reports(table))})"
    series = {signal: signal for signal in "xyd"}
    series |= blocks.regime_series("v_sin", "_sin") | blocks.regime_series(
        "v_cos", "_cos"
    )
    return "SELECT * FROM " + _join_on_ship(
        blocks.get_first_reports(
            reports, f"{_FIRST_REPORT_COLUMNS}, v_sin, v_cos, d_tan"
        ),
        blocks.signal_moments(
            reports, (*blocks.SIGNAL_COLUMNS, "v_sin", "v_cos", "d_tan")
        ),
        blocks.regime_stats(reports, "v_sin"),
        blocks.regime_stats(reports, "v_cos", "_cos"),
        blocks.quantiles(reports, series),
        blocks.time_profile(reports),
        blocks.spectrum_summary(reports),
        blocks.bounding_box(reports, with_interactions),
    )


_TRAIN_REPORTS = clean_reports("train_points")

FEATURES_BASIC = basic_features("train_points")

_SPECTRAL_WIDE = f"""SELECT *, {format_each(_QUARTERS, "xy")}
    FROM {_join_on_ship(FEATURES_BASIC, blocks.spectrum_summary(_TRAIN_REPORTS, _MAIN_STATISTICS))}"""

FEATURES_SPECTRAL = unpivot(_SPECTRAL_WIDE)

FEATURES_ENTROPY = unpivot(
    f"SELECT *, {format_each(_QUARTERS, 'vd')}, {format_each(_EIGHTHS, 'xy')} FROM "
    + _join_on_ship(
        _SPECTRAL_WIDE,
        blocks.TRACK_ENTROPY,
        blocks.POSITION_INFORMATION,
        f"SELECT * EXCLUDE ({_BASIC_BOX_COLUMNS}) FROM ({blocks.bounding_box(_TRAIN_REPORTS, with_interactions=False)})",
    )
)

FEATURES_QUANTILE = unpivot(
    "SELECT * FROM "
    + _join_on_ship(
        blocks.get_first_reports(_TRAIN_REPORTS, _FIRST_REPORT_COLUMNS),
        f"SELECT * EXCLUDE (y_count, v_count, d_count) FROM ({blocks.TRACK_MOMENTS})",
        blocks.SPEED_REGIME_STATS,
        blocks.TRACK_QUANTILES,
        blocks.SPEED_REGIME_QUANTILES,
        blocks.TRACK_TIME_PROFILE,
        blocks.TRACK_BOX_GEOMETRY,
        blocks.spectrum_summary(_TRAIN_REPORTS, (*_MAIN_STATISTICS, "var")),
    )
)

FEATURES_VELOCITY = unpivot(velocity_features("train_points", with_interactions=True))

STORED_TRAIN_FEATURES = unpivot(
    velocity_features("train_points", with_interactions=False)
)

FEATURE_CACHE = f"""
SELECT 'train' AS source, ship, label, name, value
FROM {_join_on_ship(STORED_TRAIN_FEATURES, VESSEL_LABELS)}
UNION ALL
SELECT 'test', ship, NULL, name, value
FROM ({unpivot(velocity_features("test_points", with_interactions=False))})"""

REFRESHED_FEATURES = f"""
WITH updated AS ({UPDATED_TEST_POINTS})
SELECT ship, ship IN (SELECT ship FROM report_feed) AS refreshed, * EXCLUDE (ship)
FROM ({basic_features("updated")})"""
