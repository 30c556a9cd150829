"""DuckDB SQL reference implementations of the jobs in ``tracks``.

The queries follow the textbook definitions (two-pass moments, a direct Fourier sum) and share no
formulas with the Spark code. The functions build a feature block's SQL for any relation of reports.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

SIGNAL_COLUMNS = ("x", "y", "v", "d")
STATISTICS = ("max", "min", "mean", "var", "std", "skew", "sum", "count")

TIMESTAMP_EXPR = """CASE WHEN regexp_full_match(time, '[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_strptime('1900' || time, '%Y%m%d %H:%M:%S') END"""


def format_each(template: str, items: Sequence = SIGNAL_COLUMNS) -> str:
    """Format the template with each item and join the results with commas."""
    return ", ".join(template.format(item) for item in items)


def clean_reports(table: str) -> str:
    """Build a subquery that nulls out non-finite numbers and parses valid times into ``ts``."""
    cleaned = format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}")
    return f"(SELECT * REPLACE ({cleaned}), {TIMESTAMP_EXPR} AS ts FROM {table})"


def moments(
    relation: str, series: Mapping[str, str], statistics: Sequence[str] = STATISTICS
) -> str:
    """Build a query for the statistics of each series per ship.

    ``series`` maps output column name templates to SQL expressions.
    """
    projections, aggregates = [], []
    for i, (template, expr) in enumerate(series.items()):
        col, dev, n = f"c{i}", f"e{i}", f"count(c{i})"
        projections.append(
            f"{expr} AS {col}, {expr} - favg({expr}) OVER (PARTITION BY ship) AS {dev}"
        )
        constant_case = f"WHEN min({col}) = max({col}) THEN 0"
        variance = f"CASE WHEN {n} < 2 THEN NULL {constant_case} ELSE sum({dev} ^ 2) / ({n} - 1) END"
        skew = (
            f"avg({dev} ^ 3) / avg({dev} ^ 2) ^ 1.5 * sqrt({n} * ({n} - 1)) / ({n} - 2)"
        )
        stat_exprs = {
            "max": f"max({col})",
            "min": f"min({col})",
            "mean": f"favg({col})",
            "var": variance,
            "std": f"sqrt({variance})",
            "skew": f"CASE WHEN {n} < 3 THEN NULL {constant_case} ELSE {skew} END",
            "sum": f"coalesce(fsum({col}), 0)",
            "count": n,
            "num": n,
        }
        aggregates += [
            f"{stat_exprs[name]} AS {template.format(name)}" for name in statistics
        ]
    return f"""SELECT ship, {", ".join(aggregates)}
        FROM (SELECT ship, {", ".join(projections)} FROM {relation}) GROUP BY ship"""


def signal_moments(
    relation: str,
    signals: Sequence[str] = SIGNAL_COLUMNS,
    statistics: Sequence[str] = STATISTICS,
) -> str:
    """Build a query for the statistics of each signal column per ship."""
    return moments(relation, {signal + "_{}": signal for signal in signals}, statistics)


def regime_series(speed: str, suffix: str) -> dict[str, str]:
    """Return a speed expression for each regime, keyed by ``v_{regime}{suffix}``."""
    return {
        f"v_work{suffix}": f"CASE WHEN {speed} > 0.5 THEN {speed} END",
        f"v_notwork{suffix}": f"CASE WHEN {speed} <= 0.5 THEN {speed} END",
    }


def regime_stats(relation: str, speed: str, suffix: str = "") -> str:
    """Build a query for each ship's speed statistics in each regime."""
    statistics = ("num", "mean", "var", "std", "skew", "sum")
    return moments(relation, regime_series(speed, "_{}" + suffix), statistics)


def quantiles(relation: str, series: Mapping[str, str]) -> str:
    """Build a query for the 5%, 10%, ..., 95% quantiles of each series per ship."""
    aggregates = [
        f"quantile_cont({expr}, {percent / 100}) AS {name}_{percent}"
        for name, expr in series.items()
        for percent in range(5, 100, 5)
    ]
    return f"SELECT ship, {', '.join(aggregates)} FROM {relation} GROUP BY ship"


def get_first_reports(relation: str, columns: str) -> str:
    """Build a query that selects ``columns`` from each ship's row with the lowest ``seq``."""
    return f"SELECT ship, {columns} FROM {relation} QUALIFY seq = min(seq) OVER (PARTITION BY ship)"


def time_profile(relation: str) -> str:
    """Build a query for each ship's hour, day and time span features."""
    return f"""
    SELECT ship, mode_hour, max(hour(ts))::INT AS hour_max, min(hour(ts))::INT AS hour_min,
        count(DISTINCT hour(ts)) AS hour_nunique, count(DISTINCT ts::DATE) AS date_nunique,
        date_diff('second', min(ts), max(ts)) // 86400 AS diff_day,
        date_diff('second', min(ts), max(ts)) % 86400 AS diff_second,
        diff_second / 4 AS diff_second_025, diff_second / 2 AS diff_second_05,
        diff_second * 3 / 4 AS diff_second_075
    FROM {relation} LEFT JOIN (
        SELECT ship, hour(ts)::INT AS mode_hour FROM {relation} WHERE ts IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY ship ORDER BY count(*) DESC, mode_hour) = 1
    ) USING (ship) GROUP BY ship, mode_hour"""


def bounding_box(relation: str, with_interactions: bool) -> str:
    """Build a query for each ship's bounding box features."""
    corners = [
        f"{a} - {b} AS {a}_{b}, {a} + {b} AS {a}_{b}_"
        for a, other_bounds in (
            ("x_max", "x_min y_max y_min"),
            ("y_max", "y_min x_max x_min"),
        )
        for b in other_bounds.split()
    ]
    terms = ("y_max_x_min", "x_max_y_min", "x_max_y_max")
    pairs = list(combinations(terms, 2))
    interactions = [
        format_each("{0} / 2 AS {0}_05", terms),
        format_each("{0} * {0} AS {0}_square", terms),
        format_each("{0[0]} - {0[1]} AS {0[0]}__{0[1]}", pairs),
        format_each("{0[0]} + {0[1]} AS {0[0]}_plus_{0[1]}", pairs),
        format_each(
            "{0[0]} / if({0[1]} = 0, 0.001, {0[1]}) AS {0[0]}_over_{0[1]}", pairs
        ),
        format_each("{0[0]} * {0[1]} AS {0[0]}_times_{0[1]}", pairs),
    ]
    return f"""
    SELECT ship, {", ".join(corners)},
        x_max_x_min + y_max_y_min AS x_y_length_sum,
        sqrt(x_max_x_min ^ 2 + y_max_y_min ^ 2) AS diagonal_length,
        x_min + x_max + y_min + y_max AS x_y_sum,
        y_max_y_min / if(x_max_x_min = 0, 0.001, x_max_x_min) AS slope,
        x_max_x_min * y_max_y_min AS area, {", ".join(interactions) if with_interactions else ""}
    FROM (SELECT ship, {format_each("min({0}) AS {0}_min, max({0}) AS {0}_max", "xy")}
        FROM {relation} GROUP BY ship)"""


def with_velocity_components(relation: str) -> str:
    """Build a subquery that adds the heading in radians and the velocity components."""
    return f"""(SELECT *, d / 180 * pi() AS d_rad, v * sin(d_rad) AS v_sin, v * cos(d_rad) AS v_cos,
        sin(d_rad) / if(abs(cos(d_rad)) <= 1e-12, 0.001, cos(d_rad)) AS d_tan FROM {relation})"""


def spectrum(relation: str) -> str:
    """Build a query for each signal's Fourier magnitude per ship and frequency bin."""
    magnitude = """CASE WHEN count({0}) < count(*) THEN NULL WHEN bin = 0 THEN 0
        ELSE sqrt(fsum({0} * cosine) ^ 2 + fsum({0} * sine) ^ 2) END AS {0}_preq"""
    return f"""
    SELECT ship, bin, {format_each(magnitude)} FROM (
        SELECT *, 2 * pi() * (j * bin % n) / n AS angle, cos(angle) AS cosine, sin(angle) AS sine
        FROM (SELECT *, unnest(range(n)) AS bin FROM (
            SELECT ship, {format_each("{0} - min({0}) OVER track AS {0}")}, count(*) OVER track AS n,
                row_number() OVER (PARTITION BY ship ORDER BY seq) - 1 AS j
            FROM {relation} WINDOW track AS (PARTITION BY ship)))
    ) GROUP BY ship, bin"""


def spectrum_summary(relation: str, statistics: Sequence[str] = STATISTICS) -> str:
    """Build a query for bin 0, spectral statistics and the lowest peak bin per ship and signal."""
    spectra = [f"{signal}_preq" for signal in SIGNAL_COLUMNS]
    peaks = """min(bin) FILTER ({0} >= {0}_top * (1 - 1e-6)) AS {0}_argmax,
        max({0}) FILTER (bin = 0) AS {0}"""
    names = ", ".join(["{0}", *("{0}_" + name for name in (*statistics, "argmax"))])
    return f"""
    WITH bins AS MATERIALIZED ({spectrum(relation)})
    SELECT ship, {format_each(names, spectra)} FROM ({signal_moments("bins", spectra, statistics)}) JOIN (
        SELECT ship, {format_each(peaks, spectra)}
        FROM (SELECT *, {format_each("max({0}) OVER (PARTITION BY ship) AS {0}_top", spectra)} FROM bins)
        GROUP BY ship
    ) USING (ship)"""


_TRAIN_REPORTS = clean_reports("train_points")

PARSE_REPORT_TIMES = f"""
SELECT ship, seq, ts IS NOT NULL AS is_valid, ts, ts::DATE AS report_date, month(ts)::INT AS month,
    day(ts)::INT AS day, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday
FROM {_TRAIN_REPORTS}"""

VELOCITY_COMPONENTS = f"SELECT ship, seq, d_rad, v_sin, v_cos, d_tan FROM {with_velocity_components(_TRAIN_REPORTS)}"

FIRST_REPORTS = get_first_reports(_TRAIN_REPORTS, "seq, x, y, v, d, time, type")

TRACK_MOMENTS = signal_moments(_TRAIN_REPORTS)

TRACK_TIME_PROFILE = time_profile(_TRAIN_REPORTS)

TRACK_BOX_GEOMETRY = bounding_box(_TRAIN_REPORTS, with_interactions=True)

SPEED_REGIME_STATS = regime_stats(_TRAIN_REPORTS, "v")

TRACK_QUANTILES = quantiles(_TRAIN_REPORTS, {signal: signal for signal in "xyd"})

SPEED_REGIME_QUANTILES = quantiles(_TRAIN_REPORTS, regime_series("v", ""))

TRACK_ENTROPY = f"""
SELECT ship, {format_each("CASE WHEN count({0}) > 0 THEN entropy({0} + 0.0) END AS {0}_ent")}
FROM {_TRAIN_REPORTS} GROUP BY ship"""

POSITION_INFORMATION = f"""
SELECT * FROM (SELECT DISTINCT ship FROM train_points) LEFT JOIN (
    SELECT ship, avg(log2(n_x / n_xy)) AS x_y_condition_ent,
        avg(log2(n_y / n_xy)) AS y_x_condition_ent,
        greatest(avg(log2(n_xy * n / (n_x * n_y))), 0) AS x_y_grap_ent,
        x_y_grap_ent AS y_x_grap_ent
    FROM (
        SELECT ship, count(*) OVER (PARTITION BY ship) AS n,
            count(*) OVER (PARTITION BY ship, x) AS n_x,
            count(*) OVER (PARTITION BY ship, y) AS n_y,
            count(*) OVER (PARTITION BY ship, x, y) AS n_xy
        FROM train_points WHERE isfinite(x) AND isfinite(y)
    ) GROUP BY ship
) USING (ship)"""

TRACK_SPECTRUM = spectrum(_TRAIN_REPORTS)

SPECTRUM_SUMMARY = f"SELECT * EXCLUDE ({format_each('{0}_preq')}) FROM ({spectrum_summary(_TRAIN_REPORTS)})"

_SERIES = f"""(
    SELECT *, lag(value IGNORE NULLS) OVER (PARTITION BY ship, signal ORDER BY pos) AS previous,
        favg(value) OVER (PARTITION BY ship, signal) AS centre
    FROM (SELECT ship, x, y, v, d, row_number() OVER (PARTITION BY ship ORDER BY seq) - 1 AS pos
        FROM {_TRAIN_REPORTS})
    UNPIVOT INCLUDE NULLS (value FOR signal IN (x, y, v, d)))"""

_CROSSINGS = """count(*) FILTER ((value > 0) != (previous > 0)) AS zero_crossings,
    count(*) FILTER ((value - centre > 1e-6) != (previous - centre > 1e-6)) AS mean_crossings"""

SIGNAL_CROSSINGS = f"""
SELECT ship, signal, count(value) AS n_values, {_CROSSINGS} FROM {_SERIES} GROUP BY ship, signal"""

SIGNAL_SUMMARY = f"""
SELECT ship, signal, CASE WHEN count(value) > 0 THEN entropy(value + 0.0) * ln(2) END AS entropy,
    {_CROSSINGS}, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.95) AS p95, favg(value) AS mean, stddev_pop(value - centre) AS std,
    var_pop(value - centre) AS var, favg(abs(value)) AS mean_abs,
    first(pos ORDER BY value DESC, pos) FILTER (value IS NOT NULL) AS max_pos,
    first(pos ORDER BY value, pos) FILTER (value IS NOT NULL) AS min_pos,
    max(value) AS max_value, min(value) AS min_value
FROM {_SERIES} GROUP BY ship, signal"""
