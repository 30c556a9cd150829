"""DuckDB SQL equivalents of the jobs in ``explore``."""

from wakeline.plans.tracks_sql import clean_reports

POINT_PREVIEW = " UNION ALL BY NAME ".join(
    f"""(SELECT '{source}' AS source, * EXCLUDE (ts) FROM {clean_reports(f"{source}_points")}
        ORDER BY ship, seq LIMIT 5)"""
    for source in ("train", "test")
)

TRAWLER_TRACKS = f"""
SELECT * EXCLUDE (ts) FROM {clean_reports("train_points")}
WHERE ship IN (SELECT ship FROM train_points WHERE type = '拖网')"""

SPEED_PROFILES = f"""
SELECT ship, seq, row_number() OVER (PARTITION BY ship ORDER BY seq) - 1 AS pos, v, d,
    avg(v) OVER (PARTITION BY ship) AS v_mean,
    avg(v) FILTER (v > 0.5) OVER (PARTITION BY ship) AS v_work_mean
FROM {clean_reports("train_points")}"""

_COLUMNS_BY_SOURCE = {
    "train": "ship seq x y v d time type".split(),
    "test": "ship seq x y v d time".split(),
}

POINT_TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS n_rows,
        {len(columns)} AS n_columns, count(*) - count({column}) AS n_missing,
        count(DISTINCT {column}) AS n_distinct FROM {clean_reports(f"{source}_points")}"""
    for source, columns in _COLUMNS_BY_SOURCE.items()
    for column in columns
)

CLASS_SHARES = """
SELECT type, count(*) AS n_vessels, sum(n)::BIGINT AS n_reports,
    n_vessels / sum(n_vessels) OVER () AS vessel_share,
    n_reports / sum(n_reports) OVER () AS report_share
FROM (SELECT arg_min_null(type, seq) AS type, count(*) AS n FROM train_points GROUP BY ship)
WHERE type IS NOT NULL GROUP BY type"""
