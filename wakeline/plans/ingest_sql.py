"""DuckDB reference queries for the jobs in ``ingest``."""

from wakeline.plans.tracks_sql import TIMESTAMP_EXPR, format_each, clean_reports

_NUMERIC_COLUMNS = ", ".join(
    f"CASE WHEN isfinite(try_cast(f[{index}] AS DOUBLE)) THEN f[{index}]::DOUBLE END AS {name}"
    for index, name in enumerate("xyvd", 2)
)

_PARSED_LINES = rf"""(
    SELECT file_id, delivered_at, labelled, place - 2 AS seq, string_split(line, ',') AS f,
        CASE WHEN len(f) != if(labelled, 7, 6) THEN 'bad_width'
            WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_ship'
            WHEN false IN [regexp_full_match(n, '|NaN|-?[0-9]+(\.[0-9]+)?') FOR n IN f[2:5]]
                THEN 'bad_number'
            ELSE 'accepted' END AS verdict,
        try_cast(f[1] AS BIGINT) AS ship, {_NUMERIC_COLUMNS},
        nullif(f[6], '') AS time, nullif(f[7], '') AS type
    FROM (
        SELECT file_id, delivered_at, labelled, unnest(lines) AS line,
            generate_subscripts(lines, 1) AS place
        FROM (SELECT *, [l FOR l IN string_split_regex(content, '\r\n|\r|\n') IF trim(l, ' ') != '']
            AS lines FROM track_files)
    ) WHERE place > 1)"""

ACCEPTED_LINES = f"""
SELECT file_id, seq, labelled, ship, x, y, v, d, time, type
FROM {_PARSED_LINES} WHERE verdict = 'accepted'"""

LATEST_TRACKS = f"""
SELECT if(labelled, 'train', 'test') AS source, ship, seq, x, y, v, d, time, type
FROM {_PARSED_LINES} WHERE verdict = 'accepted'
QUALIFY rank() OVER (PARTITION BY labelled, ship ORDER BY delivered_at DESC, file_id DESC) = 1"""

_LINE_STATUSES = ("accepted", "bad_width", "bad_ship", "bad_number")

TRACK_FILE_AUDIT = f"""
SELECT file_id, count(verdict) AS n_lines,
    {format_each("count(*) FILTER (verdict = '{0}') AS {0}", _LINE_STATUSES)},
    count(*) FILTER (verdict = 'accepted' AND ({TIMESTAMP_EXPR}) IS NULL) AS bad_times,
    count(DISTINCT ship) FILTER (verdict = 'accepted') AS n_ships,
    n_ships = 1 AND file_name = concat(min(ship) FILTER (verdict = 'accepted'), '.csv')
        AS name_matches
FROM track_files LEFT JOIN {_PARSED_LINES} USING (file_id) GROUP BY file_id, file_name"""

CONSOLIDATED_POINTS = f"""
SELECT 'train' AS source, ship, seq, x, y, v, d, nullif(time, '') AS time, nullif(type, '') AS type
FROM {clean_reports("train_points")}
UNION ALL
SELECT 'test', ship, seq, x, y, v, d, nullif(time, ''), NULL FROM {clean_reports("test_points")}"""

MERGED_TRACKS = f"""
WITH delivered AS (
    SELECT ship, seq, x, y, v, d, time, type, file_id FROM {_PARSED_LINES}
    WHERE verdict = 'accepted' AND labelled
    QUALIFY rank() OVER (PARTITION BY ship ORDER BY delivered_at DESC, file_id DESC) = 1)
SELECT * FROM delivered UNION ALL
SELECT ship, seq, x, y, v, d, time, type, NULL
FROM {clean_reports("train_points")} ANTI JOIN delivered USING (ship)"""
