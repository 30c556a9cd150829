"""DuckDB reference queries for the output of the ``streams`` jobs after processing all input."""

from wakeline.plans.features_sql import LATEST_MESSAGES, UPDATED_TEST_POINTS
from wakeline.plans.tracks_sql import clean_reports

UPSERTED_REPORTS = (
    f"SELECT * EXCLUDE (ts) FROM {clean_reports(f'({UPDATED_TEST_POINTS})')}"
)

DAILY_ACTIVITY = f"""
SELECT ship, ts::DATE AS report_date, count(*) AS n_reports, count(*) FILTER (v > 0.5) AS n_work,
    count(*) FILTER (v <= 0.5) AS n_idle, avg(v) FILTER (v > 0.5) AS v_work_mean
FROM {clean_reports(f"({LATEST_MESSAGES})")} WHERE ts IS NOT NULL GROUP BY 1, 2"""
