"""DuckDB reference queries for the jobs in ``prepare``."""

from wakeline.operators.feature_sets import BASIC
from wakeline.plans import features_sql
from wakeline.plans.features_sql import VESSEL_LABELS, unpivot, basic_features
from wakeline.plans.tracks_sql import format_each, get_first_reports

ENCODED_LABELS = f"""
WITH vessels AS ({get_first_reports("train_points", "type")})
SELECT ship, type, label FROM vessels LEFT JOIN (
    SELECT type, (row_number() OVER (ORDER BY min(ship)) - 1)::INT AS label
    FROM vessels WHERE type IS NOT NULL GROUP BY type
) USING (type)"""

MISSING_FEATURES = f"""
SELECT name, count(*) AS n_vessels, count(*) - count(value) AS n_missing,
    n_missing > 0 AS has_missing
FROM ({features_sql.STORED_TRAIN_FEATURES}) GROUP BY name"""

COMPLETE_FEATURE_ROWS = f"""
SELECT * FROM ({features_sql.FEATURES_BASIC}) WHERE COLUMNS(*) IS NOT NULL"""

_FEATURE_VALUES = f"""
SELECT 'train' AS source, * FROM ({unpivot(basic_features("train_points"))})
UNION ALL SELECT 'test', * FROM ({unpivot(basic_features("test_points"))})"""

STANDARDIZED_VALUES = f"""
WITH filled AS MATERIALIZED (SELECT * REPLACE (coalesce(value, 0) AS value) FROM ({_FEATURE_VALUES}))
SELECT source, ship, name, if(constant, 0, (value - mean) / deviation) AS value
FROM filled JOIN (
    SELECT name, avg(value) AS mean, stddev_pop(value) AS deviation,
        min(value) = max(value) AS constant
    FROM filled WHERE source = 'train' GROUP BY name
) USING (name)"""

_MINMAX_VALUES = f"""
WITH given AS MATERIALIZED ({_FEATURE_VALUES})
SELECT source, ship, name, if(low = high, value * 0, (value - low) / (high - low)) AS value
FROM given JOIN (
    SELECT name, min(value) AS low, max(value) AS high
    FROM given WHERE source = 'train' GROUP BY name
) USING (name)"""

_PIVOT = format_each("max(value) FILTER (name = '{0}') AS {0}", BASIC.columns)

STANDARDIZED_FEATURES = (
    f"SELECT source, ship, {_PIVOT} FROM ({STANDARDIZED_VALUES}) GROUP BY 1, 2"
)

MINMAX_SCALED_FEATURES = (
    f"SELECT source, ship, {_PIVOT} FROM ({_MINMAX_VALUES}) GROUP BY 1, 2"
)

TOP_CHI2_FEATURES = f"""
SELECT name, sum(if(expected = 0, 0, (observed - expected) ^ 2 / expected) ORDER BY label) AS chi2,
    (row_number() OVER (ORDER BY chi2 DESC, name))::INT AS rank
FROM (
    SELECT name, label, coalesce(fsum(value), 0) AS observed,
        sum(observed) OVER (PARTITION BY name) * count(*) / sum(count(*)) OVER (PARTITION BY name)
            AS expected
    FROM ({_MINMAX_VALUES}) JOIN ({VESSEL_LABELS}) USING (ship)
    WHERE source = 'train' AND label IS NOT NULL GROUP BY name, label
) GROUP BY name QUALIFY rank <= 20"""

IMPORTANT_FEATURES = f"""
SELECT ship, name, importance, value FROM ({features_sql.FEATURES_SPECTRAL}) JOIN (
    SELECT name, avg(score) AS importance FROM (SELECT DISTINCT * FROM fold_importances)
    WHERE model = 0 AND isfinite(score) GROUP BY name HAVING importance > 100
) USING (name)"""

ORDERED_FOLDS = f"""
SELECT ship, label, (ntile(5) OVER (PARTITION BY label ORDER BY ship) - 1)::INT AS fold
FROM ({VESSEL_LABELS}) WHERE label IS NOT NULL"""
