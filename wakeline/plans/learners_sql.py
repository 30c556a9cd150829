"""DuckDB reference queries for the closed-form jobs in ``learners``."""

from wakeline.plans.evaluate_sql import CLASSES, argmax_class, gear_name
from wakeline.plans.prepare_sql import ORDERED_FOLDS, STANDARDIZED_VALUES
from wakeline.plans.tracks_sql import format_each

NAIVE_BAYES_SCORES = f"""
WITH vessels AS MATERIALIZED (
    SELECT source, s.ship, label, fold, name, value
    FROM ({STANDARDIZED_VALUES}) s LEFT JOIN ({ORDERED_FOLDS}) f ON source = 'train' AND s.ship = f.ship
    WHERE source = 'test' OR label IS NOT NULL
), per_fit AS MATERIALIZED (
    SELECT *, unnest((SELECT list(DISTINCT fold) FROM vessels WHERE fold IS NOT NULL)) AS fit
    FROM vessels
), smoothing AS (
    SELECT fit, 1e-9 * max(spread) AS raised FROM (
        SELECT fit, var_pop(value) AS spread FROM per_fit WHERE fold != fit GROUP BY fit, name
    ) GROUP BY fit
), normals AS (
    SELECT fit, label AS class, name, count(*) AS size, avg(value) AS mean,
        var_pop(value) + raised AS spread
    FROM per_fit JOIN smoothing USING (fit) WHERE fold != fit GROUP BY fit, label, name, raised
), odds AS (
    SELECT source, ship, label, fold, fit, class,
        ln(size) - fsum(ln(spread) + (value - mean) ^ 2 / spread) / 2 AS evidence,
        exp(evidence - max(evidence) OVER (PARTITION BY source, ship, fit)) AS weight
    FROM per_fit JOIN normals USING (fit, name) WHERE fold IS NULL OR fold = fit
    GROUP BY source, ship, label, fold, fit, class, size
)
SELECT source, ship, label, fold,
    {format_each("coalesce(sum(p) FILTER (class = {0}), 0) / count(DISTINCT fit) AS p{0}", CLASSES)},
    {gear_name(argmax_class(tolerance=1e-6))} AS pred
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY source, ship, fit) AS p FROM odds)
GROUP BY source, ship, label, fold"""
