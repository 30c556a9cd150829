"""DuckDB reference queries for the jobs in ``submit``."""

from wakeline.plans import evaluate_sql
from wakeline.plans.evaluate_sql import (
    CLASSES,
    argmax_class,
    cascade_prediction,
    gear_name,
    stacked,
    valid_scores,
)
from wakeline.plans.tracks_sql import format_each

VOTES = f"""{format_each("(count(*) FILTER (vote = {0}))::INT AS votes{0}", CLASSES)},
    {gear_name(argmax_class("votes{0}"))} AS pred"""

AVERAGED_PREDICTIONS = f"""
SELECT *, {gear_name(argmax_class(tolerance=1e-12))} AS pred FROM (
    SELECT model, ship, count(*) AS n_folds, {format_each("avg(p{0}) AS p{0}", CLASSES)}
    FROM {valid_scores("test_scores")} GROUP BY model, ship)"""

MAJORITY_PREDICTIONS = f"""
SELECT model, ship, {VOTES} FROM (SELECT *, {argmax_class()} AS vote FROM {valid_scores("test_scores")})
GROUP BY model, ship"""

CASCADE_PREDICTIONS = f"""
SELECT ship, alpha_percent, greatest(m0_p0, m0_p1, m0_p2) > alpha_percent / 100 + 1e-12 AS trusted,
    {gear_name(cascade_prediction("trusted", 1e-12))} AS pred
FROM (
    SELECT *,
        (SELECT alpha_percent FROM ({evaluate_sql.CASCADE_SEARCH}) WHERE is_best) AS alpha_percent
    FROM {stacked("test_scores")}
) WHERE complete AND alpha_percent IS NOT NULL"""

BLEND_PREDICTIONS = f"""
SELECT ship, {VOTES} FROM (
    SELECT ship, {evaluate_sql.BLEND_VOTE} AS vote
    FROM {stacked("test_scores", "ship, fold")}
    JOIN ({evaluate_sql.BLEND_WEIGHT_SEARCH}) USING (fold)
    WHERE complete AND is_best
) GROUP BY ship"""
