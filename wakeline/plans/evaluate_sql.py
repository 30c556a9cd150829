"""DuckDB SQL equivalents of the jobs in ``evaluate``."""

from wakeline.plans.tracks_sql import format_each

CLASSES = (0, 1, 2)


def gear_name(label: str) -> str:
    """Build an expression that maps a class index to its gear name."""
    return f"['围网', '刺网', '拖网'][{label} + 1]"


def argmax_class(template: str = "p{0}", tolerance: float = 0) -> str:
    """Build an expression for the lowest class index scoring within ``tolerance`` of the maximum.

    ``template`` is formatted with each class index to give that class's score expression.
    """
    threshold = f"greatest({format_each(template, CLASSES)}) - {tolerance}"
    cases = " ".join(
        f"WHEN {template.format(c)} >= {threshold} THEN {c}" for c in CLASSES
    )
    return f"(CASE {cases} END)"


def valid_scores(table: str, column: str = "probs") -> str:
    """Build a subquery for the distinct rows with three finite scores, expanded to ``p0``-``p2``."""
    score_columns = ", ".join(f"{column}[{c + 1}] AS p{c}" for c in CLASSES)
    return f"""(SELECT DISTINCT * EXCLUDE ({column}), {score_columns} FROM {table}
        WHERE len({column}) = 3 AND isfinite(p0) AND isfinite(p1) AND isfinite(p2))"""


def stacked(table: str, keys: str = "ship") -> str:
    """Build a subquery that pivots three models' mean probabilities into one row per key."""
    means = [
        f"avg(p{c}) FILTER (model = {m}) AS m{m}_p{c}"
        for m in range(3)
        for c in CLASSES
    ]
    return f"""(SELECT {keys}, {", ".join(means)}, count(DISTINCT model) = 3 AS complete
        FROM {valid_scores(table)} WHERE model IN (0, 1, 2) GROUP BY {keys})"""


def cascade_prediction(confidence_condition: str, tolerance: float = 0) -> str:
    """Build an expression for the class that the confidence cascade predicts for a stacked row."""
    ensemble_class = argmax_class("m0_p{0} + m1_p{0} + m2_p{0}", tolerance)
    return f"if({confidence_condition}, {argmax_class('m0_p{0}', tolerance)}, {ensemble_class})"


BLEND_VOTE = argmax_class("w0 * m0_p{0} + w1 * m1_p{0} + w2 * m2_p{0}", 1e-12)

_F1 = """2 * count(*) FILTER (label = {0} AND pred = {0})
    / nullif(count(*) FILTER (label = {0}) + count(*) FILTER (pred = {0}), 0)"""
_MACRO_F1 = f"list_avg([{format_each(_F1, CLASSES)}])"

_GROUND_TRUTH = "(SELECT * FROM scored_vessels WHERE label IN (0, 1, 2))"
_LABELLED_SCORES = (
    f"(SELECT * FROM {valid_scores('oof_scores')} JOIN {_GROUND_TRUTH} USING (ship))"
)
_LABELLED_STACK = f"(SELECT * FROM {stacked('oof_scores')} JOIN {_GROUND_TRUTH} USING (ship) WHERE complete)"
_SCOPED_PREDICTIONS = f"(SELECT *, {argmax_class()} AS pred, unnest([fold::VARCHAR, 'all']) scope FROM {_LABELLED_SCORES})"

_CLASS_RANKING = (
    f"list_sort([{format_each('struct_pack(p := p{0}, c := {0})', CLASSES)}], 'DESC')"
)


def _flag_best_trial(trials_query: str, group: str, order: str) -> str:
    return f"""
    SELECT * EXCLUDE (near), row_number() OVER ({group} ORDER BY near DESC, {order}) = 1 AS is_best
    FROM (SELECT *, macro_f1 >= max(macro_f1) OVER ({group}) - 1e-12 AS near FROM ({trials_query}))"""


MACRO_F1_REPORT = f"""
SELECT model, scope, count(*) AS n_vessels, {format_each(_F1 + " AS f1_{0}", CLASSES)},
    {_MACRO_F1} AS macro_f1
FROM {_SCOPED_PREDICTIONS} GROUP BY model, scope"""

LOSS_METRICS = f"""
SELECT model, scope, count(*) AS n_vessels,
    avg(-ln(greatest([p0, p1, p2][label + 1], 1e-15))) AS log_loss,
    count(*) FILTER (pred != label) / count(*) AS error_rate
FROM {_SCOPED_PREDICTIONS} GROUP BY model, scope"""

CLASS_AUC = f"""
SELECT model, class_id, count(*) FILTER (label = class_id) AS n_positive,
    count(*) - n_positive AS n_negative,
    (sum(mid_rank) FILTER (label = class_id) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model, class_id ORDER BY p)
        + (count(*) OVER (PARTITION BY model, class_id, p) - 1) / 2 AS mid_rank
    FROM (SELECT *, unnest([0, 1, 2]) AS class_id, unnest([p0, p1, p2]) AS p FROM {_LABELLED_SCORES})
) GROUP BY model, class_id"""

MARGIN_DECISIONS = f"""
SELECT ship, {format_each("1 / (1 + exp(least(-p{0}, 709))) AS s{0}", CLASSES)},
    ranking[1].c AS top_class, ranking[2].c AS second_class,
    [s0, s1, s2][top_class + 1] - [s0, s1, s2][second_class + 1] AS margin,
    if(margin < 0.0003, least(top_class, second_class), top_class) AS pred_class,
    {gear_name("pred_class")} AS pred
FROM (SELECT *, {_CLASS_RANKING} AS ranking FROM {valid_scores("raw_scores", "scores")})"""

MARGIN_SEARCH = _flag_best_trial(
    f"""SELECT model, step, alpha, count(*) FILTER (close) AS n_close, {_MACRO_F1} AS macro_f1
    FROM (
        SELECT *, step / 100000 AS alpha, ranking[1].p - ranking[2].p < alpha AS close,
            if(close, least(ranking[1].c, ranking[2].c), ranking[1].c) AS pred
        FROM (SELECT *, {_CLASS_RANKING} AS ranking, unnest(range(1, 11))::INT AS step FROM {_LABELLED_SCORES})
    ) GROUP BY model, step, alpha""",
    group="PARTITION BY model",
    order="step",
)

STACKED_SCORES = f"""
SELECT 'train' AS source, * FROM {stacked("oof_scores")}
UNION ALL SELECT 'test', * FROM {stacked("test_scores")}"""

CASCADE_SEARCH = _flag_best_trial(
    f"""SELECT alpha_percent, count(*) FILTER (trusted) AS n_trusted, {_MACRO_F1} AS macro_f1 FROM (
        SELECT *, greatest(m0_p0, m0_p1, m0_p2) > alpha_percent / 100 AS trusted,
            {cascade_prediction("trusted")} AS pred
        FROM (SELECT *, unnest(range(50, 81))::INT AS alpha_percent FROM {_LABELLED_STACK})
    ) GROUP BY alpha_percent""",
    group="",
    order="alpha_percent",
)

BLEND_WEIGHT_SEARCH = _flag_best_trial(
    f"""SELECT fold, w0, w1, w2, {_MACRO_F1} AS macro_f1 FROM (
        SELECT *, pair // 11 AS w0, pair % 11 AS w1, 10 - w0 - w1 AS w2, {BLEND_VOTE} AS pred
        FROM (SELECT *, unnest(range(121))::INT AS pair FROM {_LABELLED_STACK}) WHERE w2 >= 0
    ) GROUP BY fold, w0, w1, w2""",
    group="PARTITION BY fold",
    order="w0, w1",
)

BLEND_FOLD_REPORT = f"""
SELECT count(DISTINCT fold) AS n_folds, avg(macro_f1) FILTER (is_best) AS blend_f1,
    {format_each("avg(macro_f1) FILTER (w{0} = 10) AS model{0}_f1", CLASSES)},
    {format_each("avg(w{0} / 10) FILTER (is_best) AS weight{0}", CLASSES)}
FROM ({BLEND_WEIGHT_SEARCH})"""

RANKED_IMPORTANCES = """
SELECT *, (row_number() OVER (PARTITION BY model ORDER BY score DESC, name))::INT AS rank FROM (
    SELECT model, name, count(*) AS n_folds, list_sum(list_sort(list(score))) / count(*) AS score
    FROM (SELECT DISTINCT * FROM fold_importances) WHERE isfinite(score) GROUP BY model, name)"""

IMPORTANCE_SHARES = f"""
SELECT name, {format_each("max(share) FILTER (model = {0}) AS share{0}", CLASSES)} FROM (
    SELECT *, score / nullif(sum(score) OVER (PARTITION BY model), 0) AS share
    FROM ({RANKED_IMPORTANCES}) WHERE model IN (0, 1, 2)
) GROUP BY name"""
