"""Combine the scores of several models, and tune the decision rules that map scores to classes.

A *stacked* table has one row per vessel and the columns ``m{model}_p{class}``. Grid searches
explode each row over a fixed grid within the task and aggregate immediately, so the whole grid is
evaluated in one pass and only counts are shuffled.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import scores as rules
from wakeline.functions.formulas import as_columns, double_literal, finite_or_null
from wakeline.functions.gear import N_CLASSES, gear_name
from wakeline.functions.scores import (
    TIE_TOLERANCE,
    Scores,
    class_columns,
    class_column_names,
)
from wakeline.operators.metrics import f1_scores, flag_best_trial

N_MODELS = 3

# Blend weights are integers that sum to this value.
BLEND_STEPS = 10


def expand_valid_scores(
    df: DataFrame, column: str = "probs", prefix: str = "p", n_classes: int = N_CLASSES
) -> DataFrame:
    """Expand an array of scores into one column per class.

    Drops rows whose array is not exactly one finite number per class, and deduplicates rows
    repeated by a retried write.
    """
    keys = [name for name in df.columns if name != column]
    score_names = class_column_names(prefix, n_classes)
    formulas = {
        name: finite_or_null(f"get({column}, {index})")
        for index, name in enumerate(score_names)
    }
    expanded_df = df.filter(F.size(column) == n_classes).select(
        *keys, *as_columns(formulas)
    )
    return expanded_df.dropna(subset=score_names).dropDuplicates(keys)


def join_ground_truth(
    scores_df: DataFrame, vessels_df: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Add each ship's ``fold`` and ``label``, keeping only ships of a known class."""
    return scores_df.join(
        vessels_df.filter(F.col("label").between(0, n_classes - 1)), "ship"
    )


def average_scores(
    scores_df: DataFrame, keys: Sequence[str], n_classes: int = N_CLASSES
) -> DataFrame:
    """Average each key's probabilities over the ``n_folds`` fold models that scored it."""
    means = {name: f"avg({name})" for name in class_column_names("p", n_classes)}
    return scores_df.groupBy(*keys).agg(*as_columns({"n_folds": "count(*)", **means}))


def average_probability_arrays(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average each key's ``probs`` arrays, of any length, element-wise across the fold models."""
    collect_expr = "sort_array(collect_list(struct(fit_fold, probs))).probs AS lists"
    mean_expr = "aggregate(lists, 0D, (sum, own) -> sum + own[place]) / size(lists)"
    collected_df = scores_df.groupBy(*keys).agg(F.expr(collect_expr))
    return collected_df.selectExpr(
        *keys, f"transform(lists[0], (p, place) -> {mean_expr}) AS probs"
    )


def count_votes(
    predictions_df: DataFrame,
    keys: Sequence[str],
    vote: Column,
    *extra_aggs: Column,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Return per key any ``extra_aggs``, class ``votes`` and ``pred_class`` (lowest wins ties)."""
    vote_names = class_column_names("votes", n_classes)
    counts = {
        name: f"int(count_if(vote = {label}))" for label, name in enumerate(vote_names)
    }
    counts_df = (
        predictions_df.withColumn("vote", vote)
        .groupBy(*keys)
        .agg(*extra_aggs, *as_columns(counts))
    )
    return counts_df.withColumn(
        "pred_class", rules.argmax(class_columns("votes", n_classes))
    )


def decode_predictions(predictions_df: DataFrame) -> DataFrame:
    """Replace the class index ``pred_class`` with the gear name ``pred``."""
    return predictions_df.withColumn("pred", gear_name(F.col("pred_class"))).drop(
        "pred_class"
    )


def stacked_column_names(
    n_models: int = N_MODELS, n_classes: int = N_CLASSES
) -> list[str]:
    """Return the probability column names of a stacked table, ordered by model."""
    return [
        name
        for model in range(n_models)
        for name in class_column_names(f"m{model}_p", n_classes)
    ]


def stacked_columns_by_model(
    n_models: int = N_MODELS, n_classes: int = N_CLASSES
) -> list[Scores]:
    """Return each model's probability columns in a stacked table."""
    return [class_columns(f"m{model}_p", n_classes) for model in range(n_models)]


def stack_model_scores(
    scores_df: DataFrame,
    keys: Sequence[str],
    n_models: int = N_MODELS,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Pivot the models' probabilities to one row per key, averaging multiple rows per model.

    If a model is missing, its columns are null and ``complete`` is false.
    """
    means = {
        f"m{model}_{name}": f"avg(if(model = {model}, {name}, NULL))"
        for model, name in product(range(n_models), class_column_names("p", n_classes))
    }
    complete_expr = " AND ".join(
        f"bool_or(model = {model})" for model in range(n_models)
    )
    valid_df = scores_df.filter(F.col("model").between(0, n_models - 1))
    return valid_df.groupBy(*keys).agg(
        *as_columns({**means, "complete": complete_expr})
    )


def with_top_two(
    df: DataFrame, scores: Scores, ranked_by: Scores | None = None
) -> DataFrame:
    """Add ``top_class``, ``second_class`` and the ``margin`` between their ``scores``.

    Pass ``ranked_by`` to rank the classes by raw scores, avoiding ties where ``scores`` saturate.
    """
    top, second = rules.top_two_classes(ranked_by or scores)
    margin = rules.get_class_score(scores, F.col("top_class")) - rules.get_class_score(
        scores, F.col("second_class")
    )
    return df.withColumns({"top_class": top, "second_class": second}).withColumn(
        "margin", margin
    )


def apply_margin_rule(ranked_df: DataFrame, alpha: Column) -> DataFrame:
    """Add ``pred_class`` to ``with_top_two`` output, tie-breaking margins below ``alpha``."""
    top, second, margin = map(F.col, ("top_class", "second_class", "margin"))
    return ranked_df.withColumn(
        "pred_class", rules.settle_close_call(top, second, margin, alpha)
    )


def search_margin(
    ranked_df: DataFrame,
    alphas: Sequence[float],
    group_keys: Sequence[str] = (),
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Compute the margin rule's macro-F1 per ``alpha``; ``is_best`` flags the first maximum."""
    predictions_df = apply_margin_rule(
        _explode_alphas(ranked_df, alphas), F.col("alpha")
    )
    n_close = F.expr("count_if(margin < alpha) AS n_close")
    trials_df = f1_scores(
        predictions_df, [*group_keys, "step", "alpha"], n_close, n_classes=n_classes
    )
    trials_df = trials_df.select(*group_keys, "step", "alpha", "n_close", "macro_f1")
    return flag_best_trial(trials_df, F.col("macro_f1"), ["step"], group_keys)


def search_cascade(
    stacked_df: DataFrame, model_scores: Sequence[Scores], alphas: Sequence[float]
) -> DataFrame:
    """Compute the cascade's macro-F1 per ``alpha``; ``is_best`` flags the first maximum."""
    alpha = F.col("alpha")
    exploded_df = _explode_alphas(stacked_df, alphas)
    predictions_df = exploded_df.withColumn(
        "pred_class", rules.cascade(model_scores, alpha)
    )
    n_confident = F.count_if(rules.is_confident(model_scores[0], alpha)).alias(
        "n_trusted"
    )
    trials_df = f1_scores(
        predictions_df, ["step", "alpha"], n_confident, n_classes=len(model_scores[0])
    )
    trials_df = trials_df.select("step", "alpha", "n_trusted", "macro_f1")
    return flag_best_trial(trials_df, F.col("macro_f1"), ["step"])


def _explode_alphas(df: DataFrame, alphas: Sequence[float]) -> DataFrame:
    grid = ", ".join(
        f"struct({step}, {double_literal(alpha)})"
        for step, alpha in enumerate(alphas, 1)
    )
    return df.selectExpr("*", f"inline(array({grid})) AS (step, alpha)")


def search_blend(stacked_df: DataFrame, model_scores: Sequence[Scores]) -> DataFrame:
    """Compute the macro-F1 per ``fold`` for every combination of model weights ``w0``, ``w1``, ...

    ``is_best`` flags one combination per fold; ties go to the lexicographically smallest weights.
    """
    weight_names = class_column_names("w", len(model_scores))
    candidates = product(range(BLEND_STEPS + 1), repeat=len(model_scores))
    grid = ", ".join(
        f"struct{weights}" for weights in candidates if sum(weights) == BLEND_STEPS
    )
    weighted_df = stacked_df.selectExpr(
        "*", f"inline(array({grid})) AS ({', '.join(weight_names)})"
    )
    predictions_df = weighted_df.withColumn(
        "pred_class", predict_blended_class(model_scores)
    )
    trials_df = f1_scores(
        predictions_df, ["fold", *weight_names], n_classes=len(model_scores[0])
    )
    return flag_best_trial(
        trials_df.select("fold", *weight_names, "macro_f1"),
        F.col("macro_f1"),
        weight_names,
        ["fold"],
    )


def predict_blended_class(model_scores: Sequence[Scores]) -> Column:
    """Return the top class after blending the model scores with each row's weight columns."""
    return rules.argmax(
        rules.blend(model_scores, class_columns("w", len(model_scores))), TIE_TOLERANCE
    )


def with_best_weights(
    stacked_df: DataFrame, trials_df: DataFrame, fold_column: str = "fold"
) -> DataFrame:
    """Join each row to the best weights for its fold, dropping rows whose fold has none."""
    best_df = (
        trials_df.filter("is_best")
        .drop("macro_f1", "is_best")
        .withColumnRenamed("fold", fold_column)
    )
    # Safe to broadcast: one row per fold, regardless of the number of vessels.
    return stacked_df.join(F.broadcast(best_df), fold_column)


def summarize_blend(trials_df: DataFrame, n_models: int = N_MODELS) -> DataFrame:
    """Average the best blend's F1, each model's F1 and the best weights over folds into one row."""
    model_f1_template = "avg(if(w{} = " + str(BLEND_STEPS) + ", macro_f1, NULL))"
    summary = {
        "n_folds": "count_if(is_best)",
        "blend_f1": "avg(if(is_best, macro_f1, NULL))",
        **{f"model{m}_f1": model_f1_template.format(m) for m in range(n_models)},
        **{
            f"weight{m}": f"avg(if(is_best, w{m}, NULL)) / {BLEND_STEPS}"
            for m in range(n_models)
        },
    }
    return trials_df.agg(*as_columns(summary))
