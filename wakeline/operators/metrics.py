"""Classification metrics over score tables.

A score table has a true ``label`` and one probability column per class, ``p0``, ``p1`` and so on.
A decision table has ``label`` and the predicted ``pred_class``. Every metric can be grouped ``by``
additional columns, so a single pass evaluates any number of models, folds or settings.

With many classes, decisions are aggregated into a sparse confusion matrix: one row, with count
``n``, per observed (label, prediction) pair. The derived metrics are also in long format, so
neither the query plan nor the row width grows with the number of classes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.formulas import Formulas, as_columns
from wakeline.functions.gear import N_CLASSES
from wakeline.functions.scores import (
    PROBABILITY_FLOOR,
    TIE_TOLERANCE,
    argmax,
    class_columns,
    get_class_score,
)
from wakeline.operators.score_packs import (
    PACKED_SIZE,
    count_concordant_pairs,
    pack_scores,
    unpack_scores,
)
from wakeline.operators.skew import Groups, scan_groups, split_by_size, sum_before
from wakeline.workspace import limit_partitions, materialize

# Aggregates over ``class_scores``. Decimal sums are exact, so identical counts give the same mean.
CLASS_SUMMARY_AGGREGATES = {
    "n_vessels": "sum(n_vessels)",
    "n_classes": "count(*)",
    "error_rate": "sum(n_vessels - n_correct) / sum(n_vessels)",
    "macro_f1": "double(sum(CAST(f1 AS DECIMAL(19, 18)))) / count(*)",
}


def explode_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row twice: once with its fold number as ``scope`` and once with scope ``all``."""
    return rows.withColumn("scope", F.expr("explode(array(string(fold), 'all'))"))


def f1_formulas(n_classes: int = N_CLASSES) -> Formulas:
    """Build the aggregate expressions for per-class F1 and macro F1.

    A class absent from both labels and predictions has a null F1 and is excluded from the mean.
    """
    per_class = {}
    for label in range(n_classes):
        denominator = f"int(label = {label}) + int(pred_class = {label})"
        true_positive = f"int(label = {label} AND pred_class = {label})"
        per_class[f"f1_{label}"] = (
            f"try_divide(2 * sum({true_positive}), sum({denominator}))"
        )
    f1_sum = " + ".join(f"ifnull({f1}, 0D)" for f1 in per_class.values())
    n_present = " + ".join(f"int({f1} IS NOT NULL)" for f1 in per_class.values())
    return {**per_class, "macro_f1": f"try_divide({f1_sum}, {n_present})"}


def f1_scores(
    decisions: DataFrame,
    by: Sequence[str] = (),
    *extras: Column,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Compute ``n_vessels``, per-class F1, ``macro_f1`` and any ``extras`` aggregates per group."""
    formulas = {"n_vessels": "count(*)", **f1_formulas(n_classes)}
    return decisions.groupBy(*by).agg(*as_columns(formulas), *extras)


def compute_confusion_counts(decisions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the vessel count ``n`` per group and observed (``label``, ``pred_class``) pair."""
    return decisions.groupBy(*by, "label", "pred_class").agg(F.count("*").alias("n"))


def class_scores(
    tallies: DataFrame, by: Sequence[str] = (), *sum_cols: str
) -> DataFrame:
    """Compute counts and ``f1`` per group and ``class_id`` seen as a label or a prediction.

    A (label, prediction) pair may span several rows of ``tallies``. Any additional ``sum_cols``
    are summed by label.
    """
    unpivot = "stack(2, label, true, pred_class, false) AS (class_id, is_label)"
    sum_aggs = {
        "n_vessels": "sum(if(is_label, n, 0))",
        "n_predicted": "sum(if(is_label, 0, n))",
        "n_correct": "sum(if(is_label AND label = pred_class, n, 0))",
        **{name: f"sum(if(is_label, {name}, 0))" for name in sum_cols},
    }
    counts = (
        tallies.selectExpr("*", unpivot)
        .groupBy(*by, "class_id")
        .agg(*as_columns(sum_aggs))
    )
    return counts.withColumn("f1", F.expr("2 * n_correct / (n_vessels + n_predicted)"))


def compute_losses(
    scores: DataFrame, by: Sequence[str] = (), n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute ``n_vessels``, multiclass ``log_loss`` and ``error_rate`` per group."""
    probabilities = class_columns("p", n_classes)
    label = F.col("label")
    true_class_prob = F.greatest(
        get_class_score(probabilities, label), F.lit(PROBABILITY_FLOOR)
    )
    return scores.groupBy(*by).agg(
        F.count("*").alias("n_vessels"),
        F.avg(-F.log(true_class_prob)).alias("log_loss"),
        F.avg((argmax(probabilities) != label).cast("double")).alias("error_rate"),
    )


def exact_auc(
    scores: DataFrame, by: Sequence[str] = (), n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per group and ``class_id``.

    Ties count as half. Scores are shuffled in packs, and each group is sorted in a single task.
    For groups too large for one task, the distinct scores are split into ranges and ranked in
    parallel.
    """
    keys = [*by, "class_id"]
    packs = split_by_size(
        materialize(pack_scores(scores, by, n_classes)), keys, PACKED_SIZE
    )
    auc_expr = F.expr("try_divide(wins, double(n_positive) * n_negative)")
    auc = (
        count_concordant_pairs(packs.ordinary, keys)
        .withColumn("auc", auc_expr)
        .drop("wins")
    )
    if packs.hot is None:
        return auc
    count_aggs = {
        "positives": "count_if(positive)",
        "negatives": "count_if(NOT positive)",
    }
    per_score = (
        unpack_scores(packs.hot, keys)
        .groupBy(*keys, "score")
        .agg(*as_columns(count_aggs))
    )
    return auc.unionByName(
        _auc_from_counts(split_by_size(materialize(per_score), keys))
    )


def approximate_auc(
    scores: DataFrame,
    by: Sequence[str] = (),
    max_error: float = 0.002,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Approximate ``exact_auc`` within ``max_error`` in a single pass, without sorting the scores.

    The positive and negative scores are each summarized by evenly spaced quantiles from a
    mergeable sketch. For any score distribution, discretization shifts each CDF by at most
    ``max_error / 4`` and the sketch by at most ``max_error / 10``. The AUC error is bounded by the
    sum of these errors over both CDFs.
    """
    keys = (*by, "class_id")
    n_points = round(2 / max_error)
    accuracy = round(10 / max_error)
    probs = f"array({', '.join(f'{prob}D' for prob in (np.arange(n_points) + 0.5) / n_points)})"
    sketches = _explode_one_vs_rest(limit_partitions(scores), by, n_classes).groupBy(
        *keys, "positive"
    )
    sketches = sketches.agg(
        *as_columns(
            {
                "n": "count(*)",
                "points": f"percentile_approx(score, {probs}, {accuracy})",
            }
        )
    )
    # Each point represents n / n_points vessels; the division is deferred until after aggregation.
    count_aggs = {
        "positives": "sum(if(positive, n, 0))",
        "negatives": "sum(if(positive, 0, n))",
    }
    points = sketches.withColumn("score", F.explode("points")).groupBy(*keys, "score")
    auc = _auc_from_counts(Groups(keys, points.agg(*as_columns(count_aggs))))
    return auc.withColumns(
        {n: F.expr(f"{n} div {n_points}") for n in ("n_positive", "n_negative")}
    )


def _explode_one_vs_rest(
    scores: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    per_class = F.posexplode(F.array(*class_columns("p", n_classes))).alias(
        "class_id", "score"
    )
    return scores.select(*by, "label", per_class).withColumn(
        "positive", F.expr("label = class_id")
    )


def _auc_from_counts(counts: Groups) -> DataFrame:
    ranked = scan_groups(counts, ["score"], {"beaten": sum_before("negatives")})
    concordant_pairs = "sum(positives * (beaten + negatives / 2D))"
    total_pairs = "double(sum(positives)) * sum(negatives)"
    auc_aggs = {
        "n_positive": "sum(positives)",
        "n_negative": "sum(negatives)",
        "auc": f"try_divide({concordant_pairs}, {total_pairs})",
    }
    return ranked.groupBy(*counts.keys).agg(*as_columns(auc_aggs))


def predicted_class_distribution(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_vessels`` and its ``share`` of the group for each predicted class ``pred``."""
    counts = predictions.groupBy(*by, "pred").agg(F.count("*").alias("n_vessels"))
    group_aggs = {
        "classes": "collect_list(struct(pred, n_vessels))",
        "total": "sum(n_vessels)",
    }
    totals = (
        counts.groupBy(*by)
        .agg(*as_columns(group_aggs))
        .selectExpr("*", "inline(classes)")
    )
    return totals.selectExpr(*by, "pred", "n_vessels", "n_vessels / total AS share")


def class_name_distribution(predictions: DataFrame) -> DataFrame:
    """Compute an ungrouped ``predicted_class_distribution`` for any number of classes.

    ``predictions`` must be materialized.
    """
    counts = predictions.groupBy("pred").agg(F.count("*").alias("n_vessels"))
    return counts.withColumn("share", F.col("n_vessels") / predictions.count())


def flag_best_trial(
    trials: DataFrame,
    metric: Column,
    order: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = TIE_TOLERANCE,
) -> DataFrame:
    """Add ``is_best``, flagging the trial with the highest ``metric`` in each group.

    Ties within ``tolerance`` are broken by ``order``. ``trials`` has one row per search
    configuration, so its size is independent of the amount of evaluation data.
    """
    window = Window.partitionBy(*by)
    flagged = trials.withColumn(
        "is_best", metric >= F.max(metric).over(window) - tolerance
    )
    is_first = F.row_number().over(window.orderBy(F.desc("is_best"), *order)) == 1
    return flagged.withColumn("is_best", is_first)
