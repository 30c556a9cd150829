"""Gaussian naive Bayes that fits the models of all folds in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.arrays import softmax
from wakeline.functions.formulas import as_columns
from wakeline.functions.gear import N_CLASSES
from wakeline.learning.validation import fold_numbers, filter_labelled, score_folds

# Fraction of the largest feature variance that is added to every variance to keep it nonzero.
VARIANCE_SMOOTHING = 1e-9


def naive_bayes_fold_scores(
    vessels: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute out-of-fold scores for a learning table with no missing feature values."""
    folds = fold_numbers(vessels)
    counts, means, variances = _fit(filter_labelled(vessels), folds, n_classes)

    def predict_proba(fold: int, features: np.ndarray) -> np.ndarray:
        deviance = (
            np.log(variances[fold])
            + (features[:, None] - means[fold]) ** 2 / variances[fold]
        )
        deviance[:, counts[fold] == 0] = np.inf
        # Subtract the minimum across classes so one huge term does not cost the others precision.
        deviance -= deviance.min(axis=1, keepdims=True)
        return softmax(np.log(np.maximum(counts[fold], 1)) - deviance.sum(axis=2) / 2)

    return score_folds(vessels, folds, predict_proba, n_classes)


def _fit(
    vessels: DataFrame, folds: Sequence[int], n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return counts by (fold, class), and means and smoothed variances by (fold, class, feature)."""
    is_constant = "min(value) = max(value)"
    moment_exprs = {
        "size": "double(count(value))",
        "mean": f"ifnull(if({is_constant}, min(value), avg(value)), 0D)",
        "variance": f"ifnull(if({is_constant}, 0D, var_pop(value)), 0D)",
    }
    group_keys = ["fit_fold", "label", "feature"]
    feature_values = (
        vessels.withColumn("fit_fold", F.explode(F.lit(list(folds))))
        .selectExpr("*", "posexplode(features) AS (feature, value)")
        .withColumn("value", F.expr("if(fold = fit_fold, NULL, value)"))
    )
    stats = feature_values.groupBy(*group_keys).agg(*as_columns(moment_exprs)).toArrow()
    indices = [stats[name].to_numpy() for name in group_keys]
    moments = np.zeros(
        (len(moment_exprs), max(folds) + 1, n_classes, indices[-1].max() + 1)
    )
    moments[:, *indices] = [stats[name].to_numpy() for name in moment_exprs]

    counts, means, variances = moments
    # Fall back to uniform class probabilities for a model with no training data.
    counts[counts.sum(axis=(1, 2)) == 0] = 1
    priors = counts / counts.sum(axis=1, keepdims=True)
    overall_mean = (priors * means).sum(axis=1, keepdims=True)
    max_variance = (
        (priors * (variances + (means - overall_mean) ** 2)).sum(axis=1).max(axis=1)
    )
    smoothing = np.where(max_variance > 0, VARIANCE_SMOOTHING * max_variance, 1.0)
    return counts[:, :, 0], means, variances + smoothing[:, None, None]
