"""Cross-validation and out-of-fold scoring utilities shared by all learners.

A *learning table* has one row per vessel: ``source``, ``ship``, ``label``, ``fold`` and the array
``features``. Label and fold are null for unlabelled vessels. A learner turns it into *out-of-fold
scores*: a labelled vessel is scored by the model that held out its fold, and an unlabelled vessel
by every fold's model. The ``fit_fold`` column identifies the model that produced each score.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.arrays import from_matrix, to_matrix
from wakeline.functions.formulas import as_vector, string_array_literal
from wakeline.functions.gear import N_CLASSES, gear_name
from wakeline.functions.scores import argmax, class_columns, class_column_names
from wakeline.learning.boosting.scoring import score_boosted
from wakeline.learning.boosting.settings import BoostingParams, FitSpec, build_fit_specs
from wakeline.learning.boosting.training import fit_boosted
from wakeline.ledger import NO_OP_LEDGER, Ledger
from wakeline.operators.ensembles import average_scores
from wakeline.workspace import ensure_min_partitions, materialize

METADATA_COLUMNS = ("source", "ship", "label", "fold")

Splitter = Callable[[DataFrame], DataFrame]


class ValidationResult(NamedTuple):
    """Fitted models, in the format returned by ``fit_boosted``, and their scores."""

    fitted: DataFrame
    scores: DataFrame


def assemble_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the columns in ``feature_names`` with a single ``features`` array column."""
    other_cols = [column for column in df.columns if column not in feature_names]
    return df.select(*other_cols, as_vector(feature_names).alias("features"))


def build_learning_table(
    df: DataFrame, feature_names: Sequence[str], splitter: Splitter
) -> DataFrame:
    """Assemble the features, split the labelled vessels and materialize the result."""
    return split_vessels(assemble_features(df, feature_names), splitter)


def split_vessels(vessels: DataFrame, splitter: Splitter) -> DataFrame:
    """Split the labelled vessels, keeping ``test`` rows and dropping unlabelled ``train`` rows."""
    unlabelled = vessels.filter("source = 'test'")
    return materialize(
        splitter(filter_labelled(vessels)).unionByName(
            unlabelled, allowMissingColumns=True
        )
    )


def filter_labelled(vessels: DataFrame) -> DataFrame:
    """Return the vessels with a non-null label."""
    return vessels.filter("label IS NOT NULL")


def fold_numbers(vessels: DataFrame) -> list[int]:
    """Return the sorted numbers of the folds that contain at least one labelled vessel."""
    folds = sorted(
        row.fold for row in filter_labelled(vessels).select("fold").distinct().collect()
    )
    if not folds:
        raise ValueError("there are no labelled vessels to learn from")
    return folds


def with_fit_folds(vessels: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Explode each vessel into one row per ``fit_fold`` whose model should score it."""
    scoring_folds = F.when(F.col("fold").isNull(), F.lit(list(folds))).otherwise(
        F.array("fold")
    )
    return vessels.withColumn("fit_fold", F.explode(scoring_folds))


def expand_probabilities(scored: DataFrame, n_classes: int) -> DataFrame:
    """Replace the ``shares`` array with one probability column per class."""
    prob_cols = {
        name: F.col("shares")[c]
        for c, name in enumerate(class_column_names("p", n_classes))
    }
    return scored.withColumns(prob_cols).drop("shares")


def score_folds(
    vessels: DataFrame,
    folds: Sequence[int],
    predict_proba: Callable[[int, np.ndarray], np.ndarray],
    n_classes: int,
) -> DataFrame:
    """Compute out-of-fold scores by calling ``predict_proba(fold, feature_matrix)`` per fold."""

    def predict_batch(fit_fold: pa.Array, features: pa.Array) -> pa.Array:
        fit_folds = fit_fold.to_numpy()
        feature_matrix = to_matrix(features)
        probs = np.empty((len(fit_folds), n_classes))
        for fold in folds:
            probs[fit_folds == fold] = predict_proba(
                fold, feature_matrix[fit_folds == fold]
            )
        return from_matrix(probs)

    scored = with_fit_folds(vessels, folds).withColumn(
        "shares", F.arrow_udf(predict_batch, "array<double>")("fit_fold", "features")
    )
    return expand_probabilities(scored.drop("features"), n_classes)


def fit_folds(
    vessels: DataFrame,
    learners: Sequence[BoostingParams],
    n_classes: int = N_CLASSES,
    ledger: Ledger = NO_OP_LEDGER,
) -> DataFrame:
    """Fit every learner once per fold. The ``model`` column is its index in ``learners``."""
    fits = build_fit_specs(learners, fold_numbers(vessels))
    return fit_boosted(filter_labelled(vessels), fits, n_classes, ledger)


def cross_validate(
    vessels: DataFrame,
    learners: Sequence[BoostingParams],
    ledger: Ledger = NO_OP_LEDGER,
) -> ValidationResult:
    """Fit boosted gear classifiers per fold and return the models and their out-of-fold scores."""
    models = fit_folds(vessels, learners, ledger=ledger)
    return ValidationResult(
        models, score_boosted(ensure_min_partitions(vessels), models)
    )


def fit_holdout(vessels: DataFrame, learner: BoostingParams) -> DataFrame:
    """Fit one boosted model on the labelled vessels that are not ``held_out``."""
    split_df = filter_labelled(vessels).withColumn(
        "fold", F.col("held_out").cast("int")
    )
    return fit_boosted(split_df, [FitSpec(model=0, fold=1, settings=learner)])


def fit_on_all(vessels: DataFrame, learner: BoostingParams) -> DataFrame:
    """Fit one boosted model on all labelled vessels."""
    train_df = filter_labelled(vessels).withColumn("fold", F.lit(0))
    return fit_boosted(train_df, [FitSpec(model=0, fold=1, settings=learner)])


def refit_on_all(vessels: DataFrame, learner: BoostingParams) -> DataFrame:
    """Select the number of rounds on the ``held_out`` set, then refit on all labelled vessels."""
    [best_round] = fit_holdout(vessels, learner).select("best_round").first()
    return fit_on_all(
        vessels, replace(learner, rounds=best_round, metric=None, patience=None)
    )


def aggregate_predictions(
    scores: DataFrame,
    keys: Sequence[str] = METADATA_COLUMNS,
    tolerance: float = 0.0,
    decimals: int | None = None,
) -> DataFrame:
    """Return one row per vessel with its mean probabilities across folds and its predicted class.

    Set ``decimals`` when averaging vote fractions, so that tied votes round to equal means.
    """
    means = average_scores(scores, keys).select(*keys, *class_column_names())
    if decimals is not None:
        means = means.withColumns(
            {name: F.round(name, decimals) for name in class_column_names()}
        )
    return means.withColumn("pred", gear_name(argmax(class_columns(), tolerance)))


def feature_importances(models: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return the fraction of total split gain as ``score``, per fit and feature ``name``."""
    total_gain = F.expr("aggregate(gains, 0D, (sum, gain) -> sum + gain) AS total")
    gains = models.select("model", "fold", "gains", total_gain)
    gains = gains.selectExpr(
        "model", "fold", "total", "posexplode(gains) AS (place, gain)"
    )
    name_col = string_array_literal(feature_names)[F.col("place")].alias("name")
    return gains.select(
        name_col, "model", "fold", F.expr("if(total = 0, 0D, gain / total) AS score")
    )


def split_counts(models: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return the number of splits as ``score``, per fit and feature ``name``."""
    counts = models.selectExpr("model", "fold", "posexplode(n_splits) AS (place, n)")
    name_col = string_array_literal(feature_names)[F.col("place")].alias("name")
    return counts.select(
        name_col, "model", "fold", F.col("n").cast("double").alias("score")
    )
