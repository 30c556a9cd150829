"""Decision rules over class scores.

Scores are passed as one column per class rather than as an array, so every rule compiles to
plain arithmetic. The rules support two or more classes.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.gear import N_CLASSES

Scores = Sequence[Column]

# Sums and means within this tolerance count as equal, so summation order cannot break a tie.
TIE_TOLERANCE = 1e-12

# Lower bound on probabilities in log loss, which keeps it finite for confident wrong predictions.
PROBABILITY_FLOOR = 1e-15


def class_column_names(prefix: str = "p", n_classes: int = N_CLASSES) -> list[str]:
    """Return the per-class column names for ``prefix``, such as ``p0``, ``p1``, ``p2``."""
    return [f"{prefix}{label}" for label in range(n_classes)]


def class_columns(prefix: str = "p", n_classes: int = N_CLASSES) -> list[Column]:
    """Return the per-class columns for ``prefix``."""
    return [F.col(name) for name in class_column_names(prefix, n_classes)]


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, columns)


def sigmoid(score: Column) -> Column:
    """Apply the logistic function. Extreme scores saturate to exactly 0 or 1."""
    return 1 / (1 + F.exp(-score))


def get_class_score(scores: Scores, label: Column) -> Column:
    """Return the score of class ``label``."""
    return F.get(F.array(*scores), label)


def argmax(scores: Scores, tolerance: float = 0.0) -> Column:
    """Return the lowest class index whose score is within ``tolerance`` of the maximum."""
    cutoff = F.greatest(*scores) - tolerance
    return F.coalesce(
        *(F.when(score >= cutoff, label) for label, score in enumerate(scores))
    )


def top_two_classes(scores: Scores) -> tuple[Column, Column]:
    """Return the two highest-scoring classes. On ties, the higher class index ranks first."""
    entries = [
        F.struct(score.alias("score"), F.lit(label).alias("label"))
        for label, score in enumerate(scores)
    ]
    ranking = F.sort_array(F.array(*entries), asc=False)["label"]
    return ranking[0], ranking[1]


def settle_close_call(
    top: Column, second: Column, margin: Column, alpha: Column
) -> Column:
    """Return the top class, or the lower of the two indices if ``margin`` is below ``alpha``."""
    return F.when(margin < alpha, F.least(top, second)).otherwise(top)


def is_confident(scores: Scores, alpha: Column, tolerance: float = 0.0) -> Column:
    """Return whether the highest score exceeds ``alpha`` by more than ``tolerance``."""
    return F.greatest(*scores) > alpha + tolerance


def cascade(
    model_scores: Sequence[Scores], alpha: Column, tolerance: float = 0.0
) -> Column:
    """Predict from the first model if it is confident, otherwise from all models' summed scores."""
    summed_scores = [sum_columns(scores) for scores in zip(*model_scores)]
    confident = is_confident(model_scores[0], alpha, tolerance)
    return F.when(confident, argmax(model_scores[0], tolerance)).otherwise(
        argmax(summed_scores, tolerance)
    )


def blend(model_scores: Sequence[Scores], weights: Sequence[Column]) -> list[Column]:
    """Return the weighted sum of the models' scores for each class."""
    return [
        sum_columns([weight * score for weight, score in zip(weights, scores)])
        for scores in zip(*model_scores)
    ]
