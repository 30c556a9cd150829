"""Multinomial logistic regression using Newton's method, training all folds in each data pass.

Track features are strongly collinear, so a quasi-Newton solver needs hundreds of passes over the
data per fold. With the full Hessian, which Spark aggregates across partitions, all folds converge
together in about ten passes. The Hessian has (classes * features) squared entries, so this is
suitable for up to a few hundred features.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions.arrays import softmax, to_matrix
from wakeline.functions.gear import N_CLASSES
from wakeline.learning.validation import fold_numbers, filter_labelled, score_folds
from wakeline.workspace import limit_partitions

MAX_PASSES = 100

# A fit has converged once the predicted relative decrease in the objective falls below this value.
TOLERANCE = 1e-10


@dataclass
class _FoldSolver:
    """Newton solver for one fold. Coefficients have one row per class, with the intercept last."""

    absent: np.ndarray
    coefficients: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    converged: bool = False

    def advance(self, sums: np.ndarray, l2: float) -> None:
        """Take a Newton step from the loss, gradient and Hessian, or halve a step that overshot."""
        n_params = self.coefficients.size
        ridge = np.full(self.coefficients.shape, l2)
        ridge[:, -1] = 0
        objective = sums[0] + (ridge * self.coefficients**2).sum() / 2
        if objective > self.objective:
            self.step = self.step / 2
            self.coefficients = self.coefficients - self.step
            return
        gradient = sums[1 : 1 + n_params] + (ridge * self.coefficients).ravel()
        hessian = sums[1 + n_params :].reshape(n_params, n_params) + np.diag(
            ridge.ravel()
        )
        # The Hessian is singular because adding a constant to all intercepts has no effect.
        step = -np.linalg.lstsq(hessian, gradient)[0]
        self.converged = -gradient @ step <= TOLERANCE * (1 + objective)
        self.objective, self.step = objective, step.reshape(self.coefficients.shape)
        self.coefficients = self.coefficients + self.step

    def raw_scores(self, features: np.ndarray) -> np.ndarray:
        """Return logits per vessel and class, with -inf for classes absent from training."""
        logits = features @ self.coefficients[:, :-1].T + self.coefficients[:, -1]
        return np.where(self.absent, -np.inf, logits)


def logistic_fold_scores(
    vessels: DataFrame, l2: float = 1.0, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute out-of-fold scores for a learning table with no missing feature values.

    Each fold's model minimises the total log loss plus ``l2`` / 2 times the sum of squared weights.
    Intercepts are not penalised.
    """
    train_df = filter_labelled(vessels).select("fold", "label", "features")
    folds = fold_numbers(vessels)
    fold_labels = (
        train_df.selectExpr("fold", "label", "size(features) AS width")
        .distinct()
        .collect()
    )
    solvers = {}
    for fold in folds:
        train_labels = [row.label for row in fold_labels if row.fold != fold] or range(
            n_classes
        )
        initial = np.zeros((n_classes, fold_labels[0].width + 1))
        solvers[fold] = _FoldSolver(
            ~np.isin(np.arange(n_classes), train_labels), initial, initial
        )

    def predict_proba(fold: int, features: np.ndarray) -> np.ndarray:
        return softmax(solvers[fold].raw_scores(features))

    for _ in range(MAX_PASSES):
        unconverged = {
            fold: solver for fold, solver in solvers.items() if not solver.converged
        }
        if not unconverged:
            return score_folds(vessels, folds, predict_proba, n_classes)
        for solver, sums in zip(
            unconverged.values(), _aggregate_loss_and_derivatives(train_df, unconverged)
        ):
            solver.advance(sums, l2)
    raise RuntimeError(f"logistic regression did not converge in {MAX_PASSES} passes")


def _aggregate_loss_and_derivatives(
    train_df: DataFrame, solvers: Mapping[int, _FoldSolver]
) -> np.ndarray:
    """Return one row per solver: the loss, gradient and Hessian summed over its training set."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            folds, labels = batch["fold"].to_numpy(), batch["label"].to_numpy()
            features = to_matrix(batch["features"])
            total += np.concatenate(
                [
                    _sums(solver, features[folds != fold], labels[folds != fold])
                    for fold, solver in solvers.items()
                ]
            )
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    partial_sums = limit_partitions(train_df).mapInArrow(
        aggregate_partition, "place LONG, part DOUBLE"
    )
    totals = (
        partial_sums.groupBy("place")
        .sum("part")
        .toArrow()
        .sort_by("place")["sum(part)"]
    )
    return totals.to_numpy().reshape(len(solvers), -1)


def _sums(solver: _FoldSolver, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    logits = solver.raw_scores(features)
    design = np.column_stack([features, np.ones(len(features))])
    probs = softmax(logits)
    classes = range(logits.shape[1])
    loss = (
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    ).sum()
    gradient = (probs - np.eye(len(classes))[labels]).T @ design
    hessian = np.block(
        [
            [
                (design.T * probs[:, a] * ((a == b) - probs[:, b])) @ design
                for b in classes
            ]
            for a in classes
        ]
    )
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])
