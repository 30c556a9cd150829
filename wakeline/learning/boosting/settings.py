"""Hyperparameters and fit specifications for gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

MAX_BINS = 255

# Node IDs double at each level and are stored as 32-bit integers.
MAX_DEPTH = 30

METRICS = ("log_loss", "error_rate", "macro_f1")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for multiclass gradient-boosted trees.

    Attributes:
        rounds: Maximum number of boosting rounds.
        per_class: Whether each round grows one tree per class instead of one multi-output tree.
        rate: Learning rate applied to each tree's output.
        depth: Maximum tree depth.
        leaves: Maximum number of leaves per tree; trees are grown best-first.
        bins: Number of quantile bins per feature, which define the candidate split thresholds.
        bin_rows: Approximate number of labelled rows randomly sampled to compute the quantiles.
            Smaller datasets are used in full. Has no other effect on splits or leaves.
        min_leaf_rows: Minimum number of training samples in a leaf.
        min_leaf_weight: Minimum Hessian sum in a leaf; well-fitted samples contribute little.
        min_gain: Minimum loss reduction required to split a node.
        l1: L1 regularization on leaf values.
        l2: L2 regularization on leaf values.
        max_step: Maximum leaf value before applying ``rate``. A leaf of confidently misclassified
            samples has a near-zero Hessian, which would not bound its value.
        row_sample: Fraction of training rows sampled for each tree.
        resample_every: Number of rounds between row resampling.
        feature_sample: Fraction of features sampled for each tree.
        node_classes: With more classes than this, splits are evaluated on this many random class
            groups, resampled each round, and each leaf keeps only this many of its largest values.
            This keeps histograms and models small regardless of the number of classes.
        class_weights: Weight of each class in the training loss.
        metric: Validation metric used to select the best round; ``None`` keeps every round.
        patience: Stop early after this many consecutive rounds without improvement in ``metric``.
        seed: Random seed for row sampling, feature sampling and class grouping.
    """

    rounds: int = 100
    per_class: bool = False
    rate: float = 0.1
    depth: int = 6
    leaves: int | None = None
    bins: int = MAX_BINS
    bin_rows: int = 200_000
    min_leaf_rows: int = 1
    min_leaf_weight: float = 1.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    max_step: float = 4.0
    row_sample: float = 1.0
    resample_every: int = 1
    feature_sample: float = 1.0
    node_classes: int | None = None
    class_weights: tuple[float, ...] | None = None
    metric: str | None = None
    patience: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        violations = {
            "rounds, bin_rows, min_leaf_rows and resample_every must be at least 1": (
                min(self.rounds, self.bin_rows, self.min_leaf_rows, self.resample_every)
                < 1
            ),
            f"depth must be from 1 to {MAX_DEPTH}": not 1 <= self.depth <= MAX_DEPTH,
            "rate and max_step must be positive": min(self.rate, self.max_step) <= 0,
            "node_classes must be at least 2, and needs trees that score all classes": (
                self.node_classes is not None
                and (self.node_classes < 2 or self.per_class)
            ),
            "leaves must be at least 2": self.leaves is not None and self.leaves < 2,
            f"bins must be from 2 to {MAX_BINS}": not 2 <= self.bins <= MAX_BINS,
            "penalties, minimums and the seed must not be negative": (
                min(self.l1, self.l2, self.min_gain, self.min_leaf_weight, self.seed)
                < 0
            ),
            "sampling shares must be above 0 and at most 1": not (
                0 < self.row_sample <= 1 and 0 < self.feature_sample <= 1
            ),
            f"metric must be one of {METRICS}": self.metric not in (None, *METRICS),
            "patience must be at least 1 and needs a metric": (
                self.patience is not None and (self.patience < 1 or self.metric is None)
            ),
        }
        if errors := [message for message, violated in violations.items() if violated]:
            raise ValueError("; ".join(errors))

    def trees_per_round(self, n_classes: int) -> int:
        """Return the number of trees grown in each boosting round."""
        return n_classes if self.per_class else 1


class FitSpec(NamedTuple):
    """A fit of the learner at index ``model``, validated on ``fold`` and trained on the rest."""

    model: int
    fold: int
    settings: BoostingParams


def build_fit_specs(
    learners: Sequence[BoostingParams], folds: Sequence[int]
) -> list[FitSpec]:
    """Return one fit spec per learner and fold; ``model`` is the index into ``learners``."""
    return [
        FitSpec(model, fold, learner)
        for model, learner in enumerate(learners)
        for fold in folds
    ]
