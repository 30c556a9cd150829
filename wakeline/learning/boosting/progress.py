"""Training progress tracking: learning curves and early stopping."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from wakeline.functions.formulas import as_columns
from wakeline.learning.boosting.settings import METRICS, BoostingParams
from wakeline.operators.metrics import CLASS_SUMMARY_AGGREGATES, class_scores

CURVES = (*METRICS, *(f"train_{metric}" for metric in METRICS))

# Rounds trained speculatively past the earliest stopping point. Saves passes without affecting results.
ROUNDS_AHEAD = 24

# Values for a subset of ``CURVES`` after one round.
MetricValues = Mapping[str, float]


class TrainingProgress:
    """The per-round training and validation metrics of one fit."""

    def __init__(self, settings: BoostingParams) -> None:
        self._settings = settings
        self._history: list[MetricValues] = []
        self.best_round = 0

    @property
    def finished(self) -> bool:
        """Whether the fit has reached the round limit or stopped early."""
        settings = self._settings
        n_rounds = len(self._history)
        return (
            n_rounds == settings.rounds
            or n_rounds - self.best_round == settings.patience
        )

    def next_rounds(self, max_rounds: int) -> range:
        """Return the zero-based rounds to train before the next evaluation."""
        start = len(self._history)
        end = self._settings.rounds
        if self._settings.patience is not None:
            # A fit that is still improving after n rounds is unlikely to stop within the next n / 2.
            lookahead = max(ROUNDS_AHEAD, start // 2 if self.best_round == start else 0)
            end = min(end, self.best_round + self._settings.patience + lookahead)
        return range(start, min(end, start + max_rounds))

    def record(self, block_metrics: Iterable[MetricValues]) -> None:
        """Record each round's metrics in order, stopping once the fit has finished."""
        for metrics in block_metrics:
            self._history.append(metrics)
            best = self._history[self.best_round - 1]
            if self.best_round == 0 or _is_better(metrics, best, self._settings.metric):
                self.best_round = len(self._history)
            if self.finished:
                break

    def curves(self) -> dict[str, list[float | None]]:
        """Return all ``CURVES``, filled with ``None`` for an empty training or validation set."""
        return {
            curve: [metrics.get(curve) for metrics in self._history] for curve in CURVES
        }


def compute_block_metrics(
    partials_df: DataFrame, rounds: Mapping[int, range]
) -> dict[int, list[MetricValues]]:
    """Compute each fit's metrics for each of its ``rounds`` from per-shard partial aggregates.

    Spark aggregates by class and then across classes, so only two rows per round reach the driver.
    """
    keys = ["fit", "step", "held_out"]
    agg_exprs = CLASS_SUMMARY_AGGREGATES | {"log_loss": "sum(loss) / sum(n_vessels)"}
    metrics_df = (
        class_scores(partials_df, keys, "loss")
        .groupBy(*keys)
        .agg(*as_columns(agg_exprs))
    )
    metrics_by_fit = {
        fit: [{} for _ in fit_rounds] for fit, fit_rounds in rounds.items()
    }
    for row in metrics_df.toArrow().to_pylist():
        prefix = "" if row["held_out"] else "train_"
        metrics_by_fit[row["fit"]][row["step"]] |= {
            prefix + metric: row[metric] for metric in METRICS
        }
    return metrics_by_fit


def _is_better(current: MetricValues, best: MetricValues, metric: str | None) -> bool:
    if metric not in current:
        # Without a validation metric there is no basis for early stopping.
        return True
    return (
        current[metric] > best[metric]
        if metric == "macro_f1"
        else current[metric] < best[metric]
    )
