"""Tests for the number of boosting rounds scheduled between evaluations."""

from wakeline.learning import presets
from wakeline.learning.boosting.progress import TrainingProgress


def simulate_training(loss_fn):
    progress = TrainingProgress(presets.HOLDOUT_PENALISED)
    blocks = []
    while not progress.finished:
        blocks.append(progress.next_rounds(256))
        progress.record(
            {"log_loss": loss_fn(round_index + 1)} for round_index in blocks[-1]
        )
    return progress, blocks


def test_steadily_improving_fit_uses_few_blocks():
    progress, blocks = simulate_training(lambda rounds: 1 / rounds)
    assert progress.best_round == 1000 and len(blocks) == 5


def test_early_stopping_discards_rounds_beyond_patience():
    progress, blocks = simulate_training(
        lambda rounds: abs(rounds - 130) if rounds <= 230 else -rounds
    )
    assert (progress.best_round, len(progress.curves()["log_loss"])) == (130, 230)
    assert blocks[-1].stop > 230
