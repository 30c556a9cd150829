"""Tests for all-to-all array exchange between team members on one or more machines."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from wakeline.learning.boosting import teams

SIZE, N_STEPS = 3, 270


def make_message(sender, receiver, step):
    """Build an array whose length varies by step and is sometimes zero."""
    return np.full(step * 37 % 11 * 300, 10_000 * sender + 1000 * receiver + step)


@pytest.mark.parametrize(
    ("one_machine", "last_files"), [(True, {0}), (False, {269, 270})]
)
def test_exchange_uses_file_per_step_only_across_machines(
    tmp_path, monkeypatch, one_machine, last_files
):
    monkeypatch.setattr(teams, "_PATIENCE", 30)
    monkeypatch.setattr(teams, "_BOOT_ID", tmp_path / "boot_id")
    if one_machine:
        teams._BOOT_ID.write_text("made up for the test")

    def run_member(rank):
        team = teams.Team(f"file:{tmp_path}", rank, SIZE)
        for step in range(N_STEPS):
            messages = [
                [make_message(rank, receiver, step)] for receiver in range(SIZE)
            ]
            received = team.exchange([np.array([rank, step])], messages)
            assert [shared.tolist() for shared, _ in received] == [
                [n, step] for n in range(SIZE)
            ]
            for sender, (_, message) in enumerate(received):
                assert np.array_equal(message, make_message(sender, rank, step))

    with ThreadPoolExecutor(SIZE) as pool:
        list(pool.map(run_member, range(SIZE)))
    assert {int(file.name) for file in tmp_path.glob("*/*")} == last_files
