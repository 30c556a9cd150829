"""Distributed split finding across a team of barrier tasks, each evaluating a feature subset.

For a batch of nodes, each task sends its peers the local histograms for their assigned features,
or the raw samples when those are smaller. Each task finds the best split on its own features, and
a second exchange selects the global best, so all tasks build identical trees.

A task holds too few of each node's samples for per-node array operations to be efficient, so
histogram building and split evaluation are vectorized across the nodes in a batch.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from wakeline.learning.boosting.binning import BIN_SLOTS
from wakeline.learning.boosting.gradients import COUNT, compute_gradient_stats
from wakeline.learning.boosting.histograms import (
    Split,
    saved_by_cuts,
    best_splits_for_nodes,
)
from wakeline.learning.boosting.outlines import (
    Node,
    Outline,
    children_of,
    splittable_children,
    parent_of,
)
from wakeline.learning.boosting.running_sums import (
    Packing,
    contenders_of_nodes,
    as_complex_views,
)
from wakeline.learning.boosting.settings import BoostingParams
from wakeline.learning.boosting.shard_sums import (
    Cuts,
    Shard,
    aggregate_leaf_sums,
    iter_bin_columns,
    count_nodes,
    sample_round,
)
from wakeline.learning.boosting.teams import Team

# Size limits for the histograms in one exchange and the cumulative sums cached for subtraction.
_SENT_BYTES, _KEPT_BYTES = 16 * 2**20, 96 * 2**20

# Approximate bytes of cumulative sums evaluated per chunk, sized to fit in the CPU cache.
_RATED_BYTES = 3 * 2**17


class Member(NamedTuple):
    """State of one task in a ``team`` that stays constant during a block of rounds.

    ``by_vessel`` is the row-major bin matrix. ``kinds`` gives the same group ID to features that
    bin all of the team's samples identically, such as a variance and its standard deviation.
    """

    team: Team
    by_vessel: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, shard: Shard, team: Team) -> "Member":
        """Build the task state for ``shard``, detecting duplicate features across the team."""
        seen: dict[bytes, int] = {}
        local_groups = np.array(
            [seen.setdefault(column.tobytes(), len(seen)) for column in shard.bins.T]
        )
        _, feature_groups = np.unique(
            team.gather(local_groups), axis=1, return_inverse=True
        )
        return cls(team, np.ascontiguousarray(shard.bins), feature_groups.ravel())


class TeamSums:
    """One task's state for round ``round_idx``. Splits and leaf sums cover the whole team."""

    def __init__(self, shard: Shard, round_idx: int, member: Member) -> None:
        team, n_features = member.team, len(member.kinds)
        self._by_vessel = member.by_vessel
        self._by_feature = shard.bins.T
        self._team = team
        self._sums = compute_gradient_stats(
            shard.scores, shard.labels, shard.settings, shard.n_vessels
        )
        sampled, split_stats = sample_round(
            self._sums, shard.settings, round_idx, n_features
        )
        # Deduplicate features: duplicates tie on every split, and ties go to the lowest index.
        self._features = np.sort(
            sampled[np.unique(member.kinds[sampled], return_index=True)[1]]
        )
        self._is_drawn = np.bincount(self._features, minlength=n_features).tolist()

        # Concatenate the per-tree statistics along the sample axis.
        flat_stats = split_stats.swapaxes(0, 1).reshape(split_stats.shape[1], -1)
        self._packing, packed = Packing.pack(flat_stats, team.total)
        self._addends = [column.copy() for column in as_complex_views(packed)]
        self._width = packed.shape[1]
        roots = ((tree, 1) for tree in range(len(split_stats)))
        self._members = dict.fromkeys(roots, np.flatnonzero(shard.drawn(round_idx)))

        # With more tasks than features, some tasks evaluate the same feature.
        bounds = (np.arange(team.size + 1) * len(self._features) // team.size).tolist()
        self._shares = [
            slice(start, max(end, start + 1)) for start, end in zip(bounds, bounds[1:])
        ]
        self._own_features = self._features[self._shares[team.member]]
        self._node_bytes = 8 * self._width * BIN_SLOTS * len(self._features)
        self._sizes: dict[Node, float] = {}
        self._kept: dict[Node, np.ndarray] = {}
        self._goes_right: dict[Node, np.ndarray] = {}

    def splits(self, outline: Outline) -> Iterator[tuple[Node, Split]]:
        """Yield the best splits as in ``NodeSums.splits``, batching nodes to share exchanges."""
        settings = outline.settings
        cuts = dict(outline.cuts)
        stack = [list(siblings) for _, siblings in groupby(outline.wanted, parent_of)]
        batch_size = _SENT_BYTES // self._node_bytes + 1
        max_cached = _KEPT_BYTES * self._team.size // self._node_bytes
        while stack:
            stack, sums = stack[:-batch_size], dict(
                self._team_sums(stack[-batch_size:], cuts)
            )
            for node, split in self._best_of_team(sums, settings):
                yield node, split
                cuts[node], children = split.cut, splittable_children(
                    node, split.cut, settings
                )
                self._sizes.update(
                    zip(children_of(node), split.sides[:, COUNT].tolist())
                )
                if children and len(self._kept) < max_cached:
                    self._kept[node] = sums[node]
                if children and settings.leaves is None:
                    stack.append(children)

    def leaf_sums(self, outline: Outline) -> np.ndarray:
        """Return the leaf statistics for ``outline``, summed across all tasks in the team."""
        return self._team.total(aggregate_leaf_sums(self._sums, outline, self._rows))

    def _rows(self, node: Node, cuts: Cuts) -> np.ndarray:
        if node not in self._members:
            parent = parent_of(node)
            rows, cut = self._rows(parent, cuts), cuts[parent]
            if parent not in self._goes_right:
                bins = self._by_feature[cut.feature].take(rows, mode="clip")
                self._goes_right[parent] = bins > cut.last_bin
            goes_right = self._goes_right[parent]
            [indices] = (goes_right if node[1] % 2 else ~goes_right).nonzero()
            self._members[node] = rows.take(indices, mode="clip")
        return self._members[node]

    def _team_sums(
        self, batch: list[list[Node]], cuts: Cuts
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield team-wide cumulative sums on this task's features for a batch of sibling groups."""
        parents = [parent_of(siblings[0]) for siblings in batch]
        nodes_to_build = [
            (
                [min(children_of(parent), key=self._sizes.get)]
                if parent in self._kept
                else siblings
            )
            for parent, siblings in zip(parents, batch)
        ]
        sums_by_node = self._exchange(
            [node for nodes in nodes_to_build for node in nodes], cuts
        )
        for parent, siblings, nodes in zip(parents, batch, nodes_to_build):
            parent_sums = self._kept.pop(parent, None)
            if parent_sums is not None and siblings != nodes:
                parent_sums -= sums_by_node[nodes[0]]
            yield from (
                (node, sums_by_node.get(node, parent_sums)) for node in siblings
            )

    def _exchange(self, nodes: list[Node], cuts: Cuts) -> dict[Node, np.ndarray]:
        size_threshold = self._node_bytes / (
            len(self._features) / self._team.size + 8 * self._width
        )
        large_nodes = [
            node for node in nodes if self._sizes.get(node, math.inf) >= size_threshold
        ]
        small_nodes = [node for node in nodes if node not in large_nodes]

        histograms = self._histograms(large_nodes, cuts)
        rows, node_indices, addends = self._listed(small_nodes, cuts)
        bins = np.empty((len(self._features), len(rows)), np.uint8)
        for feature_bins, column in (
            zip(bins, self._columns(rows)) if small_nodes else ()
        ):
            feature_bins[:] = column
        messages = [
            [bins[feature_slice].ravel(), *histograms[:, feature_slice]]
            for feature_slice in self._shares
        ]
        received = list(
            zip(
                *self._team.exchange(
                    [node_indices + len(large_nodes), *addends], messages
                )
            )
        )

        *sample_arrays, bins = received[: len(addends) + 2]
        totals = np.zeros((len(nodes), len(self._own_features), BIN_SLOTS, self._width))
        for total, partials in zip(totals, received[len(addends) + 2 :]):
            for partial in partials:
                total += partial
        if small_nodes:
            node_indices, *addends = map(np.concatenate, sample_arrays)
            bins = np.concatenate(
                [part.reshape(totals.shape[1], -1) for part in bins], axis=1
            )
            count_nodes(totals, node_indices, lambda chunk: bins[:, chunk], addends)
        for column in as_complex_views(totals.reshape(-1, self._width)):
            column.reshape(-1, BIN_SLOTS).cumsum(
                axis=1, out=column.reshape(-1, BIN_SLOTS)
            )
        return dict(
            zip(large_nodes + small_nodes, totals.reshape(len(nodes), -1, self._width))
        )

    def _histograms(self, nodes: list[Node], cuts: Cuts) -> np.ndarray:
        """Build packed histograms of the local samples, indexed by (node, feature, bin, stat)."""
        totals = np.zeros((len(nodes), len(self._features), BIN_SLOTS, self._width))
        n_samples = len(self._by_vessel)
        if all(len(self._rows(node, cuts)) == n_samples for node in nodes):
            # Nodes containing every sample, such as roots, are aggregated without copying rows.
            for node_idx, (tree, _) in enumerate(nodes):
                addends = [
                    values[tree * n_samples :][:n_samples] for values in self._addends
                ]
                count_nodes(
                    totals,
                    np.broadcast_to(node_idx, n_samples),
                    self._stretches,
                    addends,
                )
        else:
            rows, node_indices, addends = self._listed(nodes, cuts)
            count_nodes(
                totals, node_indices, lambda chunk: self._columns(rows[chunk]), addends
            )
        return totals

    def _stretches(self, chunk: slice) -> Iterator[np.ndarray]:
        return (self._by_feature[feature, chunk] for feature in self._features.tolist())

    def _columns(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        return iter_bin_columns(self._by_vessel, rows, self._is_drawn)

    def _listed(
        self, nodes: list[Node], cuts: Cuts
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return row indices, node indices and packed stats for the local samples in ``nodes``."""
        rows_by_node = [self._rows(node, cuts) for node in nodes]
        rows = np.concatenate([np.empty(0, np.intp), *rows_by_node])
        sizes = list(map(len, rows_by_node))
        tree_offsets = [tree * len(self._by_vessel) for tree, _ in nodes]
        flat_indices = (
            rows + np.repeat(tree_offsets, sizes) if any(tree_offsets) else rows
        )
        addends = [values.take(flat_indices, mode="clip") for values in self._addends]
        return rows, np.arange(len(nodes), dtype=np.int16).repeat(sizes), addends

    def _best_of_team(
        self, sums: dict[Node, np.ndarray], settings: BoostingParams
    ) -> Iterator[tuple[Node, Split]]:
        """Select each node's best split from the candidates gathered from all tasks.

        A candidate holds the loss reduction, cell and left-child sums, or zeros if a task has none.
        """
        cumulative_sums = list(sums.values())
        node_totals = self._packing.unpack(
            np.array([left[-1] for left in cumulative_sums])
        )
        node_indices, local_cells, packed = contenders_of_nodes(
            cumulative_sums, self._packing, settings, _RATED_BYTES
        )
        cells = (
            self._own_features[local_cells // BIN_SLOTS] * BIN_SLOTS
            + local_cells % BIN_SLOTS
        )
        left = self._packing.unpack(packed)
        candidates = np.zeros((2 + len(node_totals), len(sums)))
        gains = saved_by_cuts(left, node_totals.take(node_indices, axis=1), settings)
        np.maximum.at(candidates[0], node_indices, gains)

        # Cells ascend within each task's candidates and across ranks, so ties go to the first.
        [tied] = (gains == candidates[0][node_indices]).nonzero()
        candidate_nodes, first_idx = np.unique(node_indices[tied], return_index=True)
        candidates[1, candidate_nodes], candidates[2:, candidate_nodes] = (
            cells[tied[first_idx]],
            left[:, tied[first_idx]],
        )
        candidates = self._team.gather(candidates)
        best = candidates[candidates[:, 0].argmax(axis=0), :, np.arange(len(sums))].T
        splits = best_splits_for_nodes(
            best[1].astype(int), best[0], best[2:], node_totals, settings
        )
        return ((node, split) for node, split in zip(sums, splits) if split)
