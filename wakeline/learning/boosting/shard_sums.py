"""Gradient histogram aggregation and split finding on one shard within a Spark task."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import compress, groupby

import numpy as np

from wakeline.functions.arrays import softmax
from wakeline.functions.scores import PROBABILITY_FLOOR
from wakeline.learning.boosting.binning import BIN_SLOTS
from wakeline.learning.boosting.forests import Forest, round_scores
from wakeline.learning.boosting.gradients import (
    COUNT,
    CURVATURE,
    quantize,
    compute_gradient_stats,
)
from wakeline.learning.boosting.histograms import Cut, Histogram, Split, best_among
from wakeline.learning.boosting.outlines import (
    Node,
    Outline,
    children_of,
    splittable_children,
    parent_of,
)
from wakeline.learning.boosting.running_sums import (
    Packing,
    RunningSums,
    as_complex_views,
)
from wakeline.learning.boosting.settings import BoostingParams
from wakeline.learning.draws import uniform

# Approximate number of bin indices processed per chunk, sized to fit in the CPU cache.
_CHUNK_VALUES = 8_192

# Nodes with at least this many samples are aggregated per feature to avoid repeating their stats.
_COLUMN_ROWS = 1_024

# The bin matrix is split into blocks of this many features so that column reads hit the cache.
_BAND_FEATURES = 48

# Per-task limit on cumulative sums cached to derive a node's larger child by histogram subtraction.
_KEPT_BYTES = 64 * 2**20

# Up to this many classes, the argmax is computed column by column.
_FEW_CLASSES = 32

Cuts = Mapping[Node, Cut | None]


@dataclass(frozen=True)
class Shard:
    """A subset of a fit's ``n_vessels`` samples (one per vessel) and their current raw scores."""

    settings: BoostingParams
    n_vessels: int
    ships: np.ndarray
    labels: np.ndarray
    held_out: np.ndarray
    bins: np.ndarray
    scores: np.ndarray

    def drawn(self, round_idx: int) -> np.ndarray:
        """Return a mask of the training rows sampled for round ``round_idx``."""
        settings, mask = self.settings, ~self.held_out
        if settings.row_sample < 1:
            resample_idx = round_idx // settings.resample_every
            mask &= (
                uniform(self.ships, settings.seed, resample_idx) < settings.row_sample
            )
        return mask

    def without_held_out(self) -> "Shard":
        """Return a shard containing only the training samples."""
        arrays = self.ships, self.labels, self.held_out, self.bins, self.scores
        train_arrays = (array.compress(~self.held_out, axis=0) for array in arrays)
        return Shard(self.settings, self.n_vessels, *train_arrays)

    def by_column(self) -> "Shard":
        """Return a shard with column-major bins and scores, which pays off over many rounds."""
        bins = np.asfortranarray(self.bins)
        scores = np.asfortranarray(self.scores)
        return replace(self, bins=bins, scores=scores)

    def after(self, trees: Forest, place: int = 0) -> "Shard":
        """Return a shard with scores updated by the round at index ``place`` in ``trees``."""
        [score_delta] = round_scores(
            trees, self.bins, range(place, place + 1), self.scores.shape[1]
        )
        scores = np.empty_like(self.scores)
        scores[:] = score_delta
        return replace(self, scores=np.add(self.scores, scores, out=scores))

    def tallies(self) -> dict[str, np.ndarray]:
        """Return count ``n`` and total log ``loss`` per observed (held_out, label, pred_class)."""
        probs = softmax(np.asfortranarray(self.scores))
        flat_indices = np.arange(len(probs)) + len(probs) * self.labels.astype(np.intp)
        label_probs = np.maximum(probs.ravel("F").take(flat_indices), PROBABILITY_FLOOR)
        losses = quantize(
            -np.log(label_probs), -math.log(PROBABILITY_FLOOR) * self.n_vessels
        )
        shape = 2, probs.shape[1], probs.shape[1]
        keys = (self.held_out * shape[1] + self.labels) * shape[2] + _row_argmax(probs)
        if math.prod(shape) <= len(keys):
            group_keys = np.arange(math.prod(shape))
        else:
            # Sorting the keys is cheaper than a dense count only when there are very many classes.
            group_keys, keys = np.unique(keys, return_inverse=True)
        counts = np.bincount(keys)
        [observed] = counts.nonzero()
        key_columns = zip(
            ("held_out", "label", "pred_class"),
            np.unravel_index(group_keys[observed], shape),
        )
        return dict(key_columns) | {
            "n": counts[observed],
            "loss": np.bincount(keys, losses)[observed],
        }


class BinCounter:
    """Builds gradient histograms from the ``bins`` of ``features``, given in ascending order."""

    def __init__(self, features: np.ndarray, bins: np.ndarray) -> None:
        self._features, self._bins = features, bins
        self._first_cells = features * BIN_SLOTS
        self._all_cells = (self._first_cells[:, None] + np.arange(BIN_SLOTS)).ravel()
        self._place_of_cell = np.empty(self._all_cells[-1] + 1, np.intp)

    def count(
        self, rows: np.ndarray, addends: list[np.ndarray], cells: np.ndarray
    ) -> np.ndarray:
        """Sum the packed stats of ``rows`` per cell; ``cells`` must cover all they fall into."""
        aggregate = (
            self._count_by_feature
            if len(rows) >= _COLUMN_ROWS
            else self._count_by_vessel
        )
        return aggregate(rows, addends, cells)

    def _count_by_feature(
        self, rows: np.ndarray, addends: list[np.ndarray], cells: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros((len(self._place_of_cell), _count_columns(addends)))
        for chunk_rows in (
            rows[chunk] for chunk in _chunk_slices(len(rows), _CHUNK_VALUES)
        ):
            columns = _columns(self._bins.take(chunk_rows, axis=0, mode="clip"))
            pairs = [
                (total, values[chunk_rows])
                for total, values in zip(as_complex_views(totals), addends)
            ]
            for offset, column in zip(self._first_cells.tolist(), columns):
                bin_indices = column.astype(np.intp)
                for total, values in pairs:
                    np.add.at(total[offset:], bin_indices, values)
        return (
            totals
            if len(totals) == len(cells)
            else totals.take(cells, axis=0, mode="clip")
        )

    def _count_by_vessel(
        self, rows: np.ndarray, addends: list[np.ndarray], cells: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros((len(cells), _count_columns(addends)))
        n_features = len(self._features)
        self._place_of_cell[cells] = np.arange(len(cells))
        pairs = list(zip(as_complex_views(totals), addends))
        for chunk_rows in (
            rows[chunk]
            for chunk in _chunk_slices(len(rows), _CHUNK_VALUES // n_features + 1)
        ):
            chunk_cells = self._bins.take(chunk_rows, axis=0).astype(np.intp)
            chunk_cells += self._first_cells
            cell_indices = self._place_of_cell.take(chunk_cells.ravel(), mode="clip")
            for total, values in pairs:
                np.add.at(total, cell_indices, values[chunk_rows].repeat(n_features))
        return totals


class NodeSums(BinCounter):
    """Aggregates the gradient statistics of training samples by tree node.

    ``bins`` has one column for each of ``features``, in ascending order. ``root_stats`` maps each
    tree's starting node to the per-sample statistics used to evaluate its splits.
    """

    def __init__(
        self,
        features: np.ndarray,
        bins: np.ndarray,
        root_stats: Mapping[Node, np.ndarray],
    ) -> None:
        super().__init__(features, bins)
        self._packings, self._addends = {}, {}
        for (tree, _), stats in root_stats.items():
            self._packings[tree], packed = Packing.pack(stats)
            self._addends[tree] = [column.copy() for column in as_complex_views(packed)]

        self._members = dict.fromkeys(root_stats, np.arange(len(bins)))
        self._kept: dict[Node, RunningSums] = {}
        self._kept_bytes = 0

    def histogram(self, node: Node, outline: Outline) -> Histogram:
        """Build the histogram for ``node``, routing samples through the splits in ``outline``."""
        totals = self._count(node, outline.cuts, self._all_cells)
        [nonempty] = totals[:, COUNT].nonzero()
        sums = self._packings[node[0]].unpack(totals.take(nonempty, axis=0))
        return Histogram(self._all_cells[nonempty], sums)

    def splits(self, outline: Outline) -> Iterator[tuple[Node, Split]]:
        """Yield the best splits for the nodes in ``outline.wanted``, whose samples are all local.

        Without a leaf limit, also yield the splits of all descendants. Traversal is depth-first, so
        only the sums along one path are cached for histogram subtraction.
        """
        settings = outline.settings
        cuts = dict(outline.cuts)
        stack = [list(siblings) for _, siblings in groupby(outline.wanted, parent_of)]
        while stack:
            for node, node_sums in self._running_sums(stack.pop(), cuts):
                if split := find_split_from_sums(
                    node_sums, self._packings[node[0]], settings
                ):
                    yield node, split
                    cuts[node], children = split.cut, splittable_children(
                        node, split.cut, settings
                    )
                    if (
                        children
                        and self._kept_bytes + node_sums.left.nbytes <= _KEPT_BYTES
                    ):
                        self._kept[node] = node_sums
                        self._kept_bytes += node_sums.left.nbytes
                    if children and settings.leaves is None:
                        stack.append(children)

    def _running_sums(
        self, siblings: list[Node], cuts: Cuts
    ) -> list[tuple[Node, RunningSums]]:
        parent = parent_of(siblings[0])
        parent_sums = self._kept.pop(parent, None)
        cells = parent_sums.cells if parent_sums else self._all_cells
        offsets, nodes_to_build = cells.searchsorted(self._first_cells), siblings
        if parent_sums:
            self._kept_bytes -= parent_sums.left.nbytes
            *nodes_to_build, larger_child = sorted(
                children_of(parent), key=lambda n: len(self._rows(n, cuts))
            )
        sums_by_node = {
            n: RunningSums.of(cells, self._count(n, cuts, cells), offsets)
            for n in nodes_to_build
        }
        if parent_sums and larger_child in siblings:
            np.subtract(
                parent_sums.left,
                sums_by_node[nodes_to_build[0]].left,
                out=parent_sums.left,
            )
            sums_by_node[larger_child] = parent_sums
        return [(node, sums_by_node[node].thinned(offsets)) for node in siblings]

    def _rows(self, node: Node, cuts: Cuts) -> np.ndarray:
        if node not in self._members:
            parent = parent_of(node)
            rows, cut = self._rows(parent, cuts), cuts[parent]
            column = self._bins[:, self._features.searchsorted(cut.feature)]
            goes_right = column[rows] > cut.last_bin
            child_rows = rows.compress(~goes_right), rows.compress(goes_right)
            self._members.update(zip(children_of(parent), child_rows))
        return self._members[node]

    def _count(self, node: Node, cuts: Cuts, cells: np.ndarray) -> np.ndarray:
        return self.count(self._rows(node, cuts), self._addends[node[0]], cells)


class RoundSums(NodeSums):
    """Node statistics for the rows and features sampled from a shard in round ``round_idx``.

    Any ``pending_trees`` from earlier rounds not yet in the shard's scores are applied first.
    """

    def __init__(
        self, shard: Shard, round_idx: int, pending_trees: Sequence[Forest] = ()
    ) -> None:
        settings = shard.settings
        mask = shard.drawn(round_idx)
        bins, scores = (
            array.compress(mask, axis=0) for array in (shard.bins, shard.scores)
        )
        for trees in pending_trees if len(bins) else ():
            scores += round_scores(trees, bins, range(1), scores.shape[1])[0]
        self._sums = compute_gradient_stats(
            scores, shard.labels[mask], settings, shard.n_vessels
        )

        features, self._rated = sample_round(
            self._sums, settings, round_idx, bins.shape[1]
        )
        if len(features) < bins.shape[1]:
            bins = bins.take(features, axis=1, mode="clip")
        super().__init__(
            features, bins, {(tree, 1): stats for tree, stats in enumerate(self._rated)}
        )

    def vessels(
        self, node: Node, outline: Outline, n_bytes: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield the features, bins and stats of a node's samples in chunks of about ``n_bytes``."""
        rows = self._rows(node, outline.cuts)
        stats = self._rated[node[0]]
        chunk_size = n_bytes // (len(self._features) + stats.itemsize * len(stats)) + 1
        for chunk_rows in (
            rows[chunk] for chunk in _chunk_slices(len(rows), chunk_size)
        ):
            yield [
                self._features,
                self._bins.take(chunk_rows, axis=0),
                stats.take(chunk_rows, axis=1),
            ]

    def leaf_sums(self, outline: Outline) -> np.ndarray:
        """Return the summed stats by node index in ``outline``, with 0 for internal nodes."""
        return aggregate_leaf_sums(self._sums, outline, self._rows)


def aggregate_leaf_sums(
    sums: np.ndarray, outline: Outline, get_rows: Callable[[Node, Cuts], np.ndarray]
) -> np.ndarray:
    """Sum per-sample stats as in ``RoundSums.leaf_sums``; ``get_rows`` gives each node's rows."""
    structure = outline.shape()
    totals = np.zeros((sums.shape[1], len(structure["node"])))
    for idx in np.flatnonzero(structure["gain"] == 0):
        leaf = int(structure["tree"][idx] - structure["tree"][0]), int(
            structure["node"][idx]
        )
        totals[:, idx] += (
            sums[leaf[0]].take(get_rows(leaf, outline.cuts), axis=1).sum(axis=1)
        )
    return totals


def sample_round(
    sums: np.ndarray, settings: BoostingParams, round_idx: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a round's sorted feature sample and split stats. All shards sample identically."""
    rng = np.random.default_rng([settings.seed, round_idx])
    n_sampled = max(1, round(settings.feature_sample * n_features))
    features = np.sort(rng.permutation(n_features)[:n_sampled])
    return features, _sum_by_class_group(sums, settings.node_classes, rng)


def count_nodes(
    totals: np.ndarray,
    places: np.ndarray,
    columns_of: Callable[[slice], Iterable[np.ndarray]],
    addends: list[np.ndarray],
) -> None:
    """Accumulate stats into ``totals`` by (node, feature, bin, stat) for all nodes in one pass.

    ``places`` holds each sample's node index; ``columns_of`` returns the bins for a sample slice.
    """
    stride = totals.shape[1] * BIN_SLOTS
    targets = as_complex_views(totals.reshape(-1, totals.shape[-1]))
    n_chunks = len(places) // _CHUNK_VALUES + 1
    for chunk in _chunk_slices(len(places), len(places) // n_chunks + 1):
        cells = np.multiply(places[chunk], stride, dtype="<i8")
        # The bin index is the least significant byte of the cell index.
        bins = cells.view(np.uint8)[::8]
        pairs = [(t, v[chunk]) for t, v in zip(targets, addends)]
        for feature, column in enumerate(columns_of(chunk)):
            bins[:] = column
            for total, values in pairs:
                np.add.at(total[feature * BIN_SLOTS :], cells, values)


def iter_bin_columns(
    bins: np.ndarray, rows: np.ndarray, feature_mask: list[int]
) -> Iterator[np.ndarray]:
    """Iterate over the bin indices of ``rows``, one column per sampled feature."""
    return compress(_columns(bins.take(rows, axis=0, mode="clip")), feature_mask)


def find_split_from_sums(
    sums: RunningSums, packing: Packing, settings: BoostingParams
) -> Split | None:
    """Return a node's best split from its cumulative sums, or ``None`` if there is none."""
    candidates = sums.contenders(packing, settings)
    if len(candidates) == 0:
        return None
    # The last cell sends all samples left, so it holds the node totals.
    left = packing.unpack(sums.left.take(np.concatenate([candidates, [-1]]), axis=0))
    return best_among(sums.cells[candidates], left[:, :-1], left[:, -1:], settings)


def _row_argmax(probs: np.ndarray) -> np.ndarray:
    """Return each row's ``argmax``. For short rows, counting columns before the max is faster."""
    if probs.shape[1] > _FEW_CLASSES:
        return probs.argmax(axis=1)
    row_max = probs.max(axis=1)
    before_max = True
    indices = np.zeros(len(probs), np.uint8)
    for column in probs.T[:-1]:
        before_max &= column < row_max
        indices += before_max.view(np.uint8)
    return indices


def _columns(bins: np.ndarray) -> Iterator[np.ndarray]:
    for block in _chunk_slices(bins.shape[1], _BAND_FEATURES):
        yield from np.ascontiguousarray(bins[:, block]).T


def _count_columns(addends: list[np.ndarray]) -> int:
    return sum(values.itemsize for values in addends) // 8


def _chunk_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _sum_by_class_group(
    sums: np.ndarray, n_groups: int | None, rng: np.random.Generator
) -> np.ndarray:
    """Sum class residuals into ``n_groups`` random groups if there are more classes than groups."""
    n_classes = sums.shape[1] + CURVATURE
    if n_groups is None or n_classes <= n_groups:
        return sums
    groups = np.array_split(rng.permutation(n_classes), n_groups)
    group_sums = [sums[:, group].sum(axis=1, keepdims=True) for group in groups]
    return np.hstack([*group_sums, sums[:, CURVATURE:]])
