"""Tree growth state for one boosting round: the splits so far and the nodes to evaluate next."""

import copy
import heapq
import math
from collections.abc import Mapping

import numpy as np

from wakeline.learning.boosting.forests import Forest, link_nodes
from wakeline.learning.boosting.gradients import COUNT, CURVATURE, leaf_scores
from wakeline.learning.boosting.histograms import Cut
from wakeline.learning.boosting.settings import BoostingParams

# (tree index within the round, node ID)
Node = tuple[int, int]

_NO_CUT = Cut(0.0, 0, math.inf, True, True)


def children_of(node: Node) -> tuple[Node, Node]:
    """Return the left and right children."""
    return (node[0], 2 * node[1]), (node[0], 2 * node[1] + 1)


def parent_of(node: Node) -> Node:
    """Return the parent node. A root's parent has ID 0."""
    return node[0], node[1] // 2


def splittable_children(node: Node, cut: Cut, settings: BoostingParams) -> list[Node]:
    """Return the children of a cut that can be split further."""
    if node[1].bit_length() == settings.depth:
        return []
    children = zip(children_of(node), (cut.left_is_small, cut.right_is_small))
    return [child for child, is_small in children if not is_small]


class Outline:
    """The partially built trees of one round, grown best-first up to the leaf limit.

    ``wanted`` lists the open nodes, whose best cuts must be passed to ``record``, and is empty once
    the trees are complete. With ``by_level`` it includes every node that can still be split. This
    takes the fewest steps, and although better splits may later displace some of those nodes, the
    final trees are identical. To reduce wasted work under a leaf limit, ``max_open_nodes`` restricts
    each tree to the open nodes below its best splits.
    """

    def __init__(
        self,
        settings: BoostingParams,
        n_classes: int,
        round_index: int,
        by_level: bool,
        max_open_nodes: float = math.inf,
    ) -> None:
        self.settings, self.number = settings, round_index
        self._n_trees = settings.trees_per_round(n_classes)
        self._most_wanted = max_open_nodes if by_level else 1
        self.cuts: dict[Node, Cut | None] = {}
        self._replan()

    def record(self, cuts: Mapping[Node, Cut | None]) -> None:
        """Record the best cut of each open node. Nodes without a cut become leaves."""
        for node in self.wanted:
            self.cuts[node] = cut = cuts.get(node)
            if cut:
                splittable = splittable_children(node, cut, self.settings)
                self.cuts |= {
                    child: None
                    for child in children_of(node)
                    if child not in splittable
                }
        self._replan()

    def below(self, node: Node) -> "Outline":
        """Return a copy that grows only the subtree of one open node.

        The other open nodes do not compete for the leaf limit, so the copy finds every split in
        that subtree that this outline could use.
        """
        subtree = copy.copy(self)
        subtree.cuts = self.cuts | {
            other: None for other in self.wanted if other != node
        }
        subtree._most_wanted = 1
        subtree._replan()
        return subtree

    def shape(self) -> Forest:
        """Return the tree structure without sums or scores. Thresholds are bin indices."""
        applied_cuts = {node: self.cuts[node] for node in self._splits}
        children = [child for node in applied_cuts for child in children_of(node)]
        nodes = sorted([(tree, 1) for tree in range(self._n_trees)] + children)
        trees, node_ids = np.transpose(nodes)
        gain, feature, last_bin, *_ = np.transpose(
            [applied_cuts.get(node, _NO_CUT) for node in nodes]
        )
        key_fields = {"tree": self.number * self._n_trees + trees, "node": node_ids}
        cut_fields = {
            "gain": gain,
            "feature": feature.astype(int),
            "threshold": last_bin,
        }
        return link_nodes(key_fields | cut_fields)

    def trees(self, leaf_sums: np.ndarray) -> Forest:
        """Build the final trees from leaf sums over all shards, indexed by node position."""
        structure, sums = self.shape(), leaf_sums.copy()
        is_split = structure["gain"] > 0
        left = structure["left"][is_split]
        for _ in range(structure["depths"].max()):
            sums[:, is_split] = sums[:, left] + sums[:, left + 1]
        scores = leaf_scores(leaf_sums, self.settings)
        top_k = self.settings.node_classes
        classes = np.empty((len(scores), 0), int)
        if top_k and scores.shape[1] > top_k:
            classes = np.argsort(-np.abs(scores), axis=1, kind="stable")[:, :top_k]
            scores = np.take_along_axis(scores, classes, axis=1)
        return structure | {
            "n_vessels": sums[COUNT].astype(np.int64),
            "cover": sums[CURVATURE],
            "residual": sums[:CURVATURE].max(axis=0),
            "scores": scores,
            "classes": classes,
        }

    def _replan(self) -> None:
        self._splits, self.wanted = [], []
        for tree in range(self._n_trees):
            new_nodes, split_heap, remaining_splits = (
                [(tree, 1)],
                [],
                (self.settings.leaves or math.inf) - 1,
            )
            open_limit = len(self.wanted) + (
                self._most_wanted if self.settings.leaves else math.inf
            )
            while remaining_splits:
                unevaluated = [node for node in new_nodes if node not in self.cuts]
                self.wanted += unevaluated
                for node in filter(self.cuts.get, new_nodes):
                    heapq.heappush(split_heap, (-self.cuts[node].gain, node))
                if not split_heap or len(self.wanted) >= open_limit:
                    break
                self._splits.append(heapq.heappop(split_heap)[1])
                new_nodes, remaining_splits = (
                    children_of(self._splits[-1]),
                    remaining_splits - 1,
                )
