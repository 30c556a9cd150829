"""Distributed tree training, with every split and leaf computed from aggregates over all shards.

Each tree level of a round is one Spark reduction, shared by all active fits. For each pair of open
siblings, every shard builds a histogram for the one with fewer rows. A tree aggregation with
bounded fan-in merges these partial histograms and groups them with the parent's histogram from the
previous level. The reduce task derives the other sibling by histogram subtraction and selects the
best splits. Only those splits are collected to the driver, along with the child sums that determine
the leaves. Nothing is sampled or approximated along the way, so the trees match an exhaustive
search over the fit's thresholds.

Once every open node is within the shard row limit, one shuffle sends each node's rows to a single
task, which builds the entire subtree (Panda et al., "PLANET", 2009). Only the top levels therefore
need one pass each, regardless of tree depth.

A single shard needs no shuffle, so the same steps run locally in its task with no Spark job between
them. The same holds when the cluster can keep all of a fit's rows in memory: a team of tasks then
holds them for the whole block of rounds and exchanges only aggregates.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.learning.boosting.forests import (
    NODE_SCHEMA,
    Forest,
    concat_forests,
    to_node_rows,
)
from wakeline.learning.boosting.gradients import COUNT
from wakeline.learning.boosting.histograms import (
    Cut,
    Histogram,
    merge_histograms,
    best_split,
)
from wakeline.learning.boosting.outlines import Node, Outline, children_of, parent_of
from wakeline.learning.boosting.settings import BoostingParams
from wakeline.learning.boosting.shard_sums import NodeSums, RoundSums, Shard
from wakeline.learning.boosting.shards import ROW_BYTES, ShardTable
from wakeline.learning.boosting.team_sums import Member, TeamSums
from wakeline.learning.boosting.teams import Team, count_slots, plan_teams
from wakeline.storage import Location, delete_owned_folders
from wakeline.workspace import get_shared_dir

# Maximum number of partial histograms that a task merges for one node.
FAN_IN = 32

# A team's steps are cheap, so the nodes it opens at once are capped at this fraction of the leaf limit.
_WANTED_SHARE = 0.25

_NODE_KEY_FIELDS = dict.fromkeys(("fit", "tree", "node"), pa.int32())
_HISTOGRAM_SCHEMA = pa.schema(
    {**_NODE_KEY_FIELDS, "cells": pa.binary(), "sums": pa.binary()}
)
_CUT_TYPES = pa.float64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_()
_CUT_FIELDS = [("sides", pa.binary()), *zip(Cut._fields, _CUT_TYPES)]
_SPLIT_SCHEMA = pa.schema([*_HISTOGRAM_SCHEMA, *_CUT_FIELDS])
_CUT_SCHEMA = pa.schema([*_NODE_KEY_FIELDS.items(), *_CUT_FIELDS])
_VESSELS_SCHEMA = pa.schema(
    {"part": pa.int32()} | dict.fromkeys(("drawn", "bins", "sums"), pa.binary())
)
_LEAF_SUM_SCHEMA = pa.schema(
    {"fit": pa.int32(), "place": pa.int64(), "total": pa.float64()}
)

Outlines = Mapping[int, Outline]


def grow_block(shards: ShardTable, rounds: Mapping[int, range]) -> DataFrame:
    """Train each active fit's next ``rounds`` and return the tree nodes as ``NODE_SCHEMA`` rows."""
    settings = [fit.settings for fit in shards.fits]
    n_classes = shards.fleet.n_classes

    def grow_locally(fit: int, shard: Shard) -> list[pa.RecordBatch]:
        return _grow_trees(
            _SingleShardTotals(fit, shard), {fit: rounds[fit]}, settings, n_classes
        )

    def grow_in_team(fit: int, shard: Shard, team: Team) -> list[pa.RecordBatch]:
        nodes = _grow_trees(
            _TeamTotals(fit, shard, team), {fit: rounds[fit]}, settings, n_classes
        )
        return nodes if team.member == 0 else []

    fleet = shards.fleet
    n_slots = count_slots(shards.rows.sparkSession)
    plan = plan_teams(fleet.team_sizes(), len(rounds), n_slots)
    if min(plan) > 1:
        pending_fits = iter(sorted(rounds, key=lambda fit: len(rounds[fit])))
        stages = []
        for team_size, n_fits in plan.items():
            fits = list(islice(pending_fits, n_fits))
            n_teams = min(n_fits, n_slots // team_size)
            stages.append(
                shards.map_in_teams(grow_in_team, fits, NODE_SCHEMA, team_size, n_teams)
            )
        return reduce(DataFrame.union, stages)
    if fleet.n_shards == 1:
        return shards.map(grow_locally, rounds, NODE_SCHEMA).drop("shard")
    nodes = _grow_trees(_AcrossShards(shards), rounds, settings, n_classes)
    return shards.rows.sparkSession.createDataFrame(
        pa.Table.from_batches(nodes)
    ).coalesce(1)


def _grow_trees(
    aggregator: "_AcrossShards | _WithinShard",
    rounds: Mapping[int, range],
    settings: list[BoostingParams],
    n_classes: int,
) -> list[pa.RecordBatch]:
    trees_by_fit = {fit: [] for fit in rounds}
    for step in range(max(map(len, rounds.values()))):
        outlines = {
            fit: Outline(
                settings[fit],
                n_classes,
                fit_rounds[step],
                aggregator.BY_LEVEL,
                aggregator.most_wanted,
            )
            for fit, fit_rounds in rounds.items()
            if step < len(fit_rounds)
        }
        while unfinished := {
            fit: outline for fit, outline in outlines.items() if outline.wanted
        }:
            for fit, cuts in aggregator.best_cuts(unfinished).items():
                outlines[fit].record(cuts)
        for fit, sums in aggregator.leaf_sums(outlines).items():
            trees_by_fit[fit].append(outlines[fit].trees(sums))
            aggregator.add_round(fit, trees_by_fit[fit][-1])
    return [
        to_node_rows(fit, concat_forests(trees)) for fit, trees in trees_by_fit.items()
    ]


class _AcrossShards:
    """Aggregates node statistics across shards using Spark jobs.

    Tasks first apply the block's previous rounds to their scores. Each level's histograms are
    staged in the shared directory only until the next level has consumed them.
    """

    BY_LEVEL, most_wanted = True, math.inf

    def __init__(self, shards: ShardTable) -> None:
        self._shards = shards
        self._spark = shards.rows.sparkSession
        self._earlier: dict[int, list[Forest]] = defaultdict(list)
        self._node_sums: dict[int, dict[Node, np.ndarray]] = defaultdict(dict)
        self._level: Location | None = None
        self._last_cuts: dict[int, dict[Node, Cut]] = {}

    def add_round(self, fit: int, trees: Forest) -> None:
        self._earlier[fit].append(trees)
        self._node_sums[fit].clear()
        self._last_cuts.pop(fit, None)

    def best_cuts(self, outlines: Outlines) -> dict[int, dict[Node, Cut]]:
        """Find the best cuts, deferring fits with only small open nodes until all can share a pass."""
        if not self._last_cuts:
            if large_outlines := {
                fit: outline
                for fit, outline in outlines.items()
                if self._is_large(fit, outline)
            }:
                return self._cuts_of_level(large_outlines)
            self._last_cuts = self._cuts_of_subtrees(outlines)
        return {fit: self._last_cuts[fit] for fit in outlines}

    def leaf_sums(self, outlines: Outlines) -> dict[int, np.ndarray]:
        self._drop_level()
        sums = self._node_sums
        n_classes = self._shards.fleet.n_classes
        derived = {
            fit: _leaf_sums_from_cuts(outline, sums[fit], n_classes)
            for fit, outline in outlines.items()
        }
        missing = {
            fit: outlines[fit] for fit, fit_sums in derived.items() if fit_sums is None
        }
        return derived | (self._count_leaves(missing) if missing else {})

    def _is_large(self, fit: int, outline: Outline) -> bool:
        """Return whether to aggregate histograms rather than shuffle the open nodes' rows.

        Shuffling rows is not worthwhile when only one level remains.
        """
        sums = self._node_sums[fit]
        max_rows = self._shards.fleet.shard_rows
        if not sums or outline.wanted[0][1].bit_length() == outline.settings.depth:
            return True
        return any(sums[node][COUNT] > max_rows for node in outline.wanted)

    def _cuts_of_level(self, outlines: Outlines) -> dict[int, dict[Node, Cut]]:
        smaller_children = {
            fit: self._smaller_children(fit, outline)
            for fit, outline in outlines.items()
        }

        def find_splits(key: tuple, parts: pa.Table) -> pa.Table:
            fit, tree, parent = (value.as_py() for value in key)
            node = smaller_children.get(fit, {}).get((tree, parent))
            splits = _splits(fit, node, parts, outlines[fit]) if node else ()
            return pa.Table.from_pylist(
                [dict(zip(_SPLIT_SCHEMA.names, row)) for row in splits], _SPLIT_SCHEMA
            )

        partials_df = self._histograms(outlines, smaller_children)
        if self._level:
            parents_df = self._read_level().select(_HISTOGRAM_SCHEMA.names)
            partials_df = partials_df.unionByName(parents_df, allowMissingColumns=True)
        self._store_level(
            partials_df.groupBy(*_NODE_KEY_FIELDS).applyInArrow(
                find_splits, from_arrow_schema(_SPLIT_SCHEMA)
            )
        )
        return self._collect(self._read_level().select(_CUT_SCHEMA.names), outlines)

    def _cuts_of_subtrees(self, outlines: Outlines) -> dict[int, dict[Node, Cut]]:
        """Find all cuts in each open node's subtree, assigning the largest nodes to tasks first."""
        roots = [
            (fit, node) for fit, outline in outlines.items() for node in outline.wanted
        ]
        roots.sort(key=lambda root: -self._node_sums[root[0]][root[1]][COUNT])
        previous_trees = self._earlier
        subtree_ids = {root: index for index, root in enumerate(roots)}

        def emit_node_rows(fit: int, shard: Shard) -> Iterator[pa.RecordBatch]:
            sums = RoundSums(shard, outlines[fit].number, previous_trees[fit])
            for node in outlines[fit].wanted:
                for arrays in sums.vessels(node, outlines[fit], ROW_BYTES):
                    values = subtree_ids[fit, node], *(
                        array.tobytes() for array in arrays
                    )
                    yield pa.record_batch(
                        [[value] for value in values], schema=_VESSELS_SCHEMA
                    )

        def grow_subtree(pieces: pa.Table) -> pa.Table:
            fit, node = roots[pieces["part"][0].as_py()]
            cuts = _subtree(fit, pieces, outlines[fit].below(node))
            return pa.Table.from_pylist(
                [dict(zip(_CUT_SCHEMA.names, row)) for row in cuts], _CUT_SCHEMA
            )

        n_tasks = min(len(roots), len(outlines) * self._shards.fleet.n_shards)
        chunks_df = self._shards.map(
            emit_node_rows, outlines, _VESSELS_SCHEMA
        ).repartitionById(n_tasks, "part")
        cuts_df = chunks_df.groupBy("part").applyInArrow(
            grow_subtree, from_arrow_schema(_CUT_SCHEMA)
        )
        return self._collect(cuts_df, outlines)

    def _collect(
        self, cuts_df: DataFrame, outlines: Outlines
    ) -> dict[int, dict[Node, Cut]]:
        cuts = {fit: {} for fit in outlines}
        for fit, tree, node, sides, *cut_fields in cuts_df.collect():
            cuts[fit][tree, node] = Cut(*cut_fields)
            child_sums = np.frombuffer(sides).reshape(2, -1)
            self._node_sums[fit].update(zip(children_of((tree, node)), child_sums))
        return cuts

    def _smaller_children(self, fit: int, outline: Outline) -> dict[Node, Node]:
        """Map each open node's parent to its smaller child. A root has no sibling and is used as is."""
        sums, child_by_parent = self._node_sums[fit], {}
        for node in outline.wanted:
            parent = parent_of(node)
            row_counts = {
                child: sums[child][COUNT]
                for child in children_of(parent)
                if child in sums
            }
            child_by_parent[parent] = min(row_counts, key=row_counts.get, default=node)
        return child_by_parent

    def _histograms(
        self, outlines: Outlines, smaller_children: Mapping[int, dict[Node, Node]]
    ) -> DataFrame:
        """Build at most ``FAN_IN`` partial histograms per smaller child, keyed by its parent."""
        previous_trees = self._earlier

        def build_histograms(fit: int, shard: Shard) -> Iterator[pa.RecordBatch]:
            sums = RoundSums(shard, outlines[fit].number, previous_trees[fit])
            for parent, node in smaller_children[fit].items():
                histogram = sums.histogram(node, outlines[fit])
                if len(histogram.cells):
                    yield _histogram_row((fit, *parent), histogram)

        def merge(key: tuple, parts: pa.Table) -> pa.Table:
            *node_key, group = (value.as_py() for value in key)
            merged = pa.table(_histogram_row(node_key, _total(parts)))
            return merged.append_column("shard", pa.array([group], pa.int32()))

        partials_df = self._shards.map(build_histograms, outlines, _HISTOGRAM_SCHEMA)
        n_partials = self._shards.fleet.n_shards
        while n_partials > FAN_IN:
            rekeyed_df = partials_df.withColumn(
                "shard", F.expr(f"int(shard div {FAN_IN})")
            )
            partials_df = rekeyed_df.groupBy(*_NODE_KEY_FIELDS, "shard").applyInArrow(
                merge, partials_df.schema
            )
            n_partials = math.ceil(n_partials / FAN_IN)
        return partials_df

    def _store_level(self, splits_df: DataFrame) -> None:
        shared_dir = Location(self._spark, get_shared_dir(self._spark))
        level_dir = shared_dir.new_child(f"histograms-{uuid.uuid4().hex}")
        splits_df.write.parquet(level_dir.uri)
        self._drop_level()
        self._level = level_dir

    def _read_level(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_SPLIT_SCHEMA)).parquet(
            self._level.uri
        )

    def _drop_level(self) -> None:
        if self._level:
            delete_owned_folders([self._level])
        self._level = None

    def _count_leaves(self, outlines: Outlines) -> dict[int, np.ndarray]:
        previous_trees = self._earlier

        def compute_leaf_sums(fit: int, shard: Shard) -> Iterator[pa.RecordBatch]:
            outline = outlines[fit]
            sums = (
                RoundSums(shard, outline.number, previous_trees[fit])
                .leaf_sums(outline)
                .ravel()
            )
            indices = np.arange(len(sums))
            yield pa.record_batch(
                [np.full_like(indices, fit), indices, sums], schema=_LEAF_SUM_SCHEMA
            )

        partials_df = self._shards.map(compute_leaf_sums, outlines, _LEAF_SUM_SCHEMA)
        aggregated = (
            partials_df.groupBy("fit", "place").sum("total").toArrow().sort_by("place")
        )
        fits, _, totals = (column.to_numpy() for column in aggregated.columns)
        n_nodes = {
            fit: len(outline.shape()["node"]) for fit, outline in outlines.items()
        }
        return {fit: totals[fits == fit].reshape(-1, n_nodes[fit]) for fit in outlines}


class _SingleShardTotals:
    """Aggregates node statistics locally for a fit with a single shard."""

    BY_LEVEL, most_wanted = False, math.inf

    def __init__(self, fit: int, shard: Shard) -> None:
        self._fit, self._shard = fit, shard
        self._sums: RoundSums | TeamSums | None = None
        self._cuts: dict[Node, Cut] = {}
        self._node_sums: dict[Node, np.ndarray] = {}

    def add_round(self, _: int, trees: Forest) -> None:
        self._shard, self._sums = self._shard.after(trees), None
        self._cuts, self._node_sums = {}, {}

    def best_cuts(self, outlines: Outlines) -> dict[int, dict[Node, Cut]]:
        outline = outlines[self._fit]
        # Without a leaf limit, the first search of a round finds all of its cuts.
        if self._sums is None or outline.settings.leaves:
            self._sums = self._sums or self._round_sums(outline.number)
            for node, (cut, child_sums) in self._sums.splits(outline):
                self._cuts[node] = cut
                self._node_sums.update(zip(children_of(node), child_sums))
        return {self._fit: self._cuts}

    def leaf_sums(self, outlines: Outlines) -> dict[int, np.ndarray]:
        outline = outlines[self._fit]
        derived = _leaf_sums_from_cuts(
            outline, self._node_sums, self._shard.scores.shape[1]
        )
        return {
            self._fit: self._sums.leaf_sums(outline) if derived is None else derived
        }

    def _round_sums(self, round_index: int) -> RoundSums:
        return RoundSums(self._shard, round_index)


class _TeamTotals(_SingleShardTotals):
    """Aggregates node statistics across a team of tasks, on the member that holds this shard."""

    BY_LEVEL = True

    def __init__(self, fit: int, shard: Shard, team: Team) -> None:
        super().__init__(fit, shard.without_held_out().by_column())
        self._member = Member.of(self._shard, team)
        self.most_wanted = _WANTED_SHARE * (shard.settings.leaves or math.inf)

    def _round_sums(self, round_index: int) -> TeamSums:
        return TeamSums(self._shard, round_index, self._member)


def _leaf_sums_from_cuts(
    outline: Outline, node_sums: Mapping[Node, np.ndarray], n_classes: int
) -> np.ndarray | None:
    """Derive the leaf sums from the child sums recorded during split finding.

    Returns ``None`` if a tree has no split, or if splits were evaluated only on grouped classes.
    """
    structure = outline.shape()
    is_leaf = structure["gain"] == 0
    n_evaluated_classes = outline.settings.node_classes or n_classes
    if is_leaf[structure["roots"]].any() or n_evaluated_classes < n_classes:
        return None
    leaves = zip(
        structure["tree"][is_leaf] - structure["tree"][0], structure["node"][is_leaf]
    )
    leaf_sums = np.transpose([node_sums[leaf] for leaf in leaves])
    sums = np.zeros((len(leaf_sums), len(is_leaf)))
    sums[:, is_leaf] = leaf_sums
    return sums


def _subtree(fit: int, pieces: pa.Table, outline: Outline) -> Iterator[tuple]:
    """Yield ``_CUT_SCHEMA`` rows for the subtree of the outline's only open node, given all its data."""
    features = np.frombuffer(pieces["drawn"][0].as_buffer(), np.int64)
    bins, sums = [], []
    for chunk_bins, chunk_sums in zip(pieces["bins"], pieces["sums"]):
        bins.append(
            np.frombuffer(chunk_bins.as_buffer(), np.uint8).reshape(-1, len(features))
        )
        sums.append(np.frombuffer(chunk_sums.as_buffer()).reshape(-1, len(bins[-1])))
    node_sums = NodeSums(
        features, np.vstack(bins), {outline.wanted[0]: np.hstack(sums)}
    )
    while outline.wanted:
        splits = dict(node_sums.splits(outline))
        yield from (
            (fit, *node, child_sums.tobytes(), *cut)
            for node, (cut, child_sums) in splits.items()
        )
        if outline.settings.leaves is None:
            break
        outline.record({node: split.cut for node, split in splits.items()})


def _splits(
    fit: int, smaller_child: Node, parts: pa.Table, outline: Outline
) -> Iterator[tuple]:
    """Yield ``_SPLIT_SCHEMA`` rows for ``smaller_child`` and its sibling.

    The parent's histogram is the row of ``parts`` with a null ``shard``.
    """
    (tree, node_id), child_hist = smaller_child, _total(
        parts.filter(parts["shard"].is_valid())
    )
    histograms = {smaller_child: child_hist}
    if node_id > 1:
        parent_hist = _total(parts.filter(parts["shard"].is_null()))
        histograms[tree, node_id ^ 1] = merge_histograms(
            [parent_hist, Histogram(child_hist.cells, -child_hist.sums)]
        )
    for node, histogram in histograms.items():
        if node in outline.wanted and (
            split := best_split(histogram, outline.settings)
        ):
            yield fit, *node, *_serialize_histogram(
                histogram
            ), split.sides.tobytes(), *split.cut


def _serialize_histogram(histogram: Histogram) -> tuple[bytes, bytes]:
    return histogram.cells.astype(np.int32).tobytes(), histogram.sums.tobytes()


def _histogram_row(node: tuple | list, histogram: Histogram) -> pa.RecordBatch:
    return pa.record_batch(
        [[value] for value in (*node, *_serialize_histogram(histogram))],
        schema=_HISTOGRAM_SCHEMA,
    )


def _total(parts: pa.Table) -> Histogram:
    cell_arrays = [np.frombuffer(blob.as_buffer(), np.int32) for blob in parts["cells"]]
    sum_arrays = [np.frombuffer(blob.as_buffer()) for blob in parts["sums"]]
    return merge_histograms(
        [
            Histogram(cells, sums.reshape(-1, len(cells)))
            for cells, sums in zip(cell_arrays, sum_arrays)
        ]
    )
