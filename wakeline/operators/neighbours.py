"""A k-nearest-neighbour join that prunes most full-vector distance computations.

Candidates are indexed by their sketches in a tree of cells. The distance between sketches is a
lower bound on the true distance, which is computed only for pairs that the bound cannot prune.
Each block comparison emits at most k rows per query.

Approximate search probes the leaves nearest to a query. Exact search has three steps:

1. Probe the query's nearest leaves to find a radius that contains k candidates.
2. Store queries and candidates in packs of neighbouring leaves, and compare each pair of packs in
   a task. This avoids shuffling a query once per leaf it reaches, a count that grows with the index.
3. Within each task, skip leaves beyond the query's radius and emit only the pairs within it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wakeline.operators.cell_index import (
    LEAF_ROWS,
    MAX_BLOCK_ROWS,
    ROUNDING_TOLERANCE,
    CellIndex,
    meet_in_cells,
    column_to_matrix,
    chunk_row_indices,
    squared_norms,
)
from wakeline.operators.packs import meet_in_packs
from wakeline.operators.sketches import Projection, sketch_radii
from wakeline.workspace import materialize

# Number of leaves that exact search probes to determine its search radius.
INITIAL_PROBES = 2

# Exact search visits many leaves, and each visit costs as much as a thousand lower-bound
# computations, so it performs best with large leaves.
EXACT_LEAF_ROWS = 16_384

# A query without a radius derives one from the (factor * k) candidates with the lowest bounds.
_SHORTLIST_FACTOR = 2

# Parallel arrays of query row indices, candidate row indices and their distances.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_EMPTY_PAIRS = np.empty(0, int), np.empty(0, int), np.empty(0)


@dataclass(frozen=True)
class NeighbourIndex:
    """An index for finding each query's ``k`` nearest candidates by Euclidean distance.

    Candidates have ``features`` and a unique id ``neighbour``, which breaks ties; other columns
    are passed through. Queries must be materialized, and their columns other than ``features``
    form a non-null key. If ``within`` names an integer column on both sides, a query matches only
    candidates with the same value.

    Results contain the columns of both sides except ``features``, plus ``distance``, a 1-based
    ``rank`` and the neighbour's leaf as ``cell``. Evaluating a result increments the ``n_bounds``
    and ``n_distances`` accumulators.
    """

    k: int
    within: str | None
    n_candidates: int
    projection: Projection
    cells: CellIndex
    n_bounds: Accumulator
    n_distances: Accumulator

    @classmethod
    def build(
        cls, candidates: DataFrame, k: int, leaf_rows: int, within: str | None = None
    ) -> "NeighbourIndex":
        """Index all candidates that could be among a query's ``k`` nearest neighbours."""
        # Among candidates with duplicate features, only the first k can ever be selected.
        dup_rank = F.row_number().over(
            Window.partitionBy("cell", "features").orderBy("neighbour")
        )
        ranked = _with_root_cell(candidates, within).withColumn("copy", dup_rank)
        eligible = ranked.filter(f"copy <= {k}").drop(
            "copy", *([within] if within else [])
        )
        eligible = materialize(eligible)
        n_candidates = eligible.count()
        projection = Projection.fit(eligible, n_candidates)
        members = _with_sketch(eligible, projection).withColumn("_root", F.col("cell"))
        cells = CellIndex.build(members, leaf_rows)
        counters = (
            candidates.sparkSession.sparkContext.accumulator(0) for _ in range(2)
        )
        return cls(k, within, n_candidates, projection, cells, *counters)

    def exact(self, queries: DataFrame) -> DataFrame:
        """Return each query's exact ``k`` nearest candidates."""
        keys = queries.drop("features").columns
        prepared = self._asked(queries)
        initial_matches = self._probe(prepared, keys, INITIAL_PROBES, EXACT_LEAF_ROWS)
        if not self.cells.levels:
            return initial_matches
        nearest_cell = F.min_by("cell", "rank").alias("cell")
        radii = initial_matches.groupBy(*keys).agg(
            F.max("distance").alias("radius"), nearest_cell
        )
        prepared = materialize(
            prepared.withColumnRenamed("cell", "_root").join(radii, keys)
        )
        return self._search(prepared, keys, meet_in_packs, _pairs_within_radius)

    def approximate(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's ``k`` nearest candidates from its ``probes`` nearest leaves."""
        return self._probe(
            self._asked(queries), queries.drop("features").columns, probes
        )

    def probed_leaves(self, queries: DataFrame) -> DataFrame:
        """Return one row per query key and probed ``cell``, using each query's ``probes`` value."""
        sketches = self._asked(queries).drop("vector")
        return self.cells.nearest_leaves(sketches, self.k).drop("features")

    def _asked(self, queries: DataFrame) -> DataFrame:
        return _with_sketch(_with_root_cell(queries, self.within), self.projection)

    def _probe(
        self,
        asked: DataFrame,
        keys: list[str],
        probes: int,
        block_rows: int = MAX_BLOCK_ROWS,
    ) -> DataFrame:
        routed = asked
        if self.cells.levels:
            sketches = asked.drop("vector").withColumn("probes", F.lit(probes))
            leaves = self.cells.nearest_leaves(sketches, self.k).drop("probes")
            routed = leaves.join(asked.select(*keys, "vector"), keys, "left")
        join_fn = partial(meet_in_cells, block_rows=block_rows)
        return self._search(
            routed.withColumn("radius", F.lit(math.inf)), keys, join_fn, _nearest_pairs
        )

    def _search(
        self,
        queries: DataFrame,
        keys: list[str],
        join_fn: Callable[..., DataFrame],
        find_pairs: Callable[..., _Pairs],
    ) -> DataFrame:
        """Join queries to candidates and keep each query's ``k`` nearest within its ``radius``."""
        k = self.k
        counters = (self.n_bounds, self.n_distances)
        passthrough = self.cells.members.drop("features", "vector", "_root").schema
        schema = StructType(
            [*queries[keys].schema, *passthrough, StructField("distance", DoubleType())]
        )

        def match_block(asked: pa.Table, block: pa.Table) -> pa.Table:
            query_idx, cand_idx, distances = find_pairs(asked, block, k, *counters)
            sides = [
                asked.select(keys).take(query_idx),
                block.select(passthrough.names).take(cand_idx),
            ]
            columns = [column for side in sides for column in side.columns]
            return pa.table([*columns, pa.array(distances)], schema.names)

        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy("distance", "neighbour")
        )
        matches = join_fn(queries, self.cells.members, match_block, schema)
        return matches.withColumn("rank", rank).filter(f"rank <= {k}")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    probes: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Build a ``NeighbourIndex`` and search it once: exactly, or in ``probes`` leaves if given."""
    index = NeighbourIndex.build(
        candidates, k, LEAF_ROWS if probes else EXACT_LEAF_ROWS, within
    )
    return (
        index.approximate(queries, probes) if probes else index.exact(queries)
    ).drop("cell")


def _with_root_cell(df: DataFrame, within: str | None) -> DataFrame:
    return df.withColumn("cell", (F.col(within) if within else F.lit(0)).cast("long"))


def _with_sketch(df: DataFrame, projection: Projection) -> DataFrame:
    """Replace ``features`` with the sketch used to assign cells; keep the original as ``vector``."""
    renamed = df.withColumnRenamed("features", "vector")
    return renamed.withColumn("features", projection.sketch("vector"))


def _pairs_within_radius(
    asked: pa.Table, block: pa.Table, k: int, *counters: Accumulator
) -> _Pairs:
    """Run ``_nearest_pairs`` on a multi-leaf block, pruning leaves beyond each query's radius.

    Both sides must be sorted by ``cell``. Along any direction, the gap between a query's projection
    and the minimum projection of a leaf's members is a lower bound on its distance to them. The
    direction used runs from the centroid of the queries in a cell to the centroid of the leaf.
    """
    sketches = column_to_matrix(asked)
    radii = asked["radius"].to_numpy()
    thresholds = sketch_radii(sketches, radii)
    pairs = [_EMPTY_PAIRS]
    _, cell_starts, cell_idx, cell_sizes = np.unique(
        asked["cell"].to_numpy(), True, True, True
    )
    centroids = np.add.reduceat(sketches, cell_starts) / cell_sizes[:, None]
    _, leaf_starts = np.unique(block["cell"].to_numpy(), return_index=True)
    for start, end in pairwise([*leaf_starts, len(block)]):
        members = column_to_matrix(block[start:end])
        directions = members.mean(axis=0) - centroids
        chunks = chunk_row_indices(len(directions), len(members))
        min_proj = np.concatenate(
            [(directions[chunk] @ members.T).min(axis=1) for chunk in chunks]
        )
        gaps = min_proj[cell_idx] - np.einsum(
            "qd,qd->q", sketches, directions[cell_idx]
        )
        active = np.flatnonzero(
            ~(gaps > thresholds * np.linalg.norm(directions, axis=1)[cell_idx])
        )
        if len(active):
            query_idx, cand_idx, distances = _nearest_pairs(
                asked.take(active), block[start:end], k, *counters
            )
            in_radius = distances <= radii[active[query_idx]] * (1 + ROUNDING_TOLERANCE)
            pairs.append(
                (
                    active[query_idx[in_radius]],
                    start + cand_idx[in_radius],
                    distances[in_radius],
                )
            )
    return _top_k_pairs(
        *map(np.concatenate, zip(*pairs)), block["neighbour"].to_numpy(), k
    )


def _nearest_pairs(
    asked: pa.Table,
    block: pa.Table,
    k: int,
    n_bounds: Accumulator,
    n_distances: Accumulator,
) -> _Pairs:
    """Return up to ``k`` nearest candidates in ``block`` for each query in ``asked``."""
    pairs = [_EMPTY_PAIRS]
    if len(block) == 0:
        return _EMPTY_PAIRS
    query_sketches = column_to_matrix(asked)
    query_vectors = column_to_matrix(asked, "vector")
    cand_sketches = column_to_matrix(block)
    cand_vectors = column_to_matrix(block, "vector")
    all_radii = asked["radius"].to_numpy()
    ids = block["neighbour"].to_numpy()

    def compute_distances(query_idx: np.ndarray, cand_idx: np.ndarray) -> np.ndarray:
        # Subtract directly instead of using a matrix product, so rounding does not break ties.
        n_distances.add(len(query_idx))
        return np.sqrt(squared_norms(query_vectors[query_idx] - cand_vectors[cand_idx]))

    n_bounds.add(len(asked) * len(block))
    # Augment the sketches with two columns so a single matrix product gives squared distances.
    query_aug = np.column_stack(
        [-2 * query_sketches, squared_norms(query_sketches), np.ones(len(asked))]
    )
    cand_aug = np.vstack(
        [cand_sketches.T, np.ones(len(block)), squared_norms(cand_sketches)]
    )
    for chunk in chunk_row_indices(len(asked), len(block)):
        bounds = query_aug[chunk] @ cand_aug
        radii = all_radii[chunk]
        if np.isinf(radii).any() and len(block) > _SHORTLIST_FACTOR * k:
            shortlist = bounds.argpartition(_SHORTLIST_FACTOR * k, axis=1)[
                :, : _SHORTLIST_FACTOR * k
            ]
            distances = compute_distances(
                chunk.repeat(_SHORTLIST_FACTOR * k), shortlist.ravel()
            ).reshape(shortlist.shape)
            radii = np.sort(distances, axis=1)[:, k - 1]
        thresholds = np.square(sketch_radii(query_sketches[chunk], radii))
        query_idx, cand_idx = np.divmod(
            np.flatnonzero(bounds <= thresholds[:, None]), len(block)
        )
        pairs.append(
            _top_k_pairs(
                chunk[query_idx],
                cand_idx,
                compute_distances(chunk[query_idx], cand_idx),
                ids,
                k,
            )
        )
    return tuple(np.concatenate(part) for part in zip(*pairs))


def _top_k_pairs(
    query_idx: np.ndarray,
    cand_idx: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> _Pairs:
    """Keep the ``k`` nearest pairs per query, breaking ties by the lowest candidate id."""
    order = np.lexsort((ids[cand_idx], distances, query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx[order], query_idx[order])
        < k
    ]
    return query_idx[top_k], cand_idx[top_k], distances[top_k]
