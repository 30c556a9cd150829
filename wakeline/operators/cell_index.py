"""A tree of Voronoi cells over feature vectors, stored and traversed as DataFrames.

Oversized cells are split recursively around a few pivots until every leaf is small. The tree gets
deeper as the table grows, while leaf size and fan-out stay bounded. Pivots are never collected or
broadcast: at each level, a shuffle cogroups rows with the pivots of their cell.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.functions.arrays import from_matrix, to_matrix
from wakeline.limits import MAX_GROUP_ROWS
from wakeline.operators.sketches import sketch_radii
from wakeline.operators.skew import lookup_join, salt_column
from wakeline.workspace import materialize

# A cell that exceeds the leaf size limit is split into at most FAN_OUT children. Their target size
# is a small fraction of that limit because k-means produces unbalanced clusters.
LEAF_ROWS = 1_024
FAN_OUT = 256
CHILD_SHARE = 1 / 8

# Approximate sample size and number of k-means iterations used to select a cell's pivots.
SAMPLE_ROWS, KMEANS_STEPS = 8_192, 5

# Maximum number of rows from either side of a cogroup in one task.
MAX_BLOCK_ROWS = 2_048

# Approximate number of pairwise distances computed per chunk.
_CHUNK_PAIRS = 200_000

# Conservative bound on the relative error of squared distances computed by matrix product.
ROUNDING_TOLERANCE = 1e-12

# Takes rows, their squared distances to a cell's children, and those children. Returns a boolean
# mask of the children that each row is routed to.
ChildSelector = Callable[[pa.Table, np.ndarray, pa.Table], np.ndarray]


@dataclass(frozen=True)
class CellIndex:
    """A tree index: ``members`` with their leaf id in ``cell``, and a table of children per level.

    Each child row holds its parent ``cell``, its own id ``child``, its ``pivot`` and its ``size``.
    """

    members: DataFrame
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, members: DataFrame, leaf_rows: int = LEAF_ROWS) -> "CellIndex":
        """Index rows by their ``features``. Each value of ``cell`` is the root of its own tree."""
        members, levels = materialize(members), []
        sizes_df = members.groupBy("cell").agg(F.count("*").alias("size"))
        leaf_rows = min(leaf_rows, MAX_GROUP_ROWS.of(members.sparkSession))
        while (oversized_df := sizes_df.where(F.col("size") > leaf_rows)).count():
            pivots_df = _select_pivots(
                lookup_join(members, oversized_df, ["cell"], "inner"), leaf_rows
            )
            routed_df = _route_to_children(
                members, pivots_df.withColumn("size", F.lit(0)), _nearest_child_mask
            )
            members = materialize(routed_df.select(*members.columns))
            counts_df = members.groupBy(F.col("cell").alias("child")).agg(
                F.count("*").alias("size")
            )
            levels.append(materialize(pivots_df.join(counts_df, "child")))
            # Members that the pivots cannot separate stay in one leaf, which is searched in blocks.
            sizes_df = (
                levels[-1]
                .where("size < parent_size")
                .selectExpr("child AS cell", "size")
            )
        return cls(members, tuple(levels))

    def nearest_leaves(self, queries: DataFrame, min_members: int) -> DataFrame:
        """Return one row per query for each of its ``probes`` nearest leaves.

        More leaves are probed until they hold ``min_members`` in total. A query has ``features``
        and its root in ``cell``; its remaining columns form its key.
        """
        keys = [
            column for column in queries.columns if column not in ("features", "cell")
        ]

        def select_children(
            rows: pa.Table, squared: np.ndarray, children: pa.Table
        ) -> np.ndarray:
            order = squared.argsort(axis=1)
            mask = np.empty(squared.shape, bool)
            sizes = children["size"].to_numpy()[order]
            n_probes = rows["probes"].to_numpy()[:, None]
            sorted_mask = (np.arange(len(children)) < n_probes) | (
                sizes.cumsum(1) - sizes < min_members
            )
            np.put_along_axis(mask, order, sorted_mask, axis=1)
            return mask

        distance_window = Window.partitionBy(*keys).orderBy("gap", "cell")
        members_before = F.sum("size").over(distance_window) - F.col("size")
        should_probe = (F.row_number().over(distance_window) <= F.col("probes")) | (
            members_before < min_members
        )
        frontier_df = queries
        for depth, children in enumerate(self.levels):
            frontier_df = _route_to_children(frontier_df, children, select_children)
            if depth:
                frontier_df = (
                    frontier_df.withColumn("wanted", should_probe)
                    .where("wanted")
                    .drop("wanted")
                )
            frontier_df = materialize(frontier_df)
        return frontier_df.select(*queries.columns)

    def leaves_within(self, queries: DataFrame) -> DataFrame:
        """Return one row per query for each leaf that may have a member within its ``radius``."""
        for children in self.levels:
            queries = materialize(
                _route_to_children(queries, children, _reachable_children_mask).select(
                    *queries.columns
                )
            )
        return queries


def meet_in_cells(
    rows: DataFrame,
    others: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    cut_others: bool = True,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Cogroup ``rows`` and ``others`` by cell and apply ``work``; ``others`` may be empty.

    In cells that exceed ``block_rows``, ``rows`` is salted into lanes and, with ``cut_others``,
    ``others`` into blocks. Both are replicated so every lane of a cell is paired with every block.
    """
    block_rows = min(MAX_GROUP_ROWS.of(rows.sparkSession), block_rows)
    tagged_df = rows.selectExpr("cell", "true AS is_row")
    if cut_others:
        tagged_df = tagged_df.union(others.selectExpr("cell", "false"))
    salt_counts_df = tagged_df.groupBy("cell").agg(
        F.expr(f"int(ceil(count_if(is_row) / {block_rows})) AS lanes"),
        F.expr(f"int(ceil(count_if(NOT is_row) / {block_rows})) AS blocks"),
    )
    hot_cells_df = salt_counts_df.where("lanes > 1 OR blocks > 1")
    has_hot_cells = not hot_cells_df.isEmpty()

    def salt_and_group(df: DataFrame, salt_key: str, replica_key: str) -> GroupedData:
        bucket_columns = {salt_key: F.lit(0), replica_key: F.lit(0)}
        if has_hot_cells:
            n_salts, n_replicas = (
                F.greatest(F.col(f"{name}s"), F.lit(1))
                for name in (salt_key, replica_key)
            )
            replica_ids = F.explode(F.sequence(F.lit(0), n_replicas - 1))
            bucket_columns = {
                salt_key: salt_column(n_salts, *df.columns),
                replica_key: replica_ids,
            }
            df = lookup_join(df, hot_cells_df, ["cell"])
        salted_df = df.withColumns(bucket_columns).drop("lanes", "blocks")
        # Fresh attribute ids avoid self-join ambiguity when both sides derive from one table.
        return salted_df.toDF(*salted_df.columns).groupBy("cell", "lane", "block")

    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        result = work(left, right) if len(left) else arrow_schema.empty_table()
        return result.select(arrow_schema.names).cast(arrow_schema)

    cogrouped = salt_and_group(rows, "lane", "block").cogroup(
        salt_and_group(others, "block", "lane")
    )
    return cogrouped.applyInArrow(process_cogroup, schema.toNullable())


def column_to_matrix(rows: pa.Table, column: str = "features") -> np.ndarray:
    """Convert a list column to a double-precision matrix."""
    return to_matrix(rows[column]).astype(float, copy=False)


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.square(points).sum(axis=1)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product, accurate to ``ROUNDING_TOLERANCE``."""
    return (
        squared_norms(points)[:, None] - 2 * points @ others.T + squared_norms(others)
    )


def chunk_row_indices(n_rows: int, pairs_per_row: int) -> list[np.ndarray]:
    """Split row indices into chunks to limit the memory used by each distance matrix."""
    return np.array_split(
        np.arange(n_rows), max(1, n_rows * pairs_per_row // _CHUNK_PAIRS)
    )


def _select_pivots(members: DataFrame, leaf_rows: int) -> DataFrame:
    """Select each cell's child pivots by k-means. Members must carry their cell's ``size``."""

    def run_kmeans(sample: pa.Table) -> pa.Table:
        points = column_to_matrix(sample.sort_by("ticket"))
        cell_size = sample["size"][0].as_py()
        unique_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
        pivots = points[
            unique_indices[: min(FAN_OUT, round(cell_size / (CHILD_SHARE * leaf_rows)))]
        ]
        for _ in range(KMEANS_STEPS):
            labels = squared_distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        parent = sample.select(["cell", "size"]).take(np.zeros(len(pivots), int))
        return parent.append_column("pivot", from_matrix(pivots))

    hashed_df = members.selectExpr(
        "cell", "size", "features", "xxhash64(cell, features) AS ticket"
    )
    samples_by_cell = hashed_df.where(f"pmod(ticket, size) < {SAMPLE_ROWS}").groupBy(
        "cell"
    )
    pivots_df = samples_by_cell.applyInArrow(
        run_kmeans, "cell LONG, size LONG, pivot ARRAY<DOUBLE>"
    )
    child_id_expr = "xxhash64(cell, pivot) AS child"
    return materialize(
        pivots_df.selectExpr("cell", child_id_expr, "pivot", "size AS parent_size")
    )


def _route_to_children(
    rows: DataFrame, children: DataFrame, select_children: ChildSelector
) -> DataFrame:
    """Route rows to the selected children, adding ``gap`` (squared pivot distance) and ``size``.

    Rows that have already reached a leaf pass through unchanged.
    """
    if "gap" not in rows.columns:
        rows = rows.selectExpr("*", "0D AS gap", "0L AS size")

    def route(cell_rows: pa.Table, cell_children: pa.Table) -> pa.Table:
        if len(cell_children) == 0:
            return cell_rows
        pivots = to_matrix(cell_children["pivot"])
        routed_chunks = []
        for chunk in map(
            cell_rows.take, chunk_row_indices(len(cell_rows), len(cell_children))
        ):
            squared = squared_distances(column_to_matrix(chunk), pivots)
            row_indices, child_indices = np.nonzero(
                select_children(chunk, squared, cell_children)
            )
            sources = chunk.take(row_indices)
            targets = cell_children.select(["child", "size"]).take(child_indices)
            updates = {
                "cell": targets["child"],
                "gap": squared[row_indices, child_indices],
                "size": targets["size"],
            }
            routed_chunks.append(
                pa.table(dict(zip(sources.column_names, sources.columns)) | updates)
            )
        return pa.concat_tables(routed_chunks)

    return meet_in_cells(rows, children, route, rows.schema, cut_others=False)


def _nearest_child_mask(
    _: pa.Table, squared: np.ndarray, children: pa.Table
) -> np.ndarray:
    return squared.argmin(axis=1)[:, None] == np.arange(len(children))


def _reachable_children_mask(
    queries: pa.Table, squared: np.ndarray, children: pa.Table
) -> np.ndarray:
    """Flag the children whose boundary with a query's nearest child is within the query radius."""
    points = column_to_matrix(queries)
    pivots = to_matrix(children["pivot"])
    nearest_pivots = pivots[squared.argmin(axis=1)]
    radii = sketch_radii(points, queries["radius"].to_numpy())
    scale = squared_norms(points) + squared_norms(nearest_pivots) + radii**2
    tolerance = ROUNDING_TOLERANCE * (scale[:, None] + squared_norms(pivots))
    pivot_distances = np.sqrt(squared_distances(nearest_pivots, pivots) + tolerance)
    excess_over_nearest = squared - squared.min(axis=1, keepdims=True)
    return excess_over_nearest <= 2 * pivot_distances * radii[:, None] + tolerance
