"""Find exact similarity edges in clusters of templated texts without materializing every pair.

When many documents share the same rare passages, filtering cannot prune their candidate pairs. Each
such cluster (``family``) is split into blocks of bounded size. A pair of blocks forms a tile, whose
task computes the intersection sizes of their full shingle sets and emits only edges that merge two
components. A tile therefore emits fewer edges than it has documents.

The first pass compares each block with itself, which merges most of a dense cluster into one
component. Multi-block clusters are then split again by component, and the second pass compares
blocks that share a passage, unless they all belong to the same component.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.limits import Limit
from wakeline.llm.batches import lengths_to_offsets
from wakeline.llm.components import (
    connected_components,
    merge_components,
    with_components,
)
from wakeline.llm.joins import salted_join
from wakeline.llm.scratch import ScratchDirectory
from wakeline.operators.skew import lookup_join, scan_groups, split_by_size, sum_before

# Documents per block. A document larger than SHINGLES_PER_DOCUMENT counts proportionally more.
MAX_BLOCK_DOCUMENTS = Limit("spark.wakeline.maxBlockDocuments", 2048)
SHINGLES_PER_DOCUMENT = 512

# Shingles shared by more than this fraction of a tile's pairs are counted by matrix multiplication.
DENSE_SHARE = 1 / 1024

# Maximum cells per matrix in that multiplication, which keeps its sums exact in float32.
FACTOR_CELLS = 2**22


def merge_components_by_tiles(
    postings_df: DataFrame,
    shingles_df: DataFrame,
    components_df: DataFrame,
    pending_edges_df: DataFrame,
    min_percent: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Merge ``components_df`` along every similarity edge between documents sharing a passage.

    ``postings_df`` has one row per ``passage`` and document containing it, with the document's
    ``doc_id`` and ``size`` and the passage's ``first`` document. ``shingles_df`` must hold the
    ``shingles`` of at least those documents. The edges in ``pending_edges_df``, found elsewhere,
    are merged together with those from the first pass.
    """
    members_df = scratch.store(_build_candidate_clusters(postings_df, scratch))
    member_shingles_df = lookup_join(
        shingles_df, members_df.select("doc_id"), ["doc_id"], "left_semi"
    )
    shingles_df = scratch.store(member_shingles_df.distinct())

    def compute_edges(tiles_df: DataFrame, doc_blocks_df: DataFrame) -> DataFrame:
        return _compute_tile_edges(
            scratch.store(tiles_df), doc_blocks_df, shingles_df, min_percent
        )

    doc_blocks_df = _blocks(
        with_components(members_df, components_df), ["anchor"], scratch
    )
    components_df = merge_components(
        components_df,
        pending_edges_df.union(
            compute_edges(_build_diagonal_tiles(doc_blocks_df), doc_blocks_df)
        ),
        scratch,
    )

    large_clusters_df = doc_blocks_df.filter("number > 0").select("family").distinct()
    if large_clusters_df.isEmpty():
        return components_df
    members_df = with_components(
        lookup_join(members_df, large_clusters_df, ["family"], "left_semi"),
        components_df,
    )
    # Keep components contiguous, and sort singletons next to those with the same passages.
    members_df = members_df.selectExpr(
        "*", "component_id = doc_id AS lone", "if(lone, anchor, component_id) AS place"
    )
    doc_blocks_df = _blocks(members_df, ["lone", "place"], scratch)
    tiles_df = _build_diagonal_tiles(doc_blocks_df).union(
        _build_off_diagonal_tiles(postings_df, doc_blocks_df, scratch)
    )
    return merge_components(
        components_df, compute_edges(tiles_df, doc_blocks_df), scratch
    )


def _build_candidate_clusters(
    postings_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each document's ``size``, ``anchor`` and cluster id (``family``).

    The anchor is the smallest id among the documents that contain any of its passages.
    """
    anchors_df = postings_df.groupBy("doc_id").agg(F.min("first"), F.max("size"))
    anchors_df = scratch.store(anchors_df.toDF("doc_id", "anchor", "size"))
    edges_df = lookup_join(
        postings_df.select("doc_id", "first"), anchors_df, ["doc_id"], "inner"
    )
    clusters_df = connected_components(edges_df.select("anchor", "first"), scratch)
    return with_components(anchors_df, clusters_df, node="anchor", name="family")


def _blocks(
    members_df: DataFrame, order: Sequence[str], scratch: ScratchDirectory
) -> DataFrame:
    """Assign each document a ``block`` id and that block's ``number`` within its cluster."""
    capacity = MAX_BLOCK_DOCUMENTS.of(members_df.sparkSession) * SHINGLES_PER_DOCUMENT
    prefix_sum = {"before": sum_before(f"greatest(size, {SHINGLES_PER_DOCUMENT})")}
    clusters = split_by_size(scratch.store(members_df), ["family"])
    numbered_df = scan_groups(clusters, [*order, "doc_id"], prefix_sum).selectExpr(
        "doc_id", "component_id", "family", f"before div {capacity} AS number"
    )
    return scratch.store(
        numbered_df.withColumn("block", F.xxhash64("family", "number"))
    )


def _build_diagonal_tiles(doc_blocks_df: DataFrame) -> DataFrame:
    """Pair each block that contains multiple components with itself, as tile (``a``, ``b``)."""
    has_multiple_components = F.expr("min(component_id) < max(component_id) AS several")
    mixed_blocks_df = (
        doc_blocks_df.groupBy("block").agg(has_multiple_components).filter("several")
    )
    return mixed_blocks_df.selectExpr("block AS a", "block AS b")


def _build_off_diagonal_tiles(
    postings_df: DataFrame, doc_blocks_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return pairs of distinct blocks (``a``, ``b``) where different components share a passage."""
    owner_expr = (
        "if(min(component_id) = max(component_id), xxhash64(min(component_id)), block)"
    )
    passage_blocks_df = lookup_join(
        postings_df.select("passage", "doc_id"), doc_blocks_df, ["doc_id"], "inner"
    )
    passage_blocks_df = scratch.store(
        passage_blocks_df.groupBy("passage", "block").agg(
            F.expr(owner_expr).alias("owner")
        )
    )

    # Pair owners before expanding to blocks, so blocks of the same component are never joined.
    owners_df = passage_blocks_df.selectExpr("passage", "owner AS other").distinct()
    probes_df = salted_join(
        passage_blocks_df, owners_df, "passage", salt_by="block"
    ).filter("owner < other")
    probes_df = scratch.store(
        probes_df.selectExpr("xxhash64(passage, other) AS cell", "block AS a")
    )
    candidates_df = passage_blocks_df.selectExpr(
        "xxhash64(passage, owner) AS cell", "block AS b"
    )
    tiles_df = salted_join(candidates_df, probes_df, "cell", salt_by="b").filter(
        "a != b"
    )
    return (
        tiles_df.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )


def _compute_tile_edges(
    tiles_df: DataFrame,
    doc_blocks_df: DataFrame,
    shingles_df: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Join each tile to the shingle sets of its two blocks and compute its spanning edges."""

    def find_tile_edges(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        left, right = (np.flatnonzero(blocks == block.as_py()) for block in key)
        shingle_sets = tile["shingles"].combine_chunks()
        component_ids = tile["component_id"].to_numpy()
        edges = list(
            find_spanning_edges(shingle_sets, component_ids, left, right, min_percent)
        )
        endpoints = doc_ids[np.array(edges, np.intp).reshape(-1, 2)]
        return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    tile_blocks_df = tiles_df.selectExpr(
        "a",
        "b",
        "xxhash64(a, b) AS tile",
        "explode(array_distinct(array(a, b))) AS block",
    )
    block_shingles_df = doc_blocks_df.select("doc_id", "component_id", "block").join(
        shingles_df.hint("merge"), "doc_id"
    )
    tile_docs_df = salted_join(
        tile_blocks_df, block_shingles_df, "block", salt_by="tile"
    ).drop("tile")
    return tile_docs_df.groupBy("a", "b").applyInArrow(
        find_tile_edges, "one LONG, other LONG"
    )


def find_spanning_edges(
    shingle_sets: pa.ListArray,
    component_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield the fewest edges needed to connect every similar pair of ``left``, ``right`` rows."""
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    labels = component_ids.copy()
    for row, intersection in zip(
        left,
        compute_intersection_sizes(shingle_sets.take(left), shingle_sets.take(right)),
    ):
        union = sizes[row] + sizes[right] - intersection
        neighbours = right[
            (100 * intersection >= min_percent * union) & (labels[right] != labels[row])
        ]
        if sizes[row] and len(neighbours):
            merged_labels, first_idx = np.unique(labels[neighbours], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[row]
            yield from ((row, neighbour) for neighbour in neighbours[first_idx])


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each ``left`` set and each ``right`` set."""
    left_rows, right_rows = (
        pc.list_parent_indices(sets).to_numpy() for sets in (left, right)
    )
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(left_rows)])
    n_left = np.bincount(left_codes, minlength=len(encoded.dictionary))
    n_right = np.bincount(right_codes, minlength=len(encoded.dictionary))
    is_dense = n_left * n_right > DENSE_SHARE * len(left) * len(right)
    counts = np.zeros((len(left), len(right)), np.int64)

    column_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    step = max(FACTOR_CELLS // max(len(left), len(right), 1), 1)
    for start in range(0, n_dense, step):
        width = min(step, n_dense - start)
        left_matrix = _build_indicator_matrix(
            left_rows, column_idx[left_codes] - start, (len(left), width)
        )
        right_matrix = _build_indicator_matrix(
            right_rows, column_idx[right_codes] - start, (len(right), width)
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int32)

    # Look up the remaining shingles in an inverted index of the right side.
    postings = right_rows[np.argsort(right_codes)]
    posting_offsets = lengths_to_offsets(n_right)
    is_sparse = (~is_dense & (n_right > 0))[left_codes]
    row_splits = np.searchsorted(left_rows[is_sparse], np.arange(1, len(left)))
    for row_counts, codes in zip(counts, np.split(left_codes[is_sparse], row_splits)):
        offsets = lengths_to_offsets(n_right[codes])
        posting_idx = np.repeat(
            posting_offsets[codes] - offsets[:-1], n_right[codes]
        ) + np.arange(offsets[-1])
        row_counts += np.bincount(postings[posting_idx], minlength=len(right))
    return counts


def _build_indicator_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
