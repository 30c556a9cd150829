"""Decision trees stored as flat arrays of node attributes.

Nodes are sorted by ``tree`` and ``node`` number; the root is 1, and node n has children 2n and
2n + 1. A node routes a vessel to index ``left``, or to ``left + 1`` if its ``feature`` value
exceeds ``threshold``. Missing values go left. A leaf has no ``gain``, points to itself and has an
infinite threshold. Its ``scores`` are added to the raw scores of its tree's classes, or of those
listed in its ``classes``. Within a round, trees are stored in class order.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wakeline.functions.arrays import flatten_to_numpy, from_matrix

# ``roots`` and ``depths`` have one entry per tree; all other arrays have one per node.
Forest = dict[str, np.ndarray]

NODE_FIELDS = {
    **dict.fromkeys(("tree", "node", "feature"), pa.int32()),
    "n_vessels": pa.int64(),
    **dict.fromkeys(("threshold", "gain", "cover", "residual"), pa.float64()),
}

# Fields with a list of values per node. ``classes`` is empty unless leaves select specific classes.
NODE_LIST_FIELDS = {"scores": pa.list_(pa.float64()), "classes": pa.list_(pa.int32())}

# During training, trees are stored as tables with one row per node.
NODE_SCHEMA = pa.schema({"fit": pa.int32(), **NODE_FIELDS, **NODE_LIST_FIELDS})

# A trained forest is stored as a single struct, with the per-node lists flattened.
FOREST_TYPE = pa.struct(
    {
        **dict.fromkeys(("roots", "depths", "left"), pa.list_(pa.int64())),
        **{name: pa.list_(dtype) for name, dtype in NODE_FIELDS.items()},
        **NODE_LIST_FIELDS,
    }
)

_NODE_FIELD_NAMES = (*NODE_FIELDS, *NODE_LIST_FIELDS)

# Approximate bytes of feature data per traversal chunk, sized to fit in the CPU cache.
_CHUNK_BYTES = 2**19

# Cost of comparing a whole column, in single-vessel traversal steps: a fixed overhead plus a cost
# per byte of column data.
_COLUMN_STEPS, _STEPS_PER_BYTE = 400, 0.01


def link_nodes(nodes: Forest) -> Forest:
    """Add ``roots``, ``depths`` and ``left`` to nodes sorted by tree and node number."""
    indices = np.arange(len(nodes["node"]))
    is_root = nodes["node"] == 1
    is_split = nodes["gain"] > 0
    # A split's children are preceded by all roots so far and the children of all earlier splits.
    left = np.where(is_split, is_root.cumsum() + 2 * (is_split.cumsum() - 1), indices)
    depths = np.log2(np.maximum.reduceat(nodes["node"], indices[is_root])).astype(int)
    return nodes | {"roots": indices[is_root], "depths": depths, "left": left}


def concat_forests(forests: Sequence[Forest]) -> Forest:
    """Concatenate forests, preserving tree order."""
    return link_nodes(
        {
            name: np.concatenate([forest[name] for forest in forests])
            for name in _NODE_FIELD_NAMES
        }
    )


def take_trees(forest: Forest, n_trees: int) -> Forest:
    """Return the first ``n_trees`` trees of a forest."""
    return link_nodes(
        {name: forest[name][forest["tree"] < n_trees] for name in _NODE_FIELD_NAMES}
    )


def to_node_rows(fit: int, forest: Forest) -> pa.RecordBatch:
    """Convert a forest to ``NODE_SCHEMA`` rows."""
    scalar_columns = [
        np.full(len(forest["node"]), fit),
        *(forest[name] for name in NODE_FIELDS),
    ]
    list_columns = [from_matrix(forest[name]) for name in NODE_LIST_FIELDS]
    return pa.record_batch([*scalar_columns, *list_columns], schema=NODE_SCHEMA)


def from_node_rows(rows: pa.Table) -> Forest:
    """Build a forest from one fit's ``NODE_SCHEMA`` rows, which may be in any order."""
    rows = rows.sort_by([("tree", "ascending"), ("node", "ascending")])
    scalar_columns = {name: rows[name].to_numpy() for name in NODE_FIELDS}
    return _reshape_node_lists(
        link_nodes(
            scalar_columns
            | {name: flatten_to_numpy(rows[name]) for name in NODE_LIST_FIELDS}
        )
    )


def from_stored(value: pa.StructScalar) -> Forest:
    """Deserialize a forest from a ``FOREST_TYPE`` struct."""
    return _reshape_node_lists(
        {name: np.asarray(field.values or []) for name, field in value.items()}
    )


def find_leaves(
    forest: Forest, values: np.ndarray, trees: slice = slice(None)
) -> np.ndarray:
    """Return the index of the leaf each vessel reaches in each tree, with shape (tree, vessel)."""
    roots = forest["roots"][trees]
    ends = np.append(forest["roots"][1:], len(forest["left"]))[trees]
    n_splits = (ends - roots) // 2
    n_steps = forest["depths"][trees].max() * len(values)
    column_cost = _COLUMN_STEPS + _STEPS_PER_BYTE * len(values) * values.itemsize
    if values.flags.f_contiguous and n_splits.max() <= min(255, n_steps / column_cost):
        return np.array(
            [
                _find_leaves_columnwise(forest, values.T, slice(*bounds))
                for bounds in zip(roots, ends)
            ]
        )
    return _walk(forest, values, trees)


def _walk(forest: Forest, values: np.ndarray, trees: slice) -> np.ndarray:
    """Traverse the trees level by level, evaluating only the splits on each vessel's path."""
    nodes = np.repeat(forest["roots"][trees, None], len(values), axis=1)
    chunk_size = _CHUNK_BYTES // (values.shape[1] * values.itemsize) + 1
    is_column_major = values.flags.f_contiguous
    flat_values, row_stride = (
        (values.ravel("F"), 1) if is_column_major else (values.ravel(), values.shape[1])
    )
    for start in range(0, len(values), chunk_size):
        current = nodes[:, start : start + chunk_size]
        row_offsets = np.arange(start, start + current.shape[1]) * row_stride
        # All indices are valid, and clipping is cheaper than bounds checking.
        for _ in range(forest["depths"][trees].max()):
            indices = (
                forest["feature"].take(current, mode="clip").astype(np.intp, copy=False)
            )
            if is_column_major:
                indices *= len(values)
            indices += row_offsets
            go_right = flat_values.take(indices, mode="clip") > forest[
                "threshold"
            ].take(current, mode="clip")
            current = forest["left"].take(current, mode="clip")
            current += go_right
        nodes[:, start : start + chunk_size] = current
    return nodes


def _find_leaves_columnwise(
    forest: Forest, columns: np.ndarray, tree: slice
) -> np.ndarray:
    """Find leaves in a small tree with one column comparison per split, avoiding per-row lookups."""
    left_children = (forest["left"][tree] - tree.start).tolist()
    features = forest["feature"][tree].tolist()
    splits = list(zip(left_children, features, forest["threshold"][tree].tolist()))
    leaves, positions = _find_subtree_leaves(0, splits, columns)
    if positions is None:
        return np.full(columns.shape[1], tree.start)
    return np.add(leaves, tree.start).take(positions, mode="clip")


def _find_subtree_leaves(
    place: int, splits: list[tuple], columns: np.ndarray
) -> tuple[list[int], np.ndarray | None]:
    """Return a subtree's leaves and each vessel's position in that list (None for a single leaf)."""
    left, feature, threshold = splits[place]
    if left == place:
        return [place], None
    (left_leaves, left_pos), (right_leaves, right_pos) = (
        _find_subtree_leaves(n, splits, columns) for n in (left, left + 1)
    )
    positions = (columns[feature] > columns.dtype.type(threshold)).view(np.uint8)
    if right_pos is not None:
        positions *= np.add(right_pos, len(left_leaves), out=right_pos)
    elif left_pos is not None:
        positions *= len(left_leaves)
    return left_leaves + right_leaves, (
        positions
        if left_pos is None
        else np.maximum(positions, left_pos, out=positions)
    )


def count_rounds(forest: Forest, n_classes: int) -> int:
    """Return the number of boosting rounds in a forest."""
    return len(forest["roots"]) // _trees_per_round(forest, n_classes)


def round_scores(
    forest: Forest, values: np.ndarray, rounds: range, n_classes: int
) -> np.ndarray:
    """Return the raw score contributions of ``rounds``, with shape (round, vessel, class)."""
    n_trees = _trees_per_round(forest, n_classes)
    leaves = find_leaves(
        forest, values, slice(rounds.start * n_trees, rounds.stop * n_trees)
    )
    scores = forest["scores"].take(leaves, axis=0)
    if forest["classes"].size:
        dense_scores = np.zeros((*leaves.shape, n_classes))
        np.put_along_axis(
            dense_scores, forest["classes"].take(leaves, axis=0), scores, axis=2
        )
        return dense_scores
    tree_scores = scores.reshape(-1, n_trees, *scores.shape[1:])
    return tree_scores.transpose(0, 2, 1, 3).reshape(-1, len(values), n_classes)


def _trees_per_round(forest: Forest, n_classes: int) -> int:
    return n_classes if forest["scores"].shape[1] == 1 else 1


def _reshape_node_lists(forest: Forest) -> Forest:
    """Reshape the flattened list fields to one row per node."""
    n_nodes = len(forest["left"])
    return forest | {
        name: forest[name].reshape(n_nodes, forest[name].size // n_nodes)
        for name in NODE_LIST_FIELDS
    }
