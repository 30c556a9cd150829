"""Executor-side helpers for Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array; null elements become NaN."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flatten_to_numpy(list_array).reshape(len(list_array), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into lists of the given lengths; NaN becomes null."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, from_pandas=True))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert a matrix of raw scores to class probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
