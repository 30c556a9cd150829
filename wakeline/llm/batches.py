"""Helpers for processing Arrow record batches of text in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def slice_batches_by_size(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Yield slices in which ``column`` exceeds ``target_bytes`` by at most one row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = lengths_to_offsets(row_sizes)[:-1] // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def rows_to_batches(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema, target_bytes: int
) -> Batches:
    """Group ``(row, estimated_bytes)`` pairs into record batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for row, row_bytes in rows:
        buffer.append(row)
        buffered_bytes += row_bytes
        if buffered_bytes >= target_bytes:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return lengths_to_offsets(pc.list_value_length(list_array).to_numpy())
