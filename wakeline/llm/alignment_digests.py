"""Digests of token alignments, for checking that two runs or systems agree."""

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.batches import get_list_offsets, lengths_to_offsets
from wakeline.llm.token_alignment import (
    TokenizerPair,
    flatten_grouped_ids,
    map_alignments,
    pack_links,
)

_SCHEMA = (
    "doc_id LONG, n_a LONG, n_b LONG, n_groups LONG, groups_sha256 STRING, links BINARY"
)


def digest_alignments(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each document's ``extract_token_links`` output, token and group counts, and digest.

    ``groups_sha256`` hashes the groups' decimal token ids, serialized as ``a1,a2|b1;a3|b2,b3``. It
    is an empty string for rows with no tokens.
    """
    sizes = tokenizers.sizes
    code_type = tokenizers.code_type

    def digest_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_offsets = get_list_offsets(batch["a_ends"])
        buffer, group_offsets = _serialize_groups(
            *zip(*(flatten_grouped_ids(batch, side) for side in "ab"))
        )
        payloads = np.split(buffer, group_offsets[doc_offsets[1:-1]])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **{
                    f"n_{side}": np.diff(get_list_offsets(batch[f"{side}_ids"]))
                    for side in "ab"
                },
                "n_groups": np.diff(doc_offsets),
                "groups_sha256": [
                    sha256(p[:-1]).hexdigest() if len(p) else "" for p in payloads
                ],
                "links": pack_links(batch, sizes, code_type),
            }
        )

    return map_alignments(docs, tokenizers, digest_batch, _SCHEMA)


def _serialize_groups(
    token_ids: Sequence[np.ndarray], group_ends: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return a byte buffer of semicolon-terminated groups and the offset of each group."""
    run_lengths = np.column_stack(
        [np.diff(ends, prepend=0) for ends in group_ends]
    ).ravel()
    is_a = np.tile([True, False], len(group_ends[0])).repeat(run_lengths)
    merged_ids = np.empty(len(is_a), np.int64)
    merged_ids[is_a], merged_ids[~is_a] = token_ids
    # Append an extra digit to each id to reserve a byte for its delimiter.
    id_strings = pc.ascii_lpad(pa.array(10 * merged_ids).cast(pa.string()), 2, "0")
    id_offsets = lengths_to_offsets(pc.binary_length(id_strings).to_numpy())
    buffer = np.frombuffer(id_strings.buffers()[2], np.uint8, id_offsets[-1]).copy()
    run_offsets = id_offsets[lengths_to_offsets(run_lengths)]
    for offsets, delimiter in (
        (id_offsets[1:], ","),
        (run_offsets[1::2], "|"),
        (run_offsets[2::2], ";"),
    ):
        buffer[offsets - 1] = ord(delimiter)
    return buffer, run_offsets[::2]
