"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact copies add no
work to the similarity search. Edges between distinct fingerprints are found using Golay keys and
merged into connected components.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import Batches, slice_batches_by_size, lengths_to_offsets
from wakeline.llm.components import connected_components
from wakeline.llm.golay import MAX_ERRORS
from wakeline.llm.hamming_links import find_spanning_edges
from wakeline.llm.scratch import ScratchDirectory
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

# Bytes of text per batch slice, and the number of shingles hashed at a time.
SLICE_BYTES, SLICE_SHINGLES = 2**20, 2**15


def fingerprint_documents(
    docs_df: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each (``doc_id``, ``text``) row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each run of ``shingle_words``
    consecutive words is joined with spaces and hashed with XXH64, once per occurrence. A shorter
    text produces a single shingle. A bit is set if it is set in more than half of the hashes, so
    ties give 0, and null or blank text has fingerprint 0. Texts are never truncated.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "text", SLICE_BYTES):
            fingerprints = _compute_fingerprints(
                batch["text"].to_pylist(), shingle_words, seed
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(ifnull(text, '')) AS text"
    )
    return texts_df.mapInArrow(fingerprint_batches, "doc_id LONG, fingerprint LONG")


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_ERRORS
) -> DataFrame:
    """Group (``doc_id``, ``fingerprint``) rows into connected components of near duplicates.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance`` (0 to 3),
    with no false negatives. Returns both input columns for each row, plus ``component_id`` (the
    smallest id in its component) and ``kept`` (whether the row has that id).

    Duplicate rows get identical results. Rows that share only an id are each assigned by their own
    fingerprint. A row with a null id or fingerprint matches nothing and is kept.
    """
    if not 0 <= max_distance <= MAX_ERRORS:
        raise ValueError(f"max_distance must be from 0 to {MAX_ERRORS}")
    with ScratchDirectory(fingerprints_df.sparkSession, "simhash") as scratch:
        docs_df = scratch.store(fingerprints_df.select("doc_id", "fingerprint"))
        docs_df = docs_df.selectExpr(
            "*", "if(doc_id IS NULL, NULL, fingerprint) AS node"
        )
        distinct_df = scratch.store(
            docs_df.filter("node IS NOT NULL").select("fingerprint").distinct()
        )
        components_df = connected_components(
            find_spanning_edges(distinct_df, scratch, max_distance), scratch
        )

        labeled_df = lookup_join(docs_df, components_df, ["node"])
        labeled_df = scratch.store(
            labeled_df.withColumn("component", F.coalesce("component", "node"))
        )
        id_ranges_df = labeled_df.groupBy("component").agg(
            F.min("doc_id").alias("first"), F.max("doc_id")
        )
        canonical_ids_df = id_ranges_df.filter("first < `max(doc_id)`").select(
            "component", "first"
        )
        result_df = lookup_join(labeled_df, canonical_ids_df, ["component"]).selectExpr(
            "doc_id", "fingerprint", "ifnull(first, doc_id) AS component_id"
        )
        return materialize(
            result_df.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def simhash_groups(docs_df: DataFrame, max_distance: int = MAX_ERRORS) -> DataFrame:
    """Apply ``group_fingerprints`` to documents (``doc_id``, ``text``) using three-word shingles.

    Null and blank texts have fingerprint 0, which is matched like any other. Extra columns are
    ignored regardless of name, and empty input produces empty output.
    """
    return group_fingerprints(fingerprint_documents(docs_df), max_distance)


def _compute_fingerprints(texts: list[bytes], width: int, seed: int) -> np.ndarray:
    # On bytes, ``lower`` and ``split`` are ASCII-only. Every word gets one trailing space.
    normalized = [b" ".join([*text.lower().split(), b""]) for text in texts]
    buffer = b"".join(normalized)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    )
    doc_word_offsets = word_starts.searchsorted(
        lengths_to_offsets(list(map(len, normalized)))
    )
    n_words = np.diff(doc_word_offsets)
    widths = np.clip(n_words, 1, width)
    n_shingles = n_words - widths + 1
    doc_shingle_offsets = lengths_to_offsets(n_shingles)

    bit_counts = np.zeros((64, len(texts)), np.int64)
    for start in range(0, doc_shingle_offsets[-1], SLICE_SHINGLES):
        shingle_idx = np.arange(
            start, min(start + SLICE_SHINGLES, doc_shingle_offsets[-1])
        )
        doc_idx = doc_shingle_offsets.searchsorted(shingle_idx, side="right") - 1
        word_idx = (
            doc_word_offsets[doc_idx] + shingle_idx - doc_shingle_offsets[doc_idx]
        )
        spans = (
            word_starts[word_idx].tolist(),
            (word_starts[word_idx + widths[doc_idx]] - 1).tolist(),
        )
        shingles = map(buffer.__getitem__, map(slice, *spans))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "u8"
        ).view("i8")
        doc_starts = np.flatnonzero(np.diff(doc_idx, prepend=-1))
        bit_counts[:, doc_idx[doc_starts]] += [
            np.add.reduceat(hashes >> bit & 1, doc_starts) for bit in range(64)
        ]
    return np.bitwise_or.reduce((2 * bit_counts > n_shingles) << np.arange(64)[:, None])
