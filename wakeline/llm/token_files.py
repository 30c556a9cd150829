"""Read and write a tokenized corpus as files of Simple-8b encoded token IDs.

Files are named ``<partition>-<number>.s8b``. Reading them in name order yields documents sorted by
ID. The Parquet table ``manifest`` lists each file with its global token offset, ``start``. Each
file contains the following sections, all little-endian:

=====================  ==================================================================
header                 8-byte ``MAGIC``; int64 counts of documents, tokens, words and escapes
document IDs           int64 per document
document offsets       int64 per document plus an end offset, in tokens
block offsets          int64 per block plus an end offset, in words; then the same in escapes
words                  uint64 each
escapes                uint32 each
=====================  ==================================================================
"""

import os
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.batches import (
    Batches,
    slice_batches_by_size,
    get_list_offsets,
    lengths_to_offsets,
)
from wakeline.llm.simple8b import BLOCK_IDS, PackedIds, pack, unpack
from wakeline.llm.task_files import open_file, publish
from wakeline.llm.tokenizing import TextEncoder
from wakeline.storage import Location
from wakeline.workspace import materialize

MAGIC = b"S8BIDS01"

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# On-disk representation of a null document ID.
NULL_ID_SENTINEL = -(2**63)

# Slice sizes for tokenization (in bytes) and Simple-8b encoding (in token IDs). Processing a slice
# uses many times its size in memory.
SLICE_BYTES, SLICE_IDS = 2**20, 256 * BLOCK_IDS

_HEADER_FORMAT = "<8s4q"
_WRITE_STATS_SCHEMA = "file STRING, n_docs LONG, n_ids LONG"


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    ids_per_file: int = 2**24,
) -> None:
    """Tokenize documents (``doc_id``, ``text``) and write them as a new version of ``path``.

    Texts are tokenized without truncation and terminated with ``end_id``. The tokenizer defaults to
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. Files roll over on reaching ``ids_per_file`` IDs.

    Null or empty text produces only ``end_id``. Duplicate rows are preserved, rows sharing a
    ``doc_id`` are ordered deterministically, and null IDs sort first. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    source = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer = spark.sparkContext.broadcast(
        {"definition": source.read_text(encoding="utf-8")}
    )
    doc_id_expr = f"ifnull(bigint(doc_id), {NULL_ID_SENTINEL}) AS doc_id"
    texts_df = docs.selectExpr(doc_id_expr, "ifnull(text, '') AS text")

    with Location(spark, path).new_version() as version:
        folder = version.make_folder()

        def write_partition(batches: Batches) -> Batches:
            tokenized = _tokenize_batches(
                batches, _get_worker_encoder(tokenizer.value), end_id
            )
            for file_index, documents in enumerate(
                _buffer_batches(tokenized, ids_per_file)
            ):
                file_name = (
                    f"{TaskContext.get().partitionId():07d}-{file_index:05d}.s8b"
                )
                with publish(folder, file_name) as stream:
                    n_ids = _write_file(stream, documents)
                entry = {"file": file_name, "n_docs": len(documents), "n_ids": n_ids}
                yield pa.RecordBatch.from_pylist([entry])

        sorted_df = texts_df.withColumn("tie", F.xxhash64("text")).orderBy(
            "doc_id", "tie"
        )
        file_stats_df = materialize(
            sorted_df.mapInArrow(write_partition, _WRITE_STATS_SCHEMA)
        )
        start = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
        file_stats_df.withColumn("start", start).write.parquet(
            (version / "manifest").uri
        )
    tokenizer.unpersist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the global token offset. ``ids`` is a binary column of little-endian uint32 token
    IDs, including the end-of-document token.
    """
    version = Location(spark, path).current()
    if version is None:
        raise FileNotFoundError(f"no complete token files at {path}")
    folder = version.address()

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{folder}/{entry['file']}") as stream:
                yield from TokenFile(stream).documents(entry["start"])

    reader = spark.read.schema(f"{_WRITE_STATS_SCHEMA}, start LONG")
    manifest_df = reader.parquet((version / "manifest").uri)
    schema = "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access token file reader that loads and decodes only the requested blocks."""

    def __init__(self, stream: BinaryIO) -> None:
        header = stream.read(struct.calcsize(_HEADER_FORMAT))
        magic, n_docs, self.n_ids, n_words, _ = struct.unpack(_HEADER_FORMAT, header)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._stream = stream
        n_blocks = -(-self.n_ids // BLOCK_IDS)
        self.doc_ids = self._next("<i8", n_docs)
        self.doc_offsets = self._next("<i8", n_docs + 1)
        self._word_offsets = self._next("<i8", n_blocks + 1)
        self._escape_offsets = self._next("<i8", n_blocks + 1)
        self._words_at = stream.tell()
        self._escapes_at = self._words_at + 8 * n_words

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in the file-relative range ``[start, end)``."""
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        word_offsets = self._word_offsets[start_block : end_block + 1]
        escape_offsets = self._escape_offsets[start_block : end_block + 1]
        self._stream.seek(self._words_at + 8 * word_offsets[0])
        words = self._next("<u8", np.ptp(word_offsets))
        self._stream.seek(self._escapes_at + 4 * escape_offsets[0])
        escapes = self._next("<u4", np.ptp(escape_offsets))
        base_offset = start_block * BLOCK_IDS
        packed = PackedIds(
            end - base_offset, words, escapes, word_offsets, escape_offsets
        )
        return unpack(packed)[start - base_offset :]

    def documents(self, start: int) -> Batches:
        """Yield batches for ``read_token_files``. ``start`` is the file's global token offset."""
        batch_starts = np.flatnonzero(
            np.diff(self.doc_offsets[:-1] // SLICE_IDS, prepend=-1)
        )
        for lo, hi in pairwise([*batch_starts, len(self.doc_ids)]):
            doc_ids = self.doc_ids[lo:hi]
            offsets = self.doc_offsets[lo : hi + 1]
            token_ids = self.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
            byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
                }
            )

    def _next(self, kind: str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read(np.dtype(kind).itemsize * count), kind, count
        )


def _get_worker_encoder(tokenizer: dict) -> TextEncoder:
    """Return the encoder, cached in the broadcast value so the worker reuses it across tasks."""
    if "encoder" not in tokenizer:
        tokenizer["encoder"] = TextEncoder(tokenizer["definition"])
    return tokenizer["encoder"]


def _tokenize_batches(batches: Batches, encoder: TextEncoder, end_id: int) -> Batches:
    for batch in slice_batches_by_size(batches, "text", SLICE_BYTES):
        text_ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(text_ids, offsets[1:], end_id)
        id_lists = pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].to_numpy().copy(), "ids": id_lists}
        )
        # Arrow would otherwise retain freed pages, and the worker lives as long as its executor.
        pa.default_memory_pool().release_unused()


def _buffer_batches(batches: Batches, n_ids: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(buffered_batch["ids"].values) for buffered_batch in buffer) >= n_ids:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_file(stream: BinaryIO, documents: pa.Table) -> int:
    id_lists = documents["ids"]
    ids = pc.list_flatten(id_lists)
    parts = [
        pack(ids[i : i + SLICE_IDS].to_numpy()) for i in range(0, len(ids), SLICE_IDS)
    ]
    word_offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.word_offsets) for part in parts])
    )
    escape_offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.escape_offsets) for part in parts])
    )

    counts = len(id_lists), len(ids), word_offsets[-1], escape_offsets[-1]
    stream.write(struct.pack(_HEADER_FORMAT, MAGIC, *counts))
    indexes = (
        documents["doc_id"],
        get_list_offsets(id_lists),
        word_offsets,
        escape_offsets,
    )
    stream.writelines(np.asarray(index).astype("<i8").tobytes() for index in indexes)
    stream.writelines(part.words.astype("<u8").tobytes() for part in parts)
    stream.writelines(part.escapes.astype("<u4").tobytes() for part in parts)
    return len(ids)
