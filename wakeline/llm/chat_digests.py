"""Digests of formatted conversations, for verifying that no turn was lost or altered."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.batches import Batches, slice_batches_by_size, rows_to_batches
from wakeline.llm.chat import parse_conversations

SLICE_BYTES = 4 * 2**20

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute one ``DIGEST_SCHEMA`` row per conversation, using only its text and loss spans.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated, and ``loss_sha256``
    covers the text under the loss mask. A short conversation is a single row and is hashed without
    a shuffle. Partial SHA-256 hashes cannot be merged, so the segments of a long conversation are
    streamed in order through a single task.
    """
    segments = parse_conversations(formatted).selectExpr(
        "bigint(conv_id) AS conv_id",
        "segment",
        "is_long",
        r"binary(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')) AS turns",
        "binary(loss_text) AS loss",
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "length(text) AS formatted_chars",
    )
    hash_cols = {
        "turns_sha256": F.sha2("turns", 256),
        "loss_sha256": F.sha2("loss", 256),
    }
    short_digests = (
        segments.where("NOT is_long").withColumns(hash_cols).select(DIGEST_SCHEMA.names)
    )
    long_segments = segments.where("is_long").repartition("conv_id")
    long_digests = long_segments.sortWithinPartitions("conv_id", "segment").mapInArrow(
        lambda batches: rows_to_batches(
            _iter_digests(batches), DIGEST_SCHEMA, SLICE_BYTES
        ),
        from_arrow_schema(DIGEST_SCHEMA),
    )
    return short_digests.unionByName(long_digests)


def _iter_digests(batches: Batches) -> Iterator[tuple[dict, int]]:
    rows = (
        row
        for batch in slice_batches_by_size(batches, "turns", SLICE_BYTES)
        for row in batch.to_pylist()
    )
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for segment in segments:
            turns_hash.update(segment["turns"])
            loss_hash.update(segment["loss"])
            totals = {name: total + segment[name] for name, total in totals.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **digests}, 512
