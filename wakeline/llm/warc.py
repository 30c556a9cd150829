"""Convert between WARC archives and a chunked record table.

For both reads and writes, payloads are split into rows keyed by record ID and chunk number. A
record of any size therefore needs only one chunk of memory in a shuffle, writer or reader.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid3

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.limits import MAX_BROADCAST_BYTES
from wakeline.llm.batches import Batches, slice_batches_by_size, rows_to_batches
from wakeline.llm.joins import salted_join
from wakeline.llm.task_files import open_file, publish
from wakeline.llm.warc_records import Chunk, encode_base32, read_chunks, write_record
from wakeline.operators.skew import lookup_join
from wakeline.storage import Location
from wakeline.workspace import materialize

CHUNK_BYTES = 2**20
BATCH_BYTES = 8 * 2**20

# Upper bound on the broadcast size of one payload digest and its response record ID.
RECORD_OVERHEAD_BYTES = 256

# Non-standard WARC header field that stores the record's page ID.
PAGE_ID_FIELD = "Page-ID"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "offset": pa.int64(),
        "data": pa.binary(),
        "digest": pa.string(),
        "is_last": pa.bool_(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = 10**9,
) -> str:
    """Write pages (``page_id``, ``url``, ``html``) as WARC archives in a new version of ``path``.

    Returns the output folder, which contains ``.warc.gz`` files of up to roughly ``archive_bytes``
    and a Parquet ``_manifest`` listing them. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID gets a response record and the rest get revisits.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Null IDs sort last. Every row gets its own record,
    including duplicates. Empty input produces no archives.
    """
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records_df = build_record_table(pages, min_revisit_bytes, chunk_bytes)

    with Location(pages.sparkSession, path).new_version() as version:
        folder = version.make_folder()

        def write_partition(batches: Batches) -> Batches:
            slices = slice_batches_by_size(batches, "data", BATCH_BYTES)
            rows = (row for batch in slices for row in batch.to_pylist())
            record_groups = groupby(rows, itemgetter("record_id"))
            for file_index, first_group in enumerate(record_groups):
                file_name = (
                    f"{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
                )
                n_records = 0
                with publish(folder, file_name) as archive:
                    for _, page_rows in chain([first_group], record_groups):
                        n_records += _write_page(
                            archive, page_rows, date, min_revisit_bytes
                        )
                        if archive.tell() >= archive_bytes:
                            break
                yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

        sorted_df = records_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
        manifest_df = sorted_df.mapInArrow(
            write_partition, "file STRING, n_records LONG"
        )
        manifest_df.write.parquet((version / "_manifest").uri)
    return version.uri


def build_record_table(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build the writer input for ``write_archives``, keyed by ``record_id`` and ``chunk_no``.

    Chunk -1 holds the record's header metadata in ``head``; the other chunks hold its payload in
    ``data``. A revisit record needs only the header row.
    """
    records_df = _records(pages)
    hashed_df = records_df.withColumns(
        {"n_bytes": F.length("payload"), "sha1": F.sha1("payload")}
    )
    metadata_df = materialize(hashed_df.drop("payload"))
    duplicates_df = materialize(
        _find_duplicate_payloads(
            metadata_df.where(F.col("n_bytes") >= min_revisit_bytes)
        )
    )
    chunks_df = _build_chunk_rows(
        _drop_heavy_revisits(records_df, duplicates_df), chunk_bytes
    )
    return _build_header_rows(metadata_df, duplicates_df).unionByName(
        chunks_df, allowMissingColumns=True
    )


def read_archive_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a DataFrame with ``CHUNK_SCHEMA``.

    ``digest`` is the running base32 SHA-1 of the payload through the end of the chunk, so the
    ``is_last`` row has the full payload digest. A record with no payload yields one empty chunk.
    """

    def read_rows(batches: Batches) -> Iterator[tuple[dict, int]]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as archive:
                for chunk in read_chunks(archive, chunk_bytes):
                    yield _chunk_to_row(chunk), len(chunk.data) + 1024

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(
            lambda batches: rows_to_batches(
                read_rows(batches), CHUNK_SCHEMA, BATCH_BYTES
            ),
            from_arrow_schema(CHUNK_SCHEMA),
        )
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record in a chunk table.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a
    revisit's original page ID), ``url`` and ``verified`` (whether the computed and declared digests
    match). A revisit takes its payload metadata from its response, or nulls if that is missing.
    """
    last_chunks_df = chunks.where("is_last AND record_type IN ('response', 'revisit')")
    payload = F.expr("struct(page_id, offset + length(data) AS n_bytes, digest)")
    last_chunks_df = materialize(
        last_chunks_df.withColumn("payload", payload).drop("data")
    )
    responses_df = last_chunks_df.where("record_type = 'response'")
    responses_by_id = responses_df.groupBy(F.col("record_id").alias("refers_to_record"))
    revisits_df = salted_join(
        last_chunks_df.where("record_type = 'revisit'").drop("payload"),
        responses_by_id.agg(F.min("payload").alias("payload")),
        "refers_to_record",
        salt_by="record_id",
        how="left",
    )
    return responses_df.unionByName(revisits_df).selectExpr(
        "page_id",
        "payload.n_bytes AS payload_bytes",
        "payload.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', payload.page_id, NULL) AS refers_to",
        "url",
        "stated_digest = 'sha1:' || payload.digest AS verified",
    )


def _records(pages: DataFrame) -> DataFrame:
    """Convert pages to records with a ``payload`` and a ``record_id`` stable across retries."""
    records_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "ifnull(url, 'about:blank') AS url",
        "binary(ifnull(html, '')) AS payload",
    )
    # Use SHA-256 as the deduplication key, because SHA-1 is vulnerable to collision attacks.
    records_df = records_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    digest = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(...).(...)(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return records_df.withColumn("record_id", uuid)


def _find_duplicate_payloads(metadata: DataFrame) -> DataFrame:
    """Return each duplicated ``content`` hash, its ``first`` record and its redundant bytes."""
    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id", "url")
    redundant_bytes = F.expr("sum(n_bytes) - max(n_bytes) AS spare_bytes")
    stats_df = metadata.groupBy("content").agg(
        F.min(sort_key).alias("first"), redundant_bytes, F.count("*")
    )
    return stats_df.where("`count(1)` > 1").select("content", "first", "spare_bytes")


def _drop_heavy_revisits(records: DataFrame, repeated: DataFrame) -> DataFrame:
    """Filter out, map-side, the revisit payloads that would add most to the write shuffle.

    At most n payloads can each account for 1/n of all redundant bytes, which bounds the broadcast
    size. Duplicates of other payloads are still shuffled, and the writers skip them.
    """
    [total_redundant_bytes] = repeated.agg(F.sum("spare_bytes")).first()
    max_broadcast_rows = (
        MAX_BROADCAST_BYTES.of(records.sparkSession) // RECORD_OVERHEAD_BYTES
    )
    if not (total_redundant_bytes and max_broadcast_rows):
        return records
    heavy_df = repeated.where(
        F.col("spare_bytes") >= total_redundant_bytes / max_broadcast_rows
    )
    originals_df = heavy_df.selectExpr("content", "first.record_id AS holder")
    joined_df = records.join(F.broadcast(originals_df), "content", "left")
    return joined_df.where("holder IS NULL OR holder = record_id").drop("holder")


def _build_header_rows(metadata: DataFrame, repeated: DataFrame) -> DataFrame:
    """Build one header metadata row per record, numbered to sort before its payload chunks."""
    original = F.when(F.col("first.record_id") != F.col("record_id"), F.col("first"))
    header = F.struct(
        "page_id",
        "url",
        "n_bytes",
        "sha1",
        original["record_id"].alias("original_id"),
        original["url"].alias("original_url"),
    )
    joined_df = lookup_join(metadata, repeated, ["content"])
    return joined_df.select(
        "record_id", F.lit(-1).alias("chunk_no"), header.alias("head")
    )


def _build_chunk_rows(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_expr = f"int(greatest(length(payload) - 1, 0) div {chunk_bytes})"
    exploded_df = records.withColumn(
        "chunk_no", F.expr(f"explode(sequence(0, {last_chunk_expr}))")
    )
    data_expr = (
        f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data"
    )
    return exploded_df.selectExpr("record_id", "chunk_no", data_expr)


def _write_page(
    archive: BinaryIO, rows: Iterator[dict], date: str, min_revisit_bytes: int
) -> int:
    """Write one record per occurrence of a page's header and chunk rows, and return the count."""
    chunk_groups = (group for _, group in groupby(rows, itemgetter("chunk_no")))
    header_rows = next(chunk_groups)
    record_id, header = itemgetter("record_id", "head")(next(header_rows))
    n_duplicates = sum(1 for _ in header_rows)
    payload = (next(group)["data"] for group in chunk_groups)
    duplicate_header = header
    if n_duplicates and header["n_bytes"] < min_revisit_bytes:
        payload = list(payload)
    elif header["original_id"] is None:
        duplicate_header = header | {
            "original_id": record_id,
            "original_url": header["url"],
        }

    _write_capture(archive, record_id, header, payload, date)
    for i in range(n_duplicates):
        duplicate_id = uuid3(NAMESPACE_URL, f"{record_id}{i}").urn
        _write_capture(archive, f"<{duplicate_id}>", duplicate_header, payload, date)
    return 1 + n_duplicates


def _write_capture(
    archive: BinaryIO, record_id: str, header: dict, payload: Iterable[bytes], date: str
) -> None:
    is_revisit = header["original_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(header["url"]),
        "WARC-Payload-Digest": f"sha1:{encode_base32(bytes.fromhex(header['sha1']))}",
        PAGE_ID_FIELD: header["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {header['n_bytes']}\r\n\r\n"
    ).encode()
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = header["original_id"]
        fields["WARC-Refers-To-Target-URI"] = _escape_url(header["original_url"])
        fields["WARC-Refers-To-Date"] = date
        write_record(archive, fields, len(http_headers), [http_headers])
    else:
        write_record(
            archive,
            fields,
            len(http_headers) + header["n_bytes"],
            chain([http_headers], payload),
        )


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _chunk_to_row(chunk: Chunk) -> dict:
    page_id = chunk.fields.get(PAGE_ID_FIELD.lower(), "")
    return {
        "record_id": chunk.fields.get("warc-record-id"),
        "chunk_no": chunk.number,
        "record_type": chunk.fields.get("warc-type"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": chunk.fields.get("warc-target-uri"),
        "refers_to_record": chunk.fields.get("warc-refers-to"),
        "stated_digest": chunk.fields.get("warc-payload-digest"),
        "offset": chunk.offset,
        "data": chunk.data,
        "digest": chunk.digest,
        "is_last": chunk.is_last,
    }
