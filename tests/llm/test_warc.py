"""Tests for WARC round trips and compatibility with archives from other writers."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from itertools import repeat
from pathlib import Path

import pytest

from tests.llm.corpora import PAGES_SCHEMA, random_words, read_table_rows, table
from wakeline.limits import MAX_BROADCAST_BYTES
from wakeline.llm import jobs
from wakeline.llm.warc import (
    RECORD_OVERHEAD_BYTES,
    index_records,
    read_archive_chunks,
    build_record_table,
    write_archives,
)
from wakeline.llm.warc_records import MAX_HEADER_BYTES, read_chunks, write_record

LONG_TEXT = "é" + " ".join(random_words(20_000, seed=0))

ROWS = [
    (7, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (4, None, None),
    (5, "http://d.example/a b\r\nWARC-Type: x", ""),
    (6, "http://e.example/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://f.example/", LONG_TEXT),
    (8, "http://f.example/", LONG_TEXT),
    (9, "http://g.example/", LONG_TEXT),
    (9, "http://g.example/", LONG_TEXT),
    (-1, "", "x" * 2000),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(pages: list[tuple], min_bytes: int = 0) -> Counter:
    first_id_by_payload, records = {}, Counter()
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        is_revisit = payload in first_id_by_payload and len(payload) >= min_bytes
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        records[page_id, len(payload), sha1(payload), *type_and_ref] += 1
    return records


def chunks_of(archive: bytes, chunk_bytes: int = 4) -> list:
    return list(read_chunks(io.BufferedReader(io.BytesIO(archive)), chunk_bytes))


@pytest.mark.parametrize("min_bytes", [0, 100])
def test_payloads_round_trip_with_different_chunk_sizes(spark, tmp_path, min_bytes):
    options = {
        "min_revisit_bytes": min_bytes,
        "chunk_bytes": 1000,
        "archive_bytes": 500,
    }
    archive_dir = write_archives(
        table(spark, ROWS, PAGES_SCHEMA), str(tmp_path / "with blank"), **options
    )
    chunks_df = read_archive_chunks(spark, archive_dir, chunk_bytes=777)
    index_rows = index_records(chunks_df).collect()
    assert Counter(row[:5] for row in index_rows) == reference_records(ROWS, min_bytes)
    assert all(row.verified for row in index_rows)
    assert chunks_df.select("record_id").distinct().count() == len(ROWS)
    assert "http://d.example/a%20b%0D%0AWARC-Type:%20x" in {
        row.url for row in index_rows
    }

    payload, response_df = b"", chunks_df.filter(
        "page_id = 8 AND record_type = 'response'"
    )
    for chunk in response_df.orderBy("chunk_no").collect():
        assert chunk.offset == len(payload) and len(chunk.data) <= 777
        payload += chunk.data
        assert chunk.digest == sha1(payload)
    assert payload == LONG_TEXT.encode()

    archives = [
        gzip.decompress(file.read_bytes())
        for file in Path(archive_dir).glob("*.warc.gz")
    ]
    assert len(archives) > 1 and all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: re") for archive in archives
    )
    assert any(b"\r\n\r\n" + payload + b"\r\n\r\n" in archive for archive in archives)


@pytest.mark.parametrize(
    ("n_holders", "n_long", "n_short"), [(10**6, 1, 1), (2, 1, 3), (0, 9, 3)]
)
def test_revisit_payloads_skip_shuffle_up_to_broadcast_limit(
    spark, tmp_path, set_limit, n_holders, n_long, n_short
):
    rows = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate([LONG_TEXT] * 9 + ["<br>"] * 3)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    set_limit(MAX_BROADCAST_BYTES, n_holders * RECORD_OVERHEAD_BYTES)
    [shuffled_bytes] = (
        build_record_table(pages_df).selectExpr("sum(length(data))").first()
    )
    assert shuffled_bytes == n_long * len(LONG_TEXT.encode()) + n_short * len("<br>")
    index_df = index_records(
        read_archive_chunks(spark, write_archives(pages_df, str(tmp_path)))
    )
    assert Counter(row[:5] for row in index_df.collect()) == reference_records(rows)


def test_reads_uncompressed_archives_from_other_writers():
    archive = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 5\r\n\r\nabcde"
        b"\r\n\r\nWARC/1.0\nContent-Type: application/http\nContent-Length: 0\n\n\n\n"
    )
    chunks = chunks_of(archive)
    assert [(c.data, c.is_last) for c in chunks] == [
        (b"abcd", False),
        (b"e", True),
        (b"", True),
    ]
    assert chunks[0].fields["note"] == "one two"


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "archive",
    [b"junk\r\n", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_corrupt_archive_raises_value_error(archive):
    with pytest.raises(ValueError):
        chunks_of(archive)


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk, n_chunks = bytes(2**16), 1024
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as stream:
        write_record(stream, {}, len(chunk) * n_chunks, repeat(chunk, n_chunks))
    with open(tmp_path / "large.warc.gz", "rb") as stream:
        assert sum(1 for _ in read_chunks(stream, len(chunk))) == n_chunks
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(chunk) * n_chunks / 20


def test_empty_table(spark, tmp_path):
    archive_dir = write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert index_records(read_archive_chunks(spark, archive_dir)).collect() == []


def test_job_matches_reference(spark, small_dir):
    expected = reference_records(
        read_table_rows(small_dir, "pages", "page_id", "url", "html")
    )
    assert (
        Counter(row[:5] for row in jobs.archive_pages(spark, small_dir).collect())
        == expected
    )


@pytest.mark.parametrize("excess", [-100, -1, 0, 1, MAX_HEADER_BYTES])
def test_strips_long_http_headers_and_rejects_oversized_warc_fields(excess):
    def round_trip_payloads(fields, block):
        archive = io.BytesIO()
        write_record(archive, fields, len(block), [block])
        archive.seek(0)
        return [chunk.data for chunk in read_chunks(io.BufferedReader(archive), 100)]

    message = (
        b"HTTP/1.1 200 OK\r\n"
        + b"x" * (MAX_HEADER_BYTES + excess)
        + b"\r\nA: b\r\n\r\nbody"
    )
    assert round_trip_payloads({"Content-Type": "application/http"}, message) == [
        b"body"
    ]
    with pytest.raises(ValueError, match="fields"):
        round_trip_payloads({"Note": "x" * (MAX_HEADER_BYTES + excess + 100)}, b"body")
