"""Streaming WARC 1.1 reader and writer. At most one payload chunk is held in memory at a time."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# WARC headers are held in memory, so an archive is rejected if any record's header is larger.
MAX_HEADER_BYTES = 2**20

# Use the fastest gzip level; higher levels gain little when records are compressed individually.
COMPRESSION_LEVEL = 1

_GZIP_MAGIC = b"\x1f\x8b"
_EMPTY_LINES = (b"\r\n", b"\n")


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the running payload digest through the chunk's end."""

    fields: Mapping[str, str]
    number: int
    offset: int
    data: bytes
    digest: str
    is_last: bool


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def write_record(
    stream: BinaryIO, fields: Mapping[str, object], length: int, block: Iterable[bytes]
) -> None:
    """Append a record as a separate gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {length}", "", ""])
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS)
    stream.write(compressor.compress(header.encode()))
    for chunk in block:
        length -= len(chunk)
        stream.write(compressor.compress(chunk))
    if length:
        raise ValueError(
            f"the block of {fields['WARC-Record-ID']} has another length than stated"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(archive: io.BufferedReader, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from a plain or gzipped archive, with lowercased header field names.

    Every record yields at least one chunk. For HTTP messages, the payload excludes the HTTP
    headers, whatever their size. A corrupt archive raises ``ValueError`` or the underlying gzip
    error.
    """
    stream = (
        gzip.GzipFile(fileobj=archive)
        if archive.peek(2)[:2] == _GZIP_MAGIC
        else archive
    )
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record cannot start with {line[:40]!r}")
        fields = _parse_fields(_read_header_lines(stream))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record does not state its length")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _skip_http_headers(stream, length)
        yield from _read_payload_chunks(stream, fields, length, chunk_bytes)


def _read_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    """Yield header lines until the next empty line."""
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in _EMPTY_LINES:
        if not line.endswith(b"\n"):
            raise ValueError(
                f"a record's fields are cut short, or over {MAX_HEADER_BYTES} bytes"
            )
        remaining_bytes -= len(line)
        yield line


def _skip_http_headers(stream: BinaryIO, length: int) -> int:
    """Skip past the first empty line within ``length`` bytes and return the bytes consumed."""
    bytes_read, at_line_start = 0, True
    while fragment := stream.readline(min(length - bytes_read, MAX_HEADER_BYTES)):
        bytes_read += len(fragment)
        if at_line_start and fragment in _EMPTY_LINES:
            break
        at_line_start = fragment.endswith(b"\n")
    return bytes_read


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if text[0] in " \t" and name is not None:
            fields[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def _read_payload_chunks(
    stream: BinaryIO, fields: Mapping[str, str], length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    hasher = hashlib.sha1()
    for chunk_no, offset in enumerate(range(0, max(length, 1), chunk_bytes)):
        expected_bytes = min(chunk_bytes, length - offset)
        data = stream.read(expected_bytes)
        if len(data) < expected_bytes:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        hasher.update(data)
        is_last = offset + expected_bytes == length
        yield Chunk(
            fields, chunk_no, offset, data, encode_base32(hasher.digest()), is_last
        )
