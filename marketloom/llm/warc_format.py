"""Serialization and parsing of WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = "\r\n\r\n"

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without the trailing ``RECORD_END``, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Yield (fields, block, is_complete) for each record in a plain or gzipped file. Field names are lowercased.

    Bytes between records are skipped. On corrupt gzip data, parsing stops after yielding one incomplete record.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    fields = {}
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                length = parse_int64(fields.get("content-length"))
                block = stream.read(length) if 0 < (length or 0) < 2**31 else b""
                yield fields, block, len(block) == length
                fields = {}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield fields, b"", False


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(text)
        if text and _INTEGER_PATTERN.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload, using chunked transfer encoding."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        *(
            payload[offset : offset + chunk_bytes]
            for offset in range(0, len(payload), chunk_bytes)
        ),
        b"",
    ]
    return header + b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


def extract_http_payload(response: bytes) -> bytes | None:
    """Return the response body with any chunked encoding decoded, or None if the chunking is malformed."""
    stream = io.BytesIO(response)
    stream.readline()
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks, offset = [], stream.tell()
    while size_line := _CHUNK_SIZE_PATTERN.match(response, offset):
        start = size_line.end()
        stop = size_line.end() + int(size_line[1], 16)
        if start == stop:
            return b"".join(chunks)
        if not (line_end := _LINE_END_PATTERN.match(response, stop)):
            break
        chunks.append(response[start:stop])
        offset = line_end.end()
    return None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read ``Name: value`` header lines up to the first empty line. An indented line continues the previous value."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
