"""Streaming parser and serializer for WARC 1.1 (ISO 28500) records."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 16 << 20
RECORD_TERMINATOR = b"\r\n\r\n"

_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


@dataclass(frozen=True)
class WarcRecord:
    """A record's raw header, its header fields keyed by lowercase name, and its content block in chunks.

    The chunks are read lazily from the stream, so they must be consumed before advancing to the next record.
    """

    head: bytes
    fields: dict[str, str]
    chunks: Iterator[bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to ``None`` and percent-encoding control characters in the header."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [_CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_TERMINATOR
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a decompressed stream. Content blocks are length-delimited, so they may contain any bytes."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record begins with {line[:20]!r}.")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
                raise CorruptArchiveError("The head of a record does not end.")
            header += line
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length.")
        yield WarcRecord(
            bytes(header), fields, _read_block(stream, int(fields["content-length"]))
        )


def parse_http_message(
    fields: Mapping[str, str], block: bytes
) -> tuple[dict[str, str], bytes]:
    """Split a content block into HTTP headers and payload. A non-HTTP block is returned entirely as payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    header, _, payload = block.partition(b"\r\n\r\n")
    return _parse_header_fields(header), payload


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding continuation lines that start with whitespace."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        if not (chunk := stream.read(min(length, CHUNK_BYTES))):
            raise CorruptArchiveError("The last record is cut off.")
        length -= len(chunk)
        yield chunk
