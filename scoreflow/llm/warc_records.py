"""Read and write WARC 1.1 HTTP response records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

RESPONSE, REVISIT = "response", "revisit"

# Standard profile URI for a revisit record whose payload matches an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class Record:
    fields: dict[str, str]
    """WARC header fields. Names are lowercased in parsed records."""
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        fields, body = split_header(data)
        length = int(fields.get("content-length", -1))
        if not data.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("a gzip member does not hold exactly one WARC record")
        return cls(fields, body[:length])

    def compressed(self, level: int) -> bytes:
        header = format_header(
            _VERSION, self.fields | {"Content-Length": len(self.block)}
        )
        return gzip.compress(header + self.block + _BLANK_LINE, level, mtime=0)


def format_header(first_line: str, fields: dict[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields, keyed by lowercase name, and body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (compressed offset, compressed length, record) tuples. Raises on a corrupt archive."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        compressed_length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            compressed_length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, compressed_length, Record.parse(b"".join(chunks))
        offset += compressed_length
