"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS + 16
_READ_BYTES = 2**14


def labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compute_digest(content: bytes) -> str:
    return labelled_digest(hashlib.sha1(content).digest())


def digest_to_hex(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as header lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


@dataclass(frozen=True)
class Record:
    fields: Mapping[str, object]
    block: bytes

    def compressed(self) -> bytes:
        """Serialize and gzip the record, recomputing its length and digest. The output is deterministic."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": compute_digest(self.block),
            "Content-Length": len(self.block),
        }
        return zlib.compress(
            b"".join(
                [_VERSION, format_fields(fields), b"\r\n", self.block, _BLANK_LINE]
            ),
            wbits=_GZIP_WBITS,
        )


def read_records(stream: BinaryIO) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` for each gzip member. Raises ``ValueError`` on truncated or corrupt data."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        start = offset
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"The record at offset {start} is cut off.")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"The record at offset {start} is damaged.") from error
            offset += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        fields, body = split_message(b"".join(chunks))
        block = body[: int(fields["Content-Length"])]
        if compute_digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"The record at offset {start} does not match its digest.")
        yield start, Record(fields, block)
