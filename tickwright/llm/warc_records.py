"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _DOUBLE_CRLF


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def build_http_header(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML payload."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _build_header("HTTP/1.1 200 OK", fields)


def member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, adding the block's digest and length and omitting null fields."""
    header = _build_header(
        "WARC/1.1",
        {**fields, "WARC-Block-Digest": digest(block), "Content-Length": len(block)},
    )
    return gzip.compress(header + block + _DOUBLE_CRLF, compresslevel=3, mtime=0)


class WarcRecord(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Parse the content block as an HTTP message and return its headers and payload."""
        header, _, payload = self.block.partition(_DOUBLE_CRLF)
        return _parse_header_fields(header.split(b"\r\n")[1:]), payload


def read_records(compressed_stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a gzipped WARC stream, raising on truncation or a digest mismatch."""
    with gzip.open(compressed_stream) as stream:
        while version_line := stream.readline():
            header_lines = []
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = _parse_header_fields(header_lines)
            if not version_line.startswith(b"WARC/") or "content-length" not in fields:
                raise ValueError("this is not the head of a WARC record")
            block = stream.read(int(fields["content-length"]))
            if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF or fields.get(
                "warc-block-digest"
            ) != digest(block):
                raise ValueError(
                    f"the record {fields.get('warc-record-id')} is damaged"
                )
            yield WarcRecord(fields, block)
