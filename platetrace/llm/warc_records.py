"""Serialize and parse WARC records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class WarcRecord:
    """A parsed WARC record. Header names are lowercase; ``error`` describes any corruption."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member with its length and block digest, omitting null headers."""
    framing_headers = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_block = build_header_block("WARC/1.1", {**headers, **framing_headers})
    return zlib.compress(header_block + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def build_header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP start line and headers, including the terminating blank line."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into its algorithm name and digest bytes."""
    algorithm, _, value = digest_header.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise ValueError(f"unknown digest algorithm {algorithm!r}")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Decompress, parse and verify an archive's records in order, streaming one at a time.

    If a member cannot be decompressed, reading resumes at the next gzip header.
    """
    buffer = stream.read(_READ_BYTES)
    while buffer:
        record = WarcRecord(offset=stream.tell() - len(buffer))
        try:
            content, buffer = _inflate_member(stream, buffer, max_record_bytes)
        except (zlib.error, EOFError) as error:
            record.error = f"broken gzip member: {error}"
            buffer = _seek_next_member(stream, record.offset + 1)
        else:
            try:
                _unpack_record(content, record)
            except ValueError as error:
                record.error = str(error)
        yield record
        buffer = buffer or stream.read(_READ_BYTES)


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Return one member's decompressed content (None if oversized) and any bytes read past it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while True:
        chunk = decompressor.decompress(buffer)
        size += len(chunk)
        if size <= max_bytes:
            chunks.append(chunk)
        if decompressor.eof:
            return (
                b"".join(chunks) if size <= max_bytes else None
            ), decompressor.unused_data
        if not (buffer := stream.read(_READ_BYTES)):
            raise EOFError("the archive ends inside it")


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[start:]
    return b""


def _unpack_record(content: bytes | None, record: WarcRecord) -> None:
    if content is None:
        raise ValueError("the record is larger than max_record_bytes")
    header_block, _, rest = content.partition(_BLANK_LINE)
    if not header_block.startswith(b"WARC/"):
        raise ValueError("no WARC version line")
    headers = record.headers = _parse_headers(header_block)
    length = headers.get("content-length", "")
    if not length.isdecimal() or rest[int(length) :] != _BLANK_LINE:
        raise ValueError("Content-Length does not frame the member's one record")

    payload = block = rest[: int(length)]
    _verify_digest(block, headers.get("warc-block-digest"), "block")
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_headers(http_header_block)
    if headers.get("warc-type") != "revisit":
        _verify_digest(payload, headers.get("warc-payload-digest"), "payload")
        record.payload = payload
    elif "warc-payload-digest" in headers:
        parse_digest(headers["warc-payload-digest"])


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(content: bytes, digest_header: str | None, part_name: str) -> None:
    if digest_header is not None:
        algorithm, expected = parse_digest(digest_header)
        if hashlib.new(algorithm, content).digest() != expected:
            raise ValueError(f"the {part_name} does not match its digest")
