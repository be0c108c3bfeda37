"""Decode stored HTTP response bodies to text."""

import codecs
import re
import zlib

_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n"
)
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_META_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = (codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE)
# Charsets that browsers decode as a superset, keyed by Python codec name.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
}
_GZIP_OR_ZLIB = 32 + zlib.MAX_WBITS
_BARE_DEFLATE = -zlib.MAX_WBITS


def decode_body(
    body: bytes, encodings: str | None, content_type: str | None, max_bytes: int
) -> str | None:
    """Undo the transfer and content ``encodings`` in reverse order, then decode to text.

    The charset comes from a UTF-16 byte order mark, the content type or a meta element, falling
    back to UTF-8. Undecodable bytes become U+FFFD. Return None for an encoding other than chunked,
    gzip, deflate or identity, or if the body is corrupt, truncated or decompresses to more than
    ``max_bytes``.
    """
    try:
        for encoding in reversed(re.findall(r"[^,\s]+", (encodings or "").lower())):
            if encoding == "chunked":
                body = _decode_chunked(body)
            elif encoding in ("gzip", "x-gzip", "deflate"):
                body = _inflate(body, max_bytes)
            elif encoding != "identity":
                return None
    except (ValueError, zlib.error):
        return None
    return _decode_charset(body, content_type or "")


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE_PATTERN.match(body, position):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + chunk_size
        chunks.append(body[chunk_header.end() : position])
    if chunks:
        raise ValueError("the last chunk is missing")
    # Some crawlers store the de-chunked body but keep the original Transfer-Encoding header.
    return body


def _inflate(body: bytes, max_bytes: int) -> bytes:
    def decompress(wbits: int) -> bytes:
        decompressor = zlib.decompressobj(wbits)
        content = decompressor.decompress(body, max_bytes + 1)
        if not decompressor.eof or len(content) > max_bytes:
            raise ValueError("the body is cut off or too large")
        return content

    try:
        return decompress(_GZIP_OR_ZLIB)
    except zlib.error:
        return decompress(_BARE_DEFLATE)


def _decode_charset(body: bytes, content_type: str) -> str:
    if body.startswith(_BYTE_ORDER_MARKS):
        return body.decode("utf-16", "replace")
    head = body[:_META_PRESCAN_BYTES].decode("latin-1")
    for pattern, source in (
        (_CHARSET_PATTERN, content_type),
        (f"<meta[^>]*?{_CHARSET_PATTERN}", head),
    ):
        if charset_match := re.search(pattern, source, re.IGNORECASE | re.ASCII):
            try:
                codec_name = codecs.lookup(charset_match[1]).name
                text = body.decode(
                    _CHARSET_SUPERSETS.get(codec_name, codec_name), "replace"
                )
                # Codecs such as UTF-7 can produce lone surrogates, which Spark strings cannot hold.
                return text.encode().decode()
            except (LookupError, UnicodeError):
                continue
    return body.decode(errors="replace")
