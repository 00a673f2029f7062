"""Decode record payloads: first the HTTP transfer and content encodings, then the charset."""

import codecs
import io
import re
import zlib
from contextlib import suppress

from tillscope.llm.warc.records import Record

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode using a superset encoding.
_ENCODING_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
}
# HTML requires a page to declare its charset within this many bytes.
_CHARSET_SNIFF_BYTES = 1024


def decoded_body(record: Record, max_bytes: int) -> bytes | None:
    """Return the payload with its chunked, gzip and deflate encodings removed.

    Server responses are untrusted, so this returns None if an encoding is unsupported or malformed, or if the
    decompressed size would exceed ``max_bytes``.
    """
    headers = record.http_headers or {}
    body = record.payload
    encodings = ",".join(
        headers.get(name, "") for name in ("content-encoding", "transfer-encoding")
    )
    for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
        if not body:
            break
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = _decompress(body, max_bytes)
        elif encoding != "identity":
            return None
    return body


def decoded_text(record: Record, max_bytes: int) -> str | None:
    """Decode the body as text using its byte order mark, content type or in-page charset, falling back to UTF-8.

    Bytes that are invalid in the charset become the replacement character.
    """
    if (body := decoded_body(record, max_bytes)) is None:
        return None
    content_type = (record.http_headers or record.headers).get("content-type", "")
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in (
        *bom_charsets,
        *_CHARSET.findall(
            f"{content_type} {body[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
        ),
    ):
        with suppress(LookupError, UnicodeError):
            text = body.decode(
                _ENCODING_OVERRIDES.get(codecs.lookup(charset).name, charset), "replace"
            )
            # Round-trip to reject lone surrogates, which a few codecs produce and a string column can't hold.
            return text.encode().decode()
    return body.decode(errors="replace")


def _decode_chunked(body: bytes) -> bytes | None:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.match(rb"[0-9A-Fa-f]{1,15}\b", stream.readline()):
        if not (size := int(size_match[0], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if not stream.readline().isspace():
            break
    return None


def _decompress(body: bytes, max_bytes: int) -> bytes | None:
    """Decompress as gzip or zlib, falling back to raw deflate, because servers mislabel the three formats."""
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(window_bits)
            decompressed = decompressor.decompress(body, max_bytes + 1)
            is_complete = decompressor.eof and not decompressor.unused_data.strip(
                b"\0\r\n"
            )
            return (
                decompressed if is_complete and len(decompressed) <= max_bytes else None
            )
    return None
