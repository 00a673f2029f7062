"""Read and write individual WARC records. Headers are parsed before the content block is read."""

import io
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

HeaderPredicate = Callable[[dict[str, str]], bool | None]
_MAX_LINE_BYTES = 1 << 26
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_ESCAPED_LINE_ENDS = str.maketrans({"\r": "%0D", "\n": "%0A"})


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains invalid WARC records."""


@dataclass(frozen=True)
class Record:
    """A WARC record with lowercase header names. HTTP messages are split into status, headers and payload."""

    headers: dict[str, str]
    http_status: int | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None


def read_records(
    stream: BinaryIO, wanted: HeaderPredicate, with_content: bool
) -> Iterator[Record]:
    """Yield the records whose headers match the ``wanted`` predicate.

    Content blocks are skipped unless the record matches and ``with_content`` is true.
    """
    while headers := read_headers(stream):
        is_match = wanted(headers)
        if is_match and with_content:
            yield read_record(stream, headers)
            continue
        stream.seek(int(headers["content-length"]), io.SEEK_CUR)
        _require_record_terminator(stream, headers)
        if is_match:
            yield Record(headers)


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Read the next record's headers, leaving the stream at its content block. Return None at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record starts with {line[:40]!r}")
    headers = _read_fields(stream)
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError(
            f"Record {headers.get('warc-record-id')} has no valid Content-Length"
        )
    return headers


def read_record(stream: BinaryIO, headers: dict[str, str]) -> Record:
    """Read the content block following the just-parsed ``headers`` and return the full record."""
    block = stream.read(int(headers["content-length"]))
    _require_record_terminator(stream, headers)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    if not is_http or not (separator := _END_OF_HEADERS.search(block)):
        return Record(headers, payload=block)
    header_stream = io.BytesIO(block[: separator.start()])
    status = _STATUS_LINE.match(header_stream.readline())
    return Record(
        headers,
        int(status[1]) if status else None,
        _read_fields(header_stream),
        block[separator.end() :],
    )


def encode_record(
    headers: Mapping[str, str],
    payload: bytes,
    http_status: int | None,
    http_headers: Mapping[str, str],
) -> bytes:
    """Serialize a WARC record, wrapping the payload in an HTTP response if ``http_status`` is set."""
    block = (
        payload
        if http_status is None
        else _encode_headers(f"HTTP/1.1 {http_status} ", http_headers) + payload
    )
    return (
        _encode_headers("WARC/1.1", {**headers, "Content-Length": str(len(block))})
        + block
        + b"\r\n\r\n"
    )


def _encode_headers(start_line: str, headers: Mapping[str, str]) -> bytes:
    lines = (
        f"{name}: {value}".translate(_ESCAPED_LINE_ENDS)
        for name, value in headers.items()
        if value is not None
    )
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields, joining folded lines with a space and repeated fields with a comma."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name is not None:
            headers[name] = f"{headers[name]} {line.lstrip()}".strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _require_record_terminator(stream: BinaryIO, headers: dict[str, str]) -> None:
    if stream.readline(2) not in (b"\r\n", b"\n"):
        raise CorruptArchiveError(
            f"Record {headers.get('warc-record-id')} doesn't end after its Content-Length"
        )
