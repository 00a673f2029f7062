"""Store records as gzip members that declare their own length, so a reader can skip one without decompressing it.

The length is stored in the ``sl`` (skip lengths) extra field. Readers that don't support it see an ordinary gzip file.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator

from tillscope.llm.warc.records import (
    CorruptArchiveError,
    HeaderPredicate,
    Record,
    read_headers,
    read_record,
    read_records,
)

# A gzip header with no timestamp, whose only extra field is the eight-byte "sl".
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR_FORMAT = "<II"
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + struct.calcsize(_UINT32_PAIR_FORMAT)
_COMPRESSION_LEVEL = 3


def compress_member(record: bytes) -> bytes:
    """Compress one record into a gzip member."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    )
    return (
        _GZIP_HEADER_PREFIX
        + struct.pack(_UINT32_PAIR_FORMAT, _GZIP_HEADER_BYTES + len(body), len(record))
        + body
    )


def read_compressed(
    file: io.BufferedIOBase, wanted: HeaderPredicate, with_content: bool
) -> Iterator[Record]:
    """Read a gzip file like :func:`read_records`. Once a member has no length field, the rest is fully decompressed."""
    while len(
        gzip_header := file.read(_GZIP_HEADER_BYTES)
    ) == _GZIP_HEADER_BYTES and gzip_header.startswith(_GZIP_HEADER_PREFIX):
        size, _ = struct.unpack_from(
            _UINT32_PAIR_FORMAT, gzip_header, len(_GZIP_HEADER_PREFIX)
        )
        if (
            len(member := gzip_header + file.read(max(size - _GZIP_HEADER_BYTES, 0)))
            != size
        ):
            raise CorruptArchiveError(
                "A gzip member doesn't have the length that it states"
            )
        with gzip.GzipFile(fileobj=io.BytesIO(member)) as stream:
            if (headers := read_headers(stream)) and wanted(headers):
                record = (
                    read_record(stream, headers) if with_content else Record(headers)
                )
                # Reading to the end makes gzip verify the checksum.
                if with_content and stream.read().strip():
                    raise CorruptArchiveError(
                        "A gzip member that states its length holds more than one record"
                    )
                yield record
    file.seek(-len(gzip_header), io.SEEK_CUR)
    yield from read_records(gzip.GzipFile(fileobj=file), wanted, with_content)
