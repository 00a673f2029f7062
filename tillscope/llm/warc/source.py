"""The ``warc`` Spark data source, for WARC files on any filesystem supported by PyArrow.

Read options: ``path`` (a file, or a directory searched recursively for ``.warc`` and ``.warc.gz`` files),
``partitionBytes`` and ``bodyBytes`` (the maximum decompressed payload size for the ``body`` and ``text`` columns).
Write options: ``path``, ``compression`` (``gzip``, with one member per record, or ``none``) and ``fileBytes``.
"""

import gzip
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillscope.llm.warc.bodies import decoded_body, decoded_text
from tillscope.llm.warc.members import compress_member, read_compressed
from tillscope.llm.warc.predicates import (
    HEADER_COLUMNS,
    compile_header_predicate,
    get_header_value,
)
from tillscope.llm.warc.records import (
    CorruptArchiveError,
    Record,
    encode_record,
    read_records,
)

_STRING_MAP_TYPE = MapType(StringType(), StringType())
_CONTENT_COLUMNS = {
    "http_status": IntegerType(),
    "http_headers": _STRING_MAP_TYPE,
    "payload": BinaryType(),
}
_COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, StringType()),
    "content_length": LongType(),
    "headers": _STRING_MAP_TYPE,
    **_CONTENT_COLUMNS,
    "file": StringType(),
}
SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _COLUMNS.items()]
)
# Payloads are decoded only if the requested schema includes one of these extra columns.
FULL_SCHEMA = StructType(
    [*SCHEMA, StructField("body", BinaryType()), StructField("text", StringType())]
)
_DECODERS = {"body": decoded_body, "text": decoded_text}
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_DEFAULT_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096
_BUFFER_BYTES = 1 << 16


class WarcSource(ds.DataSource):
    """Data source with one row per WARC record.

    Pass a narrower schema to prune columns. If it has no content columns, only headers are read.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        size_limits = (
            int(self.options.get(name, _DEFAULT_BYTES))
            for name in ("partitionBytes", "bodyBytes")
        )
        return WarcReader(self.options["path"], schema, *size_limits)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only added to: write them with mode 'append'"
            )
        suffix = _SUFFIXES[self.options.get("compression", "gzip")]
        return WarcWriter(
            self.options["path"],
            suffix,
            int(self.options.get("fileBytes", _DEFAULT_BYTES)),
        )


class WarcReader(ds.DataSourceReader):
    """Reader that bin-packs files into partitions and applies pushed filters to headers before reading content."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        body_bytes: int = _DEFAULT_BYTES,
    ):
        types = {field.name: field.dataType for field in FULL_SCHEMA}
        if invalid_fields := [
            field.simpleString()
            for field in schema
            if types.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"WARC records have no such columns: {', '.join(invalid_fields)}"
            )
        self._path = to_arrow_path(path)
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._decoders = {
            name: decode for name, decode in _DECODERS.items() if name in schema.names
        }
        self._body_bytes, self._tests = body_bytes, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        predicates = [compile_header_predicate(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates, strict=True)
            if not predicate
        ]

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Bin-pack files into partitions, largest first.

        Files are never split because record boundaries can't be located from an arbitrary offset.
        """
        file_groups, group_bytes = [[]], 0
        for file in sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        ):
            if file_groups[-1] and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [ds.InputPartition(group) for group in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for file_path in partition.value:
            for record in self._records(file_path):
                header_values = {
                    column: get_header_value(record.headers, column)
                    for column in HEADER_COLUMNS
                }
                decoded = {
                    name: decode(record, self._body_bytes)
                    for name, decode in self._decoders.items()
                }
                rows.append(
                    {**header_values, **vars(record), **decoded, "file": file_path}
                )
                batch_bytes += sum(
                    len(content)
                    for content in (record.payload, *decoded.values())
                    if content
                )
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, file_path: str) -> Iterator[Record]:
        filesystem, _ = fs.FileSystem.from_uri(self._path)
        with_content = any(
            name in _CONTENT_COLUMNS or name in _DECODERS for name in self._schema.names
        )
        read_archive = read_compressed if file_path.endswith(".gz") else read_records
        with io.BufferedReader(
            filesystem.open_input_file(file_path), _BUFFER_BYTES
        ) as stream:
            try:
                yield from read_archive(stream, self._passes, with_content)
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                raise CorruptArchiveError(f"{file_path}: {exc}") from exc

    def _passes(self, headers: dict[str, str]) -> bool:
        return all(predicate(headers) for predicate in self._tests)


@dataclass
class _StagedFiles(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages output in hidden files and, on commit, renames only those from accepted task attempts.

    The input may contain any subset of the source's columns. A missing type, ID or date defaults to ``resource``,
    a new UUID or the current time, respectively. A null payload is written as empty.
    """

    def __init__(self, path: str, suffix: str, file_bytes: int):
        self._path = to_arrow_path(path)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        records = (self._encode(row) for batch in iterator for row in _rows(batch))
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid.uuid4().hex}{self._suffix}")
            filesystem.create_dir(output_dir)
            with filesystem.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", None, _BUFFER_BYTES
            ) as stream:
                bytes_written = stream.write(
                    self._encode(_build_warcinfo_record(file_names[-1])) + first_record
                )
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return _StagedFiles(file_names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(output_dir)
        file_names = (name for message in messages for name in message.names)
        # Rename in parallel because each move is a separate, slow request on object stores.
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: filesystem.move(
                        f"{output_dir}/.{name}", f"{output_dir}/{name}"
                    ),
                    file_names,
                )
            )

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        for name in (name for message in messages if message for name in message.names):
            with suppress(FileNotFoundError):
                filesystem.delete_file(f"{output_dir}/.{name}")

    def _encode(self, row: dict) -> bytes:
        status = row.get("http_status")
        defaults = {
            "record_type": "resource",
            "record_id": f"<{uuid.uuid4().urn}>",
            "date": self._date,
        }
        defaults["content_type"] = (
            None if status is None else "application/http; msgtype=response"
        )
        extras = {name.lower(): value for name, value in row.get("headers") or ()}
        headers = {}
        for column, name in HEADER_COLUMNS.items():
            fallback = extras.pop(name.lower(), defaults.get(column))
            headers[name] = fallback if row.get(column) is None else row[column]
        record = encode_record(
            headers | extras,
            row.get("payload") or b"",
            status,
            dict(row.get("http_headers") or ()),
        )
        return compress_member(record) if self._suffix.endswith(".gz") else record


def _build_warcinfo_record(file_name: str) -> dict:
    metadata = {"record_type": "warcinfo", "content_type": "application/warc-fields"}
    return {
        **metadata,
        "headers": [("WARC-Filename", file_name)],
        "payload": b"format: WARC File Format 1.1\r\n",
    }


def _rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def to_arrow_path(path: str) -> str:
    """Normalize ``path`` for PyArrow: make local paths absolute and map Hadoop's ``s3a`` and ``s3n`` to ``s3``."""
    return re.sub("^s3[an]:", "s3:", path) if ":/" in path else os.path.abspath(path)


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, base_path = fs.FileSystem.from_uri(path)
    if (path_info := filesystem.get_file_info(base_path)).is_file:
        return [path_info]
    files = (
        file
        for file in filesystem.get_file_info(fs.FileSelector(base_path, recursive=True))
        if file.is_file
    )
    return [
        file
        for file in files
        if file.path.endswith(tuple(_SUFFIXES.values()))
        and file.base_name[0] not in "._"
    ]
