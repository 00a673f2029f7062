"""Helpers for small metadata files on the same file system as the data."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system, self._path = _resolve_hadoop_path(spark, path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._system.globStatus(self._child(pattern)) or [])

    def is_file(self) -> bool:
        """Return whether the path points to a file instead of a folder."""
        return self._system.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._system.exists(self._child(name))

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by :meth:`create_json`."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. Raise a FileExistsError rather than overwrite an existing file."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another job has already written {self._child(name).toString()}"
            )

    def _child(self, name: str):
        return self._path_class(self._path, name)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    path = f"{parent}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a percent-encoded URI for other libraries. Schemeless paths use the default file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.toUri().getScheme() is None:
        fs, _ = _resolve_hadoop_path(spark, path)
        hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.toUri().toASCIIString()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
