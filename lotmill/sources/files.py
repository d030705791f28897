"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import json
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lotmill.errors import MissingInputError

_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that writes a `_SUCCESS` marker, even if the cluster disables markers."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


class Location:
    """A file or directory, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def require(self, description: str) -> "Location":
        """Return this location if it exists, otherwise raise a `MissingInputError` describing the expected input."""
        if not self.exists():
            raise MissingInputError(f"{description} not found at {self.path}")
        return self

    def child_names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        ]

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._hadoop_path).depth()

    def hidden_entries(self) -> list[str]:
        """Recursively list the files and directories that Spark's readers skip because of a leading `_` or `.`.

        `_SUCCESS` markers and checksum files are excluded.
        """
        root_path = self._hadoop_path
        hidden_paths, level_glob = (
            [root_path]
            if self.is_file() and root_path.getName().startswith(("_", "."))
            else []
        ), self
        while len(self._file_system.globStatus((level_glob / "*")._hadoop_path) or ()):
            hidden_paths += [
                status.getPath()
                for status in self._file_system.globStatus(
                    (level_glob / "[_.]*")._hadoop_path
                )
            ]
            level_glob = level_glob / "[^_.]*"
        return sorted(
            path.toString()
            for path in hidden_paths
            if not _MARKER_FILE_PATTERN.fullmatch(path.getName())
        )

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def write_bytes(self, content: bytes | Iterable[bytes]) -> None:
        """Write a file from bytes or an iterable of byte chunks."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            for chunk in (
                [content] if isinstance(content, bytes | bytearray) else content
            ):
                stream.write(chunk)
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_bytes(
            json.dumps(document, indent=2, ensure_ascii=False, default=str).encode()
        )

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def make_temporary_folder(self) -> "Location":
        """Create this directory, which must not already exist, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
        return self
