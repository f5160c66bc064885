"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _relative_path(file_status: JavaObject, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(str(file_status.getPath()).split("/")[-depth:])


class Folder:
    """A directory on local disk, HDFS or an object store. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves identically on every node."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def create(self) -> None:
        """Create the directory; raise ``FileExistsError`` if it exists and is not empty."""
        if self.last("*") is not None:
            raise FileExistsError(self.path)
        self._system.mkdirs(self._hadoop_path(self.path))

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._system.isDirectory(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._system.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching ``pattern``, which may span subdirectories."""
        return [
            _relative_path(file_status, pattern)
            for file_status in self._matches(pattern)
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last :meth:`glob` match, if any, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return _relative_path(matches[len(matches) - 1], pattern) if matches else None

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._system.globStatus(self._hadoop_path(self / pattern)) or []

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing content."""
        stream = self._system.create(self._hadoop_path(self / name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; raise ``FileExistsError`` instead of overwriting."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(source, target):
            raise FileExistsError(self / new_name)

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically via a rename; raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.move(temp_name, name)
