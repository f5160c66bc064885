"""Direct file I/O from Spark tasks, for formats that Spark has no writer for."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark import TaskContext

_BUFFER_BYTES = 2**20


def get_partition_id() -> int:
    """Return the partition ID of the current task."""
    return TaskContext.get().partitionId()


def partition_file_name(suffix: str) -> str:
    """Return the current task's output file name, which is stable across task attempts."""
    return f"part-{get_partition_id():06d}{suffix}"


@contextmanager
def published(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write a file atomically by renaming a temporary file on success.

    A failed attempt leaves only a hidden temporary file, and a retry overwrites the output with the
    same rows, so readers never see duplicates.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    tmp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(tmp_path, f"{folder}/{name}")


def open_input(uri: str) -> io.BufferedReader:
    """Open a file for buffered, seekable reading."""
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path, mapping ``s3a`` to Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
