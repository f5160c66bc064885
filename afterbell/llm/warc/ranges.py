"""Read an arbitrary byte range of a compressed archive without an index of record offsets.

A record belongs to the range in which its gzip member starts, so reading the last record may
continue past the end of the range.
"""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

from afterbell.llm.warc import records
from afterbell.llm.warc.records import CorruptArchiveError, Record

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**13
# A payload may itself be an archive, and deflate stores incompressible data verbatim. A stored
# block holds at most this many bytes, so a longer run of valid members cannot be inside a payload.
_MAX_STORED_BLOCK_BYTES = 65_535


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[tuple[int, Record]]:
    """Yield (offset, record) for each record that starts in the byte range ``[start, end)``.

    Raises ``CorruptArchiveError`` on corrupt data. Also validates the first records of the next
    range, whose reader would otherwise silently skip a corrupt section.
    """
    end = min(end, file_size)
    boundaries = (
        pos
        for pos in _find_magic_offsets(file, start, end)
        if _is_record_boundary(file, file_size, pos)
    )
    offset = next(boundaries, None) if start else 0
    if offset is None:
        return
    while offset < end:
        record, next_offset = _read_gzip_member(file, offset)
        yield offset, record
        offset = next_offset
    if not _is_record_boundary(file, file_size, offset):
        raise CorruptArchiveError(f"the records after offset {offset} are damaged")


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        index = -1
        while (index := chunk.find(_GZIP_MAGIC, index + 1)) >= 0:
            yield chunk_start + index


def _is_record_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, file_size)
    try:
        while offset < lookahead_end:
            _, offset = _read_gzip_member(file, offset)
    except CorruptArchiveError:
        return False
    return True


def _read_gzip_member(file: BinaryIO, offset: int) -> tuple[Record, int]:
    """Return the record in the gzip member at ``offset`` and the offset of the next member."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(f"no gzip member at offset {offset}") from error
        if not compressed or not records.WARC_MAGIC.startswith(
            content[: len(records.WARC_MAGIC)]
        ):
            raise CorruptArchiveError(f"no whole WARC record at offset {offset}")
    return records.from_bytes(bytes(content)), file.tell() - len(
        decompressor.unused_data
    )
