"""Binary file format of a token shard. All integers are little-endian.

    header   "RVB1", rank count (u32), and the token ID of each rank (u32), most frequent first
    block    document, control byte and data byte counts, and a CRC-32 of the body (u32 each)
             per document: ID (i64), non-null ID flag (u8) and token count (u32)
             control bytes, then data bytes, encoding the token ranks

Blocks are stored consecutively until the end of the file. A document never spans blocks.
"""

import struct
import zlib
from collections.abc import Iterator
from io import BufferedReader
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from afterbell.llm.batches import lengths_to_offsets
from afterbell.llm.tokens import varbyte

_MAGIC = b"RVB1"
_HEAD, _BLOCK = "<4sI", "<4I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class Block(NamedTuple):
    """Consecutive documents, stored as a flat array of token IDs with per-document offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class ShardWriter:
    """Writes a header followed by blocks. Every token ID must appear in ``ids_by_rank``."""

    def __init__(self, file: BinaryIO, ids_by_rank: np.ndarray) -> None:
        self._file = file
        self._rank_of = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
        self._rank_of[ids_by_rank] = np.arange(len(ids_by_rank))
        file.write(struct.pack(_HEAD, _MAGIC, len(ids_by_rank)))
        file.write(ids_by_rank.astype("<u4").tobytes())

    def write(self, block: Block) -> None:
        """Append a block."""
        documents = np.empty(len(block.doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = block.doc_ids.fill_null(0)
        documents["has_id"] = block.doc_ids.is_valid()
        documents["n_tokens"] = np.diff(block.offsets)
        control, data = varbyte.encode(self._rank_of.take(block.ids))
        body = documents.tobytes() + control + data
        header = struct.pack(
            _BLOCK, len(documents), len(control), len(data), zlib.crc32(body)
        )
        self._file.write(header + body)


def read_blocks(file: BufferedReader) -> Iterator[Block]:
    """Yield the blocks of a shard, raising ``ValueError`` if the file is corrupt."""
    magic, n_ranks = _read_struct(file, _HEAD)
    if magic != _MAGIC:
        raise ValueError("not a file of token ids")
    ids_by_rank = np.frombuffer(_read_exactly(file, 4 * n_ranks), "<u4")
    while file.peek(1):
        n_docs, *sizes, checksum = _read_struct(file, _BLOCK)
        table, control, data = (
            _read_exactly(file, n) for n in (n_docs * _DOCUMENT_DTYPE.itemsize, *sizes)
        )
        if zlib.crc32(table + control + data) != checksum:
            raise ValueError("a block of token ids fails its checksum")
        documents = np.frombuffer(table, _DOCUMENT_DTYPE)
        offsets = lengths_to_offsets(documents["n_tokens"])
        ids = ids_by_rank.take(varbyte.decode(control, data, offsets[-1]))
        yield Block(
            pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            ids,
            offsets,
        )


def _read_struct(file: BinaryIO, fmt: str) -> tuple:
    return struct.unpack(fmt, _read_exactly(file, struct.calcsize(fmt)))


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise ValueError("a file of token ids is cut off")
    return data
