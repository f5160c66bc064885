"""Encode text to token IDs and decode it back, without a shuffle.

Each document's IDs are packed into one binary value of little-endian unsigned 32-bit integers.
Spark can hash, measure and store it directly, and ``numpy.frombuffer(ids, ID_TYPE)`` unpacks it.
"""

import struct
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from afterbell.llm.batches import (
    Batches,
    slice_batches,
    lengths_to_offsets,
    unpack_binary,
)
from afterbell.llm.expressions import select_id_and_text
from afterbell.llm.tokens.chunks import ChunkMapper
from afterbell.llm.tokens.prefix_trie import TrieEncoder
from afterbell.llm.tokens.vocabulary import PreTokenizer, Vocabulary

ID_TYPE = "<u4"
ID_BYTES = 4
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_chunks(
    split: PreTokenizer, encoder: TrieEncoder, chunks: list[str]
) -> list[bytes]:
    pieces_by_chunk = [split(chunk) for chunk in chunks]
    distinct_pieces = {piece for pieces in pieces_by_chunk for piece in pieces}
    words = {piece for piece in distinct_pieces if isinstance(piece, str)}
    packed_ids = {word: _pack_ids(ids) for word, ids in encoder.encode(words)}
    packed_ids |= {
        special_id: _pack_ids([special_id]) for special_id in distinct_pieces - words
    }
    return [
        b"".join([packed_ids[piece] for piece in pieces]) for pieces in pieces_by_chunk
    ]


def _encode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    encode_fn = partial(
        _encode_chunks, vocabulary.pre_tokenizer(), TrieEncoder(vocabulary)
    )
    mapper = ChunkMapper(vocabulary, encode_fn, pa.binary())
    for batch in slice_batches(batches, "text"):
        ids = mapper.joined(batch["text"])
        n_tokens = pc.divide(pc.binary_length(ids).cast(pa.int64()), ID_BYTES)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
        )


def _decode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    id_to_token = pa.array([*vocabulary.spellings(), None], pa.string())
    decoder = vocabulary.decoder and vocabulary.library().decoder
    for batch in slice_batches(batches, "ids"):
        ids, offsets = unpack_binary(batch["ids"], ID_TYPE)
        tokens = id_to_token.take(ids.clip(max=vocabulary.size))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if decoder:
            token_lists = (
                tokens[start:end].to_pylist() for start, end in pairwise(offsets)
            )
            texts = pa.array(map(decoder.decode, token_lists), pa.string())
        else:
            texts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), " ")
        yield batch.append_column("text", texts)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id``, ``n_tokens`` and packed ``ids``.

    The IDs match the tokenizers library with no special tokens added. A special token that appears
    literally in the text is encoded as its ID. Null and empty texts produce no tokens. Every input
    row produces one output row, including duplicates and rows with a null ``doc_id``.
    """
    return select_id_and_text(docs).mapInArrow(
        partial(_encode, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` by decoding the packed ``ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces, as in the tokenizers library.
    Unknown IDs are skipped, and null or empty ``ids`` decode to an empty string.
    """
    df = encoded_df.drop("text")
    return df.mapInArrow(
        partial(_decode, vocabulary), f"{df.schema.toDDL()}, text string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    return select_id_and_text(docs).mapInArrow(
        lambda batches: _decode(vocabulary, _encode(vocabulary, batches)),
        f"{_ENCODED_SCHEMA}, text string",
    )
