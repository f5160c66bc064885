"""Split texts at guaranteed token boundaries, so a task encodes each distinct chunk only once."""

import string
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterbell.llm.batches import pack_binary, unpack_binary
from afterbell.llm.tokens.vocabulary import Vocabulary

# Non-ASCII whitespace code points. A run of whitespace must not be split.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_CUT_BETWEEN, _ENDS_WIDE_SPACE = 1, 2
_MEMO_BYTES = 2**24


def _byte_pair_classes(vocabulary: Vocabulary) -> np.ndarray:
    """Build a lookup table of byte pairs that allow a split between them or forbid one after."""
    classes = np.zeros((256, 256), np.uint8)
    if vocabulary.splits_locally:
        spaces, letters, punctuation = (
            list(characters.encode())
            for characters in (
                string.whitespace,
                string.ascii_letters,
                string.punctuation,
            )
        )
        classes[ord("!") :, spaces] = _CUT_BETWEEN
        classes[np.ix_(letters, punctuation)] = _CUT_BETWEEN
        for special_token in vocabulary.special_ids:
            for byte_pair in pairwise(special_token.encode()):
                classes[byte_pair] = 0
        for space in _UNICODE_SPACES:
            classes[tuple(chr(space).encode()[-2:])] = _ENDS_WIDE_SPACE
    return classes.ravel()


class ChunkMapper:
    """Applies an expensive function to text chunks, keeping the results in a bounded cache."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        compute: Callable[[list[str]], Sequence],
        kind: pa.DataType,
    ) -> None:
        self._pair_classes = _byte_pair_classes(vocabulary)
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._known = pa.array([], kind)

    def joined(self, texts: pa.Array) -> pa.Array:
        """Concatenate the binary results of each text's chunks."""
        results, chunk_offsets = self._answers(texts)
        data, offsets = unpack_binary(results)
        return pack_binary(data, offsets[chunk_offsets])

    def summed(self, texts: pa.Array) -> np.ndarray:
        """Sum the integer results of each text's chunks."""
        results, chunk_offsets = self._answers(texts)
        return np.diff(
            np.cumulative_sum(results.to_numpy(), include_initial=True)[chunk_offsets]
        )

    def _answers(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        chunks, chunk_offsets = self._cut(texts)
        dict_encoded = chunks.dictionary_encode()
        return (
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices),
            chunk_offsets,
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = unpack_binary(texts)
        classes = self._pair_classes.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes == _CUT_BETWEEN
        is_boundary[2:] &= classes != _ENDS_WIDE_SPACE
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up or compute results for distinct chunks. Arrow arrays keep the cache compact."""
        # Hashing the chunks and probing with the cache builds a far smaller table than the reverse.
        chunk_indices = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null()] = np.flatnonzero(
            chunk_indices.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        computed = self._compute(misses.to_numpy(zero_copy_only=False).tolist())
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._known = pa.concat_arrays(
            [self._known, pa.array(computed, self._known.type)]
        )
        results = self._known.take(cache_indices)
        while (
            len(self._chunks) and self._chunks.nbytes + self._known.nbytes > _MEMO_BYTES
        ):
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            n_retained = len(self._chunks) // 2
            self._chunks, self._known = (
                self._chunks[:n_retained],
                self._known[:n_retained],
            )
        return results
