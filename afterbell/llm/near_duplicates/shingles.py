"""Word shingle sets for a batch of texts, with exact Jaccard comparisons."""

from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from afterbell.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a well-mixing permutation of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], np.bincount(
        text_indices, minlength=len(texts)
    )


class ShingleSets:
    """The distinct shingles of each text, stored as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words has one shingle, and a text without words has none.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        word_hashes, word_counts = _word_hashes(texts)
        # Zero-pad each text so that a short text's only shingle does not run into the next text.
        text_offsets = lengths_to_offsets(word_counts + width)
        padded = np.zeros(text_offsets[-1], np.uint64)
        padded[concat_ranges(text_offsets[:-1], word_counts)] = word_hashes
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        shingle_starts = concat_ranges(text_offsets[:-1], shingle_counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for i in range(width):
            hashes = splitmix64(hashes + padded[shingle_starts + i])

        shingle_offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(shingle_offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = run_start_mask(hashes)
        is_first_occurrence[shingle_offsets[:-1][shingle_counts > 0]] = True
        self.hashes = hashes[is_first_occurrence]
        self.offsets = lengths_to_offsets(is_first_occurrence)[shingle_offsets]
        self.sizes = np.diff(self.offsets)

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit digest of each set, or None for an empty set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end]) if end > start else None
            for start, end in pairwise(self.offsets.tolist())
        ]

    @cached_property
    def _numbers(self) -> np.ndarray:
        return pa.array(self.hashes).dictionary_encode().indices.to_numpy()

    def reach(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each pair of non-empty sets meets the Jaccard similarity ``threshold``.

        Consecutive pairs with the same left set reuse its membership mask.
        """
        intersection = np.zeros(len(left), np.int64)
        in_left_set = np.zeros(len(self.hashes), bool)
        for start, end in pairwise([*np.flatnonzero(run_start_mask(left)), len(left)]):
            left_shingles = self._numbers[
                self.offsets[left[start]] : self.offsets[left[start] + 1]
            ]
            right_rows = right[start:end]
            sizes = self.sizes[right_rows]
            in_left_set[left_shingles] = True
            is_shared = in_left_set[
                self._numbers[concat_ranges(self.offsets[right_rows], sizes)]
            ]
            intersection[start:end] = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            in_left_set[left_shingles] = False
        union = self.sizes[left] + self.sizes[right] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator
