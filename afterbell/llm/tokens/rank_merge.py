"""Vectorized BPE over a batch of words, using ragged array operations."""

from collections.abc import Sequence

import numpy as np

from afterbell.llm.batches import lengths_to_offsets, run_start_mask
from afterbell.llm.tokens.vocabulary import Vocabulary


class RankMerger:
    """Counts the BPE tokens in byte-level words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        left, right, self._merged = (
            np.array(vocabulary.merges, np.int32).reshape(-1, 3).T
        )
        self._size, self._no_rank = vocabulary.size, len(self._merged)
        # A sentinel larger than every key keeps unmatched binary searches in bounds.
        keys = np.append(self._key(left, right), self._size**2)
        self._rank_of_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._rank_of_key]

        alphabet = [token for token in vocabulary.ids if len(token) == 1]
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for symbol in alphabet:
            self._inner[ord(symbol)] = vocabulary.ids[symbol]
            self._final[ord(symbol)] = vocabulary.ids[symbol + vocabulary.word_end]

    def count(self, words: Sequence[str]) -> np.ndarray:
        """Return the token count of each non-empty word after applying all merges.

        Each pass merges all occurrences of the lowest-ranked pair in each word. Words with no
        mergeable pair are dropped from the arrays. ``ranks[i]`` is the merge rank of symbols ``i``
        and ``i + 1``.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)

        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            sizes = np.diff(starts, append=len(symbols))
            lengths[word_ids[starts]] = sizes
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            keep_mask = min_ranks != self._no_rank
            to_merge = _leftmost_non_overlapping(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )

            symbols[to_merge] = self._merged[ranks[to_merge]]
            keep_mask[to_merge + 1] = False
            stale_mask = np.zeros(len(symbols), bool)
            stale_mask[to_merge] = stale_mask[to_merge - 1] = True
            symbols = symbols[keep_mask]
            word_ids = word_ids[keep_mask]
            ranks = ranks[keep_mask]
            stale_indices = np.flatnonzero(stale_mask[keep_mask])
            ranks[stale_indices] = self._ranks_at(stale_indices, symbols, word_ids)
        return lengths

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _ranks_at(
        self, left: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = self._key(symbols[left], symbols[right])
        pos = np.searchsorted(self._keys, keys)
        is_pair = (
            (self._keys[pos] == keys)
            & (right > left)
            & (word_ids[right] == word_ids[left])
        )
        return np.where(is_pair, self._rank_of_key[pos], self._no_rank)


def _leftmost_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in 'aaaa'), starting at the first."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]
