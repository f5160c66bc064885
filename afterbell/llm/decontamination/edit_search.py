"""Multi-pattern approximate string matching with a maximum edit distance per passage.

A passage allowing k edits is split into k + 1 seeds, so any match contains at least one exact seed.
An Aho-Corasick automaton finds the seeds. Most hits are false positives, so each is first verified
against a section of a few neighbouring seeds. This filter is lossless: by the same pigeonhole
argument, some section of n seeds has fewer than n edits, and one of its seeds matches exactly
(Navarro and Baeza-Yates, "Very fast and simple approximate string matching", 1999). The remaining
candidates are verified against the full passage.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np

from afterbell.llm.batches import lengths_to_offsets, concat_ranges

Bits = int | np.ndarray

_PIECES_PER_SECTION = 3
_WORD_BITS = 64
# The section filter hashes characters into this many classes. Collisions only add false positives.
_NUM_CHAR_CLASSES = 64
_HITS_PER_BATCH = 2**15


def edit_distances(match_masks: Iterable[Bits], pattern_length: Bits) -> Iterator[Bits]:
    """For each text position, yield the pattern's minimum edit distance to a substring ending there.

    Implements Myers' bit-parallel algorithm (1999). ``match_masks`` has one bitmask per text
    character, marking the pattern positions equal to it. Accepts Python integers for one pattern of
    any length, or uint64 arrays to vectorize over many short patterns.
    """
    last_bit = pattern_length - 1
    all_bits = ((1 << last_bit) - 1) << 1 | 1
    vert_pos = all_bits
    vert_neg = all_bits & 0
    distance = pattern_length
    for mask in match_masks:
        diag_zero = (((mask & vert_pos) + vert_pos) ^ vert_pos) | mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = diag_zero & horiz_pos & all_bits
        yield distance


def _build_position_masks(pattern: Iterable) -> dict:
    masks: dict = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring of ``text``."""
    if pattern in text:
        return 0
    match_masks = map(_build_position_masks(pattern).__getitem__, text)
    return min(edit_distances(match_masks, len(pattern)), default=len(pattern))


def even_split_bounds(length: int, n_parts: int) -> list[int]:
    """Return the boundaries of ``n_parts`` contiguous ranges whose lengths differ by at most one."""
    return [length * part // n_parts for part in range(n_parts + 1)]


class PassageSearch:
    """Finds non-empty passages with at most ``error_rate`` edits per character."""

    def __init__(self, passages: Sequence[str], error_rate: float) -> None:
        self._passages = passages
        self._budgets = [
            math.floor(round(error_rate * len(text), 9)) for text in passages
        ]
        seed_postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        sections, class_masks = [], []
        for passage_idx, (passage, max_edits) in enumerate(
            zip(passages, self._budgets, strict=True)
        ):
            seed_bounds = even_split_bounds(len(passage), max_edits + 1)
            n_sections = math.ceil((max_edits + 1) / _PIECES_PER_SECTION)
            for first, last in pairwise(even_split_bounds(max_edits + 1, n_sections)):
                for start, end in pairwise(seed_bounds[first : last + 1]):
                    seed_postings[passage[start:end]].append(
                        (len(sections), end - seed_bounds[first])
                    )
                # Truncating is safe: a prefix never needs more edits than the full section.
                section = passage[seed_bounds[first] : seed_bounds[last]][:_WORD_BITS]
                sections.append(
                    (passage_idx, seed_bounds[first], len(section), last - first - 1)
                )
                masks = _build_position_masks(
                    ord(symbol) % _NUM_CHAR_CLASSES for symbol in section
                )
                class_masks.append(
                    np.array(
                        [masks[char_class] for char_class in range(_NUM_CHAR_CLASSES)],
                        np.uint64,
                    )
                )

        self._passage_of, self._start, self._length, self._allowance = np.array(
            sections
        ).T
        self._class_bits = np.concatenate(class_masks)
        self._use_counts = np.array(
            [len(postings) for postings in seed_postings.values()]
        )
        self._first_use = lengths_to_offsets(self._use_counts)
        self._section_of, self._piece_end = np.array(
            list(chain(*seed_postings.values()))
        ).T
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_idx, seed in enumerate(seed_postings):
            self._automaton.add_word(seed, seed_idx)
        self._automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, passage index, minimum edit distance)`` once per matching pair."""
        joined_text = "".join(texts)
        text_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        alignments: dict[tuple[int, int], set[int]] = defaultdict(set)
        for seed_ends, sections, section_starts in self._verified_hits(joined_text):
            text_indices = np.searchsorted(text_starts, seed_ends) - 1
            match_starts = (
                section_starts - self._start[sections] - text_starts[text_indices]
            )
            candidates = np.stack(
                [text_indices, self._passage_of[sections], match_starts], axis=1
            )
            for text_idx, passage_idx, match_start in candidates.tolist():
                alignments[text_idx, passage_idx].add(match_start)
        for (text_idx, passage_idx), match_starts in alignments.items():
            edits = self._fewest_edits_near(
                texts[text_idx], passage_idx, sorted(match_starts)
            )
            if edits <= self._budgets[passage_idx]:
                yield text_idx, passage_idx, edits

    def _verified_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of the seed hits that pass the section filter.

        Each batch holds the seed end offsets, the section indices, and the offsets where those
        sections would start if there were no edits.
        """
        char_classes = (
            np.frombuffer(text.encode("utf-32-le"), "<u4") % _NUM_CHAR_CLASSES
        ).astype(np.uint8)
        hits = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        hit_ends, seeds = hits[::2] + 1, hits[1::2]
        candidate_offsets = lengths_to_offsets(self._use_counts[seeds])
        batch_starts = np.searchsorted(
            candidate_offsets, np.arange(0, candidate_offsets[-1], _HITS_PER_BATCH)
        )
        for first, last in pairwise([*batch_starts, len(seeds)]):
            counts = self._use_counts[seeds[first:last]]
            postings = concat_ranges(self._first_use[seeds[first:last]], counts)
            seed_ends = np.repeat(hit_ends[first:last], counts)
            sections = self._section_of[postings]
            section_starts = seed_ends - self._piece_end[postings]
            is_match = self._sections_match(char_classes, sections, section_starts)
            yield seed_ends[is_match], sections[is_match], section_starts[is_match]

    def _sections_match(
        self, char_classes: np.ndarray, sections: np.ndarray, section_starts: np.ndarray
    ) -> np.ndarray:
        lengths = self._length[sections]
        max_edits = self._allowance[sections]
        mask_offsets = sections * _NUM_CHAR_CLASSES
        window_starts = section_starts - max_edits
        match_masks = (
            self._class_bits[
                mask_offsets + char_classes.take(window_starts + step, mode="clip")
            ]
            for step in range((lengths + 2 * max_edits).max(initial=0))
        )
        min_distances = lengths.astype(np.uint64)
        for distances in edit_distances(match_masks, min_distances):
            min_distances = np.minimum(min_distances, distances)
        return min_distances <= max_edits

    def _fewest_edits_near(
        self, text: str, passage_idx: int, match_starts: list[int]
    ) -> int:
        """Return the minimum edit distance near sorted start offsets, merging overlapping windows."""
        passage = self._passages[passage_idx]
        max_edits = self._budgets[passage_idx]
        windows: list[list[int]] = []
        for match_start in match_starts:
            start, end = (
                max(match_start - max_edits, 0),
                match_start + len(passage) + max_edits,
            )
            if windows and start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([start, end])
        return min(
            min_edit_distance(passage, text[start:end]) for start, end in windows
        )
