"""MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch is a bitmap in which each MinHash value flips one bit. Values shared by two documents
cancel in the XOR of their sketches, so its few set bits measure only their difference. For similar
documents, 128 bytes are then about as precise as the full signature. See Mitzenmacher, Pagh and
Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).
"""

import numpy as np

from afterbell.llm.near_duplicates.shingles import ShingleSets, splitmix64

NUM_PERMUTATIONS = 384
SKETCH_BITS = 1024

_SEEDS = splitmix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
_MULTIPLIERS = (_SEEDS >> 32).astype(np.uint32) | 1


def compute_minhashes(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute one row of MinHash values per set.

    Equal values represent the same minimum under the same permutation.
    """
    values = (shingle_sets.hashes >> 32).astype(np.uint32)
    is_nonempty = shingle_sets.sizes > 0
    starts = shingle_sets.offsets[:-1][is_nonempty]
    permuted = np.empty_like(values)
    minima = np.empty((NUM_PERMUTATIONS, len(starts)), np.uint32)
    for multiplier, row in zip(_MULTIPLIERS, minima, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    minhashes = np.zeros((len(is_nonempty), NUM_PERMUTATIONS), np.uint64)
    minhashes[is_nonempty] = splitmix64(minima.T + _SEEDS)
    return minhashes


def choose_lsh_params(similarity: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the number of LSH bands and their width.

    Chooses the widest bands that miss a pair with this ``similarity`` with probability at most
    ``max_miss_rate``.
    """
    for band_width in range(NUM_PERMUTATIONS, 0, -1):
        for num_bands in range(1, NUM_PERMUTATIONS // band_width + 1):
            if (1 - similarity**band_width) ** num_bands <= max_miss_rate:
                return num_bands, band_width
    raise ValueError(
        f"{NUM_PERMUTATIONS} samples cannot find a similarity of {similarity} reliably"
    )


def compute_band_keys(
    minhashes: np.ndarray, num_bands: int, band_width: int
) -> np.ndarray:
    """Compute one key per set and band. Keys match when all MinHash values in the band match."""
    return (
        minhashes[:, : num_bands * band_width]
        .reshape(-1, num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Compute one packed bitmap per set. Each bit is the parity of the values mapped to it."""
    bit_indices = (minhashes % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(minhashes)
    )[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(minhashes)
    )
    return np.packbits(flip_counts & 1).reshape(-1, SKETCH_BITS // 8)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two arrays of sketches."""
    return np.bitwise_count(left ^ right).sum(axis=1)


def max_hamming_distance(similarity: float, max_miss_rate: float) -> int:
    """Return the Hamming distance cutoff for sketches of pairs with this ``similarity``.

    Such a pair exceeds the cutoff with probability at most ``max_miss_rate``. Each MinHash value
    differs with probability 1 - similarity, and then flips two random bits of the XOR. The exact
    distribution of the distance is propagated through all permutations.
    """
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * set_bit_fraction, -1) + np.roll(
            pmf * (1 - set_bit_fraction), 1
        )

    pmf = (set_bit_fraction == 0).astype(float)
    for _ in range(NUM_PERMUTATIONS):
        pmf = similarity * pmf + (1 - similarity) * flip_random_bit(
            flip_random_bit(pmf)
        )
    return int(np.searchsorted(pmf.cumsum(), 1 - max_miss_rate))
