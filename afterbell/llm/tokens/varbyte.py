"""Variable-byte codec that stores unsigned 32-bit integers in one to four bytes each.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each control byte stores the byte
lengths of four integers, minus one, starting from the low bits. Data bytes are little-endian.
Lengths are stored separately from the data, so decoding can be vectorized with lookup tables.
"""

import numpy as np

from afterbell.llm.batches import lengths_to_offsets

GROUP_SIZE = 4
_SHIFTS = np.arange(0, 2 * GROUP_SIZE, 2, dtype=np.uint8)

_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_OFFSETS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_BYTES_IN_USE = _MASKS.view(np.uint8) != 0


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % GROUP_SIZE)).reshape(
        -1, GROUP_SIZE
    )
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, lane] << shift for lane, shift in enumerate(_SHIFTS))
    byte_mask = _BYTES_IN_USE.take(control, axis=0).ravel()
    return control.tobytes(), groups.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` integers."""
    codes = np.frombuffer(control, np.uint8)
    starts = lengths_to_offsets(_GROUP_BYTES[codes])[:-1, None] + _OFFSETS.take(
        codes, axis=0
    )
    unaligned_words = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return (unaligned_words[starts] & _MASKS.take(codes, axis=0)).ravel()[:count]
