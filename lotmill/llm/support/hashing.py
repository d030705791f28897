"""Vectorised hashing and hash table lookups for NumPy arrays."""

import numpy as np

from lotmill.llm.support import ragged

# SplitMix64 finaliser multipliers and increment.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    offsets = ragged.lengths_to_offsets((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[ragged.parent_indices(offsets)]
    byte_offsets = (ragged.local_indices(offsets) + 1) * 8
    chunks = (
        uint64_view[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += ragged.sums(
        mix(mix(chunks) + byte_offsets.astype(np.uint64)), offsets
    )
    return hashes


class KeyIndex:
    """Open-addressing hash table for batch lookups in a fixed set of distinct, unsigned 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.uint64(0))
        self._bits = max(int(len(keys)).bit_length() + 2, 4)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = self._next_slots(slots[is_collision])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        slots = self._first_slots(keys)
        positions = self._slots[slots]
        pending = np.flatnonzero((positions >= 0) & (self._keys[positions] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next_slots(slots)
            positions[pending] = entries = self._slots[slots]
            is_collision = (entries >= 0) & (self._keys[entries] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return positions

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (((keys ^ (keys >> 29)) * _GOLDEN_RATIO) >> (64 - self._bits)).view(
            np.int64
        )

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
