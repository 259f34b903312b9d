"""A minimal perfect hash using about three bits per key (Limasset et al., SEA 2017)."""

import numpy as np

from tillworks.llm.arrays import mix64, lengths_to_offsets

BITS_PER_UNPLACED_KEY = 2


class PerfectHash:
    """Maps n distinct 128-bit keys, given as rows of two 64-bit integers, one-to-one onto 0 to n - 1.

    Each level is a bit array. A key that hashes to a bit without a collision sets it, and colliding keys move on
    to the next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    def __init__(self, level_sizes: list[int], bits: bytes):
        self.level_sizes, self.bits = level_sizes, bits
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        level_sizes, bits = [], b""
        while len(keys):
            size = 64 * (BITS_PER_UNPLACED_KEY * len(keys) // 64 + 1)
            positions = _hash_to_slots(keys, len(level_sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            level_sizes.append(size)
            bits += np.packbits(is_unique, bitorder="little").tobytes()
            keys = keys[~is_unique[positions]]
        return cls(level_sizes, bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key that was not in the build set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = self._words[word] & mask != 0
            ranks = self._set_before[word] + np.bitwise_count(
                self._words[word] & (mask - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            level_start = level_start + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)
