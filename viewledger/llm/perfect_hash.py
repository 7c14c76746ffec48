"""A minimal perfect hash function over 64-bit keys, using a little over three bits per key.

Each level is a bit array. A key that hashes to a position without a collision sets that bit; colliding keys move to
the next level. A key's slot is its bit's rank, the number of set bits before it. See Limasset, Rizk, Chikhi and
Peterlongo, "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
"""

from typing import Self

import numpy as np

from viewledger.llm.words import GOLDEN_RATIO_64, lengths_to_offsets, mix64

_SLOTS_PER_KEY = 2


def seeded_hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash ``keys`` with an independent function per seed. Non-negative seeds are reserved for the levels."""
    return mix64(mix64(keys) + np.uint64(seed * GOLDEN_RATIO_64 % (1 << 64)))


class PerfectHash:
    """Maps each of the ``n`` keys it was built from to a unique slot in ``[0, n)``, without storing the keys."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self._level_words, self._bits = level_words, bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for ``keys``, which must be distinct."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            num_bits = 64 * (_SLOTS_PER_KEY * len(keys) // 64 + 1)
            positions = (seeded_hashes(keys, len(levels)) % num_bits).astype(np.int64)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of :meth:`to_bytes`."""
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the level count, each level's word count, then the bit arrays."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._bits.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. A key outside the original set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            positions = seeded_hashes(keys[pending], level) % (64 * num_words)
            word_index = (positions >> 6).astype(np.int64) + word_offset
            bit_mask = np.uint64(1) << (positions & 63)
            found = (self._bits[word_index] & bit_mask) != 0
            slots[pending[found]] = (
                self._set_before[word_index]
                + np.bitwise_count(self._bits[word_index] & (bit_mask - 1))
            )[found]
            pending = pending[~found]
            word_offset = word_offset + num_words
        return slots
