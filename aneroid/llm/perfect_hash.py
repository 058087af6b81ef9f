"""A minimal perfect hash function over pairs of 64-bit integers.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Each level is a bit array in which collision-free keys set their bit; colliding keys move to the
next level. A key's slot is the number of set bits before its own. A lookup visits 1.6 levels on
average, regardless of the number of keys.
"""

from typing import NamedTuple

import numpy as np

from aneroid.llm.words import sizes_to_offsets, mix64

_BITS_PER_KEY = 2
_FINGERPRINT_SALT = 2**32


def _hash(keys: np.ndarray, salt: int) -> np.ndarray:
    first, second = keys.astype(np.int64).view(np.uint64).T
    return mix64(mix64(first + mix64(np.array([salt + 1], np.uint64))) + second)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the fingerprint to store in each key's slot, to reject unknown keys that map to it."""
    return _hash(keys, _FINGERPRINT_SALT)


class PerfectHash(NamedTuple):
    """Level bits packed into 64-bit words, set-bit counts before each word, and level offsets."""

    bits: np.ndarray
    ranks: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash function mapping the ``n`` distinct rows of ``keys`` onto 0 to ``n - 1``."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = (_hash(keys, len(levels)) % size).view(np.int64)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        flags = np.concatenate([np.zeros(0, bool), *levels])
        bits = np.packbits(flags, bitorder="little").view("<u8")
        return cls(
            bits,
            sizes_to_offsets(np.bitwise_count(bits)),
            sizes_to_offsets(list(map(len, levels))),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, size in enumerate(np.diff(self.levels).tolist()):
            positions = self.levels[level] + (_hash(keys[pending], level) % size).view(
                np.int64
            )
            word = self.bits[positions // 64]
            bit_mask = np.uint64(1) << (positions % 64).view(np.uint64)
            is_set = (word & bit_mask) > 0
            rank = self.ranks[positions // 64] + np.bitwise_count(word & (bit_mask - 1))
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots
