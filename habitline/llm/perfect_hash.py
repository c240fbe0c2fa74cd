"""A minimal perfect hash function over digests, built from a cascade of bit arrays."""

from dataclasses import dataclass

import numpy as np

# Bits per key at each level. With two, about 60% of the keys are placed without a collision.
_LOAD = 2
# Only duplicate keys still collide after this many levels.
_MAX_LEVELS = 100
# The odd multiplier of the SplitMix64 generator's first mixing step.
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1`` using about 3.3 bits per key.

    Keys are the rows of a matrix of 64-bit words. At each level, a key with no collision sets the
    bit at its position, and colliding keys fall through to the next level. A key's slot is the rank
    of its bit, i.e. the number of set bits before it. Unknown keys map to an arbitrary slot or to
    none, so callers must compare keys to rule out false positives.
    """

    level_sizes: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function for the given distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = _LOAD * len(keys)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.empty(0, bool), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if the key is definitely not in the original key set."""
        ranks = np.cumsum(self.bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_to_slots(keys[pending], level, size)
            is_set = self.bits[positions]
            slots[pending[is_set]] = ranks[positions[is_set]]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in (*keys.T, np.uint64(0)):
        hashes = (hashes ^ word) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes % np.uint64(size)).astype(np.int64)
