"""A minimal perfect hash: gives each of n known numbers its own place from 0 to n - 1.

The numbers are thrown into a bitmap twice as long as they are many.  Those that fall alone
set their bit; the others are thrown again into the next, smaller bitmap.  A number's place
is how many bits stand before its own, so the bitmaps alone, some bits for each number, hold
the whole function.
"""

from __future__ import annotations

import numpy as np

from clickgraph.llm.shingles import mix

WORD = np.uint64(64)
#: Starts each level's hashing anew.
STEP = np.uint64(0xA0761D6478BD642F)


def thrown(numbers: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the numbers fall in a bitmap of ``size`` bits."""
    return mix(numbers + np.uint64(level + 1) * STEP) % np.uint64(size)


class PerfectHash:
    """``places(numbers)`` for the numbers that it was built from; any other number gets a
    place too, or -1, so callers compare what they keep there."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels, self.before, total = levels, [], 0
        for words in levels:
            ends = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.before.append(total + np.concatenate([[0], ends[:-1]]))
            total += int(ends[-1])

    @classmethod
    def of(cls, numbers: np.ndarray) -> PerfectHash:
        """For distinct unsigned 64-bit numbers."""
        levels, left = [], numbers
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            at = thrown(left, len(levels), size).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at]]
        return cls(levels)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        found, left = np.full(len(numbers), -1), np.arange(len(numbers))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            at = thrown(numbers[left], level, 64 * len(words))
            word, bit = words[at // WORD], np.uint64(1) << at % WORD
            hit = (word & bit) != 0
            found[left[hit]] = before[at[hit] // WORD] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
            left = left[~hit]
        return found
