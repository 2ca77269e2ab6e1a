"""Exact similarity join of sets with two signature trees.

Each set has a bitmap of hashed elements.  A tree's leaves hold a few similar sets; a node
holds the combined bitmap and the smallest and largest size of all sets below it.  Two nodes
have at most as many elements in common as their bitmaps have bits, and those that shared a
bit within one set.  Where that is too few for any pair of sizes below them, the whole pair
of nodes is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

LEAF = 8
FANOUT = 4


def similar(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether ``common`` elements make sets of these sizes similar enough."""
    return 100 * common >= percent * (a + b - common)


class Groups:
    """Members that are known to be connected."""

    def __init__(self, size: int) -> None:
        self.above = list(range(size))

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.above[b] = a


class SignatureTree:
    """Levels of nodes over the sets in ``order``, leaves first."""

    def __init__(self, maps: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> None:
        self.leaves = [order[i:i + LEAF] for i in range(0, len(order), LEAF)]
        shared = sizes - np.bitwise_count(maps).sum(1)
        level = [
            np.array([np.bitwise_or.reduce(maps[m]) for m in self.leaves]),
            *(np.array([f(v[m]) for m in self.leaves]) for f, v in ((np.min, sizes), (np.max, sizes), (np.max, shared))),
        ]
        self.levels = [level]
        while len(level[0]) > 1:
            cuts = np.arange(0, len(level[0]), FANOUT)
            level = [f.reduceat(v, cuts, axis=0) for f, v in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level)]
            self.levels.append(level)

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves that may hold similar sets, each pair once, by traversing the tree
        against itself."""
        a = b = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            maps, least, most, shared = self.levels[depth]
            if depth < len(self.levels) - 1:
                steps = np.arange(FANOUT)
                a, b = (x.ravel() for x in np.broadcast_arrays(
                    (a[:, None] * FANOUT + steps)[:, :, None], (b[:, None] * FANOUT + steps)[:, None, :]))
                inside = (a <= b) & (b < len(maps))
                a, b = a[inside], b[inside]
            keep = np.zeros(len(a), bool)
            for i in range(0, len(a), 4096):
                x, y = a[i:i + 4096], b[i:i + 4096]
                bits = np.bitwise_count(maps[x] & maps[y]).sum(1, dtype=np.int64)
                common = np.minimum(np.minimum(most[x], most[y]), bits + np.minimum(shared[x], shared[y]))
                # No pair is more similar than the smallest sizes that hold so many common elements.
                keep[i:i + 4096] = similar(common, np.maximum(least[x], common), np.maximum(least[y], common), percent)
            a, b = a[keep], b[keep]
        # Leaves that are close in order come first: their sets are often connected at once.
        for i in np.argsort(b - a, kind="stable"):
            yield self.leaves[a[i]], self.leaves[b[i]]


def bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One bit for each element's hash, in rows so sparse that a leaf's bitmap still is."""
    bits = 1 << int(8 * LEAF * np.median([len(s) for s in sets])).bit_length()
    bits = min(max(bits, 512), 1 << 16)
    maps = np.zeros((len(sets), bits), bool)
    for row, found in zip(maps, sets):
        row[found & np.uint64(bits - 1)] = True
    return np.packbits(maps, axis=1).view(np.uint64)


def linked_groups(sets: Sequence[np.ndarray], percent: int) -> list[int]:
    """For each set (ascending and distinct elements) the first one that chains of similar
    sets connect it to.  Pairs already connected aren't compared."""
    groups = Groups(len(sets))
    if len(sets) > 1:
        sizes = np.array([len(s) for s in sets])
        maps = bitmaps(sets)
        order = np.lexsort((sizes, [s[0] for s in sets]))
        for left, right in SignatureTree(maps, sizes, order).pairs(percent):
            for a in left:
                others = [b for b in right if groups.root(a) != groups.root(b)]
                if not others:
                    continue
                shared = sizes[a] - np.bitwise_count(maps[a]).sum(dtype=np.int64)
                most = np.bitwise_count(maps[others] & maps[a]).sum(1, dtype=np.int64) + shared
                most = np.minimum(most, np.minimum(sizes[others], sizes[a]))
                for b in np.array(others)[similar(most, sizes[others], sizes[a], percent)]:
                    if groups.root(a) != groups.root(b):
                        both = np.concatenate([sets[a], sets[b]])
                        both.sort()
                        if similar(int((both[1:] == both[:-1]).sum()), sizes[a], sizes[b], percent):
                            groups.join(a, b)
    return [groups.root(i) for i in range(len(sets))]
