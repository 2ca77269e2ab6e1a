"""Sets of word shingles as sorted 64-bit hashes, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
RANDOM = np.random.default_rng(20_240_601)
#: A number for each byte, the same for both cases of ASCII letters.
BYTES = RANDOM.integers(1, 2**63, 256, np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
PLACES = RANDOM.integers(1, 2**63, SHINGLE, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts that lie one after the other in ``data``, and the number
    of words in front of each text and of them all."""
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    first[cuts] = inside[cuts]
    before = np.concatenate([[0], np.cumsum(first)])[offsets]
    if not before[-1]:
        return np.zeros(0, np.uint64), before
    number = np.cumsum(first)[inside] - 1
    starts = np.flatnonzero(first[inside])
    place = np.arange(len(number)) - starts[number]
    powers = np.multiply.accumulate(np.full(place.max() + 1, BASE))
    return mix(np.add.reduceat(BYTES[data[inside]] * powers[place], starts)), before


def shingle_sets(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending.  A text of fewer words than a shingle
    is one itself; null texts and texts without words have none."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    words, before = word_hashes(data, offsets - offsets[0])
    count = max(len(words) - SHINGLE + 1, 0)
    runs = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        runs += words[i:i + count] * PLACES[i]
    runs = mix(runs)
    for start, end in zip(before[:-1], before[1:]):
        if end - start >= SHINGLE:
            yield np.unique(runs[start:end - SHINGLE + 1])
        elif end > start:
            yield mix((words[start:end] * PLACES[:end - start]).sum(keepdims=True) + np.uint64(end - start))
        else:
            yield runs[:0]


def digest(found: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that stand for a set."""
    return tuple(int(mix(found + BYTES[i]).sum(dtype=np.uint64).view(np.int64)) for i in range(2))
