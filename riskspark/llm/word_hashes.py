"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskspark.llm.arrow_text import flat_bytes

# Letters, digits and every byte of a non-ASCII character belong to words.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: pa.Array, stem_bytes: int = 0) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all lower-cased words, and each text's first word with the end of the last.

    With ``stem_bytes``, hashes of only so many leading bytes of each word follow.
    """
    data, bounds = flat_bytes(pc.utf8_lower(texts))
    inside = WORD_BYTE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    start[edges] = inside[edges]
    starts = np.flatnonzero(start)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return (none, np.zeros(len(bounds), np.int64)) + (none,) * bool(stem_bytes)
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    hashed = np.where(inside, _BYTE[data] * _PLACE[place & 63], np.uint64(0))
    found = mix(np.add.reduceat(hashed, starts)), np.searchsorted(starts, bounds)
    if not stem_bytes:
        return found
    hashed[place >= stem_bytes] = 0
    return *found, mix(np.add.reduceat(hashed, starts))


def ngram_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash of ``words[i + o]`` for each offset ``o``, for every i at which all exist."""
    count = max(0, len(words) - offsets[-1])
    total = np.zeros(count, np.uint64)
    for n, offset in enumerate(offsets):
        total = total * np.uint64(0x100000001B3) + (words[offset:offset + count] ^ np.uint64(n))
    return mix(total)
