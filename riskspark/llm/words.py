"""Words of many texts at once, as byte positions and hashes."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

BLOCK = 8
HASHED_BY_BLOCK = 64
# Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_FIRST = np.array([(1 << (8 * n)) - 1 for n in range(BLOCK + 1)], np.uint64)
# A-Z in lower case, every other byte as it is.
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values after which every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end of every word, and each text's first word with the number of words last.

    ``inside`` says for each of the 256 bytes whether it belongs to words; no word
    reaches over the border between two texts.
    """
    marked = np.zeros(len(data) + 2, bool)
    marked[1:-1] = inside[data]
    begins, ends = marked[1:] & ~marked[:-1], marked[:-1] & ~marked[1:]
    begins[bounds] = marked[bounds + 1]
    ends[bounds] = marked[bounds]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each word, the same for equal words in any text.

    Words of up to eight bytes never share a hash with another one of their length.
    """
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(BLOCK, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    total = scramble(lengths.astype(np.uint64))
    for done in range(0, HASHED_BY_BLOCK, BLOCK):
        left = np.flatnonzero(lengths > done)
        if not len(left):
            break
        block = blocks[starts[left] + done] & _FIRST[np.minimum(lengths[left] - done, BLOCK)]
        total[left] = scramble(total[left] ^ block)
    for i in np.flatnonzero(lengths > HASHED_BY_BLOCK):
        digest = blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        total[i] = int.from_bytes(digest, "little")
    return total


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, where each first occurs, and the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)])
    return ordered[new], order[new], np.add.reduceat(counts[order], new) if len(new) else counts[:0]
