"""Word n-gram (shingle) sets of whole texts as sorted 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text
of fewer words than the shingle length has its whole word sequence as its one shingle; a
text without words has none. Hashing runs over all bytes of a batch at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, max(2 * _CHUNK_BYTES, 1 << count.bit_length()))[:count]


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= _CHUNK_BYTES:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def word_hashes(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and each text's first word position.

    A word's hash is a polynomial in its bytes, taken from running sums over the batch.
    """
    joined = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    space = _IS_SPACE[joined]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    inverse = pow(_BASE, -1, 1 << 64)
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * _powers(_BASE, len(joined)), dtype=np.uint64, out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _powers(inverse, len(joined))[starts])
    text_starts = np.cumsum([1] + [len(x) + 1 for x in encoded])
    return words, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[str | None], length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | _U(1)
    for _, encoded in _chunks(texts):
        words, firsts = word_hashes(encoded)
        count = max(0, len(words) - length + 1)
        rolled = np.full(count, length, dtype=np.uint64)
        for k in range(length):
            rolled += words[k : k + count] * factors[k]
        rolled = mix(rolled)
        for first, last in zip(firsts[:-1], firsts[1:]):
            n = last - first
            if n >= length:
                found = np.sort(rolled[first : last - length + 1])
                keep = np.ones(len(found), dtype=bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif n:
                yield mix(np.array([_U(n) + np.sum(words[first:last] * factors[:n], dtype=np.uint64)]))
            else:
                yield np.empty(0, dtype=np.uint64)
