"""Hashes of every window, word or shingle of many texts at once.

A polynomial hash modulo 2^64 over the bytes gives the hash of any substring from
two running sums, so numpy computes all of them without a loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20  # texts handled together; a longer text makes a block of its own
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_FACTORS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that spreads near values apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size + 1, base % (1 << 64), dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


class RollingHash:
    """Hashes of substrings of one buffer of bytes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, len(data).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by start."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


def blocks(texts: Iterable[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``limit`` bytes in sum, with the number of the first."""
    first, held, size = 0, [], 0
    for at, text in enumerate(texts):
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = at, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's set of 5-word shingles as ascending hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has none.
    """
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    hashes = RollingHash(data).between(start, end)
    ends = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(start, ends)  # words up to the end of each text
    count = np.diff(upto, prepend=0)
    full = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        full += hashes[i:i + len(full)] * factor
    full = mix(full)
    sets = []
    for last, n in zip(upto, count):
        first = last - n
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(full[first:last - SHINGLE_WORDS + 1]))
        else:
            whole = np.array([n], dtype=np.uint64)
            for i in range(first, last):
                whole = mix(whole + hashes[i])
            sets.append(whole[:int(n > 0)])
    return sets
