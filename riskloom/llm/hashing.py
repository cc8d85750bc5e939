"""Fingerprints of words and word runs, vectorised with numpy inside Spark tasks.

Words become 64-bit hashes; runs of words become polynomial sums of those
hashes modulo 2**64, so every run of a document costs a few array operations,
however long the runs are.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class WordHashes(dict):
    """Remembers the hash of each word (bytes); forgets all when it holds ``limit`` words."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that order and low bits look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Runs:
    """Fingerprints of any run ``words[start:end]`` of one document."""

    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        if len(Runs._up) <= n:
            size = max(2 * n, 1 << 15)
            for name, step in (("_up", _BASE), ("_down", _BASE_INVERSE)):
                powers = np.full(size, step, np.uint64)
                powers[0] = 1
                setattr(Runs, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * Runs._up[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        ends = starts + lengths
        return mix((self.sums[ends] - self.sums[starts]) * Runs._down[starts] + np.asarray(lengths).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        """Fingerprints of every run of ``length`` words, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * Runs._down[:n] + np.uint64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
