"""Word shingles of a text as sorted 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased. Hashing works on the
bytes of the whole text at once, so its cost per word is a few array operations.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown to the longest text seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_and_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One 64-bit hash per word, in text order, and where each word starts and ends in the UTF-8 bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACES[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    return words_and_hashes(text)[0]


class SpanHashes:
    """Hashes of any spans of a text's words, from one running sum over the hashes of the words."""

    def __init__(self, words: np.ndarray) -> None:
        self.n = len(words)
        up, self._down = _Powers.upto(self.n + 1)
        self._sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(words * up[: self.n], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix((self._sums[starts + sizes] - self._sums[starts]) * self._down[starts] + np.asarray(sizes).astype(np.uint64))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(total))
