"""Words of many texts as flat arrays, with 64-bit hashes of words and of word sequences.

A word is a run of bytes other than the six ASCII white-space characters.  A batch of
texts is handled as one byte array, so the cost is a few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SLICE_BYTES = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; much faster than hashing them when there are millions."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def places(names: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``np.searchsorted`` for millions of values: asked in rising order, they stay in the cache."""
    order = np.argsort(values)
    out = np.empty(len(values), np.int64)
    out[order] = np.searchsorted(names, values[order])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up[:n], self.down[:n]


_TEXT_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a batch: bytes, start and end of each word, and per text its word range."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # first word of text i is first[i]; first[-1] is the number of words

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _TEXT_POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[:-1], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[str | None], lower: bool = False) -> Words:
    """Find the words of every text; a missing text has none.  ``lower`` folds A-Z only."""
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    joined = b" ".join([b"", *raw, b""])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[0::2], edge[1::2]
    text_start = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return Words(data, start, end, np.searchsorted(start, text_start))


def sequence_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words within one text.

    Returns the index of each run's first word and the run's hash, in text order.
    """
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _WORD_POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))  # words to the end of the text
    at = np.flatnonzero(left >= size)
    return at, mix((sums[at + size] - sums[at]) * down[at])


def slices(texts: list[str | None], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of about ``limit`` characters, one whole text at least."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= limit:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
