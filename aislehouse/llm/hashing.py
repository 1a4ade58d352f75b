"""Hashes of any spans of bytes in a batch of texts, by array operations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words: anything but ASCII white space, or letters and digits with every non-ASCII byte.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(factors)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class HashedTexts:
    """Words of several texts, A-Z lower-cased, with the hash of any part of them.

    A span's hash is a polynomial over its bytes, read off one prefix sum over
    the whole batch. ``starts`` and ``stops`` bound the words in order;
    ``first`` has each text's first word, and the number of words at its end.
    """

    def __init__(self, texts: Sequence[str | None], in_word: np.ndarray) -> None:
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.bytes = _LOWER[np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word[self.bytes]]).view(np.int8)))
        self.starts, self.stops = edges[0::2], edges[1::2]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in raw], dtype=np.int64)])
        self.first = np.searchsorted(self.starts, self.offsets)
        size = len(self.bytes) + 1
        self._down = _powers(_INVERSE, size)
        with np.errstate(over="ignore"):
            terms = (self.bytes.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:-1]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of the bytes from each start up to its stop."""
        with np.errstate(over="ignore"):
            return mix64((self._sums[stops] - self._sums[starts]) * self._down[starts])
