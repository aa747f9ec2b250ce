"""Hashed word shingles of many texts at once, with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. All hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Texts are hashed together up to about this many bytes, so that the arrays stay small.
STEP = 1 << 19
M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every byte, that of its lower case for A-Z; and which bytes separate words."""
    code = mixed(np.arange(1, 257, dtype=np.uint64))
    code[65:91] = code[97:123]
    gap = np.zeros(256, bool)
    gap[[9, 10, 11, 12, 13, 32]] = True
    return code, gap


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * M1
    x = (x ^ (x >> np.uint64(29))) * M2
    return x ^ (x >> np.uint64(32))


CODE, GAP = _tables()
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash: its bytes' codes times the powers of BASE, summed."""
    inside = np.concatenate([[False], ~GAP[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    room = max(STEP * 2, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODE[data] * _powers(BASE, room)[: len(data)])])
    return starts, mixed((sums[ends] - sums[starts]) * _powers(INVERSE, room)[starts])


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Runs of texts of up to STEP bytes together, longer ones alone."""
    at = 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) < STEP:
            size, end = size + len(texts[end]), end + 1
        yield at, end
        at = end


def shingle_sets(texts: list[bytes], k: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``k`` words.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    for at, end in slices(texts):
        own = texts[at:end]
        starts, words = _words(np.frombuffer(b"\n".join(own), np.uint8))
        ends = np.cumsum([len(t) + 1 for t in own])
        bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
        joined = np.zeros(max(len(words) - k + 1, 0), np.uint64)
        for i in range(k):
            joined = joined * M1 + words[i : i + len(joined)]
        joined = mixed(joined)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= k:
                yield np.unique(joined[a : b - k + 1])
            elif b > a:
                yield mixed(np.array([sum(int(w) * 31**i for i, w in enumerate(words[a:b], 1)) + int(b - a) & (1 << 64) - 1], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
