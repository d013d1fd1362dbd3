"""Hashed words and word shingles of a text, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_U = np.uint64


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


#: One value per byte; A-Z share those of a-z.
_BYTE = mixed(np.arange(1, 257, dtype=_U))
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, dtype=_U), np.ones(1, dtype=_U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_BASE, _UNBASE)):
            table = np.full(size, _U(base))
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word in a text's bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, with A-Z read as a-z."""
    start, end = word_bounds(data)
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start] + (end - start).astype(_U))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = word_hashes(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8))
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    joined = np.full(count, _U(width))
    for k in range(width):
        joined = joined * _U(0xD6E8FEB86659FD93) + words[k : k + count]
    return np.unique(mixed(joined))
