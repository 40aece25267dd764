"""Vectorised 64-bit hashes of substrings, words and shingles of one text."""

from __future__ import annotations

import numpy as np

ROOT = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240229)
#: A random number per byte value, and the same with A-Z counted as a-z.
BYTES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = BYTES.copy()
LOWER[65:91] = BYTES[97:123]
#: Bytes between words: space and the control characters from tab to carriage return.
GAPS = np.zeros(256, dtype=bool)
GAPS[[32, *range(9, 14)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``; kept for the next text."""
    global _powers, _inverse
    if len(_powers) <= n:
        size = max(2 * len(_powers), n + 1, 1 << 16)
        _powers = np.cumprod(np.r_[1, np.full(size - 1, ROOT, dtype=np.uint64)].astype(np.uint64))
        _inverse = np.cumprod(np.r_[1, np.full(size - 1, pow(ROOT, -1, 2**64), dtype=np.uint64)].astype(np.uint64))
    return _powers, _inverse


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SubstringHashes:
    """Hashes of any substrings of a byte string in constant time each."""

    def __init__(self, raw: np.ndarray, table: np.ndarray = BYTES):
        up, self.down = powers(len(raw))
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(table[raw] * up[:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Distinct shingles of a text as sorted 64-bit hashes; a shorter text is one shingle, an empty one none."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    gap = np.r_[True, GAPS[raw], True]
    start, end = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    h = SubstringHashes(raw, LOWER).of(start, end)
    n = min(words, len(h))
    out = np.full(len(h) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(ROOT) + h[i:len(h) - n + 1 + i])
    return np.unique(out)
