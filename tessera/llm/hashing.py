"""Polynomial (Karp-Rabin) hashes of many short spans of one long array, in NumPy.

A prefix sum of ``value[i] * base**i`` modulo 2**64 gives the hash of any span
as a difference of two prefix sums, brought to a common origin by the inverse
power of the base.  Cost is a few nanoseconds per element, whatever the spans.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) <= n:
        size = max(1 << 16, 1 << int(n + 1).bit_length())
        inverse = pow(base, -1, 1 << 64)
        have = tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))])
                     for b in (base, inverse))
        _POWERS[base] = have
    return have


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """64-bit hash of ``values[s:e]`` for every span; equal spans have equal hashes."""
    up, down = _powers(base, len(values))
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values.astype(np.uint64, copy=False) * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
