"""Polynomial hashes of any span of bytes from one pass over them.

With prefix sums of byte values times powers of an odd base, modulo 2**64, the hash
of a span is one subtraction and one multiplication by a power of the base's inverse.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


KEPT_POWERS = 1 << 20


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** count, or more; those of usual lengths are kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) <= count:
        steps = np.full(max(count, KEPT_POWERS) + 1, base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= KEPT_POWERS:
            _powers[base] = known
    return known


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of an unsigned byte array, the empty one first."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_values[data] * powers(BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal bytes wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def words_in(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than space and \\t to \\r."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]
