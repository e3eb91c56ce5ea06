"""Minimal perfect hashing of 64-bit keys.

Every key gets its own number below the number of keys.  Keys are thrown into a bit
field; those that fall on a place of their own are done, the rest are thrown again
into a smaller field.  A key's number is the count of taken places before its own.
"""

from __future__ import annotations

import numpy as np

from shelfwise.llm.hashing import mixed

PLACES_PER_KEY = 2
THROW = 0x9E3779B97F4A7C15


class PerfectHash:
    """Numbers 0 to n - 1 for n distinct keys; about four bits a key are kept.

    A key that was not given at the start gets -1 or the number of another key, so
    whoever may ask for such keys has to compare the key stored at that number.
    """

    def __init__(self, keys: np.ndarray):
        self._fields: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys.astype(np.uint64), 0
        while len(left):
            size = -(-PLACES_PER_KEY * len(left) // 64) * 64
            at = self._places(left, len(self._fields), size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self._fields.append((bits, taken + np.cumsum(ones) - ones))
            taken += int(ones.sum())
            left = left[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, throw: int, size: int) -> np.ndarray:
        shift = np.uint64(THROW * (throw + 1) % (1 << 64))
        return (mixed(keys + shift) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for throw, (bits, before) in enumerate(self._fields):
            at = self._places(keys[left], throw, 64 * len(bits))
            word, bit = bits[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            taken = (word & bit) != 0
            lower = np.bitwise_count(word & (bit - np.uint64(1)))
            found[left[taken]] = (before[at >> 6] + lower)[taken]
            left = left[~taken]
        return found
