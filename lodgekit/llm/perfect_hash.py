"""Minimal perfect hash of 64-bit keys, built and probed with array operations."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of the keys, different for every seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * _STEP % (1 << 64))
    for shift, times in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(times)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to n - 1 in about four bits a key.

    Keys are thrown into a bit array twice their number.  A key alone in its place claims it;
    the others go on to the next, smaller array.  A key's number is the count of claimed
    places before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, claimed = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            places = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            claimed.append(alone)
            keys = keys[~alone[places]]
        bits = np.packbits(np.concatenate(claimed or [np.zeros(0, bool)]), bitorder="little")
        return cls(np.array(sizes, np.int64), bits.view("<u8"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; keys that were never built in get any number or -1."""
        numbers, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = base + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[places >> 6], (places & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            numbers[left[hit]] = self._before[places[hit] >> 6] + np.bitwise_count(lower)
            left, base = left[~hit], base + size
        return numbers
