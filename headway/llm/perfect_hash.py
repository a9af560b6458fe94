"""A minimal perfect hash over 64-bit keys, kept as plain arrays.

Keys are placed level by level: on each level a key that lands alone on a position keeps it, and
the others go on to a smaller level. A key's index is the number of taken positions before its own.
"""

from __future__ import annotations

import numpy as np

#: Positions per key on each level.
ROOM = 2


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scramble unsigned 64-bit integers; each seed gives another permutation."""
    x = keys ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes and packed bits for an array of distinct keys."""
    sizes, bits, left, level = [], [], keys, 0
    while len(left):
        size = len(left) * ROOM + 1
        at = (mix(left, level) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[at]]
        level += 1
    return np.array(sizes, np.int64), np.packbits(np.concatenate(bits)) if bits else np.zeros(0, np.uint8)


def lookup(keys: np.ndarray, sizes: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Index of each key, 0 to n - 1; -1 or some key's index if it is not one of the n keys."""
    bits = np.unpackbits(packed, count=int(sizes.sum())).astype(bool)
    before = np.cumsum(bits) - 1
    found = np.full(len(keys), -1, np.int64)
    left, start = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = start + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
        hit = bits[at]
        found[left[hit]] = before[at[hit]]
        left = left[~hit]
        start += int(size)
    return found
