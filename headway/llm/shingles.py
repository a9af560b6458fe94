"""Hashes of words and of word windows, computed over the bytes of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headway.llm.perfect_hash import mix

_random = np.random.default_rng(20260302)
#: A random number for each byte, the same for both cases of A-Z, and 0 for blanks between words.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[[32, *range(9, 14)]] = 0
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text after text, and the number of words of each text.

    A null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    values = BYTE_VALUES[raw]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(lengths.max()), STEP)]))
    return mix(np.add.reduceat(values * np.concatenate([np.zeros(starts[0], np.uint64), powers[place]]), starts), 1), counts


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of ``width`` words, and the number of windows of each text.

    A text with fewer words has one window, its whole sequence; a text without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    starts = ends - counts
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        part = words[k:] * np.uint64(2 * k + 3) ^ np.uint64(k)
        total[: len(part)] += mix(part, k + 2)
    sizes = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    windows = mix(total[at], 99)
    short = np.flatnonzero((counts > 0) & (counts < width))
    upto = np.cumsum(sizes)
    for i in short:
        own = mix(words[starts[i] : ends[i]], 7) * np.arange(1, 2 * counts[i], 2, dtype=np.uint64)
        windows[upto[i] - 1] = mix(own.sum(keepdims=True, dtype=np.uint64), 100 + int(counts[i]))[0]
    return windows, sizes
