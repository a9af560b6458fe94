"""Fingerprints and their links against brute force, on small made-up texts and numbers."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from headway.llm import simhash, trie_join
from tests.llm.test_text_operators import LOWER, WORD, by_row, docs, prose, rows


def fingerprint(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    windows = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in windows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(numbers, bits, upper=64, second=0):
    numbers = np.array(numbers, np.uint64)
    differ = numbers[:, None] ^ numbers
    linked = (np.bitwise_count(differ) <= bits) & (np.bitwise_count(differ >> np.uint64(32)) <= upper)
    if second:
        linked[:second, :second] = linked[second:, second:] = False
    labels = np.arange(len(numbers))
    np.fill_diagonal(linked, True)
    while True:
        lower = np.array([labels[row].min() for row in linked])
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def crowded(seed, flips=4):
    """Numbers around a few centres, each with some bits turned."""
    rng = np.random.default_rng(seed)
    numbers = np.repeat(rng.integers(0, 2**64, 25, dtype=np.uint64), 20)
    for _ in range(flips):
        numbers ^= np.where(rng.random(len(numbers)) < 0.6, np.uint64(1) << rng.integers(0, 64, len(numbers)).astype(np.uint64), np.uint64(0))
    return np.unique(numbers)


@pytest.mark.parametrize("second", [0, 150])
def test_walk_links_what_brute_force_links(monkeypatch, second):
    monkeypatch.setattr(trie_join, "PAIRS", 100)
    for seed in range(4):
        numbers = crowded(seed)
        assert np.array_equal(trie_join.connect(numbers, second, 4, 2), components(numbers, 4, 2, second))


def test_links_across_subtries(spark, monkeypatch):
    monkeypatch.setattr(trie_join, "LEAVES", 20)
    for bits in (0, 1, 4):
        numbers = crowded(9)
        found = trie_join.links_within(spark.createDataFrame([(int(x),) for x in numbers.view(np.int64)], "n long"), bits).collect()
        place = {int(x): i for i, x in enumerate(numbers.view(np.int64))}
        labels = np.arange(len(numbers))
        for a, b in found:
            old, new = sorted((labels[place[a]], labels[place[b]]), reverse=True)
            labels[labels == old] = new
        assert np.array_equal(labels, components(numbers, bits))


@pytest.mark.parametrize("width", [1, 4])
def test_groups_of_similar_prints(docs, width):
    data = rows()
    prints = [fingerprint(text, width) for _, text, *_ in data]
    labels = components(prints, 4)
    expected = Counter()
    for (key, *_), own, label in zip(data, prints, labels, strict=True):
        least = min((r[0] for r, x in zip(data, labels, strict=True) if x == label and r[0] is not None), default=None)
        expected[key, f"{own:016x}", least] += 1
    assert by_row(simhash.find_near_prints(docs, width=width), "doc_id", "fingerprint", "component_id") == expected
    assert simhash.find_near_prints(docs.limit(0)).count() == 0
