"""Self-join of 64-bit numbers that differ in few bits, by walking a binary trie in pairs of nodes.

A trie node is a range of the sorted numbers with a common prefix. Two nodes are walked together:
where their common prefixes differ in too many bits, nothing below them can match and the pair is
dropped; else the node with the shorter prefix is replaced by its two halves.

Numbers that differ in at most 4 bits differ in at most 2 bits of their upper half or at most 1 bit of
their lower half. So there are two tries, one over the numbers and one with their halves exchanged, and
both walks prune early. Spark deals out pairs of subtries, each with a bounded number of leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Node pairs walked at a time.
PAIRS = 1 << 16
#: Bits of the longest prefix that subtries are cut at.
PREFIX = 16
#: Leaves of a subtrie, and the number of subtries from which on they grow instead.
LEAVES, SUBTRIES = 4096, 1024
ONE = np.uint64(1)


def _filled(x: np.ndarray) -> np.ndarray:
    """All bits from the highest one that is set down to the lowest."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x | x >> np.uint64(shift)
    return x


def _few(differ: np.ndarray, bits: int, upper: int) -> np.ndarray:
    return (np.bitwise_count(differ) <= bits) & (np.bitwise_count(differ >> np.uint64(32)) <= upper)


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the components of a[i] and b[i] have become one; the smallest label stays."""
    while True:
        x, y = labels[a], labels[b]
        if np.array_equal(x, y):
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
        labels = parent[labels]


def connect(keys: np.ndarray, second: int, bits: int, upper: int) -> np.ndarray:
    """For each of the sorted distinct keys, the index of the first one in its component.

    Keys are linked that differ in at most ``bits`` bits and at most ``upper`` of their upper 32. With
    ``second`` above 0, only keys before that index are compared with those from it on. Pairs of nodes
    whose leaves are all connected already are not walked, so a dense group costs little more than its size.
    """
    n = len(keys)
    labels = np.arange(n)
    changes = np.arange(n)
    todo = [np.array([[0], [second or n], [second], [n]])]
    while todo:
        now = todo.pop()
        if now.shape[1] > PAIRS:
            todo.append(now[:, :-PAIRS])
            now = now[:, -PAIRS:]
        a, a_end, b, b_end = now
        span_a, span_b = keys[a] ^ keys[a_end - 1], keys[b] ^ keys[b_end - 1]
        connected = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels[a] == labels[b])
        near = ~connected & _few((keys[a] ^ keys[b]) & ~_filled(span_a | span_b), bits, upper)
        leaves = near & (span_a | span_b == 0)
        if leaves.any():
            labels = _united(labels, a[leaves], b[leaves])
            changes = np.cumsum(np.diff(labels, prepend=0) != 0)
        inner = near & ~leaves
        now, span_a, span_b = now[:, inner], span_a[inner], span_b[inner]
        if not now.shape[1]:
            continue
        # The node with the shorter prefix comes first and is cut where its highest differing bit changes.
        swap = span_b > span_a
        now[:, swap] = now[:, swap][[2, 3, 0, 1]]
        a, a_end, b, b_end = now
        middle = np.searchsorted(keys, keys[a_end - 1] & ~(_filled(np.maximum(span_a, span_b)) >> ONE))
        own = a == b
        across = np.array([np.concatenate([a, middle[~own]]), np.concatenate([middle, a_end[~own]]),
                           np.concatenate([np.where(own, middle, b), b[~own]]), np.concatenate([b_end, b_end[~own]])])
        within = np.array([np.concatenate([a[own], middle[own]]), np.concatenate([middle[own], a_end[own]])] * 2)
        # The last are walked first: links within a node are known before its halves are compared.
        todo.append(np.concatenate([across, within], axis=1))
    return labels


def _subtries(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First key and prefix mask of subtries of bounded size, in order, from the number of keys with each prefix."""
    upto = np.concatenate([[0], np.cumsum(counts)])
    most = max(LEAVES, int(upto[-1]) // SUBTRIES)
    found, parts = [], [(0, len(counts))]
    while parts:
        low, high = parts.pop()
        n = upto[high] - upto[low]
        if n > most and high - low > 1:
            middle = (low + high) // 2
            parts += [(middle, high), (low, middle)]
        elif n:
            found.append((low, high))
    low, high = np.array(found, np.uint64).reshape(-1, 2).T << np.uint64(64 - PREFIX)
    # The number of keys below a node is a power of two; 2 ** 64 for the whole trie wraps around to 0.
    return low, ~(high - low - ONE)


def _deal(first: np.ndarray, masks: np.ndarray, bits: int, upper: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of subtries that can hold matching keys, each subtrie with itself included."""
    a, b = [], []
    for i in range(len(first)):
        near = i + np.flatnonzero(_few((first[i] ^ first[i:]) & masks[i] & masks[i:], bits, upper))
        a.append(np.full(len(near), i))
        b.append(near)
    return np.concatenate([np.zeros(0, int), *a]), np.concatenate([np.zeros(0, int), *b])


def links_within(numbers: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all numbers which differ in at most ``bits`` bits, directly or through others.

    ``numbers`` has one column of distinct longs that are not null. Of the links within a pair of subtries
    only enough are returned to connect the same numbers, one for each number at most. The driver gets the
    number of keys under each prefix of 16 bits, and tasks get the list of subtries.
    """
    spark = numbers.sparkSession
    number = F.col(numbers.columns[0])
    turned = F.shiftleft(number, 32).bitwiseOR(F.shiftrightunsigned(number, 32))
    found = []
    # At most `bits` differ in all: up to half of them in one half, or fewer than the rest in the other.
    for column, upper in ((number, bits // 2), (turned, bits - bits // 2 - 1)):
        keyed = numbers.select(column.alias("key"))
        counts = np.zeros(1 << PREFIX, np.int64)
        for prefix, n in keyed.groupBy(F.shiftrightunsigned("key", 64 - PREFIX)).count().collect():
            counts[prefix] = n
        found.append(_walked(keyed, spark.sparkContext.broadcast((*_subtries(counts), upper)), bits))
    back = [F.shiftleft(c, 32).bitwiseOR(F.shiftrightunsigned(c, 32)).alias(c) for c in ("a", "b")]
    return found[0].union(found[1].select(*back))


def _walked(keyed: DataFrame, shared: Broadcast, bits: int) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, masks, upper = shared.value
        a, b = _deal(first, masks, bits, upper)
        pairs, own = np.concatenate([np.arange(len(a)), np.flatnonzero(a != b)]), np.concatenate([a, b[a != b]])
        pairs, sizes = pairs[np.argsort(own, kind="stable")], np.bincount(own, minlength=len(first))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            for part in np.array_split(keys, len(keys) // 1000 + 1):
                at = np.searchsorted(first, part, side="right") - 1
                n = sizes[at]
                which = np.arange(n.sum()) + np.repeat(starts[at] - np.cumsum(n) + n, n)
                begins = first[b[pairs[which]]]
                # A pair is named by where its second subtrie begins, or by 0 where there is one only.
                second = np.where((a == b)[pairs[which]], np.uint64(0), begins)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[which]), pa.array(second.view(np.int64)), pa.array(np.repeat(part, n).view(np.int64))], names=["pair", "second", "key"]
                )

    def walk(pair: pa.Table) -> pa.Table:
        keys = np.sort(pair["key"].to_numpy().view(np.uint64))
        second = pair["second"][0].as_py() % (1 << 64)
        labels = connect(keys, int(np.searchsorted(keys, np.uint64(second))), bits, shared.value[2])
        linked = np.flatnonzero(labels != np.arange(len(keys)))
        return pa.table({"a": keys[linked].view(np.int64), "b": keys[labels[linked]].view(np.int64)})

    dealt = keyed.mapInArrow(deal, "pair long, second long, key long")
    return dealt.groupBy("pair").applyInArrow(walk, "a long, b long")
