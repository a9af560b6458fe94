"""SimHash near-duplicate detection with a self-join of binary tries.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of the
text's word windows. Similar texts have fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.llm.components import connected_components
from headway.llm.trie_join import links_within
from headway.session import new_run_dir
from headway.sources.tables import read_table

#: Windows counted at a time: four counters of 16 bits share a number.
PIECE = 65_535
LANES = np.uint64(0x0001_0001_0001_0001)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER[BLANK] = 32


def _windows(texts: pa.Array, width: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased texts with one blank between words, where each window begins and ends, and windows per text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~BLANK[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(raw))]
    opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    keep = inside.copy()
    keep[:-1] |= inside[1:]
    place = np.cumsum(keep) - 1
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    words = np.diff(np.searchsorted(starts, bounds))
    sizes = np.where(words == 0, 0, np.maximum(words - width + 1, 1))
    first = np.repeat(np.cumsum(words) - words - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    last = first + np.repeat(np.minimum(words, width), sizes) - 1
    return LOWER[raw[keep]].tobytes(), place[starts[first]], place[ends[last]] + 1, sizes


def fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """The fingerprint of each text; a null text or one without words has 0."""
    clean, begin, end, sizes = _windows(texts, width)
    counts = np.zeros((len(texts), 4, 16), np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    for at in range(0, len(owner), PIECE):
        part = slice(at, at + PIECE)
        cuts = zip(begin[part].tolist(), end[part].tolist(), strict=True)
        digests = b"".join([xxhash.xxh64_digest(clean[a:b], 42) for a, b in cuts])
        hashes = np.frombuffer(digests, ">u8").astype(np.uint64)
        first = np.flatnonzero(np.diff(owner[part], prepend=-1))
        for bit in range(16):
            sums = np.add.reduceat(hashes >> np.uint64(bit) & LANES, first)
            counts[owner[part][first], :, bit] += sums.view(np.uint16).reshape(-1, 4)
    above = 2 * counts.reshape(-1, 64) > sizes[:, None]
    return np.packbits(above, axis=1, bitorder="little").view(np.uint64).reshape(-1)


def find_near_prints(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, bits: int = 4) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``bits`` bits, directly or through others.

    Words are runs of characters other than blanks, compared with A-Z lower-cased. A text with fewer
    than ``width`` words has one window, the whole sequence. A null text or one without words has
    fingerprint 0, which is linked like any other.

    Returns one row for each input row: the key, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest key that can be reached, its own included. Null keys are never the smallest; a group
    of null keys only gets a null component. Other columns are ignored.

    Rows with the same fingerprint are one node, so large groups of copies cost no comparisons.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-prints")

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([fingerprints(part, width) for part in slices(batch)]).view(np.int64))

    docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("print")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("print").agg(F.min("key").alias("least")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    links = links_within(prints.select("print"), bits)
    labels = connected_components(links, f"{folder}/components").withColumnRenamed("id", "print")
    found = prints.join(labels, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found.join(least, "component").select("print", "component_id").write.parquet(f"{folder}/found")
    out = rows.join(spark.read.parquet(f"{folder}/found"), "print")
    return out.select(F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def group_similar_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: 4-word windows, at most 4 differing bits."""
    return find_near_prints(read_table(spark, folder, "documents"), width=4, bits=4)
