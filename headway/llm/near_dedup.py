"""Near-duplicate detection with tensored MinHash banding.

A text is the set of its word windows. Two small collections of MinHash values are computed, and a
text's table keys are all pairs of one value from each: 8 and 8 values of two hashes each make 64
keys of four hashes from 32 hash functions instead of 256. Texts that share a key are candidates,
and a link is confirmed on the full sets.

Groups of similar texts can be very large, so candidates are not paired with each other. In every
key's bucket each text is compared with one member, the hub: first the member that shares the most
keys with others, then, round after round, a pseudo-random one, different for every key. Only texts
not yet connected are compared. Once rounds find few new links, the texts outside the largest
component of each bucket are compared with all others there that they are still not connected to, so
no candidate is left out. Similar texts are connected by then, and work in a bucket grows with its
size times the number of its outsiders.

Texts are read for a comparison only if it can succeed: a text's windows set bits in a small map by
their hash, and each bit that only one of two texts has stands for a window that is not in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.llm.components import connected_components
from headway.llm.perfect_hash import mix
from headway.llm.shingles import shingle_hashes
from headway.session import new_run_dir
from headway.sources.tables import read_table

#: Values in each of the two collections, and hashes in a value.
SIDE, HASHES = 8, 2
SKETCH = "struct<n_shingles: long, left: array<long>, right: array<long>, bits: array<long>>"
#: Numbers of 64 bits in a text's map of windows.
MAP = 8
#: A round of hubs that adds less than this part of all links is the last one.
FEW_LINKS = 0.05
ORDER_BITS = (1 << 62) - 1


def _sketch(texts: pa.Array, width: int, side: int) -> pa.StructArray:
    windows, sizes = shingle_hashes(texts, width)
    sets = [np.unique(windows[e - n : e]) for e, n in zip(np.cumsum(sizes), sizes, strict=True)]
    windows, sizes = np.concatenate([windows[:0], *sets]), np.array([len(x) for x in sets], np.int64)
    ends = np.cumsum(sizes)
    bits = np.zeros((len(texts), 64 * MAP), bool)
    bits[np.repeat(np.arange(len(texts)), sizes), (windows % np.uint64(64 * MAP)).astype(np.int64)] = True
    full = np.flatnonzero(sizes)
    lowest = np.zeros((2 * side * HASHES, len(texts)), np.uint64)
    for k in range(len(lowest) if len(full) else 0):
        scrambled = (windows ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) & (2**64 - 1))) * np.uint64(0xD1342543DE82EF95 + 2 * k)
        lowest[k, full] = np.minimum.reduceat(scrambled, (ends - sizes)[full])
    values = np.zeros((2 * side, len(texts)), np.uint64)
    for k in range(HASHES):
        values = mix(values ^ lowest[k::HASHES], k)
    offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * side)
    halves = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(v.T).reshape(-1).view(np.int64))) for v in (values[:side], values[side:])]
    halves.append(pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * MAP), pa.array(np.packbits(bits, axis=1).reshape(-1).view(np.int64))))
    return pa.StructArray.from_arrays([pa.array(sizes), *halves], names=["n_shingles", "left", "right", "bits"])


def _similar(a: pa.Array, b: pa.Array, width: int, percent: int) -> np.ndarray:
    """Whether 100 times the common windows reach ``percent`` times all windows, pair by pair."""
    sets = []
    for texts in (a, b):
        windows, sizes = shingle_hashes(texts, width)
        ends = np.cumsum(sizes)
        sets.append([np.unique(windows[e - n : e]) for e, n in zip(ends, sizes, strict=True)])
    out = np.zeros(len(a), bool)
    for i, (x, y) in enumerate(zip(*sets, strict=True)):
        common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
        out[i] = common > 0 and 100 * common >= percent * (len(x) + len(y) - common)
    return out


def _flat(prefix: str) -> list[Column]:
    """Size and map of the column ``sketch`` as plain numbers, which a join condition reads fastest."""
    return [F.col("sketch.n").alias(f"{prefix}_n"), *(F.get("sketch.bits", F.lit(k)).alias(f"{prefix}_{k}") for k in range(MAP))]


def _room(a: str, b: str, percent: int) -> Column:
    """Whether sizes and maps of two texts leave room for enough common windows."""
    apart = " + ".join(f"bit_count({a}_{k} ^ {b}_{k})" for k in range(MAP))
    sizes = f"least({a}_n, {b}_n) * 100 >= greatest({a}_n, {b}_n) * {percent}"
    return F.expr(f"{sizes} and ({a}_n + {b}_n - ({apart})) * {100 + percent} >= ({a}_n + {b}_n) * {2 * percent}")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            found, start = [np.zeros(0, bool)], 0
            for part in slices(a):
                found.append(_similar(part, b.slice(start, len(part)), width, percent))
                start += len(part)
            yield pa.array(np.concatenate(found))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), *_flat(side)), side)
    with_a = pairs.where(_room("a", "b", percent)).select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.where(similar("text_a", "text_b")).select("a", "b")


def _first_candidates(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the member that shares the most keys with other texts."""
    fame = members.groupBy("id").agg(F.sum("size").alias("fame"))
    hubs = members.join(fame, "id").groupBy("key").agg(F.max(F.struct("fame", "id"))["id"].alias("hub"))
    return members.join(hubs, "key").where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _placed(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))


def _next_candidates(members: DataFrame, labels: DataFrame, round_: int) -> DataFrame:
    """Members with a pseudo-random one of their bucket, where the two are not connected yet.

    Buckets whose members are all connected drop out before anything is paired.
    """
    placed = _placed(members, labels)
    # Ids xor a number that depends on key and round: another first member each time.
    scramble = F.xxhash64(F.lit(round_), F.col("key")).bitwiseAND(F.lit(ORDER_BITS))
    first = F.min(F.struct(F.col("id").bitwiseXOR(scramble).alias("order"), F.col("id").alias("hub"), F.col("component").alias("of_hub")))
    open_ = placed.groupBy("key").agg(first.alias("x"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    pairs = placed.join(open_.select("key", "x.hub", "x.of_hub"), "key").where("component <> of_hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _values(prefix: str, side: int) -> list[Column]:
    """The MinHash values of the column ``sketch``, cut to 32 bits and packed in twos."""
    halves = [f"(get(sketch.{half}, {k}) & 4294967295)" for half in ("left", "right") for k in range(side)]
    return [F.expr(f"shiftleft({halves[2 * k]}, 32) | {halves[2 * k + 1]}").alias(f"{prefix}_v{k}") for k in range(side)]


def _first_shared_key(a: str, b: str, side: int) -> Column:
    """Whether the key at ``place`` is the first that two texts share: no earlier value of either collection is equal."""
    tests = []
    for start, at in ((0, f"place div {side}"), (side, f"place % {side}")):
        for k in range(side - 1):
            differ = f"({a}_v{(start + k) // 2} ^ {b}_v{(start + k) // 2})"
            differ = f"{differ} & 4294967295" if (start + k) % 2 else f"shiftrightunsigned({differ}, 32)"
            tests.append(f"({at} <= {k} or {differ} <> 0)")
    return F.expr(" and ".join(tests))


def _last_candidates(members: DataFrame, labels: DataFrame, texts: DataFrame, percent: int, side: int) -> DataFrame:
    """Pairs of a bucket's members that are not connected yet and can be similar.

    The join itself tests the maps and takes a pair only at the first key that it shares, so other pairs
    are never rows.
    """
    placed = members.join(labels, "id", "left").select("key", "place", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    open_ = placed.join(main.where("parts > 1"), "key").join(texts.select("id", *_flat("own"), *_values("own", side)), "id")
    facts = ("n", *range(MAP), *(f"v{k}" for k in range(side)))
    outside = open_.where("component <> main").select("key", F.col("id").alias("other"), F.col("component").alias("of_other"), *(F.col(f"own_{c}").alias(f"of_{c}") for c in facts))
    apart = F.expr("component <> of_other and (component = main or id < other)")
    pairs = open_.join(outside, "key").where(apart & _room("own", "of", percent) & _first_shared_key("own", "of", side))
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _text_names(text: str) -> dict[str, Column]:
    """128 bits of hash that name a text."""
    return {"h1": F.xxhash64(text), "h2": F.xxhash64(F.lit("second"), F.col(text))}


def _grouped(docs: DataFrame, key: str, text: str, width: int, percent: int, side: int) -> tuple[DataFrame, DataFrame]:
    """Every row's key, text name and number of windows; and every text's component.

    The second table has ``h1``, ``h2``, ``component_id`` and ``first``: whether the text stands for its
    component. Texts without words are not in it.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-copies")
    names = _text_names(text)

    @F.arrow_udf(SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([_sketch(part, width, side) for part in slices(batch)])

    docs.select(F.col(key).alias("key"), *(c.alias(n) for n, c in names.items()), sketch(F.col(text)).alias("s")).select(
        "key", "h1", "h2", "s.n_shingles", F.struct(F.col("s.n_shingles").alias("n"), "s.left", "s.right", "s.bits").alias("sketch")
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # Copies of one text are one node; its number is fixed by writing it.
    nodes = rows.where("n_shingles > 0").groupBy("h1", "h2").agg(
        F.min("key").alias("least_key"), F.first("sketch").alias("sketch")
    )
    nodes.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    keys = F.expr("flatten(transform(sketch.left, (l, i) -> transform(sketch.right, (r, j) -> xxhash64(i, j, l, r))))")
    keyed = nodes.select("id", F.posexplode(keys).alias("place", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    keyed.join(shared, "key").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    wanted = nodes.join(members.select("id").distinct(), "id", "left_semi").select("h1", "h2", "id", "sketch")
    once = docs.select(F.col(text).alias("text"), *(c.alias(n) for n, c in names.items())).groupBy("h1", "h2").agg(F.first("text").alias("text"))
    once.join(wanted, ["h1", "h2"]).select("id", "sketch", "text").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    labels = nodes.select("id", F.col("id").alias("component"))

    def link(pairs: DataFrame, round_: int) -> tuple[DataFrame, bool]:
        """Labels after comparing the pairs, and whether that added more than a few links."""
        _confirmed(pairs, texts, width, percent).write.parquet(f"{folder}/links/round={round_}")
        new = spark.read.parquet(f"{folder}/links/round={round_}").count()
        if not new:
            return labels, False
        links = spark.read.parquet(f"{folder}/links")
        return connected_components(links, f"{folder}/components-{round_}"), new > FEW_LINKS * links.count()

    labels, many = link(_first_candidates(members), 0)
    round_ = 1
    while many:
        labels, many = link(_next_candidates(members, labels, round_), round_)
        round_ += 1
    labels, _ = link(_last_candidates(members, labels, texts, percent, side), round_)

    found = nodes.select("h1", "h2", "least_key", "id").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # The smallest key that is not null stands first; texts that share it are told apart by their names.
    order = F.struct(F.col("least_key").isNull().alias("none"), "least_key", "h1", "h2")
    least = found.groupBy("component").agg(F.min(order).alias("least"))
    found.join(least, "component").select(
        "h1", "h2", F.col("least.least_key").alias("component_id"), (order == F.col("least")).alias("first")
    ).write.parquet(f"{folder}/found")
    return rows, spark.read.parquet(f"{folder}/found")


def find_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, side: int = SIDE
) -> DataFrame:
    """Group texts whose sets of ``width``-word windows are similar, directly or through others.

    Words are runs of characters other than blanks, compared with A-Z lower-cased. Two texts are
    linked when the common windows are at least ``percent`` percent of all their windows. A text
    with fewer than ``width`` words has one window, the whole sequence; a null text or one without
    words has none and is linked with nothing, not even its own copies.

    Returns one row for each input row: the key, ``n_shingles``, ``component_id`` (the smallest key
    that can be reached, its own included) and ``kept``, true for the row whose key that is. Null
    keys are never the smallest; a group of null keys only gets a null component. Rows that share
    the smallest key are all kept. Other columns are ignored.

    Two texts just at 80 percent similarity share no key with a probability of 0.06 percent, at 85
    percent with 0.007 percent.
    """
    rows, found = _grouped(docs, key, text, width, percent, side)
    out = rows.join(found, ["h1", "h2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return out.select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, side: int = SIDE
) -> DataFrame:
    """The input rows without near copies: of each group, as ``find_near_copies`` links it, one row stays.

    It is the row with the smallest key; texts without words all stay. Rows that repeat both key and
    text are kept once.
    """
    _, found = _grouped(docs, key, text, width, percent, side)
    names = _text_names(text)
    named = docs.withColumns({f"_{n}": c for n, c in names.items()})
    decided = named.join(found.toDF("_h1", "_h2", "_component", "_first"), ["_h1", "_h2"], "left")
    stay = F.col("_first").isNull() | (F.col("_first") & F.col(key).eqNullSafe(F.col("_component")))
    return decided.where(stay).dropDuplicates([key, "_h1", "_h2"]).select(*docs.columns)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document, linked at 85 percent of their 3-word windows."""
    return find_near_copies(read_table(spark, folder, "documents"), width=3, percent=85)
