"""Removal of lines that many documents share.

Distinct lines are counted by hash and kept in shards. A shard is one row: a minimal perfect hash
that gives each of its lines a place in two compact arrays, fingerprints and document counts.
Documents send their line hashes to the shards and learn which lines are common; the lines' texts
are never joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import perfect_hash
from headway.llm.expressions import let
from headway.session import new_run_dir
from headway.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Distinct lines in a shard, and line hashes that one task looks up, on average.
SHARD_LINES = 100_000
SHARD_SCHEMA = "shard long, sizes binary, bits binary, prints binary, counts binary"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without blanks at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def _hashed(lines: Column) -> Column:
    """Two independent 64-bit hashes of each line's key; null for a line without characters."""
    return F.transform(
        F.transform(lines, line_key),
        lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias("hash"), F.xxhash64(F.lit("print"), k).alias("print"))),
    )


def _build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    """Index one shard's distinct lines."""
    hashes = lines["hash"].to_numpy().view(np.uint64)
    sizes, bits = perfect_hash.build(hashes)
    at = perfect_hash.lookup(hashes, sizes, bits)
    prints, counts = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    prints[at], counts[at] = lines["print"].to_numpy(), lines["n"].to_numpy()
    columns = [[x.tobytes()] for x in (sizes, bits, prints, counts)]
    return pa.table([pa.array([key[0].as_py()], pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], names=["shard", "sizes", "bits", "prints", "counts"])


def build_index(lines: DataFrame, n_shards: int) -> DataFrame:
    """One row for each shard of a table of distinct lines: ``hash``, ``print`` and count ``n``.

    Two lines of the same ``hash`` cannot share a perfect hash; of those the more frequent is kept,
    and the fingerprint tells the other one apart.
    """
    single = lines.groupBy("hash").agg(F.max_by(F.struct("print", "n"), F.struct("n", "print")).alias("x"))
    shard = F.pmod(F.col("hash"), F.lit(n_shards)).alias("shard")
    return single.select(shard, "hash", "x.print", "x.n").groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA)


def _common(min_docs: int):
    def probe(asked: pa.Table, shards: pa.Table) -> pa.Table:
        """The asked lines that at least ``min_docs`` documents hold."""
        if not len(shards) or not len(asked):
            return asked.slice(0, 0).select(["id", "id2", "at"])
        row = shards.slice(0, 1).to_pylist()[0]
        sizes, prints, counts = (np.frombuffer(row[c], np.int64) for c in ("sizes", "prints", "counts"))
        at = perfect_hash.lookup(asked["hash"].to_numpy().view(np.uint64), sizes, np.frombuffer(row["bits"], np.uint8))
        common = (at >= 0) & (prints[at] == asked["print"].to_numpy()) & (counts[at] >= min_docs)
        return asked.select(["id", "id2", "at"]).filter(pa.array(common))

    return probe


def drop_common_lines(docs: DataFrame, text: str = "text", min_docs: int = 10) -> DataFrame:
    """Remove every line whose key at least ``min_docs`` documents hold, in all of them.

    Each row counts as a document, repeated rows too. Lines without a character other than blanks
    always stay. ``text`` is replaced by the lines that stay, joined by line breaks; ``n_lines`` and
    ``n_dropped`` are added (and replaced if the input has them). A null or empty text has one empty
    line and becomes an empty text.

    A line held by very many documents is looked up by several tasks, each with its own copy of the
    shard, so no task gets more than its share of one hot line.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lines")
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = _hashed(F.split(body, "\n"))
    found = docs.select(F.explode(F.array_distinct(hashed)).alias("line")).where("line is not null")
    found.groupBy("line.hash", "line.print").agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts")
    lines = spark.read.parquet(f"{folder}/counts")
    n_shards = max(1, -(-lines.count() // SHARD_LINES))
    shard = F.pmod(F.col("hash"), F.lit(n_shards))
    copies = F.ceil(F.sum("n") / SHARD_LINES).cast("int")
    lines.groupBy(shard.alias("shard")).agg(copies.alias("copies")).write.parquet(f"{folder}/copies")
    build_index(lines, n_shards).join(spark.read.parquet(f"{folder}/copies"), "shard").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index").withColumn("part", F.explode(F.expr("sequence(0, copies - 1)")))

    # 128 bits of hash name a text, so copies of a text ask once and get the same answer.
    names = {"id": F.xxhash64(body), "id2": F.xxhash64(F.lit("id"), body)}
    asked = (
        docs.select(*(c.alias(n) for n, c in names.items()), F.posexplode(hashed).alias("at", "line"))
        .where("line is not null")
        .select("id", "id2", "at", "line.*", F.pmod(F.col("line.hash"), F.lit(n_shards)).alias("shard"))
        .join(spark.read.parquet(f"{folder}/copies"), "shard")
        .withColumn("part", F.pmod(F.xxhash64("id", "at"), F.col("copies")).cast("int"))
    )
    common = asked.groupBy("shard", "part").cogroup(index.groupBy("shard", "part")).applyInArrow(
        _common(min_docs), "id long, id2 long, at int"
    )
    dropped = common.groupBy(F.col("id").alias("_id"), F.col("id2").alias("_id2")).agg(F.collect_set("at").alias("_dropped"))
    rows = docs.withColumns({f"_{n}": c for n, c in names.items()}).join(dropped, ["_id", "_id2"], "left").drop("_id", "_id2")
    rows = rows.withColumns({"_lines": F.split(body, "\n"), "_dropped": F.coalesce("_dropped", F.array().cast("array<int>"))})
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    return rows.withColumns(
        {
            text: let(F.col("_lines"), lambda lines: F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")),
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": F.size("_dropped").cast("long"),
        }
    ).drop("_lines", "_dropped")


def clean_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the hash of what stays of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
