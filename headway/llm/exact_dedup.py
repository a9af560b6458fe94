"""Exact de-duplication by naming blocks with integers.

A text is cut into blocks of a fixed size. Equal blocks get the same integer name and different
blocks get different ones; then neighbouring names are paired and the pairs named the same way,
until each text has one name. Texts of as many blocks are equal exactly when their names are.

Names come from sorting within buckets: an item's bucket is a 64-bit hash, and its name is the
bucket's number followed by the item's rank among the different items of that bucket. Only distinct
items are shuffled, so copies are reduced on every partition before anything moves, and each text
moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import new_run_dir
from headway.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_BYTES = 8192
#: Ranks within a bucket stay below this.
RANKS = 1_000_000


def _bucket(item: Column, bits: int) -> Column:
    h = F.xxhash64(item)
    return h if bits == 64 else F.pmod(h, F.lit(1 << bits))


def _later_items(items: DataFrame, bits: int) -> list[tuple[object, int]]:
    """The items that are not the first of their bucket, each with its rank there.

    Two items meet in a bucket only if their 64-bit hashes are equal: about 300 are expected among
    10**11 items, so these few may pass through the driver.
    """
    distinct = items.distinct().withColumn("bucket", _bucket(F.col("item"), bits))
    buckets = distinct.groupBy("bucket").agg(F.count("*").alias("n"))
    crowded = [r.bucket for r in buckets.where("n > 1").select("bucket").collect()]
    if not crowded:
        return []
    rank = F.expr("row_number() over (partition by bucket order by item) - 1")
    found = distinct.where(F.col("bucket").isin(crowded)).withColumn("rank", rank).where("rank > 0")
    return [(r.item, r.rank) for r in found.collect()]


def _literal(item: object) -> Column:
    if isinstance(item, (bytes, bytearray)):
        return F.unhex(F.lit(bytes(item).hex()))
    return F.struct(F.lit(item.left).cast("decimal(28,0)").alias("left"), F.lit(item.right).cast("decimal(28,0)").alias("right"))


def _names(rows: DataFrame, items: Column, bits: int) -> Column:
    """The array of integer names of each row's array of items."""
    later = _later_items(rows.select(F.explode(items).alias("item")), bits)

    def name(item: Column) -> Column:
        rank = F.lit(0)
        for other, n in later:
            rank = F.when(item == _literal(other), n).otherwise(rank)
        return (_bucket(item, bits).cast("decimal(20,0)") * F.lit(RANKS).cast("decimal(7,0)") + rank).cast("decimal(28,0)")

    return F.transform(items, name)


def text_names(texts: DataFrame, body: str, bits: int = 64, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Replace the binary column ``body`` by ``n_blocks`` and ``name``, its collision-free identity.

    An empty body has one empty block. Rows are otherwise kept as they are. The names of each round
    are written to the run's shared folder, so a lost executor repeats one round at most and bodies
    are read for the first round only.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "text-names")
    last = F.greatest(F.ceil(F.octet_length(body) / block_bytes), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col(body), (i - 1) * block_bytes + 1, F.lit(block_bytes)))
    named = texts.withColumn("name", _names(texts, blocks, bits)).withColumn("n_blocks", F.size("name")).drop(body)
    step = 0
    while True:
        named.write.parquet(f"{folder}/{step}")
        named = spark.read.parquet(f"{folder}/{step}")
        if named.where(F.size("name") > 1).isEmpty():
            return named.withColumn("name", F.element_at("name", 1))
        step += 1
        pairs = F.expr(
            """transform(sequence(0, cast((size(name) - 1) div 2 as int)), i ->
                 named_struct('left', name[2 * i], 'right', get(name, 2 * i + 1)))"""
        )
        longer = named.where(F.size("name") > 1)
        named = named.withColumn("name", F.when(F.size("name") > 1, _names(longer, pairs, bits)).otherwise(F.col("name")))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **naming) -> DataFrame:
    """Group equal texts; of each group the row with the largest key stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Returns one
    row for each input row: the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of
    the normalised text. A group whose keys are all null keeps a null ``keep_id``. If several rows
    of a group share its largest key, each of them is marked as kept, because the key cannot tell
    them apart. Other columns are ignored.
    """
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())
    bodies = docs.select(F.col(key).alias("key"), lowered.alias("lowered")).select(
        "key", F.sha2("lowered", 256).alias("text_sha256"), F.col("lowered").cast("binary").alias("body")
    )
    named = text_names(bodies, "body", **naming)
    groups = named.groupBy("n_blocks", "name").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
    joined = named.join(groups, ["n_blocks", "name"])
    return joined.select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving copy and group size of every document."""
    return find_copies(read_table(spark, folder, "documents"))
