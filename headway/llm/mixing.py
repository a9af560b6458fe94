"""Mixing sources to target weights.

A source's natural share is its part of all words. Shares raised to an exponent between 0 and 1 and
normalised give the target weights: 1 keeps the natural mix, 0 makes all sources equal. The exponent
is bisected to the flattest mix that repeats no source more often than allowed or, if one is given,
to a target entropy.

The weights are realised in epochs. Each source is cut into blocks of documents, and every epoch
takes its blocks in a new pseudo-random order until the source's word budget is used up, so each
document appears once before any appears twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import new_run_dir
from headway.sources.tables import read_table

#: Halvings of the exponent's interval: below one in a billion.
STEPS = 30
BLOCKS = 1024


def _mix(shares: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the mix at an exponent, in nats, and how often its most repeated source is read."""
    weight = F.pow("share", F.lit(exponent))
    total = F.sum(weight)
    spread = F.log(total) - F.sum(weight * F.log(weight)) / total
    repeats = F.max(weight / F.col("share")) / F.min(weight / F.col("share"))
    row = shares.agg(spread.alias("entropy"), repeats.alias("repeats")).first()
    return row.entropy or 0.0, row.repeats or 1.0


def find_exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """The largest exponent that reaches the target entropy, but none that breaks the repeat limit.

    Entropy and repeats both fall as the exponent rises to 1. Without a target the flattest mix
    within the limit is taken.
    """

    def too_steep(exponent: float) -> bool:
        entropy, repeats = _mix(shares, exponent)
        if repeats > max_repeats:
            return True
        return target_entropy is not None and entropy >= target_entropy

    low, high = 0.0, 1.0
    if not too_steep(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_steep(middle) else (low, middle)
    return high


def source_weights(
    sizes: DataFrame, max_repeats: float = 1.5, target_entropy: float | None = None
) -> DataFrame:
    """Target weight and number of epochs of each source.

    ``sizes`` has ``source`` and ``words``. Returns both with ``share``, ``weight`` and ``epochs``.
    The budget is the smallest that reads every source at least once, so no document is lost.
    Sources without words are read once and have weight 0.
    """
    total = sizes.agg(F.sum("words")).first()[0] or 0
    shares = sizes.withColumn("share", F.col("words") / F.lit(float(total or 1)))
    filled = shares.where("words > 0")
    exponent = find_exponent(filled, max_repeats, target_entropy)
    raised = F.pow("share", F.lit(exponent))
    row = filled.agg(F.sum(raised).alias("total"), F.min(raised / F.col("share")).alias("least")).first()
    norm, least = row.total or 1.0, row.least or 1.0
    has_words = F.col("words") > 0
    return shares.withColumns(
        {
            "weight": F.when(has_words, raised / norm).otherwise(0.0),
            "epochs": F.when(has_words, raised / F.col("share") / least).otherwise(1.0),
        }
    )


def _words(text: Column) -> Column:
    """Words of a text, counted as the starts of runs of other characters than white space."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")).cast("long")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: float = 1.5,
    target_entropy: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """Repeat documents so that sources reach their target weights.

    Returns the input rows with ``mix_epoch`` (0 for the first reading) and ``mix_order``, a
    pseudo-random position to sort by. Every row appears in epoch 0 and in as many later ones as its
    source's budget allows. A null source is a source of its own. Null and empty texts count no
    words and are read as often as their block. Columns of the two names are replaced.

    A source's budget is met to within one of its 1,024 blocks. Blocks, not documents, are ordered
    and summed, so the work after counting words depends on the number of sources only.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mix")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS))
    docs.groupBy(F.col(source).alias("source"), block.alias("block")).agg(F.sum(_words(F.col(text))).alias("words")).write.parquet(
        f"{folder}/blocks"
    )
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.groupBy("source").agg(F.sum("words").alias("words")).write.parquet(f"{folder}/sizes")
    weights = source_weights(spark.read.parquet(f"{folder}/sizes"), max_repeats, target_entropy)
    last = weights.withColumns({"whole": F.floor("epochs").cast("int"), "rest": (F.col("epochs") % 1) * F.col("words")})
    order = F.xxhash64(F.lit(seed), F.col("source"), F.col("whole"), F.col("block"))
    ordered = blocks.join(last.select(F.col("source").alias("other"), "whole", "rest"), F.col("source").eqNullSafe(F.col("other")))
    before = F.expr("sum(words) over (partition by source order by place, block rows between unbounded preceding and current row)")
    ordered.withColumn("place", order).withColumn("upto", before).select(
        "source", "block", (F.col("whole") + (F.col("upto") <= F.col("rest")).cast("int")).alias("times")
    ).write.parquet(f"{folder}/times")
    # Names that no input column has.
    mark = "_"
    while any(c.lower().startswith(mark) for c in docs.columns):
        mark += "_"
    times = spark.read.parquet(f"{folder}/times").toDF(f"{mark}source", f"{mark}block", f"{mark}times")
    rows = docs.drop("mix_epoch", "mix_order").withColumn(f"{mark}at", block)
    joined = rows.join(times, rows[source].eqNullSafe(times[f"{mark}source"]) & (rows[f"{mark}at"] == times[f"{mark}block"]))
    epochs = joined.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col(f"{mark}times") - 1)))
    place = F.xxhash64(F.lit(seed), F.col(f"{mark}source"), F.col("mix_epoch"), F.col(f"{mark}at"))
    return epochs.withColumn("mix_order", place).drop(*times.columns, f"{mark}at")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of every document in the mix: its source, epoch and place."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_epoch", "mix_order")
