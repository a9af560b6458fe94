"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id can reach, as ``id`` and ``component``.

    ``links`` has two long columns, ``a`` and ``b``. In each step every id takes the smallest label
    among its neighbours' and then the label of that label, so the steps needed grow with the
    logarithm of the longest path. Each step is written below ``folder``, from which a lost executor's
    part is read again. Neither links nor labels reach the driver.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    step = 0
    both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")).write.parquet(f"{folder}/0")
    while True:
        labels = spark.read.parquet(f"{folder}/{step}")
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "id").select("id", F.least("component", "near").alias("via"), F.col("component").alias("old"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("far"))
        step += 1
        closer.join(jump, "via").select("id", F.least("via", "far").alias("component"), "old").write.parquet(f"{folder}/{step}")
        done = spark.read.parquet(f"{folder}/{step}")
        if done.where("component <> old").isEmpty():
            return done.select("id", "component")
