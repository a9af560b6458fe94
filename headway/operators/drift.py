"""Drift of live request features, measured against the first week of traffic."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_week(ts: Column) -> Column:
    """Weeks from Monday to Sunday in UTC, numbered from the one that holds 1970-01-01."""
    return F.floor((F.floor(F.unix_seconds(ts) / 86400) + 3) / 7)


def feature_drift(validated: DataFrame, significance: float = 0.05) -> DataFrame:
    """Kolmogorov-Smirnov distance of each feature's weekly values from those of the first week.

    ``validated`` has ``received_at``, ``features`` and ``reject_reason``; rejected requests are left
    out. Equal values are counted before anything is sorted. Values are then sorted in slices about
    one percent wide, with the counts of lower slices added afterwards, so a feature that most
    requests carry is never sorted in one task. Between two values of a week its share stays the
    same, so the largest distance lies at one of that week's values or just below it, and the first
    week is not copied for every other one.
    """
    valid = validated.where(F.col("reject_reason").isNull())
    values = valid.select(utc_week(F.col("received_at")).alias("week"), F.explode("features").alias("feature", "value"))
    counts = values.where("value is not null").groupBy("feature", "week", "value").agg(F.count("*").alias("here"))
    # A logarithm never falls as its argument grows, so slices keep the order of values.
    counts = counts.withColumn("slice", F.floor(F.signum("value") * F.log1p(F.abs("value")) * 100))
    first = counts.agg(F.min("week")).scalar()
    counts = counts.withColumn("base", F.when(F.col("week") == first, F.col("here")).otherwise(0))

    week, every = Window.partitionBy("feature", "week"), Window.partitionBy("feature")
    lower = (Window.unboundedPreceding, -1)
    slices = counts.groupBy("feature", "week", "slice").agg(F.sum("here").alias("here"), F.sum("base").alias("base"))
    slices = slices.select(
        "feature", "week", "slice",
        F.sum("here").over(week).alias("n"),
        F.sum("base").over(every).alias("n_baseline"),
        F.coalesce(F.sum("here").over(week.orderBy("slice").rangeBetween(*lower)), F.lit(0)).alias("here_lower"),
        F.coalesce(F.sum("base").over(every.orderBy("slice").rangeBetween(*lower)), F.lit(0)).alias("base_lower"),
    )
    upto = Window.partitionBy("feature", "slice").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("feature", "slice", "week").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("feature", "slice", "value")
    steps = counts.select(
        "feature", "week", "slice", "here",
        F.sum("here").over(own).alias("here_upto"), F.sum("base").over(upto).alias("base_upto"), F.sum("base").over(same).alias("base_here"),
    ).where(F.col("week") != first)

    here, base = F.col("here_lower") + F.col("here_upto"), F.col("base_lower") + F.col("base_upto")
    apart = lambda a, b: F.abs(F.try_divide(a, F.col("n")) - F.try_divide(b, F.col("n_baseline")))
    distance = F.greatest(apart(here, base), apart(here - F.col("here"), base - F.col("base_here")))
    out = steps.join(slices, ["feature", "week", "slice"]).groupBy("feature", "week").agg(
        F.first("n").alias("n"), F.first("n_baseline").alias("n_baseline"), F.max(distance).alias("ks")
    )
    n, n_baseline = F.col("n").cast("double"), F.col("n_baseline").cast("double")
    limit = F.sqrt(F.lit(math.log(2 / significance) / 2) * F.try_divide(n + n_baseline, n * n_baseline))
    return out.select(
        "feature",
        F.date_add(F.lit("1970-01-01").cast("date"), (F.col("week") * 7 - 3).cast("int")).alias("week_start"),
        "n", "n_baseline", "ks", (F.col("ks") > limit).alias("drifted"),
    )
