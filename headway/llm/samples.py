"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_remainder(key: str, divisor: int) -> Column:
    """crc32 of a key's text modulo ``divisor``; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows, or about ``most`` for each value of ``by``, picked by a hash of the key.

    All rows are kept where there are no more than that. The same rows are picked on every run.
    """
    total = rows.select(F.lit(1).alias("one") if by is None else F.col(by).alias("one")).groupBy("one").count()
    chance = F.lit(0.0)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    for value, n in total.collect():
        part = F.lit(min(1.0, most / n))
        chance = part if by is None else F.when(F.col(by).eqNullSafe(F.lit(value)), part).otherwise(chance)
    return rows.where(place < chance)
