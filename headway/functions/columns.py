"""Small column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "NULL"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Feed text with the empty string or the exact text NULL read as SQL NULL."""
    c = col_or_name(c)
    return F.when(c.isNull() | (c == "") | (c == NULL_TEXT), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN read as NULL (NaN compares above every number in Spark)."""
    c = col_or_name(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (greatest/least would skip it)."""
    c = col_or_name(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def strict_int(c: Column | str) -> Column:
    """Integer written in text after trimming white space, else NULL."""
    c = col_or_name(c)
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = col_or_name(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_weekday(ts: Column | str) -> Column:
    """Day of week in UTC with Monday as 0 (1970-01-01 was a Thursday, day 3)."""
    ts = col_or_name(ts)
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.pmod(days + 3, F.lit(7)).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day in UTC, 0 to 23."""
    ts = col_or_name(ts)
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
