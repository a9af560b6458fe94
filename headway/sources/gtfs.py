"""GTFS feed readers: text columns bound by header name, then typed.

Every feed column arrives as text. Typing is one projection per table: empty
fields and the literal text NULL become SQL NULL, codes become integers or
booleans, dates are parsed strictly, and exact repeated rows count once.
Rows that share a key are exact copies, so one distinct over the typed row
gives one row per key, as a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.columns import blank_to_null, strict_int

# Columns of each feed table, in GTFS order; readers bind them by name.
ROUTE_COLUMNS = ["route_id", "route_short_name", "agency_id", "route_long_name", "route_type"]
TRIP_COLUMNS = ["route_id", "service_id", "trip_id", "shape_id", "direction_id"]
AGENCY_COLUMNS = ["agency_id", "agency_name", "agency_url", "agency_timezone"]
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
CALENDAR_COLUMNS = ["service_id", *WEEKDAYS, "start_date", "end_date"]


def read_feed_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a GTFS text file (or folder of them) with a header, every column as text.

    Columns are bound by the header names, never by position; no value is
    turned into NULL here so that typing decides uniformly for text and Parquet.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )


def by_name(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Select columns by name; a column absent from the source becomes NULL text."""
    present = set(raw.columns)
    return raw.select(
        *[(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in columns]
    )


def typed_routes(raw: DataFrame) -> DataFrame:
    """One row per route_id; route_type is the integer in the trimmed field, else NULL."""
    r = by_name(raw, ROUTE_COLUMNS)
    return (
        r.select(
            blank_to_null("route_id").alias("route_id"),
            blank_to_null("route_short_name").alias("route_short_name"),
            blank_to_null("agency_id").alias("agency_id"),
            blank_to_null("route_long_name").alias("route_long_name"),
            strict_int("route_type").alias("route_type"),
        )
        .where(F.col("route_id").isNotNull())
        .distinct()
    )


def typed_trips(raw: DataFrame) -> DataFrame:
    """One row per trip_id; direction_id is 0 or 1 when the trimmed field says so.

    An empty trip_id drops the row; the other text fields read empty or NULL as null.
    """
    t = by_name(raw, TRIP_COLUMNS)
    d = F.trim(F.col("direction_id"))
    return (
        t.select(
            F.when(F.col("trip_id") != "", F.col("trip_id")).alias("trip_id"),
            blank_to_null("route_id").alias("route_id"),
            blank_to_null("service_id").alias("service_id"),
            blank_to_null("shape_id").alias("shape_id"),
            F.when(d == "0", F.lit(0)).when(d == "1", F.lit(1)).cast("int").alias("direction_id"),
        )
        .where(F.col("trip_id").isNotNull())
        .distinct()
    )


def typed_agency(raw: DataFrame) -> DataFrame:
    """Agencies with empty or NULL text as NULL; nothing trimmed or re-cased."""
    a = by_name(raw, AGENCY_COLUMNS)
    return a.select(*[blank_to_null(c).alias(c) for c in AGENCY_COLUMNS]).distinct()


def _flag(c: str):
    return F.when(F.col(c) == "1", F.lit(True)).when(F.col(c) == "0", F.lit(False)).cast("boolean")


def _strict_date(c: str):
    v = F.col(c)
    return F.when(v.rlike(r"^[0-9]{8}$"), F.try_to_date(v, "yyyyMMdd"))


def typed_calendar(raw: DataFrame) -> DataFrame:
    """Service calendars with weekday booleans, strict yyyyMMdd dates and a validity flag."""
    c = by_name(raw, CALENDAR_COLUMNS)
    typed = c.select(
        F.col("service_id"),
        *[_flag(d).alias(d) for d in WEEKDAYS],
        _strict_date("start_date").alias("start_date"),
        _strict_date("end_date").alias("end_date"),
    )
    complete = F.lit(True)
    for name in [*WEEKDAYS, "start_date", "end_date"]:
        complete = complete & F.col(name).isNotNull()
    valid = F.coalesce(complete & (F.col("start_date") <= F.col("end_date")), F.lit(False))
    return typed.withColumn("valid", valid).distinct()


#: Columns of the feed files that are read together, by type.
TEXT_FIELDS = ["agency_id", "agency_name", "agency_url", "agency_timezone", "service_id"]
ROUTE_FIELDS = ["route_id", "route_short_name", "route_long_name"]
SERVICE_TIME = r"^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$"


def _service_time(c: str):
    """Seconds since the service day began; 25:10:00 is ten past one on the next day."""
    part = [F.regexp_extract(c, SERVICE_TIME, k).try_cast("int") for k in (1, 2, 3)]
    return part[0] * 3600 + part[1] * 60 + part[2]


def _decimal(c: str):
    v = F.trim(F.col(c))
    return F.when(v.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), v.try_cast("double"))


def _csv_fields(line):
    """Fields of a line of comma-separated text, in which quoted ones may hold commas and doubled quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*+)'), F.lit(1))
    return F.transform(raw, lambda x: F.when(x.startswith('"'), F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(x))


def scan_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the text files of many feeds, ``<folder>/<feed_id>/<table>.txt``, as typed rows.

    Each file's first line names its columns, in any order. Fields that a file lacks are null, unknown
    ones are ignored, repeated lines stay, and what does not parse is null.
    """
    path = F.split("_metadata.file_path", "/")
    lines = spark.read.text(f"{folder.rstrip('/')}/*/*.txt").select(
        _without_mark("value").alias("line"), F.element_at(path, -2).alias("feed_id"),
        F.regexp_replace(F.element_at(path, -1), "[.]txt$", "").alias("table_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
    )
    file = ["feed_id", "table_name"]
    headers = lines.where("block = 0").groupBy(*file).agg(F.min_by("line", "row").alias("header"), F.min("row").alias("first"))
    return _typed_lines(lines.join(headers, file).where("row <> first"))


def feed_file_rows(files: DataFrame) -> DataFrame:
    """The same typed rows from a table that holds whole files: ``feed_id``, ``file_name`` and ``content``."""
    lines = F.split(_without_mark("content"), "\r\n|\r|\n")
    data = F.slice(lines, F.lit(2), F.size(lines))
    # The header goes along with each line, so that the text is split once for a file.
    headers = F.array_repeat(F.get(lines, F.lit(0)), F.size(lines) - 1)
    return _typed_lines(files.select(
        "feed_id", F.regexp_replace("file_name", "[.]txt$", "").alias("table_name"), F.inline(F.arrays_zip(headers, data)).alias("header", "line")
    ))


def _without_mark(text: str):
    """Text without the byte order mark that some files begin with."""
    return F.regexp_replace(text, "^\ufeff", "")


def _typed_lines(lines: DataFrame) -> DataFrame:
    """Data lines, each beside its file's header line, as typed rows; empty lines are left out."""
    file = ["feed_id", "table_name"]
    fields = lines.where("line <> ''").select(
        *file, F.transform(_csv_fields(F.col("header")), F.trim).alias("names"), _csv_fields(F.col("line")).alias("fields")
    )

    def field(name: str):
        return blank_to_null(F.get("fields", F.array_position("names", name).cast("int") - 1)).alias(name)

    numbers = ["route_type", "direction_id", "stop_sequence", "stop_lat", "stop_lon"]
    others = ["trip_id", "shape_id", "stop_id", "stop_name", "arrival_time", "departure_time", "start_date", "end_date"]
    text = fields.select(*file, *(field(c) for c in [*TEXT_FIELDS, *WEEKDAYS, *ROUTE_FIELDS, *numbers, *others]))
    return text.select(
        *file, *TEXT_FIELDS, *(_flag(d).alias(d) for d in WEEKDAYS),
        _strict_date("start_date").alias("start_date"), _strict_date("end_date").alias("end_date"),
        *ROUTE_FIELDS, strict_int("route_type").alias("route_type"), "trip_id", "shape_id",
        strict_int("direction_id").alias("direction_id"), "stop_id", "stop_name",
        _decimal("stop_lat").alias("stop_lat"), _decimal("stop_lon").alias("stop_lon"),
        _service_time("arrival_time").alias("arrival_time"), _service_time("departure_time").alias("departure_time"),
        strict_int("stop_sequence").alias("stop_sequence"),
    )


TYPERS = {"routes": typed_routes, "trips": typed_trips, "agency": typed_agency, "calendar": typed_calendar}


def read_feed_folder(spark: SparkSession, folder: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Typed tables of a GTFS feed folder of ``<table>.txt`` files.

    Tables with a typed schema (routes, trips, agency, calendar) are typed;
    any other requested file (stops, stop_times, fares) is returned as text
    columns bound by header name.
    """
    tables = tables or list(TYPERS)
    out = {}
    for name in tables:
        raw = read_feed_file(spark, f"{folder.rstrip('/')}/{name}.txt")
        out[name] = TYPERS[name](raw) if name in TYPERS else raw
    return out
