"""Feed-level operators: the trip-to-route join, orphan trips, row counts and category codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.sources.gtfs import WEEKDAYS

ROUTE_ATTRIBUTES = ["route_short_name", "agency_id", "route_long_name", "route_type"]


def trip_route_join(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join of typed trips to typed routes on route_id, with a has_route flag.

    Routes are unique per route_id after typing, so no trip is repeated. The
    route side is the small dimension; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and falls back to a
    sort-merge join (with skew splitting of hot routes) otherwise.
    """
    r = routes.select("route_id", *ROUTE_ATTRIBUTES).withColumn("has_route", F.lit(True))
    joined = trips.join(r, on="route_id", how="left")
    return joined.select(
        "trip_id",
        "route_id",
        "service_id",
        "shape_id",
        "direction_id",
        *ROUTE_ATTRIBUTES,
        F.coalesce(F.col("has_route"), F.lit(False)).alias("has_route"),
    )


def orphan_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips whose route_id is NULL ('no_route') or unknown to routes ('unknown_route')."""
    known = routes.select("route_id")
    orphans = trips.join(known, on="route_id", how="left_anti")
    return orphans.select(
        "trip_id",
        "route_id",
        F.when(F.col("route_id").isNull(), F.lit("no_route")).otherwise(F.lit("unknown_route")).alias("reason"),
    )


def daily_service_level(trips: DataFrame, calendar: DataFrame, agency: DataFrame) -> DataFrame:
    """Trips and known routes per service date and operator, from trips joined to their routes.

    A trip runs on the days of a valid service between its first and last date, both included. Trips
    are counted per service and route before they meet the dates.
    """
    per_route = trips.groupBy("service_id", "agency_id", F.when(F.col("has_route"), F.col("route_id")).alias("route_id")).agg(F.count("*").alias("n"))
    dates = calendar.where("valid").withColumn("service_date", F.explode(F.sequence("start_date", "end_date")))
    running = dates.where(F.get(F.array(*WEEKDAYS), F.weekday("service_date"))).select("service_id", "service_date")
    levels = per_route.join(running, "service_id").groupBy("service_date", "agency_id").agg(
        F.sum("n").alias("n_trips"), F.count_distinct("route_id").alias("n_routes")
    )
    return levels.join(agency.select("agency_id", "agency_name"), "agency_id", "left").select(
        "service_date", "agency_id", "agency_name", "n_trips", "n_routes"
    )


def feed_counts(tables: dict[str, DataFrame], joined: DataFrame) -> DataFrame:
    """Stored row count of each feed table (repeats included) and of the joined trip set."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name, df in tables.items()]
    parts.append(joined.select(F.lit("joined").alias("table_name"), F.count(F.lit(1)).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_table(df: DataFrame, column: str) -> DataFrame:
    """Zero-based codes for the distinct non-null values of a column, in ascending order.

    Only the distinct values are ranked, so the single ordered window runs over
    the column's cardinality, not over the rows.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.withColumn(f"{column}_code", (F.row_number().over(Window.orderBy(column)) - 1).cast("int"))


def apply_codes(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Attach codes to rows; NULL and values absent from the code table get -1."""
    code = f"{column}_code"
    out = df.join(codes.select(column, code), on=column, how="left")
    return out.withColumn(code, F.coalesce(F.col(code), F.lit(-1)).cast("int"))


def category_codes(df: DataFrame, column: str = "route_type", key: str = "trip_id") -> DataFrame:
    """One row per key with the column's value and its code (-1 for NULL)."""
    codes = code_table(df, column)
    return apply_codes(df.select(key, column), column, codes).select(key, column, f"{column}_code")
