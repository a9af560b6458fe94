"""Trip features from timetables: real duration, distance and speed from stop times and stops.

Ids hold within a feed. A trip is set aside, with a reason, when its timetable does not say how long it
takes or how far it goes, or when an id that it uses names rows that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
SCHEDULE_COLUMNS = ["feed_id", "trip_id", "duration_min", "distance_km", "speed_kmh", "n_stops", "start_hour", "route_type"]


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points on a sphere, by the haversine formula; null if a coordinate is null."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2)
    # Rounding can lift the value of opposite points above 1; a null must not become 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, F.lit(1.0)).otherwise(half)))


def _by_id(rows: DataFrame, table: str, key: str, **values: str) -> DataFrame:
    """One row per id of a feed table with the values of one of its rows, and whether other rows of the id differ."""
    named = rows.where((F.col("table_name") == table) & F.col(key).isNotNull()).distinct()
    picked = [F.first(c).alias(name) for name, c in values.items()]
    return named.groupBy("feed_id", key).agg((F.count("*") > 1).alias(f"{key}_conflict"), *picked)


def schedule_features(rows: DataFrame) -> DataFrame:
    """Every trip of the feeds with its features, or with the ``reason`` why it is set aside.

    ``rows`` are typed rows of feed files (see ``sources.gtfs``); equal rows count once. Stop times are
    ordered within a trip by a window, so neither long trips nor busy stops gather in a buffer. Stop times
    of trips that the feed does not list are left out.
    """
    trips = _by_id(rows, "trips", "trip_id", route_id="route_id")
    routes = _by_id(rows, "routes", "route_id", route_type="route_type")
    stops = _by_id(rows, "stops", "stop_id", lat="stop_lat", lon="stop_lon")
    calls = rows.where((F.col("table_name") == "stop_times") & F.col("trip_id").isNotNull()).distinct().select(
        "feed_id", "trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"
    ).join(stops, ["feed_id", "stop_id"], "left")

    trip = ["feed_id", "trip_id"]
    along = Window.partitionBy(*trip).orderBy("stop_sequence")
    leg = great_circle_km(F.lag("lat").over(along), F.lag("lon").over(along), F.col("lat"), F.col("lon"))
    repeated = F.lag("stop_sequence").over(along) == F.col("stop_sequence")
    travelled = calls.withColumns({"leg": leg, "repeated": repeated}).groupBy(*trip).agg(
        F.count("*").alias("n_stops"), F.sum("leg").alias("distance_km"),
        F.min_by("departure_time", "stop_sequence").alias("departure"), F.max_by("arrival_time", "stop_sequence").alias("arrival"),
        F.count_if(F.col("stop_sequence").isNull()).alias("unordered"), F.count_if("repeated").alias("repeated"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("unplaced"), F.count_if("stop_id_conflict").alias("ambiguous"),
    )
    reason = (
        F.when(F.col("trip_id_conflict"), "trip_id names different trips")
        .when(F.col("route_id_conflict"), "route_id names different routes")
        .when(F.coalesce("n_stops", F.lit(0)) < 2, "fewer than two stop times")
        .when(F.col("unordered") > 0, "stop time without stop_sequence")
        .when(F.col("repeated") > 0, "stop_sequence names different stop times")
        .when(F.col("ambiguous") > 0, "stop_id names different stops")
        .when(F.col("unplaced") > 0, "stop without known coordinates")
        .when(F.col("departure").isNull(), "no departure from the first stop")
        .when(F.col("arrival").isNull(), "no arrival at the last stop")
        .when(F.col("arrival") <= F.col("departure"), "arrival not after departure")
    )
    minutes = (F.col("arrival") - F.col("departure")) / F.lit(60.0)
    joined = trips.join(routes, ["feed_id", "route_id"], "left").join(travelled, trip, "left").withColumn("reason", reason)
    kept = joined.withColumn("duration_min", F.when(F.col("reason").isNull(), minutes))
    return kept.select(
        *trip, "duration_min", "distance_km", F.try_divide("distance_km", F.col("duration_min") / 60).alias("speed_kmh"),
        "n_stops", (F.floor(F.col("departure") / 3600) % 24).cast("int").alias("start_hour"), "route_type", "reason",
    )
