"""Feed jobs over a table folder: typed scans, the trip-route join, orphans, counts and codes.

Each function takes a SparkSession and the folder holding the tables, and
returns a lazy DataFrame. The SQL constants state the same results in plain
SQL over the stored tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import feed as feed_ops
from headway.sources import gtfs
from headway.sources.tables import read_table


def routes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed routes: one per route_id, empty and NULL text as null, route_type as an integer."""
    return gtfs.typed_routes(read_table(spark, folder, "routes"))


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips: one per trip_id, keeping trips without a known route."""
    return gtfs.typed_trips(read_table(spark, folder, "trips"))


def agency(spark: SparkSession, folder: str) -> DataFrame:
    """Typed agencies, empty and NULL text as null, nothing trimmed."""
    return gtfs.typed_agency(read_table(spark, folder, "agency"))


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Service calendars with boolean weekdays, strict dates and a validity flag."""
    return gtfs.typed_calendar(read_table(spark, folder, "calendar"))


def trip_route_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed trip with its route's attributes and a has_route flag."""
    return feed_ops.trip_route_join(trips(spark, folder), routes(spark, folder))


def orphan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose route is missing or unknown, with the reason."""
    return feed_ops.orphan_trips(trips(spark, folder), routes(spark, folder))


def daily_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and routes that each operator runs on every service date."""
    return feed_ops.daily_service_level(trip_route_join(spark, folder), calendar(spark, folder), agency(spark, folder))


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row counts of the feed tables and the joined trip count."""
    stored = {name: read_table(spark, folder, name) for name in ["agency", "calendar", "routes", "trips"]}
    return feed_ops.feed_counts(stored, trip_route_join(spark, folder))


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The route_type code of every joined trip: rank among distinct types, -1 for none."""
    return feed_ops.category_codes(trip_route_join(spark, folder), "route_type")


TYPED_ROUTES_SQL = r"""
SELECT DISTINCT
  NULLIF(NULLIF(route_id, ''), 'NULL') AS route_id,
  NULLIF(NULLIF(route_short_name, ''), 'NULL') AS route_short_name,
  NULLIF(NULLIF(agency_id, ''), 'NULL') AS agency_id,
  NULLIF(NULLIF(route_long_name, ''), 'NULL') AS route_long_name,
  TRY_CAST(NULLIF(regexp_extract(route_type, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS route_type
FROM routes
WHERE NULLIF(NULLIF(route_id, ''), 'NULL') IS NOT NULL
"""

TYPED_TRIPS_SQL = r"""
SELECT DISTINCT
  NULLIF(trip_id, '') AS trip_id,
  NULLIF(NULLIF(route_id, ''), 'NULL') AS route_id,
  NULLIF(NULLIF(service_id, ''), 'NULL') AS service_id,
  NULLIF(NULLIF(shape_id, ''), 'NULL') AS shape_id,
  CASE trim(direction_id) WHEN '0' THEN 0 WHEN '1' THEN 1 END AS direction_id
FROM trips
WHERE NULLIF(trip_id, '') IS NOT NULL
"""

TYPED_AGENCY_SQL = r"""
SELECT DISTINCT
  NULLIF(NULLIF(agency_id, ''), 'NULL') AS agency_id,
  NULLIF(NULLIF(agency_name, ''), 'NULL') AS agency_name,
  NULLIF(NULLIF(agency_url, ''), 'NULL') AS agency_url,
  NULLIF(NULLIF(agency_timezone, ''), 'NULL') AS agency_timezone
FROM agency
"""

TYPED_CALENDAR_SQL = r"""
WITH t AS (
  SELECT service_id,
    CASE monday WHEN '1' THEN true WHEN '0' THEN false END AS monday,
    CASE tuesday WHEN '1' THEN true WHEN '0' THEN false END AS tuesday,
    CASE wednesday WHEN '1' THEN true WHEN '0' THEN false END AS wednesday,
    CASE thursday WHEN '1' THEN true WHEN '0' THEN false END AS thursday,
    CASE friday WHEN '1' THEN true WHEN '0' THEN false END AS friday,
    CASE saturday WHEN '1' THEN true WHEN '0' THEN false END AS saturday,
    CASE sunday WHEN '1' THEN true WHEN '0' THEN false END AS sunday,
    CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN CAST(try_strptime(end_date, '%Y%m%d') AS DATE) END AS end_date
  FROM calendar
)
SELECT *, COALESCE(monday IS NOT NULL AND tuesday IS NOT NULL AND wednesday IS NOT NULL
  AND thursday IS NOT NULL AND friday IS NOT NULL AND saturday IS NOT NULL AND sunday IS NOT NULL
  AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date, false) AS valid
FROM t
"""

TRIP_ROUTE_JOIN_SQL = f"""
WITH t AS ({TYPED_TRIPS_SQL}), r AS ({TYPED_ROUTES_SQL})
SELECT t.trip_id, t.route_id, t.service_id, t.shape_id, t.direction_id,
  r.route_short_name, r.agency_id, r.route_long_name, r.route_type, r.route_id IS NOT NULL AS has_route
FROM t LEFT JOIN r ON t.route_id = r.route_id
"""

ORPHAN_TRIPS_SQL = f"""
WITH t AS ({TYPED_TRIPS_SQL}), r AS ({TYPED_ROUTES_SQL})
SELECT t.trip_id, t.route_id, CASE WHEN t.route_id IS NULL THEN 'no_route' ELSE 'unknown_route' END AS reason
FROM t WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.route_id = t.route_id)
"""

DAILY_SERVICE_LEVEL_SQL = f"""
WITH c AS (SELECT *, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS service_date
  FROM ({TYPED_CALENDAR_SQL}) WHERE valid),
runs_on AS (SELECT service_id, service_date FROM c
  WHERE CASE isodow(service_date) WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday WHEN 4 THEN thursday
    WHEN 5 THEN friday WHEN 6 THEN saturday ELSE sunday END)
SELECT service_date, t.agency_id, a.agency_name, count(*) AS n_trips, count(DISTINCT CASE WHEN has_route THEN route_id END) AS n_routes
FROM ({TRIP_ROUTE_JOIN_SQL}) t JOIN runs_on USING (service_id) LEFT JOIN ({TYPED_AGENCY_SQL}) a ON t.agency_id = a.agency_id
GROUP BY ALL
"""

FEED_COUNTS_SQL = f"""
SELECT 'agency' AS table_name, count(*) AS n_rows FROM agency
UNION ALL SELECT 'calendar', count(*) FROM calendar
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'joined', count(*) FROM ({TRIP_ROUTE_JOIN_SQL})
"""

CATEGORY_CODES_SQL = f"""
WITH j AS ({TRIP_ROUTE_JOIN_SQL}),
codes AS (SELECT route_type, CAST(row_number() OVER (ORDER BY route_type) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT route_type FROM j WHERE route_type IS NOT NULL))
SELECT j.trip_id, j.route_type, CAST(COALESCE(codes.code, -1) AS INTEGER) AS route_type_code
FROM j LEFT JOIN codes ON j.route_type = codes.route_type
"""
