"""Serving-health jobs over the prediction log, in batch form: windows, SLO flags, rollback
decisions and guards, and serving counters. The streaming forms live in ``headway.streaming``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.columns import nan_to_null
from headway.operators import health
from headway.sources.tables import read_table


def serving_log(spark: SparkSession, folder: str, since=None, until=None) -> DataFrame:
    """The prediction log, optionally limited to event times in [since, until).

    The bounds are plain column predicates, so they reach the Parquet scan as
    pushed filters and skip row groups (and partitions of a table partitioned
    by date) outside the range.
    """
    log = read_table(spark, folder, "serving_log")
    if since is not None:
        log = log.where(F.col("ts") >= F.lit(since).cast("timestamp"))
    if until is not None:
        log = log.where(F.col("ts") < F.lit(until).cast("timestamp"))
    return log


def batch_health_windows(spark: SparkSession, folder: str, window: str = "1 hour", slide: str | None = None,
                         approx_accuracy: int | None = None, since=None, until=None) -> DataFrame:
    """Health windows of the whole log, or of windows starting in [since, until) when bounds are given."""
    log = health.distinct_predictions(serving_log(spark, folder, since, until))
    return health.health_windows(log, window, slide, approx_accuracy)


def slo_breach(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly health windows flagged against the 100 ms p95 and 1% error targets."""
    return health.slo_breach(batch_health_windows(spark, folder))


def rollback_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-back decision and reason for every hourly health window."""
    return health.rollback_decision(batch_health_windows(spark, folder))


def latest_window_end(log: DataFrame, window_s: int = 3600):
    """End of the tumbling window holding the latest event: one max over the ts column."""
    latest = log.agg(F.max("ts")).first()[0]
    if latest is None:
        return None
    start = latest.timestamp() // window_s * window_s
    # An aware instant, so that the literal means the same under any local time zone.
    return dt.datetime.fromtimestamp(start + window_s, dt.timezone.utc)


def rollback_guards(spark: SparkSession, folder: str, enabled: bool = True, as_of=None,
                    max_age_s: int = 3600, min_requests: int = 100) -> DataFrame:
    """Roll-back decisions with what blocks them: switched off, missing metrics, stale or low traffic."""
    decided = health.with_rollback_decision(batch_health_windows(spark, folder))
    if as_of is None:
        # The latest window end follows from the latest event time: a scalar from one column.
        as_of = latest_window_end(read_table(spark, folder, "serving_log"))
    guarded = health.with_rollback_guards(decided, as_of, enabled, max_age_s, min_requests)
    return guarded.select("model_name", "model_version", "window_start", "rollback", "blocked_by", "rollback_allowed")


def daily_rollback_windows(log: DataFrame, min_requests: int = 100) -> DataFrame:
    """Health, rollback decision and what blocks it per model version and UTC day of a prediction log.

    Days gather enough requests to judge versions whose hours are too quiet. Each day is judged as it
    closes, so none is stale.
    """
    rows = health.distinct_predictions(log.withColumn("latency_ms", nan_to_null("latency_ms")))
    decided = health.with_rollback_decision(health.health_windows(rows, "1 day"))
    return health.with_rollback_guards(decided, None, min_requests=min_requests).select(
        *health.HEALTH_COLUMNS, "rollback", "reason", "blocked_by", "rollback_allowed"
    )


def rollback_windows_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollback decisions over the prediction log and the busy log kept for trying out the monitor."""
    replay = read_table(spark, folder, "replay_log")
    return daily_rollback_windows(serving_log(spark, folder).select(*health.LOG_COLUMNS).unionByName(replay.select(*health.LOG_COLUMNS)))


def serving_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Serving counters and the cumulative latency histogram per model version."""
    return health.serving_metrics(read_table(spark, folder, "serving_log"))


HOURLY_WINDOWS_SQL = """
SELECT model_name, model_version, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
  to_timestamp(floor(epoch(ts) / 3600) * 3600 + 3600) AS window_end, count(*) AS request_count,
  avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0.0 END) AS error_rate, quantile_cont(latency_ms, 0.95) AS latency_p95_ms
FROM (SELECT DISTINCT * FROM serving_log)
GROUP BY ALL
"""

SLIDING_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM serving_log),
x AS (SELECT d.*, to_timestamp((floor(epoch(ts) / 300) - k) * 300) AS window_start
      FROM d, range(0, 12) r(k))
SELECT model_name, model_version, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS request_count,
  avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0.0 END) AS error_rate, quantile_cont(latency_ms, 0.95) AS latency_p95_ms
FROM x GROUP BY ALL
"""

SLO_BREACH_SQL = f"""
SELECT model_name, model_version, window_start, COALESCE(latency_p95_ms > 100, false) AS latency_breach,
  error_rate > 0.01 AS error_breach, COALESCE(latency_p95_ms > 100, false) OR error_rate > 0.01 AS breach
FROM ({HOURLY_WINDOWS_SQL})
"""

DECISION_SQL = f"""
SELECT *, reason IN ('error_rate', 'latency') AS rollback FROM (
  SELECT *, CASE WHEN request_count = 0 THEN 'no_metrics' WHEN COALESCE(error_rate, 0) > 0.05 THEN 'error_rate'
    WHEN COALESCE(latency_p95_ms, 0) > 200 THEN 'latency' ELSE 'healthy' END AS reason
  FROM ({HOURLY_WINDOWS_SQL}))
"""

ROLLBACK_DECISION_SQL = f"""
SELECT model_name, model_version, window_start, window_end, rollback, reason FROM ({DECISION_SQL})
"""

ROLLBACK_GUARDS_SQL = f"""
WITH d AS ({DECISION_SQL}), a AS (SELECT max(window_end) AS as_of FROM d)
SELECT model_name, model_version, window_start, rollback, blocked_by, rollback AND blocked_by IS NULL AS rollback_allowed
FROM (SELECT d.*, CASE WHEN error_rate IS NULL OR latency_p95_ms IS NULL THEN 'missing_metrics'
    WHEN a.as_of - window_end > INTERVAL 1 HOUR THEN 'stale' WHEN request_count < 100 THEN 'low_traffic' END AS blocked_by
  FROM d, a)
"""

ROLLBACK_WINDOWS_DAILY_SQL = """
WITH l AS (SELECT * FROM serving_log UNION SELECT * FROM replay_log),
w AS (SELECT model_name, model_version, to_timestamp(floor(epoch(ts) / 86400) * 86400) AS window_start,
    to_timestamp(floor(epoch(ts) / 86400) * 86400 + 86400) AS window_end, count(*) AS request_count,
    avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0.0 END) AS error_rate,
    quantile_cont(CASE WHEN CAST(latency_ms AS VARCHAR) NOT LIKE '%nan' THEN latency_ms END, 0.95) AS latency_p95_ms
  FROM l GROUP BY ALL),
d AS (SELECT *, CASE WHEN error_rate > 0.05 THEN 'error_rate' WHEN latency_p95_ms > 200 THEN 'latency' ELSE 'healthy' END AS reason,
    CASE WHEN latency_p95_ms IS NULL THEN 'missing_metrics' WHEN request_count < 100 THEN 'low_traffic' END AS blocked_by FROM w)
SELECT model_name, model_version, window_start, window_end, request_count, error_rate, latency_p95_ms,
  reason <> 'healthy' AS rollback, reason, blocked_by, reason <> 'healthy' AND blocked_by IS NULL AS rollback_allowed
FROM d
"""

SERVING_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM serving_log),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'infinity'::DOUBLE]) AS le),
c AS (SELECT model_name, model_version, count(*) FILTER (WHERE status = 'ok') AS n_success, count(latency_ms) AS latency_count,
        COALESCE(sum(latency_ms / 1000.0), 0) AS latency_sum_s FROM d GROUP BY ALL)
SELECT c.model_name, c.model_version, b.le,
  (SELECT count(*) FROM d WHERE d.model_name = c.model_name AND d.model_version = c.model_version AND d.latency_ms / 1000.0 <= b.le) AS bucket_count,
  c.n_success, c.latency_count, c.latency_sum_s
FROM c, b
"""
