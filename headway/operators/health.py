"""Serving health: event-time windows over the prediction log, SLO flags, rollback decisions and guards,
and the serving counters with a cumulative latency histogram.

The same functions serve the stored log and the rows that a stream has delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import nan_to_null
from headway.functions.stats import approx_quantile, sorted_quantile

# Latency histogram bucket bounds in seconds (inclusive), ending with +Inf.
LATENCY_BUCKETS_S = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]

HEALTH_COLUMNS = ["model_name", "model_version", "window_start", "window_end", "request_count", "error_rate", "latency_p95_ms"]


LOG_COLUMNS = ["prediction_id", "ts", "model_name", "model_version", "latency_ms", "status"]


def distinct_predictions(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per prediction_id, keeping the given columns (default: those health needs).

    Redelivered copies are identical, so a distinct over the projected columns
    is one row per prediction; it runs as a hash aggregate on all columns
    instead of a sort-based first() per column. Rows are first hash-partitioned
    on prediction_id, which satisfies the distinct and leaves the result
    partitioned for joins on prediction_id (such as the feedback join).
    """
    cols = columns or LOG_COLUMNS
    if "prediction_id" not in cols:
        cols = ["prediction_id", *cols]
    return log.select(*cols).repartition("prediction_id").distinct()


def interval_micros(text: str) -> int:
    n, unit = text.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(n) * seconds[unit.removesuffix("s")] * 1_000_000


def health_windows(log: DataFrame, window: str = "1 hour", slide: str | None = None,
                   approx_accuracy: int | None = None) -> DataFrame:
    """Request count, error rate and p95 latency per model version and event-time window.

    Windows are aligned to the epoch, so hourly windows start on UTC hours. The
    exact p95 interpolates at 0.95 (k - 1) over the k non-null latencies; with
    ``approx_accuracy`` a bounded sketch replaces it (rank error about k / accuracy).
    The input must already hold one row per prediction.
    """
    if slide and not approx_accuracy:
        return _sliding_windows(log, interval_micros(window), interval_micros(slide))
    w = F.window("ts", window, slide) if slide else F.window("ts", window)
    p95 = (approx_quantile("latency_ms", 0.95, approx_accuracy) if approx_accuracy
           else F.percentile("latency_ms", 0.95))
    agg = log.groupBy("model_name", "model_version", w.alias("window")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.avg(F.when(F.col("status") == "error", F.lit(1.0)).otherwise(F.lit(0.0))).alias("error_rate"),
        p95.cast("double").alias("latency_p95_ms"),
    )
    return agg.select(
        "model_name", "model_version",
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "request_count", "error_rate", "latency_p95_ms",
    )


def _sliding_windows(log: DataFrame, length: int, step: int) -> DataFrame:
    """Overlapping windows with exact p95, for a length and step in microseconds.

    Windows are made in blocks of neighbouring ones, each about one window length long. A row is shuffled
    to the one or two blocks that need it instead of once for every window, and sorted once per block.
    """
    span = -(-length // step) * step
    ts = F.unix_micros("ts")
    block = ts - F.pmod(ts, F.lit(span))
    # The last window of the block before reaches into this one.
    blocks = F.when(ts < block + (length - step), F.array(block, block - span)).otherwise(F.array(block))
    row = F.struct("latency_ms", ts.alias("at"), (F.col("status") == "error").alias("failed"))
    sorted_rows = log.select("model_name", "model_version", F.explode(blocks).alias("block"), row.alias("row")).groupBy(
        "model_name", "model_version", "block"
    ).agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def window_at(offset):
        start = F.col("block") + offset
        rows = F.filter("rows", lambda r: (r["at"] >= start) & (r["at"] < start + length))
        return F.struct(start.alias("start"), rows.alias("rows"))

    offsets = F.array(*[F.lit(k).cast("bigint") for k in range(0, span, step)])
    windows = sorted_rows.select("model_name", "model_version", F.explode(F.transform(offsets, window_at)).alias("w")).select(
        "model_name", "model_version", F.col("w.start").alias("start"), F.size("w.rows").cast("bigint").alias("request_count"),
        F.size(F.filter("w.rows.failed", lambda failed: failed)).alias("failed"), F.array_compact("w.rows.latency_ms").alias("latencies"),
    )
    return windows.where("request_count > 0").select(
        "model_name", "model_version",
        F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + length).alias("window_end"),
        "request_count", (F.col("failed") / F.col("request_count")).alias("error_rate"),
        sorted_quantile(F.col("latencies"), 0.95).alias("latency_p95_ms"),
    )


def slo_breach(windows: DataFrame, latency_limit_ms: float = 100.0, error_limit: float = 0.01) -> DataFrame:
    lat = F.coalesce(F.col("latency_p95_ms") > latency_limit_ms, F.lit(False))
    err = F.coalesce(F.col("error_rate") > error_limit, F.lit(False))
    return windows.select(
        "model_name", "model_version", "window_start",
        lat.alias("latency_breach"), err.alias("error_breach"), (lat | err).alias("breach"),
    )


def with_rollback_decision(windows: DataFrame, error_limit: float = 0.05, latency_limit_ms: float = 200.0) -> DataFrame:
    """Adds rollback and reason: first match of no metrics, error rate, latency, else healthy.

    A NULL or NaN metric counts as 0, and a value equal to its limit keeps.
    """
    err = F.coalesce(nan_to_null("error_rate"), F.lit(0.0))
    lat = F.coalesce(nan_to_null("latency_p95_ms"), F.lit(0.0))
    n = F.coalesce(F.col("request_count"), F.lit(0))
    reason = (
        F.when(n == 0, F.lit("no_metrics"))
        .when(err > error_limit, F.lit("error_rate"))
        .when(lat > latency_limit_ms, F.lit("latency"))
        .otherwise(F.lit("healthy"))
    )
    return windows.withColumn("reason", reason).withColumn("rollback", F.col("reason").isin("error_rate", "latency"))


def rollback_decision(windows: DataFrame, error_limit: float = 0.05, latency_limit_ms: float = 200.0) -> DataFrame:
    d = with_rollback_decision(windows, error_limit, latency_limit_ms)
    return d.select("model_name", "model_version", "window_start", "window_end", "rollback", "reason")


def with_rollback_guards(decided: DataFrame, as_of, enabled: bool = True, max_age_s: int = 3600,
                         min_requests: int = 100) -> DataFrame:
    """Adds blocked_by (first of disabled, missing_metrics, stale, low_traffic) and rollback_allowed.

    ``as_of`` is a timestamp literal or column; ``None`` disables the staleness
    check (a window judged as it closes is never stale).
    """
    blocked = F.when(F.lit(not enabled), F.lit("disabled")).when(
        nan_to_null("error_rate").isNull() | nan_to_null("latency_p95_ms").isNull(), F.lit("missing_metrics")
    )
    if as_of is not None:
        as_of_col = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("timestamp")
        age_s = F.unix_micros(as_of_col) - F.unix_micros(F.col("window_end"))
        blocked = blocked.when(age_s > F.lit(max_age_s * 1_000_000), F.lit("stale"))
    blocked = blocked.when(F.col("request_count") < min_requests, F.lit("low_traffic"))
    return decided.withColumn("blocked_by", blocked).withColumn(
        "rollback_allowed", F.col("rollback") & F.col("blocked_by").isNull()
    )


def serving_counters(log: DataFrame) -> DataFrame:
    """Per model version: cumulative bucket counts (wide), successes, latency count and sum.

    The input must hold one row per prediction. Calls with NULL latency fall in
    no bucket; failed calls count in the buckets.
    """
    lat_s = F.col("latency_ms") / F.lit(1000.0)
    buckets = [F.count_if(lat_s <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(LATENCY_BUCKETS_S)]
    return log.groupBy("model_name", "model_version").agg(
        *buckets,
        F.count_if(F.col("status") == "ok").alias("n_success"),
        F.count("latency_ms").alias("latency_count"),
        F.sum(lat_s).alias("latency_sum_s"),
    )


def histogram_rows(counters: DataFrame) -> DataFrame:
    """One row per bucket bound le from the wide counters."""
    entries = F.array(*[
        F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").cast("bigint").alias("bucket_count"))
        for i, b in enumerate(LATENCY_BUCKETS_S)
    ])
    return counters.select(
        "model_name", "model_version", F.explode(entries).alias("_b"), "n_success", "latency_count",
        F.coalesce(F.col("latency_sum_s"), F.lit(0.0)).alias("latency_sum_s"),
    ).select(
        "model_name", "model_version", F.col("_b.le").alias("le"), F.col("_b.bucket_count").alias("bucket_count"),
        "n_success", "latency_count", "latency_sum_s",
    )


def serving_metrics(log: DataFrame) -> DataFrame:
    return histogram_rows(serving_counters(distinct_predictions(log)))
