"""Streaming jobs over a table folder: each reads its tables as file streams, runs to the end
of the available input with checkpoints in the shared folder, and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.session import new_run_dir
from headway.sources.tables import read_stream_table, read_table
from headway.streaming import counters, feedback, ingest, rollback
from headway.streaming import health as health_stream


def _health(spark: SparkSession, folder: str, window: str, slide: str | None, approx: int | None) -> DataFrame:
    work = new_run_dir(spark, "health")
    return health_stream.stream_health_windows(
        read_stream_table(spark, folder, "serving_log"), read_table(spark, folder, "serving_log"),
        f"{work}/windows", f"{work}/checkpoint", window=window, slide=slide, approx_accuracy=approx,
    )


def health_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly health windows from the prediction log read as a stream, exact p95."""
    return _health(spark, folder, "1 hour", None, None)


def health_windows_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly health windows from the stream with a sketch p95."""
    return _health(spark, folder, "1 hour", None, 10_000)


def health_windows_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour health windows every five minutes from the stream."""
    return _health(spark, folder, "1 hour", "5 minutes", None)


def stream_serving_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Serving counters kept up to date from the prediction log stream."""
    work = new_run_dir(spark, "counters")
    return counters.stream_serving_metrics(read_stream_table(spark, folder, "serving_log"), f"{work}/counters", f"{work}/checkpoint")


def record_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """The feedback table appended from the feedback stream, with known-prediction flags."""
    work = new_run_dir(spark, "feedback")
    return feedback.record_feedback(read_stream_table(spark, folder, "feedback"), read_table(spark, folder, "serving_log"),
                                    f"{work}/feedback", f"{work}/checkpoint")


def feedback_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The latest observed value per prediction, upserted from the feedback stream."""
    work = new_run_dir(spark, "feedback-latest")
    return feedback.feedback_latest_upsert(read_stream_table(spark, folder, "feedback"), f"{work}/latest", f"{work}/checkpoint")


def stream_feedback_join(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction log and feedback joined as two streams."""
    work = new_run_dir(spark, "feedback-join")
    return feedback.stream_feedback_join(read_stream_table(spark, folder, "serving_log"),
                                         read_stream_table(spark, folder, "feedback"), read_table(spark, folder, "serving_log"),
                                         f"{work}/joined", f"{work}/checkpoint")


def incremental_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips ingested from newly arrived trip files, each trip once."""
    work = new_run_dir(spark, "ingest")
    table = f"{work}/trips"
    ingest.ingest_trips(read_stream_table(spark, folder, "trips"), table, f"{work}/checkpoint")
    return spark.read.parquet(table).select("trip_id", "route_id", "service_id", "shape_id", "direction_id")


def stream_rollback(spark: SparkSession, folder: str, min_requests: int = 100) -> DataFrame:
    """Automatic rollback of unhealthy live versions from the prediction log stream."""
    work = new_run_dir(spark, "rollback")
    return rollback.stream_rollback(read_stream_table(spark, folder, "serving_log"), read_table(spark, folder, "serving_log"),
                                    read_table(spark, folder, "model_versions"), f"{work}/registry",
                                    f"{work}/windows", f"{work}/checkpoint", min_requests=min_requests)
