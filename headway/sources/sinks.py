"""Sinks: result tables, the run-tracking log and replay-safe upsert logs.

All sinks are Parquet tables in a shared folder. Appends are whole Spark jobs,
so a failed job leaves no partial rows behind under the output committer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

RUNS_SCHEMA = (
    "run_id string, experiment_id string, run_name string, status string, start_time bigint, "
    "end_time bigint, params map<string,string>, tags map<string,string>"
)
RUN_METRICS_SCHEMA = "run_id string, key string, value double, step bigint, timestamp bigint"


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table in place of any earlier contents at that path."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def str_map(pairs: dict[str, Column | str]) -> Column:
    """A map<string,string> column from names to columns or literal text."""
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), (v if isinstance(v, Column) else F.lit(v)).cast("string")]
    return F.create_map(*args) if args else F.create_map().cast("map<string,string>")


def log_runs(wide: DataFrame, tracking_root: str, metric_columns: list[str], at_ms: int) -> None:
    """Record one tracked run per row of a wide frame, with its metrics in long form.

    ``wide`` holds run_id, experiment_id, run_name, params, tags and one column
    per metric; the metrics are unpivoted into (run_id, key, value, step 0,
    timestamp) rows and appended beside the runs.
    """
    runs = wide.select(
        "run_id", "experiment_id", "run_name", F.lit("FINISHED").alias("status"),
        F.lit(at_ms).cast("bigint").alias("start_time"), F.lit(at_ms).cast("bigint").alias("end_time"),
        "params", "tags",
    )
    append_table(runs, f"{tracking_root}/runs")
    metrics = wide.select("run_id", *[F.col(c).cast("double").alias(c) for c in metric_columns]).unpivot(
        "run_id", metric_columns, "key", "value"
    )
    metrics = metrics.where(F.col("value").isNotNull()).select(
        "run_id", "key", "value", F.lit(0).cast("bigint").alias("step"), F.lit(at_ms).cast("bigint").alias("timestamp")
    )
    append_table(metrics, f"{tracking_root}/run_metrics")


def log_schema(batch: DataFrame) -> StructType:
    """Schema of the upsert log that batches of this kind are written to."""
    return StructType([*batch.schema.fields]).add("epoch", LongType())


def epoch_upsert(batch: DataFrame, epoch_id: int, path: str) -> None:
    """Write a micro-batch's rows as partition ``epoch=<id>``, replacing any earlier attempt.

    A replayed epoch rewrites the same partition, so the log holds each epoch
    once; readers keep the newest row per key (see ``latest_per_key``).
    """
    (
        batch.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """An upsert log as a table; empty as long as no batch has written a row."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(log: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """Newest row per key of an upsert log: the greatest ``order`` (default the epoch)."""
    order = order if order is not None else F.col("epoch")
    value_cols = [c for c in log.columns if c not in keys and c != "epoch"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
    return best.select(*keys, *[F.col("_v").getField(c).alias(c) for c in value_cols])
