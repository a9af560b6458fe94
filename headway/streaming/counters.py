"""Serving counters kept up to date from the prediction log stream.

Redelivered copies are dropped with watermark-bounded state, the counters per
model version are a streaming aggregate in update mode, and every
micro-batch's changed rows go to an upsert log partitioned by epoch. A
replayed epoch rewrites its own partition, and readers take each model
version's newest row, so restarts change nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from headway.operators import health
from headway.sources.sinks import epoch_upsert, latest_per_key, log_schema, read_log
from headway.streaming.common import run_available
from headway.streaming.health import LATENESS, deduplicated

KEYS = ["model_name", "model_version"]


def stream_serving_metrics(stream: DataFrame, log_path: str, checkpoint: str, lateness: str = LATENESS) -> DataFrame:
    counters = health.serving_counters(deduplicated(stream, lateness))
    run_available(
        counters.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: epoch_upsert(batch, epoch, log_path))
    )
    latest = latest_per_key(read_log(stream.sparkSession, log_path, log_schema(counters)), KEYS)
    return health.histogram_rows(latest)
