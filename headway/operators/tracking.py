"""Run-tracking operators: latest metric values, run summaries, comparisons, gates and early stopping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.columns import nan_to_null

# Quality gate thresholds used by evaluation; the configured stricter set is GATE_CONFIGURED.
GATE_DEFAULT = {"mae": 10.0, "rmse": 15.0, "r2": 0.3}
GATE_CONFIGURED = {"mae": 5.0, "rmse": 7.0, "r2": 0.8}
# Direction of each gate: a metric passes at or below ("max") or at or above ("min") its threshold.
GATE_DIRECTION = {"mae": "max", "rmse": "max", "r2": "min"}


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """One row per (run_id, key): the value with the greatest step, then timestamp, then value.

    NaN is read as NULL, and NULL ranks below any number. ``max`` over a struct
    compares field by field with NULL lowest, and aggregates partially before
    the shuffle, so a run with many logged values costs one small state.
    """
    v = nan_to_null("value")
    best = metrics.groupBy("run_id", "key").agg(
        F.max(F.struct(F.col("step"), F.col("timestamp"), v.alias("value"))).alias("_best")
    )
    return best.select("run_id", "key", F.col("_best.value").alias("value"),
                       F.col("_best.step").alias("step"), F.col("_best.timestamp").alias("timestamp"))


def run_summary(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each run's header, params and tags with a map of its latest metric values."""
    latest = latest_metrics(metrics)
    maps = latest.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics")
    )
    empty = F.create_map().cast("map<string,double>")
    return runs.join(maps, on="run_id", how="left").select(
        "run_id", "experiment_id", "run_name", "status", "start_time", "end_time", "params", "tags",
        F.coalesce(F.col("metrics"), empty).alias("metrics"),
    )


def run_compare(runs: DataFrame, metrics: DataFrame, run_ids: DataFrame | None = None, metric_key: str = "mae") -> DataFrame:
    """One metric's latest value beside the params and tags of each listed run.

    ``run_ids`` is a one-column frame of ids; by default every id found in runs
    or in the metric log. Ids absent from runs get NULL params and tags.
    """
    if run_ids is None:
        run_ids = runs.select("run_id").unionByName(metrics.select("run_id"))
    ids = run_ids.select("run_id").distinct()
    value = latest_metrics(metrics.where(F.col("key") == metric_key)).select("run_id", "value")
    out = ids.join(value, on="run_id", how="left").join(runs.select("run_id", "params", "tags"), on="run_id", how="left")
    return out.select("run_id", F.lit(metric_key).alias("metric_key"), "value", "params", "tags")


def int_text(c) -> F.Column:
    """An integer written as text (optional sign, digits only), else NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def quality_gate(runs: DataFrame, metrics: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Pass flags per metric and overall for each evaluation run; a missing metric fails."""
    thresholds = thresholds or GATE_DEFAULT
    evals = runs.where(F.col("tags").getItem("stage") == "evaluation").select(
        "run_id",
        F.col("tags").getItem("model_name").alias("model_name"),
        int_text(F.col("tags").getItem("model_version")).alias("model_version"),
    )
    keys = list(thresholds)
    latest = latest_metrics(metrics.where(F.col("key").isin(*keys)))
    wide = latest.groupBy("run_id").agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys])
    out = evals.join(wide, on="run_id", how="left")
    passes = []
    for k in keys:
        cond = F.col(k) <= thresholds[k] if GATE_DIRECTION.get(k, "max") == "max" else F.col(k) >= thresholds[k]
        out = out.withColumn(f"{k}_pass", F.coalesce(cond, F.lit(False)))
        passes.append(F.col(f"{k}_pass"))
    overall = passes[0]
    for p in passes[1:]:
        overall = overall & p
    return out.withColumn("passed", overall).select(
        "run_id", "model_name", "model_version", *keys, *[f"{k}_pass" for k in keys], "passed"
    )


def early_stopping(metrics: DataFrame, patience: int = 5, key: str = "val_loss") -> DataFrame:
    """Replay a logged validation-loss series: where patience runs out and which epoch is best.

    Per run and step the loss is the latest-timestamp value (larger on ties).
    A step improves when its loss is strictly below every earlier loss; the wait
    counter is the number of steps since the last improvement (or the start).
    Windows are partitioned by run, so each run's epochs are ordered on one task.
    """
    v = nan_to_null("value")
    per_step = metrics.where(F.col("key") == key).groupBy("run_id", "step").agg(
        F.max(F.struct(F.col("timestamp"), v.alias("value"))).getField("value").alias("loss")
    )
    by_step = Window.partitionBy("run_id").orderBy("step")
    before = by_step.rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_step.withColumn("_prev_min", F.min("loss").over(before)).withColumn(
        "_improve",
        F.col("loss").isNotNull() & (F.col("_prev_min").isNull() | (F.col("loss") < F.col("_prev_min"))),
    )
    flagged = flagged.withColumn("_grp", F.sum(F.col("_improve").cast("int")).over(by_step.rowsBetween(Window.unboundedPreceding, 0)))
    in_grp = Window.partitionBy("run_id", "_grp").orderBy("step")
    flagged = flagged.withColumn(
        "_wait", F.row_number().over(in_grp) - F.when(F.col("_grp") > 0, F.lit(1)).otherwise(F.lit(0))
    ).withColumn("_pos", F.row_number().over(by_step))
    stops = flagged.groupBy("run_id").agg(
        F.min(F.when(F.col("_wait") == patience, F.col("step"))).alias("_stop"),
        F.max("step").alias("_last"),
    )
    joined = flagged.join(stops, on="run_id", how="inner").withColumn(
        "stop_step", F.coalesce(F.col("_stop"), F.col("_last"))
    )
    upto = joined.where(F.col("step") <= F.col("stop_step")).withColumn("stopped_early", F.col("_stop").isNotNull())
    return upto.groupBy("run_id", "stop_step", "stopped_early").agg(
        F.min_by(F.col("step"), F.when(F.col("_improve"), F.struct(F.col("loss"), F.col("step")))).alias("best_step"),
        F.min(F.when(F.col("_improve"), F.col("loss"))).alias("best_loss"),
        F.count(F.lit(1)).alias("epochs"),
    ).select("run_id", "best_step", "best_loss", "stop_step", "stopped_early", "epochs")
