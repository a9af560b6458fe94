"""Run-tracking jobs: run summaries, run comparison, the quality gate and early-stopping replay."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import tracking
from headway.operators.metrics import regression_metrics
from headway.operators.run_filter import filter_runs
from headway.session import new_run_dir
from headway.sources.sinks import append_table
from headway.sources.tables import read_table
from headway.plans.evaluation import REGRESSION_METRICS_SQL


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every run with its params, tags and latest metric values."""
    return tracking.run_summary(read_table(spark, folder, "runs"), read_table(spark, folder, "run_metrics"))


#: Arms of A/B tests, good evaluations, finished runs with another batch size, and recent refreshes.
RUN_FILTERS = (
    "tags.group IN ('control', 'treatment')",
    "tags.stage = 'evaluation' and metrics.mae <= 5 and metrics.r2 >= 0.8",
    "params.batch_size != '32' AND attributes.status = 'FINISHED'",
    "tags.note LIKE '%refresh%' AND attributes.start_time >= 1775000000000",
)


def run_filter(spark: SparkSession, folder: str, filters: tuple[str, ...] = RUN_FILTERS) -> DataFrame:
    """The runs that match each of some filter texts."""
    return filter_runs(read_table(spark, folder, "runs"), read_table(spark, folder, "run_metrics"), list(filters))


def run_compare(spark: SparkSession, folder: str) -> DataFrame:
    """The latest MAE of every known run beside its params and tags."""
    return tracking.run_compare(read_table(spark, folder, "runs"), read_table(spark, folder, "run_metrics"))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass flags of each evaluation run on MAE, RMSE and R squared."""
    return tracking.quality_gate(read_table(spark, folder, "runs"), read_table(spark, folder, "run_metrics"))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run's logged validation loss stops training with patience 5, and its best epoch."""
    return tracking.early_stopping(read_table(spark, folder, "run_metrics"), patience=5)


# Latest value per run and key: greatest step, then timestamp, then value (NaN as NULL, NULL lowest).
LATEST_METRICS_SQL = """
SELECT run_id, key, value FROM (
  SELECT run_id, key, CASE WHEN CAST(value AS VARCHAR) NOT LIKE '%nan' THEN value END AS value,
    row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, timestamp DESC,
      CASE WHEN CAST(value AS VARCHAR) NOT LIKE '%nan' THEN value END DESC NULLS LAST) AS rn
  FROM run_metrics) WHERE rn = 1
"""

RUN_SUMMARY_SQL = f"""
WITH l AS ({LATEST_METRICS_SQL}),
m AS (SELECT run_id, map_from_entries(list(struct_pack(k := key, v := value))) AS metrics FROM l GROUP BY run_id)
SELECT r.run_id, r.experiment_id, r.run_name, r.status, r.start_time, r.end_time, r.params, r.tags,
  COALESCE(m.metrics, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS metrics
FROM runs r LEFT JOIN m USING (run_id)
"""

RUN_FILTER_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL}),
m AS (SELECT run_id, experiment_id, unnest([
  CASE WHEN tags['group'] IN ('control', 'treatment') THEN 0 END,
  CASE WHEN tags['stage'] = 'evaluation' AND metrics['mae'] <= 5 AND metrics['r2'] >= 0.8 THEN 1 END,
  CASE WHEN params['batch_size'] <> '32' AND status = 'FINISHED' THEN 2 END,
  CASE WHEN tags['note'] LIKE '%refresh%' AND start_time >= 1775000000000 THEN 3 END]) AS k FROM s)
SELECT [{", ".join("'" + text.replace("'", "''") + "'" for text in RUN_FILTERS)}][k + 1] AS filter, run_id, experiment_id
FROM m WHERE k IS NOT NULL
"""

RUN_COMPARE_SQL = f"""
WITH ids AS (SELECT run_id FROM runs UNION SELECT run_id FROM run_metrics),
l AS (SELECT * FROM ({LATEST_METRICS_SQL}) WHERE key = 'mae')
SELECT ids.run_id, 'mae' AS metric_key, l.value, r.params, r.tags
FROM ids LEFT JOIN l USING (run_id) LEFT JOIN runs r USING (run_id)
"""

QUALITY_GATE_SQL = f"""
WITH l AS ({LATEST_METRICS_SQL}),
w AS (SELECT run_id, max(value) FILTER (WHERE key = 'mae') AS mae, max(value) FILTER (WHERE key = 'rmse') AS rmse,
        max(value) FILTER (WHERE key = 'r2') AS r2 FROM l GROUP BY run_id),
e AS (SELECT run_id, tags['model_name'] AS model_name,
        CASE WHEN regexp_full_match(tags['model_version'], '[+-]?[0-9]+') THEN TRY_CAST(tags['model_version'] AS BIGINT) END AS model_version
      FROM runs WHERE tags['stage'] = 'evaluation')
SELECT e.run_id, e.model_name, e.model_version, w.mae, w.rmse, w.r2,
  COALESCE(w.mae <= 10, false) AS mae_pass, COALESCE(w.rmse <= 15, false) AS rmse_pass, COALESCE(w.r2 >= 0.3, false) AS r2_pass,
  COALESCE(w.mae <= 10, false) AND COALESCE(w.rmse <= 15, false) AND COALESCE(w.r2 >= 0.3, false) AS passed
FROM e LEFT JOIN w USING (run_id)
"""

_RUN_LOG_APPEND_TEMPLATE = """
SELECT run_id, key, value, CAST(0 AS BIGINT) AS step FROM (
  UNPIVOT (""" + "{REGRESSION}" + """) ON mae, rmse, r2, mape INTO NAME key VALUE value)
WHERE value IS NOT NULL
"""

EARLY_STOPPING_SQL = """
WITH s AS (
  SELECT run_id, step, loss FROM (
    SELECT run_id, step, CASE WHEN CAST(value AS VARCHAR) NOT LIKE '%nan' THEN value END AS loss,
      row_number() OVER (PARTITION BY run_id, step ORDER BY timestamp DESC,
        CASE WHEN CAST(value AS VARCHAR) NOT LIKE '%nan' THEN value END DESC NULLS LAST) AS rn
    FROM run_metrics WHERE key = 'val_loss') WHERE rn = 1),
f AS (SELECT *, loss IS NOT NULL AND (prev_min IS NULL OR loss < prev_min) AS improve FROM (
  SELECT *, min(loss) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min FROM s)),
g AS (SELECT *, sum(CASE WHEN improve THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS grp FROM f),
w AS (SELECT *, row_number() OVER (PARTITION BY run_id, grp ORDER BY step) - CASE WHEN grp > 0 THEN 1 ELSE 0 END AS wait FROM g),
st AS (SELECT run_id, min(step) FILTER (WHERE wait = 5) AS stop, max(step) AS last FROM w GROUP BY run_id)
SELECT w.run_id, arg_min(w.step, w.loss) FILTER (WHERE w.improve) AS best_step, min(w.loss) FILTER (WHERE w.improve) AS best_loss,
  COALESCE(st.stop, st.last) AS stop_step, st.stop IS NOT NULL AS stopped_early, count(*) AS epochs
FROM w JOIN st USING (run_id) WHERE w.step <= COALESCE(st.stop, st.last)
GROUP BY w.run_id, st.stop, st.last
"""


def run_log_append(spark: SparkSession, folder: str, tracking_root: str | None = None) -> DataFrame:
    """Measure every run's stored predictions and append the metrics to the run log as step-0 values.

    The wide per-run metrics are unpivoted into (run_id, key, value, step,
    timestamp) rows and appended in one write; returns the appended rows.
    """
    root = tracking_root or f"{new_run_dir(spark, 'run-log')}/tracking"
    at_ms = int(time.time() * 1000)
    keys = ["mae", "rmse", "r2", "mape"]
    wide = regression_metrics(read_table(spark, folder, "eval_predictions"), ["run_id"])
    rows = wide.unpivot("run_id", keys, "key", "value").where(F.col("value").isNotNull()).select(
        "run_id", "key", "value", F.lit(0).cast("bigint").alias("step"), F.lit(at_ms).cast("bigint").alias("timestamp")
    )
    path = f"{root}/run_metrics"
    append_table(rows, path)
    return spark.read.parquet(path).where(F.col("timestamp") == at_ms).select("run_id", "key", "value", "step")


def _run_log_sql() -> str:
    return _RUN_LOG_APPEND_TEMPLATE.replace("{REGRESSION}", f"SELECT run_id, mae, rmse, r2, mape FROM ({REGRESSION_METRICS_SQL})")


RUN_LOG_APPEND_SQL = _run_log_sql()
