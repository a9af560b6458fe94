"""A/B jobs over the tracking tables: arm runs, arm predictions, metrics, tests and the stored report."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import experiments as ab
from headway.session import new_run_dir
from headway.sources.sinks import append_table, log_runs, str_map
from headway.sources.tables import read_table


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """Runs tagged exactly as the control or treatment arm, with their experiment and model version."""
    return ab.run_search(read_table(spark, folder, "runs"))


def prediction_tag_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stored prediction rows with their run's group and model_version tags."""
    return ab.prediction_tag_join(read_table(spark, folder, "eval_predictions"), read_table(spark, folder, "runs"))


def prediction_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction rows of every experiment's control and treatment runs, stacked, NaN as null."""
    return ab.prediction_scan(read_table(spark, folder, "runs"), read_table(spark, folder, "eval_predictions"))


def arm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE, R squared and MAPE per experiment and arm."""
    return ab.arm_metrics(prediction_scan(spark, folder), ["experiment_id"])


def ab_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled two-sided t-test of absolute errors per experiment, control minus treatment."""
    return ab.ab_ttest(prediction_scan(spark, folder), ["experiment_id"])


def ab_effect_size(spark: SparkSession, folder: str) -> DataFrame:
    """Cohen's d of absolute errors per experiment, treatment minus control, with its label."""
    return ab.ab_effect_size(prediction_scan(spark, folder), ["experiment_id"])


def ab_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Stable A/B arm of each distinct request, 50/50 by keyed hash."""
    return ab.ab_assign(read_table(spark, folder, "requests"), "request_id")


def store_ab_report(report: DataFrame, results_root: str, tracking_root: str, alpha: float, min_samples: int) -> DataFrame:
    """Store the report with its time and experiment, and log one comparison run per experiment.

    Returns the stored rows of this report, read back from the result table.
    """
    at_ms = int(time.time() * 1000)
    report_id = uuid.uuid4().hex
    stored = report.withColumn("report_id", F.lit(report_id)).withColumn(
        "reported_at", F.timestamp_millis(F.lit(at_ms))
    )
    path = f"{results_root}/ab_reports"
    append_table(stored, path, ["experiment_id"])
    written = report.sparkSession.read.schema(stored.schema).parquet(path).where(F.col("report_id") == report_id)
    metric_cols = [c for c in ab.AB_REPORT_COLUMNS if c not in ("magnitude",)]
    wide = written.select(
        F.md5(F.concat(F.lit(report_id + ":"), F.col("experiment_id"))).alias("run_id"),
        "experiment_id",
        F.concat(F.lit("ab-compare-"), F.col("experiment_id")).alias("run_name"),
        str_map({"alpha": str(alpha), "min_samples": str(min_samples)}).alias("params"),
        str_map({"stage": "ab_comparison", "effect_magnitude": F.col("magnitude"), "report_id": report_id}).alias("tags"),
        *[F.col(c) for c in metric_cols],
    )
    log_runs(wide, tracking_root, metric_cols, at_ms)
    return written.select("experiment_id", *ab.AB_REPORT_COLUMNS)


def ab_report(spark: SparkSession, folder: str, alpha: float = 0.05, min_samples: int = 1000) -> DataFrame:
    """The whole A/B comparison per experiment, stored with its time and logged as a comparison run."""
    report = ab.ab_report(read_table(spark, folder, "runs"), read_table(spark, folder, "eval_predictions"),
                          None, alpha, min_samples)
    root = new_run_dir(spark, "ab_report")
    return store_ab_report(report, f"{root}/results", f"{root}/tracking", alpha, min_samples)


def ab_report_view(spark: SparkSession, folder: str) -> DataFrame:
    """The report without storing it."""
    return ab.ab_report(read_table(spark, folder, "runs"), read_table(spark, folder, "eval_predictions"))


RUN_SEARCH_SQL = """
SELECT run_id, experiment_id, tags['group'] AS arm, tags['model_version'] AS model_version, status
FROM runs WHERE tags['group'] IN ('control', 'treatment')
"""

PREDICTION_TAG_JOIN_SQL = """
SELECT e.run_id, e.trip_id, e.actual, e.predicted, r.tags['group'] AS arm, r.tags['model_version'] AS model_version
FROM eval_predictions e JOIN runs r ON e.run_id = r.run_id
"""

PREDICTION_SCAN_SQL = f"""
SELECT s.experiment_id, e.run_id, e.trip_id, s.arm, s.model_version,
  CASE WHEN CAST(e.actual AS VARCHAR) NOT LIKE '%nan' THEN e.actual END AS actual,
  CASE WHEN CAST(e.predicted AS VARCHAR) NOT LIKE '%nan' THEN e.predicted END AS predicted
FROM eval_predictions e JOIN ({RUN_SEARCH_SQL}) s ON e.run_id = s.run_id
"""

# Complete pairs of the arm rows, with the absolute error.
ARM_ROWS_SQL = f"""
SELECT experiment_id, arm, actual, predicted, actual - predicted AS e, abs(actual - predicted) AS ae
FROM ({PREDICTION_SCAN_SQL}) WHERE actual IS NOT NULL AND predicted IS NOT NULL
"""

ARM_METRICS_SQL = f"""
SELECT experiment_id, arm, count(*) AS n, avg(ae) AS mae, sqrt(avg(e * e)) AS rmse,
  CASE WHEN var_pop(actual) = 0 THEN NULL ELSE 1 - sum(e * e) / (var_pop(actual) * count(*)) END AS r2,
  100 * avg(CASE WHEN actual <> 0 THEN ae / abs(actual) END) AS mape
FROM ({ARM_ROWS_SQL}) GROUP BY experiment_id, arm
"""

# Per-experiment moments of |e| for both arms; the p-value integrates the t density
# from 0 to |t| with Simpson's rule (2,000 steps), as DuckDB has no t distribution.
def ab_stats_sql(arm_rows_sql: str) -> str:
    """Two-arm statistics over rows (experiment_id, arm, actual, predicted, e, ae)."""
    return AB_STATS_TEMPLATE.replace("{ARM_ROWS}", arm_rows_sql)


AB_MOMENTS_SQL = f"""
WITH a AS (SELECT experiment_id, arm, count(*) AS n, avg(ae) AS m, var_samp(ae) AS v, avg(e * e) AS mse,
             var_pop(actual) AS vp, 100 * avg(CASE WHEN actual <> 0 THEN ae / abs(actual) END) AS mape,
             sum(e * e) AS sse
           FROM ({{ARM_ROWS}}) GROUP BY experiment_id, arm)
SELECT c.experiment_id, c.n AS n_c, t.n AS n_t, c.m AS m_c, t.m AS m_t, c.v AS v_c, t.v AS v_t,
  sqrt(c.mse) AS rmse_c, sqrt(t.mse) AS rmse_t,
  CASE WHEN c.vp = 0 THEN NULL ELSE 1 - c.sse / (c.vp * c.n) END AS r2_c,
  CASE WHEN t.vp = 0 THEN NULL ELSE 1 - t.sse / (t.vp * t.n) END AS r2_t,
  c.mape AS mape_c, t.mape AS mape_t,
  c.n + t.n - 2 AS df,
  ((c.n - 1) * CASE WHEN c.n = 1 THEN 0 ELSE c.v END + (t.n - 1) * CASE WHEN t.n = 1 THEN 0 ELSE t.v END) / NULLIF(c.n + t.n - 2, 0) AS sp2
FROM a c JOIN a t ON c.experiment_id = t.experiment_id AND c.arm = 'control' AND t.arm = 'treatment'
"""

AB_STATS_TEMPLATE = f"""
WITH s AS ({AB_MOMENTS_SQL}),
tt AS (SELECT *, CASE WHEN df >= 1 AND sp2 > 0 THEN (m_c - m_t) / sqrt(sp2 * (1.0 / n_c + 1.0 / n_t)) END AS t_stat FROM s),
grid AS (SELECT experiment_id, df, abs(t_stat) AS x, i FROM tt, range(0, 2001) r(i) WHERE t_stat IS NOT NULL),
dens AS (SELECT experiment_id, x, i,
  exp(lgamma((df + 1) / 2.0) - lgamma(df / 2.0) - 0.5 * ln(df * pi()) - (df + 1) / 2.0 * ln(1 + ((x * i / 2000.0) ^ 2) / df)) AS f
  FROM grid),
integ AS (SELECT experiment_id, max(x) / 2000.0 / 3.0 * sum(f * CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END) AS half
  FROM dens GROUP BY experiment_id)
SELECT tt.*, CASE WHEN tt.t_stat IS NOT NULL THEN 1 - 2 * integ.half END AS p_value,
  CASE WHEN sqrt((v_c + v_t) / 2) > 0 THEN (m_t - m_c) / sqrt((v_c + v_t) / 2) END AS cohens_d
FROM tt LEFT JOIN integ USING (experiment_id)
"""

AB_STATS_SQL = ab_stats_sql(ARM_ROWS_SQL)

AB_TTEST_SQL = f"""
SELECT experiment_id, n_c AS n_control, n_t AS n_treatment, t_stat, df, p_value FROM ({AB_STATS_SQL})
"""

MAGNITUDE_SQL = """CASE WHEN cohens_d IS NULL THEN NULL WHEN abs(cohens_d) < 0.2 THEN 'negligible'
  WHEN abs(cohens_d) < 0.5 THEN 'small' WHEN abs(cohens_d) < 0.8 THEN 'medium' ELSE 'large' END"""

AB_EFFECT_SIZE_SQL = f"""
SELECT experiment_id, cohens_d, {MAGNITUDE_SQL} AS magnitude FROM ({AB_STATS_SQL})
"""

AB_REPORT_SQL = f"""
SELECT experiment_id, n_c AS n_control, n_t AS n_treatment, m_c AS mae_control, m_t AS mae_treatment,
  rmse_c AS rmse_control, rmse_t AS rmse_treatment, r2_c AS r2_control, r2_t AS r2_treatment,
  mape_c AS mape_control, mape_t AS mape_treatment, t_stat, p_value, COALESCE(p_value < 0.05, false) AS significant,
  cohens_d, {MAGNITUDE_SQL} AS magnitude,
  CASE WHEN m_c <> 0 THEN 100 * (m_c - m_t) / m_c END AS improvement_pct,
  n_c >= 1000 AND n_t >= 1000 AS enough_samples
FROM ({AB_STATS_SQL})
"""
