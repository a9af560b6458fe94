"""Model-registry jobs: resolving versions, rollback targets and transitions, promotions and the merge."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import health, registry, tracking
from headway.plans.health import batch_health_windows
from headway.plans.tracking import QUALITY_GATE_SQL
from headway.session import new_run_dir
from headway.sources.registry_store import (
    Update,
    current_snapshot_id,
    read_judged,
    read_registry,
    read_transitions,
)
from headway.sources.tables import read_table


def resolve_version(spark: SparkSession, folder: str) -> DataFrame:
    """The version each model would load: Production, else its latest version."""
    return registry.resolve_version(read_table(spark, folder, "model_versions"))


def previous_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's live version and its rollback target, the highest Archived version below it."""
    return registry.previous_version(read_table(spark, folder, "model_versions"))


def computed_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Paired rollback transitions for live versions with a roll-back window, without writing them."""
    decisions = health.rollback_decision(batch_health_windows(spark, folder))
    targets = registry.previous_version(read_table(spark, folder, "model_versions"))
    return registry.rollback_transitions(decisions, targets)


def _promotions(spark: SparkSession, folder: str, versions: DataFrame, target_stage: str) -> DataFrame:
    runs = read_table(spark, folder, "runs")
    gate = tracking.quality_gate(runs, read_table(spark, folder, "run_metrics"))
    return registry.promote_to_staging(gate, runs, versions, target_stage)


def computed_promotions(spark: SparkSession, folder: str, target_stage: str = registry.STAGING) -> DataFrame:
    """Promotions of versions whose deciding evaluation passed the gate, without writing them."""
    return _promotions(spark, folder, read_table(spark, folder, "model_versions"), target_stage)


log = logging.getLogger(__name__)

RESOLVE_VERSION_SQL = """
SELECT name, COALESCE(max(version) FILTER (WHERE current_stage = 'Production'), max(version)) AS version,
  CASE WHEN max(version) FILTER (WHERE current_stage = 'Production') IS NOT NULL THEN 'Production'
       ELSE arg_max(current_stage, version) END AS current_stage,
  CASE WHEN max(version) FILTER (WHERE current_stage = 'Production') IS NOT NULL THEN 'production' ELSE 'latest' END AS resolved_by
FROM model_versions GROUP BY name
"""

PREVIOUS_VERSION_SQL = """
WITH live AS (SELECT name, max(version) AS live_version FROM model_versions WHERE current_stage = 'Production' GROUP BY name)
SELECT live.name, live.live_version,
  (SELECT max(m.version) FROM model_versions m WHERE m.name = live.name AND m.current_stage = 'Archived'
     AND m.version < live.live_version) AS target_version
FROM live
"""

ROLLBACK_TRANSITIONS_SQL = """
WITH d AS (
  SELECT *, reason IN ('error_rate', 'latency') AS rollback FROM (
    SELECT *, CASE WHEN request_count = 0 THEN 'no_metrics' WHEN COALESCE(error_rate, 0) > 0.05 THEN 'error_rate'
      WHEN COALESCE(latency_p95_ms, 0) > 200 THEN 'latency' ELSE 'healthy' END AS reason
    FROM (SELECT model_name, model_version, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
            to_timestamp(floor(epoch(ts) / 3600) * 3600 + 3600) AS window_end, count(*) AS request_count,
            avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0.0 END) AS error_rate,
            quantile_cont(latency_ms, 0.95) AS latency_p95_ms
          FROM (SELECT DISTINCT * FROM serving_log) GROUP BY ALL))),
p AS (""" + PREVIOUS_VERSION_SQL + """),
f AS (SELECT p.name, p.live_version, p.target_version, arg_min(d.reason, d.window_start) AS reason,
        arg_min(d.window_end, d.window_start) AS window_end
      FROM p JOIN d ON d.model_name = p.name AND d.model_version = p.live_version AND d.rollback
      WHERE p.target_version IS NOT NULL GROUP BY ALL)
SELECT name, live_version AS version, 'Production' AS from_stage, 'Archived' AS to_stage, reason, window_end FROM f
UNION ALL
SELECT name, target_version, 'Archived', 'Production', reason, window_end FROM f
"""

PROMOTE_TO_STAGING_SQL = """
WITH g AS (""" + QUALITY_GATE_SQL + """),
d AS (SELECT model_name, model_version, passed FROM (
  SELECT g.*, row_number() OVER (PARTITION BY g.model_name, g.model_version ORDER BY r.start_time DESC, r.run_id DESC) AS rn
  FROM g JOIN runs r USING (run_id) WHERE g.model_version IS NOT NULL AND g.model_name IS NOT NULL) WHERE rn = 1)
SELECT m.name, m.version, 'None' AS from_stage, 'Staging' AS to_stage
FROM model_versions m JOIN d ON m.name = d.model_name AND m.version = d.model_version
WHERE m.current_stage = 'None' AND d.passed
"""

REGISTRY_APPLY_TRANSITIONS_SQL = """
WITH t AS (SELECT name, version, to_stage FROM (""" + PROMOTE_TO_STAGING_SQL + """)
           UNION ALL SELECT name, version, to_stage FROM (""" + ROLLBACK_TRANSITIONS_SQL + """))
SELECT m.name, m.version, COALESCE(t.to_stage, m.current_stage) AS current_stage, t.to_stage IS NOT NULL AS changed
FROM model_versions m LEFT JOIN t USING (name, version)
"""

RELEASE_CYCLE_SQL = """
WITH before AS (""" + RESOLVE_VERSION_SQL + """),
after AS (SELECT name, COALESCE(max(version) FILTER (WHERE current_stage = 'Production'), max(version)) AS version
          FROM (""" + REGISTRY_APPLY_TRANSITIONS_SQL + """) GROUP BY name),
promoted AS (SELECT name, count(*) AS n FROM (""" + PROMOTE_TO_STAGING_SQL + """) GROUP BY name),
rolled AS (SELECT name, version, reason FROM (""" + ROLLBACK_TRANSITIONS_SQL + """) WHERE to_stage = 'Archived')
SELECT name, before.version AS version_before, after.version AS version_after, COALESCE(promoted.n, 0) AS n_promoted,
  rolled.version AS rolled_back_version, rolled.reason
FROM before JOIN after USING (name) LEFT JOIN promoted USING (name) LEFT JOIN rolled USING (name)
"""
