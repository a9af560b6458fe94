import datetime as dt

import pytest

from headway.operators import health as health_ops
from headway.operators import registry as reg_ops
from headway.operators import tracking as track_ops
from headway.plans import health, registry, tracking
from tests.duck import assert_same

CASES = [
    ("run_summary", tracking.run_summary, tracking.RUN_SUMMARY_SQL),
    ("run_compare", tracking.run_compare, tracking.RUN_COMPARE_SQL),
    ("quality_gate", tracking.quality_gate, tracking.QUALITY_GATE_SQL),
    ("early_stopping", tracking.early_stopping, tracking.EARLY_STOPPING_SQL),
    ("run_log_append", tracking.run_log_append, tracking.RUN_LOG_APPEND_SQL),
    ("resolve_version", registry.resolve_version, registry.RESOLVE_VERSION_SQL),
    ("previous_version", registry.previous_version, registry.PREVIOUS_VERSION_SQL),
    ("health_windows_batch", health.batch_health_windows, health.HOURLY_WINDOWS_SQL),
    ("slo_breach", health.slo_breach, health.SLO_BREACH_SQL),
    ("rollback_decision", health.rollback_decision, health.ROLLBACK_DECISION_SQL),
    ("rollback_guards", health.rollback_guards, health.ROLLBACK_GUARDS_SQL),
    ("serving_metrics", health.serving_metrics, health.SERVING_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


def test_sliding_windows_match_sql(spark, sf001):
    df = health.batch_health_windows(spark, sf001, "1 hour", "5 minutes")
    assert_same(df, sf001, health.SLIDING_WINDOWS_SQL)


def _versions(spark, rows):
    return spark.createDataFrame(rows, "name string, version bigint, current_stage string")


def test_previous_version_cases(spark):
    v = _versions(spark, [("a", 2, "Production"), ("a", 1, "Archived"),
                          ("b", 10, "Production"), ("b", 9, "Archived"), ("b", 2, "Archived"),
                          ("c", 1, "Production"), ("d", 3, "Staging")])
    got = {r.name: (r.live_version, r.target_version) for r in reg_ops.previous_version(v).collect()}
    assert got == {"a": (2, 1), "b": (10, 9), "c": (1, None)}


def test_resolve_version_rules(spark):
    v = _versions(spark, [("a", 1, "Production"), ("a", 3, "Staging"), ("b", 1, "Archived"), ("b", 2, "None")])
    got = {r.name: (r.version, r.current_stage, r.resolved_by) for r in reg_ops.resolve_version(v).collect()}
    assert got == {"a": (1, "Production", "production"), "b": (2, "None", "latest")}
    got = {r.name: (r.version, r.resolved_by) for r in reg_ops.resolve_version(v, version=3).collect()}
    assert got == {"a": (3, "version"), "b": (None, None)}
    got = {r.name: r.version for r in reg_ops.resolve_version(v, stage="Archived").collect()}
    assert got == {"a": None, "b": 1}


def test_rollback_decision_examples(spark):
    rows = [(n, e, l) for n, e, l in [(1000, 0.03, 150.0), (1000, 0.06, 150.0), (1000, 0.03, 250.0),
                                      (1000, 0.05, 200.0), (1000, 0.06, 250.0), (0, None, None), (10, float("nan"), None)]]
    df = spark.createDataFrame(rows, "request_count bigint, error_rate double, latency_p95_ms double")
    got = [(r.rollback, r.reason) for r in health_ops.with_rollback_decision(df).collect()]
    assert got == [(False, "healthy"), (True, "error_rate"), (True, "latency"), (False, "healthy"),
                   (True, "error_rate"), (False, "no_metrics"), (False, "healthy")]


def test_rollback_guards_examples(spark):
    end = dt.datetime(2026, 3, 2, 12)
    rows = [
        ("missing", 500, None, 250.0, end),
        ("low", 50, 0.1, 250.0, end),
        ("stale", 500, 0.1, 250.0, end - dt.timedelta(hours=2)),
        ("ok", 500, 0.1, 250.0, end),
    ]
    df = spark.createDataFrame(rows, "k string, request_count bigint, error_rate double, latency_p95_ms double, window_end timestamp")
    decided = health_ops.with_rollback_decision(df)
    got = {r.k: (r.blocked_by, r.rollback_allowed) for r in health_ops.with_rollback_guards(decided, end).collect()}
    assert got == {"missing": ("missing_metrics", False), "low": ("low_traffic", False),
                   "stale": ("stale", False), "ok": (None, True)}
    off = health_ops.with_rollback_guards(decided, end, enabled=False).collect()
    assert {r.blocked_by for r in off} == {"disabled"} and not any(r.rollback_allowed for r in off)


def test_early_stopping_patience(spark):
    losses = [1.0, 0.8, 0.9, 0.85, 0.81, 0.82, 0.83, 0.5]
    rows = [("r", "val_loss", v, i, 1000 + i) for i, v in enumerate(losses)]
    rows += [("r", "val_loss", 0.1, 2, 999), ("nan", "val_loss", float("nan"), 0, 1), ("nan", "val_loss", 2.0, 1, 1)]
    df = spark.createDataFrame(rows, "run_id string, key string, value double, step bigint, timestamp bigint")
    got = {r.run_id: r for r in track_ops.early_stopping(df, patience=5).collect()}
    r = got["r"]
    assert (r.best_step, r.best_loss, r.stop_step, r.stopped_early, r.epochs) == (1, 0.8, 6, True, 7)
    n = got["nan"]
    assert (n.best_step, n.best_loss, n.stop_step, n.stopped_early, n.epochs) == (1, 2.0, 1, False, 2)


def test_previous_version_literal_mode(spark):
    v = _versions(spark, [("a", 10, "Production"), ("a", 9, "Archived"), ("a", 2, "Archived"),
                          ("b", 2, "Archived"), ("b", 1, "Production"), ("c", 1, "Production")])
    got = {r.name: (r.live_version, r.target_version) for r in reg_ops.previous_version(v, mode="literal").collect()}
    # After a rollback the literal rule can name the live version itself (1 for b).
    assert got == {"a": (10, 9), "b": (1, 1), "c": (1, None)}


def test_latest_window_end_from_latest_event(spark):
    from headway.plans.health import latest_window_end
    log = spark.createDataFrame([(dt.datetime(2026, 3, 2, 10, 59, 59),), (dt.datetime(2026, 3, 2, 9, 0),)], "ts timestamp")
    end = latest_window_end(log)
    assert end == dt.datetime(2026, 3, 2, 11, 0, tzinfo=dt.timezone.utc)
    assert latest_window_end(spark.createDataFrame([], "ts timestamp")) is None
