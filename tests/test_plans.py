"""Plan checks: batch jobs stay in the JVM and never funnel row-level data through one partition."""

import contextlib
import inspect
import io

import pytest


def _plan(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().splitlines()


def test_time_range_reaches_the_scan(spark, sf001):
    import datetime as dt
    from headway.plans import health as health_plans
    df = health_plans.batch_health_windows(spark, sf001, since=dt.datetime(2026, 4, 1), until=dt.datetime(2026, 4, 2))
    plan = "\n".join(_plan(df))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
    assert df.agg({"window_start": "min"}).first()[0] >= dt.datetime(2026, 4, 1)
