"""Drift of request features against a plain count and SQL."""

import datetime as dt
import random

import pytest
from headway.operators.drift import feature_drift


def test_distance_equals_plain_count(spark):
    """Made-up features: ties, negative numbers, a feature that starts late and one that only the first week has."""
    rng = random.Random(5)
    monday = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for week, shift in enumerate((0, 0, 3)):
        for i in range(150):
            features = {"a": round(rng.gauss(shift, 2), 1), "b": float(rng.randint(-2, 2)), "same": float(i % 3)}
            features |= {"late": 1.0} if week else {"early": 1.0}
            at = monday + dt.timedelta(weeks=week, seconds=604_799 if i == 0 else rng.randrange(604_800))
            rows.append((at, features, None))
    rows.append((monday - dt.timedelta(weeks=9), None, "malformed"))
    frame = spark.createDataFrame(rows, "received_at timestamp, features map<string,double>, reject_reason string")
    got = {(r.feature, (r.week_start - monday.date()).days // 7): r for r in feature_drift(frame).collect()}
    assert set(got) == {(f, w) for f in ("a", "b", "same", "late") for w in (1, 2)}
    values = lambda f, w: [r[1][f] for r in rows[w * 150 : w * 150 + 150]]
    for f in ("a", "b", "same"):
        first = values(f, 0)
        for w in (1, 2):
            own = values(f, w)
            ks = max(abs(sum(v <= x for v in own) - sum(v <= x for v in first)) / 150 for x in own + first)
            assert got[f, w].ks == pytest.approx(ks, abs=1e-12) and (got[f, w].n, got[f, w].n_baseline) == (150, 150)
    assert got["same", 1].ks == 0 and got["a", 2].drifted and not got["same", 2].drifted
    assert (got["late", 1].n_baseline, got["late", 1].ks, got["late", 1].drifted) == (0, None, None)
    assert feature_drift(frame.limit(0)).count() == 0
