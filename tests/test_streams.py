import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from headway.plans import health, streams
from headway.sources.tables import read_table
from tests.duck import assert_same


def test_health_windows_stream_matches_sql(spark, sf001):
    assert_same(streams.health_windows(spark, sf001), sf001, health.HOURLY_WINDOWS_SQL)


def test_sliding_stream_matches_sql(spark, sf001):
    assert_same(streams.health_windows_sliding(spark, sf001), sf001, health.SLIDING_WINDOWS_SQL)


def _land(df, folder, n_files):
    """Write rows as numbered files in arrival order, as a landing folder receives them."""
    ordered = df.withColumn("_f", F.ntile(n_files).over(Window.orderBy("logged_at")))
    paths = []
    for i in range(1, n_files + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ordered.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_serving_metrics_stream_matches_sql(spark, sf001):
    assert_same(streams.stream_serving_metrics(spark, sf001), sf001, health.SERVING_METRICS_SQL)


def test_incremental_ingest_matches_typed_trips(spark, sf001):
    from headway.plans import feed
    assert_same(streams.incremental_feed_ingest(spark, sf001), sf001, feed.TYPED_TRIPS_SQL)


def test_stream_rollback_runs(spark, sf001):
    out = streams.stream_rollback(spark, sf001)
    rows = out.collect()
    archived = [(r.name, r.version) for r in rows if r.to_stage == "Archived"]
    assert len(archived) == len(set(archived))
    restored = [r for r in rows if r.to_stage == "Production"]
    assert len(restored) == len(archived)


def _brute_force_rollbacks(folder, min_requests):
    """Replay hourly windows in order against an in-memory registry, one model at a time."""
    from tests.duck import connect
    con = connect(folder)
    windows = con.execute(f"""
        SELECT model_name, model_version, window_start, window_end, request_count, error_rate, latency_p95_ms
        FROM ({health.HOURLY_WINDOWS_SQL}) ORDER BY window_start""").fetchall()
    versions = con.execute("SELECT name, version, current_stage FROM model_versions").fetchall()
    con.close()
    stage = {(n, v): s for n, v, s in versions}
    out, last_end = [], {}
    for m, v, ws, we, n, err, lat in windows:
        if err is None or lat is None or n < min_requests:
            continue
        reason = "error_rate" if err > 0.05 else "latency" if lat > 200 else None
        if reason is None:
            continue
        prod = [ver for (nm, ver), s in stage.items() if nm == m and s == "Production"]
        if not prod or max(prod) != v:
            continue
        if m in last_end and ws <= last_end[m]:
            continue
        arch = [ver for (nm, ver), s in stage.items() if nm == m and s == "Archived" and ver < v]
        if not arch:
            continue
        t = max(arch)
        stage[(m, v)], stage[(m, t)] = "Archived", "Production"
        last_end[m] = we
        out += [(m, v, "Production", "Archived", reason, we.replace(tzinfo=None)),
                (m, t, "Archived", "Production", reason, we.replace(tzinfo=None))]
    return sorted(out)


@pytest.mark.parametrize("min_requests", [100, 3])
def test_stream_rollback_matches_replay(spark, sf001, min_requests):
    got = sorted(tuple(r) for r in streams.stream_rollback(spark, sf001, min_requests).collect())
    want = _brute_force_rollbacks(sf001, min_requests)
    assert got == want
    if min_requests == 3:
        assert len(want) > 0


def test_ingest_resumes_without_repeats(spark, sf001, tmp_path):
    from headway.plans import feed
    from headway.streaming.ingest import ingest_trips
    trips = read_table(spark, sf001, "trips")
    land, table, ckpt = str(tmp_path / "land"), str(tmp_path / "trips"), str(tmp_path / "ckpt")
    parts = trips.randomSplit([0.4, 0.3, 0.3], seed=5)
    # The last file repeats rows of the first, as a re-sent delivery would.
    parts[2] = parts[2].unionByName(parts[0].limit(20))
    news = []
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{land}/batch={i}")
        stream = spark.readStream.schema(trips.schema).parquet(f"{land}/*")
        news.append(ingest_trips(stream, table, ckpt))
    stream = spark.readStream.schema(trips.schema).parquet(f"{land}/*")
    news.append(ingest_trips(stream, table, ckpt))
    assert news == [True, True, True, False]
    out = spark.read.parquet(table)
    assert out.count() == out.select("trip_id").distinct().count()
    assert_same(out.select("trip_id", "route_id", "service_id", "shape_id", "direction_id"), sf001, feed.TYPED_TRIPS_SQL)


def test_daily_job_retries_after_a_failed_training(spark, sf0001, tmp_path, monkeypatch):
    from headway.plans import training

    seen = []

    def fail(*args, trips, **more):
        seen.append(trips.count())
        raise RuntimeError("lost the cluster")

    monkeypatch.setattr(training, "train_trip_model_job", fail)
    for _ in range(2):
        with pytest.raises(RuntimeError):
            training.daily_train_evaluate_promote(spark, sf0001, str(tmp_path / "daily"))
    assert seen[0] == seen[1] > 0


def test_daily_job_trains_only_on_new_data(spark, sf0001, tmp_path):
    from headway.plans import training
    work = str(tmp_path / "daily")
    first = training.daily_train_evaluate_promote(spark, sf0001, work).first()
    assert first.new_data and first.model_name == "eta-core" and first.model_version is not None
    assert first.stage == ("Staging" if first.passed else "None")
    second = training.daily_train_evaluate_promote(spark, sf0001, work).first()
    assert not second.new_data and second.model_version is None
