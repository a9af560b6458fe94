"""Timetable features against plain Python over the stored feeds, and the reasons for setting trips aside."""

import csv
import math
import os
import re
from collections import defaultdict

import pytest

from headway.operators.timetable import schedule_features
from headway.plans import timetable
from headway.sources.gtfs import feed_file_rows, scan_feed_files
from headway.sources.registry_store import read_registry
from tests.duck import close, rows_of_spark

NUMBERS = {"route_type": int, "direction_id": int, "stop_sequence": int, "stop_lat": float, "stop_lon": float}


def typed(name, text):
    text = None if text in (None, "", "NULL") else text
    if text is not None and name in NUMBERS:
        try:
            return NUMBERS[name](text.strip())
        except ValueError:
            return None
    if text is not None and name in ("arrival_time", "departure_time"):
        found = re.fullmatch(r"\s*(\d+):([0-5]\d):([0-5]\d)\s*", text)
        return int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3]) if found else None
    return text


def haversine(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(half)))


def plain_features(files, columns):
    """Features by feed and trip, from each file's text."""
    tables = defaultdict(set)
    for feed, name, content in files:
        lines = content.removeprefix("\ufeff").splitlines()
        names = [x.strip() for x in next(csv.reader(lines[:1]))]
        for line in filter(None, lines[1:]):
            row = {k: typed(k, v) for k, v in zip(names, next(csv.reader([line])), strict=False) if k in columns}
            tables[feed, name.removesuffix(".txt")].add(tuple(sorted(row.items(), key=lambda x: x[0])))
    out = {}
    for feed in {f for f, _ in tables}:
        rows = {t: [dict(r) for r in tables[feed, t]] for t in ("trips", "routes", "stops", "stop_times")}
        by_id = lambda table, key: {k: [r for r in g if r.get(key) == k] for g in [rows[table]] for k in {r.get(key) for r in g} - {None}}
        trips, routes, stops = by_id("trips", "trip_id"), by_id("routes", "route_id"), by_id("stops", "stop_id")
        calls = defaultdict(list)
        for r in rows["stop_times"]:
            calls[r.get("trip_id")].append(r)
        for trip, own in trips.items():
            route = routes.get(own[0].get("route_id"), [{}])
            along = calls[trip]
            order = [c.get("stop_sequence") for c in along]
            at = [stops.get(c.get("stop_id"), [{}]) for c in along]
            places = [(s[0].get("stop_lat"), s[0].get("stop_lon")) for s in at]
            if max(len(own), len(route), *map(len, at), 1) > 1 or len(along) < 2 or None in order or len(set(order)) < len(order) or any(None in p for p in places):
                continue
            along, places = zip(*sorted(zip(along, places, strict=True), key=lambda x: x[0]["stop_sequence"]), strict=True)
            start, end = along[0].get("departure_time"), along[-1].get("arrival_time")
            if start is None or end is None or end <= start:
                continue
            km = sum(map(haversine, places, places[1:]))
            out[feed, trip] = ((end - start) / 60, km, km / ((end - start) / 3600), len(along), start // 3600 % 24, route[0].get("route_type"))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_features_match_plain_python(spark, data_root, tables, tmp_path):
    folder = os.path.join(data_root, tables)
    files = spark.read.parquet(f"{folder}/feed_files.parquet")
    expected = plain_features([(f.feed_id, f.file_name, f.content) for f in files.distinct().collect()], set(feed_file_rows(files).columns))
    rows = timetable.schedule_trip_features(spark, folder, str(tmp_path / "trips")).collect()
    got = {(r.feed_id, r.trip_id): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys() and expected
    assert all(close(tuple(map(float, (x or -1 for x in got[k]))), tuple(map(float, (x or -1 for x in expected[k])))) for k in got)
    aside = spark.read.parquet(str(tmp_path / "trips")).where("outcome = 'set_aside'")
    assert aside.count() and not aside.where("reason is null").count()


def test_reasons_for_setting_trips_aside(spark):
    """A made-up feed in which each trip but the first has one fault."""
    stops = "stop_id,stop_lat,stop_lon\r\nA,0,0\r\nB,0,1\r\nC,,1\r\nD,1,1\r\nD,1,2\r\nstop_id,stop_lat,stop_lon\r\n"
    cases = {
        "fine": ["1,A,08:00:00,25:00:00", "5,B,26:30:00,"], "fine again": ["1,A,08:00:00,25:00:00", "5,B,26:30:00,", "5,B,26:30:00,"],
        "fewer than two stop times": ["1,A,,08:00:00"], "stop time without stop_sequence": ["1,A,,08:00:00", "x,B,09:00:00,"],
        "stop_sequence names different stop times": ["1,A,,08:00:00", "1,B,09:00:00,"],
        "stop_id names different stops": ["1,A,,08:00:00", "2,D,09:00:00,"],
        "stop without known coordinates": ["1,C,,08:00:00", "2,B,09:00:00,"], "no departure from the first stop": ["1,A,08:00:00,", "2,B,09:00:00,"],
        "no arrival at the last stop": ["1,A,,08:00:00", "2,B,,09:00:00"], "arrival not after departure": ["1,A,,08:00:00", "2,B,08:00:00,"],
        "trip_id names different trips": ["1,A,,08:00:00", "2,B,09:00:00,"], "route_id names different routes": ["1,A,,08:00:00", "2,B,09:00:00,"],
    }
    trips = "".join(f"{name},{'twice' if name.startswith('route_id') else 'R'}\n" for name in cases) + "trip_id names different trips,other\n"
    times = "".join(f"{name},{call}\n" for name, calls in cases.items() for call in calls)
    files = spark.createDataFrame([
        ("f", "stops.txt", stops), ("f", "routes.txt", "\ufeffroute_id,route_type\nR,3\ntwice,1\ntwice,2"), ("f", "trips.txt", "trip_id,route_id\n" + trips),
        ("f", "stop_times.txt", "trip_id,stop_sequence,stop_id,arrival_time,departure_time\n" + times), ("g", "stops.txt", ""),
    ], "feed_id string, file_name string, content string")
    out = {r.trip_id: r for r in schedule_features(feed_file_rows(files)).collect()}
    assert {name: r.reason for name, r in out.items()} == {name: None if name.startswith("fine") else name for name in cases}
    fine = out["fine"]
    assert (fine.duration_min, fine.n_stops, fine.start_hour, fine.route_type) == (90.0, 2, 1, 3) and math.isclose(fine.distance_km, math.pi * 6371 / 180)


def test_only_the_first_line_is_a_header(spark, tmp_path):
    """Files and a table of whole files give the same rows; a data line may repeat the header."""
    text = "stop_id,stop_name\r\nS1,Quay\r\n\r\nstop_id,stop_name\r\nS1,Quay"
    (tmp_path / "f").mkdir()
    (tmp_path / "f" / "stops.txt").write_bytes(text.encode())
    rows = rows_of_spark(scan_feed_files(spark, str(tmp_path)))
    assert len(rows) == 3
    assert rows == rows_of_spark(feed_file_rows(spark.createDataFrame([("f", "stops.txt", text)], "feed_id string, file_name string, content string")))


def test_model_learns_from_timetables(spark, sf001, tmp_path):
    out = timetable.train_schedule_model_job(spark, sf001, str(tmp_path))
    row, n = out.summary.first(), timetable.schedule_trip_features(spark, sf001).count()
    n_test = math.ceil(n / 5)
    assert (row.n_test, row.n_train) == (n_test, (n - n_test) * 4 // 5) and row.n_train + row.n_validation + row.n_test == n
    assert row.r2 >= 0.3 and row.epochs == len(out.model.history)
    assert out.model.features == timetable.SCHEDULE_FEATURES and [r.version for r in read_registry(spark, out.registry_path).collect()] == [out.model.version]
