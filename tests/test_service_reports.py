"""Service-level, accuracy and scatter reports, daily rollback windows, request scoring and feed text files."""

import csv
import io
import os

import numpy as np
import pytest
from headway.operators.registry import resolve_version
from headway.plans import feed
from headway.sources.gtfs import scan_feed_files
from headway.sources.tables import read_table


def test_feed_files_are_bound_by_header(spark, sf0001, tmp_path):
    want = []
    for f in read_table(spark, sf0001, "feed_files").collect():
        path = tmp_path / f.path
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(f.content.encode())
        for row in csv.DictReader(io.StringIO(f.content.removeprefix("﻿"))):
            text = {k: v if v not in ("", "NULL") else None for k, v in row.items() if k}
            time = text.get("arrival_time")
            seconds = sum(int(x) * s for x, s in zip(time.split(":"), (3600, 60, 1))) if time else None
            lat = text.get("stop_lat")
            want.append((f.feed_id, f.file_name[:-4], text.get("agency_name"), text.get("route_id"), text.get("trip_id"),
                         text.get("stop_name"), seconds, float(lat) if lat else None))
    got = scan_feed_files(spark, str(tmp_path)).select(
        "feed_id", "table_name", "agency_name", "route_id", "trip_id", "stop_name", "arrival_time", "stop_lat")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_feed_lines_with_quotes_and_unusual_fields(spark, tmp_path):
    (tmp_path / "f1").mkdir()
    (tmp_path / "f1" / "stops.txt").write_bytes(
        b'\xef\xbb\xbfstop_lat,note,stop_id,stop_name\r\n,"a,b",S1,"Quay ""A"", East"\r\n\r\nnan,,NULL,\r\n 1.5 ,x,S2, Hill \r\n 1.5 ,x,S2, Hill ')
    (tmp_path / "f1" / "stop_times.txt").write_text("departure_time,trip_id\n25:10:00,T\n9:61:00,T\n")
    rows = scan_feed_files(spark, str(tmp_path))
    stops = rows.where("table_name = 'stops'").select("stop_id", "stop_name", "stop_lat").collect()
    assert sorted(map(tuple, stops), key=repr) == [("S1", 'Quay "A", East', None), ("S2", " Hill ", 1.5), ("S2", " Hill ", 1.5), (None, None, None)]
    assert {r.departure_time for r in rows.where("table_name = 'stop_times'").collect()} == {90600, None}
