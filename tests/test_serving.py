import datetime as dt

import pytest

from headway.operators import feedback as fb


# The request bodies below are made up for the test.
BODIES = {
    "ok": '{"route_id": "001A", "stop_id": "S1", "timestamp": "2026-03-02T08:00:00Z", '
          '"features": {"distance": 5, "speed": "12.40", "passenger_count": 3.0, "day_of_week": 0, "hour_of_day": 8}}',
    "padded": '  {"route_id": "001A", "stop_id": "S1", "timestamp": "x", "features": {"distance": 5, "speed": 1, '
              '"passenger_count": 3, "hour_of_day": 8}}\n',
    "empty": "",
    "truncated": '{"route_id": "001A", "stop_id": ',
    "array": "[1, 2]",
    "no_route": '{"stop_id": "S1", "timestamp": "t", "features": {}}',
    "num_route": '{"route_id": 7, "stop_id": "S1", "timestamp": "t", "features": {}}',
    "invalid": '{"route_id": "a", "stop_id": "S1", "timestamp": "t", "features": {"distance": "invalid", "speed": 1, "passenger_count": 2, "hour_of_day": 1}}',
    "null_feat": '{"route_id": "a", "stop_id": "S1", "timestamp": "t", "features": {"distance": null, "speed": 1, "passenger_count": 2, "hour_of_day": 1}}',
    "empty_feat": '{"route_id": "a", "stop_id": "S1", "timestamp": "t", "features": {}}',
    "case": '{"route_id": "a", "stop_id": "S1", "timestamp": "t", "features": {"Distance": 1, "speed": 1, "passenger_count": 2, "hour_of_day": 1}}',
    "no_time": '{"route_id": "a", "stop_id": "S1", "timestamp": "t", "features": {"distance": 1, "speed": 1, "passenger_count": 2}}',
}
EXPECTED = {
    "ok": None, "padded": None, "empty": "malformed", "truncated": "malformed", "array": "malformed",
    "no_route": "missing_field", "num_route": "missing_field", "invalid": "non_numeric", "null_feat": "non_numeric",
    "empty_feat": "missing_feature", "case": "missing_feature", "no_time": "missing_time_feature",
}


def _requests(spark):
    at = dt.datetime(2026, 3, 2, 9, 0, 0, 500000)
    rows = [(k, at, b) for k, b in BODIES.items()] + [("ok", at, BODIES["ok"])]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")


def test_latest_feedback_ties(spark):
    at = dt.datetime(2026, 3, 2, 9)
    rows = [(1, 10.0, at), (1, 12.0, at), (1, None, at), (2, 5.0, at), (2, float("nan"), at + dt.timedelta(hours=1)),
            (2, 5.0, at)]
    df = spark.createDataFrame(rows, "prediction_id long, actual_value double, received_at timestamp")
    got = {r.prediction_id: (r.actual_value, r.n_feedback) for r in fb.latest_feedback(df).collect()}
    assert got == {1: (12.0, 3), 2: (None, 3)}
