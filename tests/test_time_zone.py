"""Results must not depend on the session time zone."""

import pytest

from headway.plans import health


def test_stream_flush_under_other_process_time_zone(spark, sf001):
    import os
    import time

    from pyspark.sql import functions as F

    from headway.plans import streams
    from tests.duck import rows_of_sql

    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        df = streams.health_windows(spark, sf001)
        got = sorted((r[0], r[1], r[2], r[3]) for r in df.select(
            "model_name", "model_version", F.unix_micros("window_start"), "request_count").collect())
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()
    want = rows_of_sql(sf001, f"SELECT model_name, model_version, epoch_us(window_start), request_count "
                              f"FROM ({health.HOURLY_WINDOWS_SQL})")
    assert got == sorted(want)
