import pytest

from headway.plans import feed
from tests.duck import assert_same

CASES = [
    ("routes", feed.routes, feed.TYPED_ROUTES_SQL),
    ("trips", feed.trips, feed.TYPED_TRIPS_SQL),
    ("agency", feed.agency, feed.TYPED_AGENCY_SQL),
    ("calendar", feed.calendar, feed.TYPED_CALENDAR_SQL),
    ("trip_route_join", feed.trip_route_join, feed.TRIP_ROUTE_JOIN_SQL),
    ("orphan_trips", feed.orphan_trips, feed.ORPHAN_TRIPS_SQL),
    ("feed_counts", feed.feed_counts, feed.FEED_COUNTS_SQL),
    ("category_codes", feed.category_codes, feed.CATEGORY_CODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_matches_sql(spark, sf001, odd, name, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)
