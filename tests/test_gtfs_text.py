"""GTFS text files: header binding, CRLF line ends, literal NULL and empty trailing fields."""

import datetime as dt

import pytest
from headway.operators.feed import trip_route_join
from headway.sources.gtfs import read_feed_folder

# A small made-up feed for the test; routes has its columns in a different order.
FILES = {
    "routes.txt": "route_type,route_id,agency_id,route_short_name,route_long_name\r\n"
                  "3 ,H42,1,42,Harbour Loop\r\n"
                  "bus,M7(x),NULL,7,\r\n"
                  "700,0007,,7,Night Line\r\n"
                  "3 ,H42,1,42,Harbour Loop\r\n",
    "trips.txt": "route_id,service_id,trip_id,shape_id,direction_id\r\n"
                 "H42,weekday,H42_1,11,0\r\n"
                 "M7(x),weekday,M7(x)_1,,1\r\n"
                 ",weekday,none_1,12, \r\n"
                 "9999,NULL,ghost_1,13,2\r\n"
                 "H42,weekday,H42_1,11,0\r\n",
    "agency.txt": "agency_id,agency_name,agency_url,agency_timezone\r\n"
                  "0,NULL,,\r\n1,Harbour  Transit ,http://example.invalid,UTC\r\n",
    "calendar.txt": "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\r\n"
                    "weekday,1,1,1,1,1,0,0,20260101,20261231\r\n"
                    "odd,1,1,x,1,1,0,0,2026-01-01,20261231\r\n"
                    "backwards,0,0,0,0,0,0,0,20260301,20260201\r\n",
    "stops.txt": "stop_id,stop_name\r\nS1,Quay\r\n",
}


@pytest.fixture()
def feed_dir(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_text_feed_is_typed_by_header(spark, feed_dir):
    t = read_feed_folder(spark, feed_dir, ["routes", "trips", "agency", "calendar", "stops"])
    routes = {r.route_id: r for r in t["routes"].collect()}
    assert set(routes) == {"H42", "M7(x)", "0007"}
    assert routes["H42"].route_type == 3 and routes["0007"].route_type == 700 and routes["M7(x)"].route_type is None
    assert routes["M7(x)"].agency_id is None and routes["M7(x)"].route_long_name is None
    trips = {r.trip_id: r for r in t["trips"].collect()}
    assert len(trips) == 4
    assert trips["none_1"].route_id is None and trips["none_1"].direction_id is None
    assert trips["M7(x)_1"].shape_id is None and trips["ghost_1"].service_id is None and trips["ghost_1"].direction_id is None
    agency = {r.agency_id: r for r in t["agency"].collect()}
    assert agency["0"].agency_name is None and agency["1"].agency_name == "Harbour  Transit "
    cal = {r.service_id: r for r in t["calendar"].collect()}
    assert cal["weekday"].valid and cal["weekday"].start_date == dt.date(2026, 1, 1)
    assert not cal["odd"].valid and cal["odd"].wednesday is None and cal["odd"].start_date is None
    assert not cal["backwards"].valid
    assert t["stops"].columns == ["stop_id", "stop_name"]
    joined = {r.trip_id: r.has_route for r in trip_route_join(t["trips"], t["routes"]).collect()}
    assert joined == {"H42_1": True, "M7(x)_1": True, "none_1": False, "ghost_1": False}
