"""Filter texts over tracked runs."""

import pytest

from tests.duck import assert_same
from headway.operators.run_filter import filter_runs, parse_filter
from headway.plans import tracking

RUNS = """run_id string, experiment_id string, run_name string, status string, start_time long, end_time long,
  params map<string,string>, tags map<string,string>"""


@pytest.fixture(scope="module")
def tracked(spark):
    """Made-up runs with odd keys and values."""
    runs = [
        ("a", "1", "n", "FINISHED", 100, None, {"lr": "0.1", "a.b": "x"}, {"note": "it's 50% done\n", "Group": "one"}),
        ("b", "1", "n", "FAILED", 200, 300, {"lr": "0.2"}, {"note": r"c:\new_x", "group": "one"}),
        ("c", "2", "n", "FINISHED", 300, 400, {}, {"note": None}),
    ]
    values = [("a", "mae", 2.0, 0, 1), ("a", "mae", 4.5, 1, 1), ("b", "mae", float("nan"), 0, 1), ("c", "val.mae", -1.0, 0, 1)]
    return spark.createDataFrame(runs, RUNS), spark.createDataFrame(values, "run_id string, key string, value double, step long, timestamp long")


def test_filters(tracked):
    expected = {
        "tags.note = 'it''s 50% done\n'": "a",
        "tags.note LIKE 'it_s 50%'": "a",
        r"tags.note like 'c:\new%'": "b",
        "TAGS.group='one'": "b",
        "tags.Group != 'two'": "a",
        "tags.note NOT  IN ( 'x' , 'y' )": "ab",
        "params.a.b in('x')": "a",
        "params.lr != '0.1'": "b",
        "metrics.mae > 4": "a",
        "metrics.mae != 1e0": "a",
        "metrics.val.mae<=-.5  AND  Attributes.Status = 'FINISHED'": "c",
        "attributes.start_time >= 200 and attributes.end_time < 400": "b",
        "attributes.run_id = 'A'": "",
    }
    found = {text: "" for text in expected}
    for r in filter_runs(*tracked, [*expected, *expected]).orderBy("run_id").collect():
        found[r["filter"]] += r.run_id
    assert found == expected
    assert filter_runs(*tracked, []).count() == 0


@pytest.mark.parametrize("text", [
    "", "tags.a", "tags.a = x", "tags.a = 'x", "tags.a = 5", "tags.a < 'x'", "metrics.mae = '5'", "metrics.mae LIKE '5'", "tags.a IN ()",
    "tags.a = 'x' OR tags.b = 'y'", "tags.a = 'x' AND", "tags.a = 'x' tags.b = 'y'", "attributes.tags = 'x'", "status = 'x'", "(tags.a = 'x')",
    "metrics.mae <= 5 5", "attributes.start_time IN ('1')", "tags.ain('x')",
])
def test_other_text_is_an_error(spark, text):
    with pytest.raises(ValueError):
        parse_filter(text)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_filters_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(tracking.run_filter(spark, folder), folder, tracking.RUN_FILTER_SQL)
