import pytest
from headway.plans import experiments as ex
from tests.duck import assert_same

CASES = [
    ("run_search", ex.run_search, ex.RUN_SEARCH_SQL),
    ("prediction_tag_join", ex.prediction_tag_join, ex.PREDICTION_TAG_JOIN_SQL),
    ("prediction_scan", ex.prediction_scan, ex.PREDICTION_SCAN_SQL),
    ("arm_metrics", ex.arm_metrics, ex.ARM_METRICS_SQL),
    ("ab_ttest", ex.ab_ttest, ex.AB_TTEST_SQL),
    ("ab_effect_size", ex.ab_effect_size, ex.AB_EFFECT_SIZE_SQL),
    ("ab_report", ex.ab_report, ex.AB_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_experiments_match_sql(spark, sf001, odd, name, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


def _rows(spark, control, treatment):
    data = [("e", "control", 10.0 + x, 10.0) for x in control] + [("e", "treatment", 10.0, 10.0 + x) for x in treatment]
    return spark.createDataFrame(data, "experiment_id string, arm string, actual double, predicted double")


def test_magnitude_labels(spark):
    from pyspark.sql import functions as F
    from headway.functions.stats import effect_magnitude
    df = spark.createDataFrame([(0.19,), (0.2,), (-0.5,), (0.8,), (None,)], "d double")
    got = [r.m for r in df.select(effect_magnitude(F.col("d")).alias("m")).collect()]
    assert got == ["negligible", "small", "medium", "large", None]
