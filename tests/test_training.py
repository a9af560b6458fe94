import numpy as np
import pytest
from headway.plans import training
from tests.duck import assert_same


def test_train_trip_model_passes_acceptance(spark, sf001):
    out = training.train_trip_model(spark, sf001).first()
    assert (out.n_train, out.n_validation, out.n_test) == (704, 176, 220)
    assert out.r2 >= 0.8 and out.mae <= 5 and out.rmse <= 7
    assert 1 <= out.epochs <= 50


@pytest.mark.parametrize("name", ["synthetic", "features_table", "train_test_split", "validation_split",
                                  "write_trip_splits", "standard_scale"])
def test_feature_jobs_match_sql(spark, sf001, odd, name):
    sql = {"synthetic": training.SYNTHETIC_COLUMNS_SQL, "features_table": training.TRIP_FEATURES_SQL,
           "train_test_split": training.TRAIN_TEST_SPLIT_SQL, "validation_split": training.VALIDATION_SPLIT_SQL,
           "write_trip_splits": training.WRITE_TRIP_SPLITS_SQL, "standard_scale": training.STANDARD_SCALE_SQL}[name]
    for folder in (sf001, odd):
        assert_same(getattr(training, name)(spark, folder), folder, sql)


def _toy_rows(spark, n=400):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        a, b = rnd.uniform(-1, 1), rnd.uniform(-1, 1)
        rows.append((f"t{i}", "validation" if i % 5 == 0 else "train", a, b, 3 * a - 2 * b + 10))
    return spark.createDataFrame(rows, "trip_id string, split string, a double, b double, label double")


def test_write_trip_splits_replaces_on_rerun(spark, sf0001, tmp_path):
    path = str(tmp_path / "splits")
    first = sorted(tuple(r) for r in training.write_trip_splits(spark, sf0001, path).collect())
    again = sorted(tuple(r) for r in training.write_trip_splits(spark, sf0001, path).collect())
    assert first == again and len({r[0] for r in again}) == len(again)
    assert {r[1] for r in again} <= {"train", "validation", "test"}
