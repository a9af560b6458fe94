"""Training-side jobs: trip features, splits, scaling, network fitting, scoring, evaluation and promotion."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.stats import regression_aggs
from headway.model import training as trainer
from headway.model.artifact import TripModel, model_path
from headway.model.scoring import score
from headway.operators import charts, registry, splits, tracking
from headway.operators.features import FEATURES, LABEL, synthetic_columns, trip_features
from headway.operators.feed import apply_codes, code_table
from headway.operators.scaling import apply_scaler, fit_scaler
from headway.plans import feed
from headway.sources import gtfs
from headway.session import new_run_dir
from headway.sources.registry_store import Update, read_registry, update_registry
from headway.sources.sinks import append_table, log_runs, read_log, replace_table, str_map
from headway.sources.tables import read_table

SPLIT_COLUMNS = ["trip_id", "split", LABEL, *FEATURES]


def coded_trips(spark: SparkSession, folder: str, seed: int = 42, trips: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Joined trips with the seeded columns and route_type codes, and the code table used.

    The codes are those of route types that occur in trips. They are put on the routes, so trips
    meet another table only once. ``trips`` replaces the folder's typed trips.
    """
    typed = feed.trips(spark, folder) if trips is None else trips
    routes = feed.routes(spark, folder)
    codes = code_table(routes.join(typed, "route_id", "left_semi"), "route_type")
    coded = apply_codes(routes, "route_type", codes).select("route_id", "route_type_code")
    joined = synthetic_columns(typed.select("trip_id", "route_id"), seed).join(coded, "route_id", "left")
    return joined.withColumn("route_type_code", F.coalesce("route_type_code", F.lit(-1))), codes


def synthetic(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded stand-in duration, distance and passengers of every trip, clipped, with the speed."""
    columns = synthetic_columns(feed.trips(spark, folder))
    return columns.select("trip_id", "duration_min", "distance_km", "passenger_count", "speed_kmh")


def features_table(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The training table: label and the four model features of every trip."""
    coded, _ = coded_trips(spark, folder, seed)
    return trip_features(coded)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, reproducible train and test assignment of every trip."""
    return splits.train_test_split(feed.trips(spark, folder).select("trip_id"), "trip_id", 0.2, 42)


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, validation and test assignment of every trip."""
    return splits.train_test_split(feed.trips(spark, folder).select("trip_id"), "trip_id", 0.2, 42, validation_split=0.2)


def store_splits(rows: DataFrame, path: str, features: list[str] = FEATURES) -> DataFrame:
    """Write feature rows partitioned by split, replacing earlier contents; returns the table read back."""
    rows = rows.select("trip_id", "split", LABEL, *features)
    replace_table(rows, path, ["split"])
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_trip_splits(spark: SparkSession, folder: str, path: str | None = None, seed: int = 42) -> DataFrame:
    """Feature rows stored partitioned by split, read back."""
    split = splits.train_test_split(features_table(spark, folder, seed), "trip_id", 0.2, seed, 0.2, feed.trips(spark, folder))
    return store_splits(split, path or f"{new_run_dir(spark, 'splits')}/trip_splits")


def store_scaler(spark: SparkSession, scaler: dict[str, tuple[float, float]], path: str) -> None:
    """Keep the fitted figures as a small table (feature, mean, deviation) beside the model."""
    rows = [(f, float(m), float(s)) for f, (m, s) in scaler.items()]
    spark.createDataFrame(rows, "feature string, mean double, deviation double").coalesce(1).write.mode("overwrite").parquet(path)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Stored feature rows standardised with the training rows' figures, which are stored too."""
    work = new_run_dir(spark, "scale")
    table = write_trip_splits(spark, folder, f"{work}/trip_splits")
    scaler = fit_scaler(table.where(F.col("split") == "train"), FEATURES)
    store_scaler(spark, scaler, f"{work}/scaler")
    return apply_scaler(table, scaler).select(*SPLIT_COLUMNS)


@dataclass
class TrainOutcome:
    model: TripModel
    model_path: str
    splits_path: str
    registry_path: str
    tracking_path: str
    run_id: str
    summary: DataFrame
    history: DataFrame


def register_version(spark: SparkSession, registry_root: str, name: str, run_id: str, at_ms: int) -> int:
    """Add the next version of a model to the registry, in stage 'None'; returns its number."""
    versions: list[int] = []

    def add(current: DataFrame | None) -> Update:
        top = current.where(F.col("name") == name).agg(F.max("version")).first()[0] if current is not None else None
        versions.append(int(top or 0) + 1)
        row = spark.createDataFrame(
            [(name, versions[-1], registry.NO_STAGE, run_id, at_ms, at_ms, "trained on the current feed")],
            "name string, version bigint, current_stage string, run_id string, creation_timestamp bigint, "
            "last_updated_timestamp bigint, description string",
        )
        return Update(row if current is None else current.unionByName(row, allowMissingColumns=True))

    update_registry(spark, registry_root, add)
    return versions[-1]


def train_trip_model_job(spark: SparkSession, folder: str, work: str, model_name: str = "eta-core",
                         config: trainer.TrainConfig | None = None, registry_root: str | None = None,
                         test_size: float = 0.2, validation_share: float = 0.2,
                         trips: DataFrame | None = None) -> TrainOutcome:
    """Feed to saved, registered model: features, split, scale, fit with early stopping, test metrics, logging."""
    config = config or trainer.TrainConfig()
    typed = feed.trips(spark, folder) if trips is None else gtfs.typed_trips(trips)
    coded, codes = coded_trips(spark, folder, config.seed, typed)
    return train_on_features(spark, trip_features(coded), list(FEATURES), codes, work, model_name, config, registry_root,
                             test_size, validation_share, typed, read_table(spark, folder, "model_versions"))


def train_on_features(spark: SparkSession, rows: DataFrame, features: list[str], codes: DataFrame, work: str, model_name: str,
                      config: trainer.TrainConfig | None = None, registry_root: str | None = None, test_size: float = 0.2,
                      validation_share: float = 0.2, keys: DataFrame | None = None, versions: DataFrame | None = None) -> TrainOutcome:
    """Split, scale, fit with early stopping, measure on test, then save, register and log the model.

    ``rows`` has trip_id, label and the features; ``codes`` are the route_type codes among them. ``keys``
    may hold the same trip_ids where they are cheaper to read. A registry that does not exist yet starts
    with ``versions``.
    """
    config = config or trainer.TrainConfig()
    at_ms = int(time.time() * 1000)
    run_id = uuid.uuid4().hex
    split = splits.train_test_split(rows, "trip_id", test_size, config.seed, validation_share, keys)
    splits_path = f"{work}/trip_splits"
    table = store_splits(split, splits_path, features)
    scaler = fit_scaler(table.where(F.col("split") == "train"), features)
    store_scaler(spark, scaler, f"{work}/scaler")
    scaled = apply_scaler(table, scaler)
    result = trainer.fit(scaled, features, LABEL, "split", "trip_id", config)
    code_rows = [[r["route_type"], r["route_type_code"]] for r in codes.collect()]
    model = TripModel(
        features=list(features), hidden=list(config.hidden), dropout=list(config.dropout),
        params=result.params.tolist(), scaler={k: list(v) for k, v in scaler.items()},
        label_mean=result.label_mean, label_sd=result.label_sd, codes={"route_type": code_rows},
        name=model_name, trained_at_ms=at_ms, history=result.history,
    )
    registry_root = registry_root or f"{work}/registry"
    update_registry(spark, registry_root, lambda stored: Update(versions) if stored is None and versions is not None else None)
    model.version = register_version(spark, registry_root, model_name, run_id, at_ms)
    path = model_path(f"{work}/models", model_name, model.version)
    model.save(spark, path)
    test = score(table.where(F.col("split") == "test"), model).select(F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    metrics = test.agg(*regression_aggs()).first()
    counts = {r["split"]: r["count"] for r in table.groupBy("split").count().collect()}
    summary = spark.createDataFrame(
        [(counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0), result.epochs,
          metrics["mae"], metrics["rmse"], metrics["r2"])],
        "n_train bigint, n_validation bigint, n_test bigint, epochs bigint, mae double, rmse double, r2 double",
    )
    history = spark.createDataFrame([(h["epoch"], h["loss"], h["val_loss"]) for h in result.history] or [],
                                    "epoch bigint, loss double, val_loss double")
    tracking_path = f"{work}/tracking"
    wide = summary.select(
        F.lit(run_id).alias("run_id"), F.lit("training").alias("experiment_id"),
        F.lit(f"train-{model_name}-{model.version}").alias("run_name"),
        str_map({"learning_rate": str(config.learning_rate), "batch_size": str(config.batch_size),
                 "epochs": str(config.max_epochs), "hidden_units": ",".join(map(str, config.hidden)),
                 "dropout": ",".join(map(str, config.dropout)), "features": ",".join(features),
                 "patience": str(config.patience), "seed": str(config.seed)}).alias("params"),
        str_map({"model_name": model_name, "model_version": str(model.version), "stage": "training"}).alias("tags"),
        "mae", "rmse", "r2",
    )
    log_runs(wide, tracking_path, ["mae", "rmse", "r2"], at_ms)
    epochs = history.select(F.lit(run_id).alias("run_id"), "epoch", "loss", "val_loss").unpivot(
        ["run_id", "epoch"], ["loss", "val_loss"], "key", "value"
    ).select("run_id", "key", "value", F.col("epoch").alias("step"), F.lit(at_ms).cast("bigint").alias("timestamp"))
    append_table(epochs, f"{tracking_path}/run_metrics")
    return TrainOutcome(model, path, splits_path, registry_root, tracking_path, run_id, summary, history)


def train_trip_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whole training job; returns split sizes, epochs and test metrics."""
    return train_trip_model_job(spark, folder, new_run_dir(spark, "train")).summary


def mlp_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch training and validation loss of the fitted network."""
    return train_trip_model_job(spark, folder, new_run_dir(spark, "train")).history


def score_table(model: TripModel, table: DataFrame) -> DataFrame:
    """Prediction of a model for every row of a feature table."""
    return score(table, model).select("trip_id", "split", LABEL, "prediction", F.lit(model.version).cast("bigint").alias("model_version"))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored feature row with the saved model (loaded back from storage)."""
    work = new_run_dir(spark, "score")
    out = train_trip_model_job(spark, folder, work)
    model = TripModel.load(spark, out.model_path)
    table = spark.read.parquet(out.splits_path).select(*SPLIT_COLUMNS)
    return score_table(model, table)


def evaluate_version(spark: SparkSession, model_store: str, registry_root: str, splits_path: str, results_root: str,
                     name: str, version: int | None = None, thresholds: dict | None = None) -> DataFrame:
    """Resolve a version, score the stored hold-out, measure, chart, gate and store the results."""
    versions = read_registry(spark, registry_root)
    chosen = registry.resolve_version(versions.where(F.col("name") == name), version=version).first()
    if chosen is None or chosen["version"] is None:
        raise ValueError(f"no version to evaluate for {name}")
    model = TripModel.load(spark, model_path(model_store, name, chosen["version"]))
    holdout = spark.read.parquet(splits_path).where(F.col("split") == "test")
    scored = score(holdout, model).select(
        F.lit(f"{name}/{chosen['version']}").alias("run_id"), "trip_id",
        F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"),
    ).cache()
    thresholds = thresholds or tracking.GATE_DEFAULT
    metrics = scored.groupBy("run_id").agg(*regression_aggs())
    gate = metrics
    for k, limit in thresholds.items():
        cond = F.col(k) <= limit if tracking.GATE_DIRECTION[k] == "max" else F.col(k) >= limit
        gate = gate.withColumn(f"{k}_pass", F.coalesce(cond, F.lit(False)))
    passed = None
    for k in thresholds:
        passed = F.col(f"{k}_pass") if passed is None else passed & F.col(f"{k}_pass")
    at = F.timestamp_millis(F.lit(int(time.time() * 1000)))
    result = gate.withColumn("passed", passed).select(
        F.lit(name).alias("name"), F.lit(int(chosen["version"])).cast("bigint").alias("version"),
        "n", "mae", "rmse", "r2", "mape", *[f"{k}_pass" for k in thresholds], "passed", at.alias("evaluated_at"),
    )
    replace_table(scored, f"{results_root}/predictions/{name}/{chosen['version']}")
    # A version can be evaluated again; each evaluation's rows carry an id of their own.
    evaluation = uuid.uuid4().hex
    for table, rows in (("actual_vs_predicted", charts.actual_vs_predicted(scored)),
                        ("residual_profile", charts.residual_profile(scored)), ("evaluations", result)):
        append_table(rows.withColumn("evaluation_id", F.lit(evaluation)), f"{results_root}/{table}")
    scored.unpersist()
    return spark.read.parquet(f"{results_root}/evaluations").where(F.col("evaluation_id") == evaluation).drop(
        "evaluated_at", "evaluation_id"
    )


def evaluate_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Trains a version, then evaluates it on the stored hold-out and stores the results."""
    work = new_run_dir(spark, "evaluate")
    out = train_trip_model_job(spark, folder, work)
    return evaluate_version(spark, f"{work}/models", out.registry_path, out.splits_path, f"{work}/results",
                            out.model.name, out.model.version)


def promote_version(spark: SparkSession, registry_root: str, name: str, version: int,
                    target_stage: str = registry.STAGING) -> bool:
    """Move one version from stage 'None' to the target stage in a single registry snapshot."""

    def move(versions: DataFrame) -> Update | None:
        chosen = (F.col("name") == name) & (F.col("version") == version) & (F.col("current_stage") == registry.NO_STAGE)
        moves = versions.where(chosen).select("name", "version", F.col("current_stage").alias("from_stage"), F.lit(target_stage).alias("to_stage"))
        if moves.isEmpty():
            return None
        recorded = moves.withColumns({"reason": F.lit("passed the quality gate"), "window_end": F.lit(None).cast("timestamp")})
        return Update(registry.apply_transitions(versions, moves).drop("changed"), recorded)

    return update_registry(spark, registry_root, move) is not None


def daily_train_evaluate_promote(spark: SparkSession, folder: str, work: str | None = None,
                                 landing: DataFrame | None = None) -> DataFrame:
    """When new trip files have arrived: ingest them, train, evaluate, gate and promote a pass to Staging.

    ``landing`` is the stream of arriving trip files (by default the folder's
    trips table read as a stream); ``work`` holds the ingested feed, its
    checkpoint, models, registry and results across daily runs. A run that
    fails leaves its trips to the next one.
    """
    from headway.sources.tables import read_stream_table
    from headway.streaming.ingest import ingest_trips

    work = work or new_run_dir(spark, "daily")
    landing = landing if landing is not None else read_stream_table(spark, folder, "trips")
    ingest_trips(landing, f"{work}/feed/trips", f"{work}/feed/checkpoint")
    trips = read_log(spark, f"{work}/feed/trips", gtfs.typed_trips(landing).schema)
    # The ingested feed only grows, so its size tells whether a finished run has seen all of it.
    n_trips = trips.count()
    trained = read_log(spark, f"{work}/finished", "n_trips bigint").agg(F.max("n_trips")).first()[0]
    schema = ("new_data boolean, model_name string, model_version bigint, n_test bigint, mae double, "
              "rmse double, r2 double, passed boolean, stage string")
    if n_trips == (trained or 0):
        return spark.createDataFrame([(False, None, None, None, None, None, None, None, None)], schema)
    out = train_trip_model_job(spark, folder, f"{work}/runs/{uuid.uuid4().hex[:8]}", registry_root=f"{work}/registry",
                               trips=trips)
    model_store = out.model_path.rsplit("/", 2)[0]
    ev = evaluate_version(spark, model_store, out.registry_path, out.splits_path, f"{work}/results",
                          out.model.name, out.model.version).first()
    promoted = bool(ev["passed"]) and promote_version(spark, out.registry_path, out.model.name, out.model.version)
    stage = registry.STAGING if promoted else registry.NO_STAGE
    n_test = out.summary.first()["n_test"]
    append_table(spark.createDataFrame([(n_trips,)], "n_trips bigint"), f"{work}/finished")
    return spark.createDataFrame(
        [(True, out.model.name, out.model.version, n_test, ev["mae"], ev["rmse"], ev["r2"], bool(ev["passed"]), stage)], schema
    )


def _uniform_sql(seed: int, purpose: str, key: str) -> str:
    return (f"((('0x' || substr(md5('{seed}:{purpose}:' || {key}), 1, 15))::BIGINT)::DOUBLE + 0.5) "
            f"/ 1152921504606846976.0")


def _normal_sql(seed: int, purpose: str, key: str, mean: float, sd: float) -> str:
    u1, u2 = _uniform_sql(seed, f"{purpose}/u1", key), _uniform_sql(seed, f"{purpose}/u2", key)
    return f"({mean} + {sd} * sqrt(-2.0 * ln({u1})) * cos(2.0 * pi() * {u2}))"


def _clip_sql(x: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END)"


def synthetic_columns_sql(seed: int = 42) -> str:
    """The seeded columns of every joined trip in DuckDB SQL, from the same keyed md5 draws."""
    from headway.functions.hashing import poisson_cdf
    from headway.operators import features as fx

    cdf = ", ".join(repr(c) for c in poisson_cdf(fx.PASSENGER_MEAN))
    u = _uniform_sql(seed, "passenger_count", "trip_id")
    duration = _clip_sql(_normal_sql(seed, "duration_min", "trip_id", fx.DURATION_MEAN, fx.DURATION_SD), *fx.DURATION_RANGE)
    distance = _clip_sql(_normal_sql(seed, "distance_km", "trip_id", fx.DISTANCE_MEAN, fx.DISTANCE_SD), *fx.DISTANCE_RANGE)
    poisson = f"len(list_filter([{cdf}], lambda c: c < {u}))"
    passengers = _clip_sql(poisson, *fx.PASSENGER_RANGE)
    return f"""
SELECT trip_id, duration_min, distance_km, passenger_count, distance_km / (duration_min / 60.0) AS speed_kmh,
  route_type_code
FROM (SELECT j.trip_id, {duration} AS duration_min, {distance} AS distance_km, CAST({passengers} AS INTEGER) AS passenger_count,
        j.route_type_code
      FROM ({feed.CATEGORY_CODES_SQL}) j)
"""


SYNTHETIC_COLUMNS_SQL = f"""
SELECT trip_id, duration_min, distance_km, passenger_count, speed_kmh FROM ({synthetic_columns_sql()})
"""

TRIP_FEATURES_SQL = f"""
SELECT trip_id, duration_min AS label, distance_km, CAST(passenger_count AS DOUBLE) AS passenger_count, speed_kmh,
  CAST(route_type_code AS DOUBLE) AS route_type_code
FROM ({synthetic_columns_sql()})
"""

# Rank by (keyed hash, trip_id): ceil(0.2 n) test rows first, then floor(0.8 m) train rows, then validation.
_RANKED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('42:split:' || trip_id), 1, 15))::BIGINT, trip_id) - 1 AS rk,
  (count(*) OVER () * 2 + 9) // 10 AS n_test, count(*) OVER () AS n
FROM ({TRIP_FEATURES_SQL})
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT trip_id, CASE WHEN rk < n_test THEN 'test' ELSE 'train' END AS split FROM ({_RANKED_SQL})
"""

VALIDATION_SPLIT_SQL = f"""
SELECT trip_id, CASE WHEN rk < n_test THEN 'test' WHEN rk < n_test + ((n - n_test) * 8) // 10 THEN 'train'
  ELSE 'validation' END AS split
FROM ({_RANKED_SQL})
"""

WRITE_TRIP_SPLITS_SQL = f"""
SELECT f.trip_id, s.split, f.label, f.distance_km, f.passenger_count, f.speed_kmh, f.route_type_code
FROM ({TRIP_FEATURES_SQL}) f JOIN ({VALIDATION_SPLIT_SQL}) s USING (trip_id)
"""

STANDARD_SCALE_SQL = f"""
WITH t AS ({WRITE_TRIP_SPLITS_SQL}),
s AS (SELECT avg(distance_km) AS m1, COALESCE(NULLIF(stddev_pop(distance_km), 0), 1) AS s1,
        avg(passenger_count) AS m2, COALESCE(NULLIF(stddev_pop(passenger_count), 0), 1) AS s2,
        avg(speed_kmh) AS m3, COALESCE(NULLIF(stddev_pop(speed_kmh), 0), 1) AS s3,
        avg(route_type_code) AS m4, COALESCE(NULLIF(stddev_pop(route_type_code), 0), 1) AS s4
      FROM t WHERE split = 'train')
SELECT t.trip_id, t.split, t.label, (t.distance_km - m1) / s1 AS distance_km, (t.passenger_count - m2) / s2 AS passenger_count,
  (t.speed_kmh - m3) / s3 AS speed_kmh, (t.route_type_code - m4) / s4 AS route_type_code
FROM t, s
"""
