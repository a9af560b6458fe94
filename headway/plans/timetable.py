"""Jobs over the timetables of many feeds: real trip features, and a model that learns from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.stats import regression_aggs
from headway.model.training import TrainConfig
from headway.operators.features import LABEL
from headway.operators.feed import apply_codes, code_table
from headway.operators.timetable import SCHEDULE_COLUMNS, schedule_features
from headway.plans.training import TrainOutcome, train_on_features
from headway.session import new_run_dir
from headway.sources.gtfs import feed_file_rows
from headway.sources.tables import read_table

#: What is known of a trip before it runs; speed would give its duration away.
SCHEDULE_FEATURES = ["distance_km", "n_stops", "start_hour", "route_type_code"]


def schedule_trip_features(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Duration, distance and speed of every trip whose timetable gives them.

    All trips are stored under ``table``: those kept as ``outcome=kept``, those set aside, with their
    reason, as ``outcome=set_aside``.
    """
    work = new_run_dir(spark, "timetable")
    path = table or f"{work}/trips"
    # Files are parsed once; each feed table is then a folder of its own.
    rows = feed_file_rows(read_table(spark, folder, "feed_files"))
    rows.write.partitionBy("table_name").parquet(f"{work}/rows")
    trips = schedule_features(spark.read.schema(rows.schema).parquet(f"{work}/rows"))
    outcome = F.when(F.col("reason").isNull(), "kept").otherwise("set_aside")
    trips.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    return spark.read.schema(f"{trips.schema.toDDL()}, outcome string").parquet(path).where("outcome = 'kept'").select(*SCHEDULE_COLUMNS)


def train_schedule_model_job(spark: SparkSession, folder: str, work: str, model_name: str = "eta-schedule",
                             config: TrainConfig | None = None, registry_root: str | None = None) -> TrainOutcome:
    """Learn trip durations from timetables; saves, registers and logs the model like ``train_trip_model``."""
    trips = schedule_trip_features(spark, folder, f"{work}/trips")
    codes = code_table(trips, "route_type")
    # A feed's name has no slash in it, so the key is unique.
    rows = apply_codes(trips, "route_type", codes).select(
        F.concat("feed_id", F.lit("/"), "trip_id").alias("trip_id"), F.col("duration_min").alias(LABEL),
        *(F.col(c).cast("double").alias(c) for c in SCHEDULE_FEATURES),
    )
    return train_on_features(spark, rows, SCHEDULE_FEATURES, codes, work, model_name, config, registry_root)


def train_schedule_model(spark: SparkSession, folder: str) -> DataFrame:
    """Split sizes, epochs and test metrics of the timetable model, and the error of always predicting the mean."""
    out = train_schedule_model_job(spark, folder, new_run_dir(spark, "train-timetable"))
    table = spark.read.parquet(out.splits_path)
    mean = table.where("split = 'train'").agg(F.avg(LABEL)).first()[0]
    guess = table.where("split = 'test'").select(F.col(LABEL).alias("actual"), F.lit(mean).cast("double").alias("predicted"))
    return out.summary.withColumn("baseline_mae", F.lit(guess.agg(*regression_aggs()).first()["mae"]).cast("double"))
