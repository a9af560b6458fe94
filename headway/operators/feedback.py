"""Observed outcomes: latest feedback per prediction, the joined prediction log and online accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import nan_to_null, utc_date
from headway.functions.stats import regression_aggs
from headway.operators.experiments import ARMS, ONLINE_AB_COLUMNS, compare_arms
from headway.operators.health import distinct_predictions

SERVED_COLUMNS = ["prediction_id", "model_name", "model_version", "arm", "ts", "status", "predicted"]
JOINED_COLUMNS = [*SERVED_COLUMNS, "actual_value", "feedback_at", "n_feedback"]


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """Per prediction_id: the latest value (by received_at, then larger value, NULL lowest),
    its time and the number of feedback rows, repeats included. NaN is read as NULL."""
    latest = F.max(F.struct(F.col("received_at"), nan_to_null("actual_value").alias("actual_value")))
    return feedback.groupBy("prediction_id").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("n_feedback")
    ).select(
        "prediction_id",
        F.col("_l.actual_value").alias("actual_value"),
        F.col("_l.received_at").alias("feedback_at"),
        "n_feedback",
    )


def feedback_join(serving_log: DataFrame, feedback: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Each distinct served prediction with its latest observed value; feedback for unknown ids is ignored.

    Both sides are reduced per prediction_id before the join, so the join
    shuffles one row per id on each side and reuses that partitioning. ``more``
    names further columns of the log to keep.
    """
    columns = [*SERVED_COLUMNS, *(more or [])]
    served = distinct_predictions(serving_log, columns)
    out = served.join(latest_feedback(feedback), on="prediction_id", how="left")
    return out.select(*columns, "actual_value", "feedback_at",
                      F.coalesce(F.col("n_feedback"), F.lit(0)).cast("bigint").alias("n_feedback"))


def observed(joined: DataFrame) -> DataFrame:
    """Served predictions that count for accuracy: status ok, a prediction and an observation."""
    return joined.where((F.col("status") == "ok") & F.col("predicted").isNotNull() & F.col("actual_value").isNotNull())


def online_accuracy_by_version(joined: DataFrame) -> DataFrame:
    rows = observed(joined).select(
        "model_name", "model_version", utc_date("ts").alias("day"),
        F.col("actual_value").alias("actual"), F.col("predicted"),
    )
    return rows.groupBy("model_name", "model_version", "day").agg(*regression_aggs())


def online_ab_report(joined: DataFrame, alpha: float = 0.05, min_samples: int = 1000) -> DataFrame:
    rows = observed(joined).where(F.col("arm").isin(*ARMS)).select(
        "model_name", "arm", F.col("actual_value").alias("actual"), "predicted"
    )
    return compare_arms(rows, ["model_name"], alpha, min_samples).select("model_name", *ONLINE_AB_COLUMNS)


def record_feedback(feedback: DataFrame, served_ids: DataFrame) -> DataFrame:
    """Distinct feedback rows (NaN read as NULL) with a flag for ids present in the prediction log."""
    rows = feedback.select("prediction_id", nan_to_null("actual_value").alias("actual_value"), "received_at").dropDuplicates()
    ids = served_ids.select("prediction_id").distinct().withColumn("known_prediction", F.lit(True))
    return rows.join(ids, on="prediction_id", how="left").select(
        "prediction_id", "actual_value", "received_at", F.coalesce(F.col("known_prediction"), F.lit(False)).alias("known_prediction")
    )
