"""A model registry kept as snapshots that many jobs share.

A snapshot is a folder of its own with the whole registry, every stage change made so far and, per
model, how far its health windows have been judged. It counts only once its commit file is there, so
these appear together, a reader never sees half a change, and a snapshot whose writing failed is
ignored. Readers take the highest committed snapshot.

Each snapshot number can be committed once. A job whose number is taken by another job computes its
change again from what that one published (see ``update_registry``), so no change is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["name", "version", "current_stage", "run_id", "creation_timestamp",
                    "last_updated_timestamp", "description"]
TRANSITION_SCHEMA = ("name string, version bigint, from_stage string, to_stage string, reason string, "
                     "window_end timestamp")
JUDGED_SCHEMA = "name string, until timestamp"
ATTEMPTS = 10


class RegistryConflictError(RuntimeError):
    """Another job has published a snapshot since the one that a change was computed from."""


@dataclass
class Update:
    """The next state of a registry: its versions, new stage changes, and marks that replace the earlier ones."""

    versions: DataFrame
    transitions: DataFrame | None = None
    judged: DataFrame | None = None


def _committed(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the latest committed snapshot."""
    try:
        commits = spark.read.text(f"{root}/commits").select("_metadata.file_name", "value")
    except AnalysisException:
        return None
    last = commits.agg(F.max(F.struct("file_name", "value")).alias("last")).first()["last"]
    return (int(last["file_name"].removesuffix(".txt")), f"{root}/{last['value']}") if last else None


def current_snapshot_id(spark: SparkSession, root: str) -> int | None:
    last = _committed(spark, root)
    return last[0] if last else None


def read_registry(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest registry snapshot, or None when nothing was written yet."""
    last = _committed(spark, root)
    return spark.read.parquet(f"{last[1]}/versions") if last else None


def read_transitions(spark: SparkSession, root: str, after: int = 0) -> DataFrame:
    """Stage changes up to the latest snapshot, all or those published later than snapshot ``after``."""
    last = _committed(spark, root)
    if last is None:
        return spark.createDataFrame([], TRANSITION_SCHEMA)
    recorded = spark.read.schema(f"{TRANSITION_SCHEMA}, snapshot bigint").parquet(f"{last[1]}/transitions")
    return recorded.where(F.col("snapshot") > after).drop("snapshot")


def read_judged(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the end of the last health window that a rollback job has judged."""
    last = _committed(spark, root)
    return spark.read.schema(JUDGED_SCHEMA).parquet(f"{last[1]}/judged") if last else spark.createDataFrame([], JUDGED_SCHEMA)
