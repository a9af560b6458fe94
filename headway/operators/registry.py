"""Model registry operators: resolving a version, rollback targets, promotions and stage merges.

The registry table has one row per (name, version). Every operator is a pair
of grouped aggregates joined on the model name, so the work is two partial
aggregations and no per-model collection, however many versions a model has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTION, ARCHIVED, STAGING, NO_STAGE = "Production", "Archived", "Staging", "None"
TRANSITION_COLUMNS = ["name", "version", "from_stage", "to_stage"]


def resolve_version(versions: DataFrame, version: int | None = None, stage: str | None = None) -> DataFrame:
    """The version to load per model: a requested number, else a stage, else Production then latest."""
    stage_col, v = F.col("current_stage"), F.col("version")
    if version is not None:
        pick = F.when(v == version, v)
        rule = F.lit("version")
    elif stage is not None:
        pick = F.when(stage_col == stage, v)
        rule = F.lit("stage")
    else:
        pick = None
    if pick is not None:
        out = versions.groupBy("name").agg(
            F.max(pick).alias("version"), F.max_by(stage_col, pick).alias("current_stage")
        )
        return out.select("name", "version", "current_stage",
                          F.when(F.col("version").isNotNull(), rule).alias("resolved_by"))
    prod = F.when(stage_col == PRODUCTION, v)
    out = versions.groupBy("name").agg(
        F.max(prod).alias("_prod"), F.max(v).alias("_latest"), F.max_by(stage_col, v).alias("_latest_stage")
    )
    has_prod = F.col("_prod").isNotNull()
    return out.select(
        "name",
        F.when(has_prod, F.col("_prod")).otherwise(F.col("_latest")).alias("version"),
        F.when(has_prod, F.lit(PRODUCTION)).otherwise(F.col("_latest_stage")).alias("current_stage"),
        F.when(has_prod, F.lit("production")).otherwise(F.lit("latest")).alias("resolved_by"),
    )


def live_versions(versions: DataFrame) -> DataFrame:
    """Each model's live version: its highest Production version (models without one are absent)."""
    return versions.where(F.col("current_stage") == PRODUCTION).groupBy("name").agg(
        F.max("version").alias("live_version")
    )


def previous_version(versions: DataFrame, mode: str = "archived") -> DataFrame:
    """Rollback target per model with a live version.

    mode 'archived': the highest Archived version below the live one.
    mode 'literal': the second-highest version among all Production and Archived ones.
    """
    live = live_versions(versions)
    if mode == "literal":
        pa = versions.where(F.col("current_stage").isin(PRODUCTION, ARCHIVED)).select("name", "version")
        top = pa.groupBy("name").agg(F.max("version").alias("_top"))
        second = pa.join(top, on="name").where(F.col("version") < F.col("_top")).groupBy("name").agg(
            F.max("version").alias("target_version")
        )
        return live.join(second, on="name", how="left").select("name", "live_version", "target_version")
    archived = versions.where(F.col("current_stage") == ARCHIVED).select("name", "version")
    below = archived.join(live, on="name", how="inner").where(F.col("version") < F.col("live_version"))
    target = below.groupBy("name").agg(F.max("version").alias("target_version"))
    return live.join(target, on="name", how="left").select("name", "live_version", "target_version")


def rollback_transitions(decisions: DataFrame, targets: DataFrame) -> DataFrame:
    """Paired stage changes for each model whose live version must be rolled back.

    ``decisions`` holds health-window decisions (model_name, model_version,
    window_start, window_end, rollback, reason); ``targets`` is the output of
    ``previous_version``. The earliest roll-back window of the live version
    decides; models without a target get no rows. Both rows of a rollback come
    from one row here, so they are written together.
    """
    live = targets.where(F.col("target_version").isNotNull())
    bad = decisions.where(F.col("rollback")).join(
        live,
        (F.col("model_name") == F.col("name")) & (F.col("model_version") == F.col("live_version")),
        "inner",
    )
    first = bad.groupBy("name", "live_version", "target_version").agg(
        F.min_by(F.struct("reason", "window_end"), F.col("window_start")).alias("_w")
    )
    pairs = first.select(
        "name",
        F.explode(F.array(
            F.struct(F.col("live_version").alias("version"), F.lit(PRODUCTION).alias("from_stage"), F.lit(ARCHIVED).alias("to_stage")),
            F.struct(F.col("target_version").alias("version"), F.lit(ARCHIVED).alias("from_stage"), F.lit(PRODUCTION).alias("to_stage")),
        )).alias("_t"),
        F.col("_w.reason").alias("reason"),
        F.col("_w.window_end").alias("window_end"),
    )
    return pairs.select("name", F.col("_t.version").alias("version"), F.col("_t.from_stage").alias("from_stage"),
                        F.col("_t.to_stage").alias("to_stage"), "reason", "window_end")


def promote_to_staging(gate: DataFrame, runs: DataFrame, versions: DataFrame, target_stage: str = STAGING) -> DataFrame:
    """Versions in stage 'None' whose deciding (latest) evaluation passed the gate.

    The deciding evaluation of (model_name, model_version) is the one with the
    latest start_time, then the larger run_id.
    """
    g = gate.where(F.col("model_version").isNotNull() & F.col("model_name").isNotNull()).join(
        runs.select("run_id", "start_time"), on="run_id", how="inner"
    )
    deciding = g.groupBy("model_name", "model_version").agg(
        F.max_by(F.col("passed"), F.struct("start_time", "run_id")).alias("passed")
    )
    passed = deciding.where(F.col("passed")).select(
        F.col("model_name").alias("name"), F.col("model_version").alias("version")
    )
    candidates = versions.where(F.col("current_stage") == NO_STAGE).select("name", "version")
    return candidates.join(passed, on=["name", "version"], how="inner").select(
        "name", "version", F.lit(NO_STAGE).alias("from_stage"), F.lit(target_stage).alias("to_stage")
    )


def apply_transitions(versions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Registry with each named version moved to its transition's stage; changed marks those rows."""
    t = transitions.select("name", "version", F.col("to_stage").alias("_to")).dropDuplicates(["name", "version"])
    merged = versions.join(t, on=["name", "version"], how="left")
    return merged.select(
        *[c for c in versions.columns if c != "current_stage"],
        F.coalesce(F.col("_to"), F.col("current_stage")).alias("current_stage"),
        F.col("_to").isNotNull().alias("changed"),
    )
