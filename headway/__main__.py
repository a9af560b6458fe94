"""Run one job from the command line and store its result.

    spark-submit --py-files headway.zip headway/__main__.py <module.job> <tables folder> <output folder>
    python -m headway experiments.ab_report /data/tables /data/out/ab_report

``module.job`` names a function of ``headway.plans`` taking a session and a
table folder, for example ``training.train_trip_model``, ``evaluation.regression_metrics``,
``streams.stream_rollback`` or ``registry.promote_to_staging``. The result is
written as Parquet to the output folder, replacing earlier contents.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"job must be module.function, got {job!r}")
    fn = getattr(importlib.import_module(f"headway.plans.{module}"), name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {job!r} in headway.plans")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="headway", description="Run a headway job over a table folder.")
    parser.add_argument("job", help="module.function in headway.plans")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"headway {args.job}").getOrCreate()
    resolve(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
