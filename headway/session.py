"""Session-level helpers: where jobs keep their checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs use for checkpoints, sinks and snapshots.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``). Only a local-mode session with
    no folder configured gets a fresh temporary one, so that tests and local
    runs work; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="headway-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/headway/{label}-{uuid.uuid4().hex[:12]}"
