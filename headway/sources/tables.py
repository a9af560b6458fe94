"""Locating and reading the service's stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Feed tables may also be GTFS text files,
``<table>.txt``, with a header row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name from a table folder."""
    return spark.read.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, schema=None, max_files: int | None = None) -> DataFrame:
    """Read a table as a file stream: every file that lands in the folder is new input.

    The table's own schema is used when none is given. With ``max_files`` each
    micro-batch takes at most that many new files.
    """
    folder = folder.rstrip("/")
    if schema is None:
        schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        # A single-file table: stream the folder, restricted to that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
