"""Incremental feed ingest: typed trips appended once per trip_id as trip files arrive.

The file source tracks consumed files in the checkpoint, so a run reads only
files that arrived since the last one, and a run with nothing new writes
nothing. Repeats of a trip, in the same file or in files of different runs,
are dropped by streaming de-duplication on trip_id, whose state lives in the
same checkpoint (one key per trip, as large as the trips table's key set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from headway.sources import gtfs
from headway.streaming.common import run_available


def ingest_trips(stream: DataFrame, table: str, checkpoint: str) -> bool:
    """Append newly arrived typed trips to the trips table; returns whether any input was new."""
    q = run_available(
        gtfs.typed_trips(stream).writeStream.outputMode("append").format("parquet")
        .option("path", table).option("checkpointLocation", checkpoint)
    )
    return any((p.get("numInputRows") or 0) > 0 for p in (q.recentProgress or []))
