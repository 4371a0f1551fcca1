"""Sessions of a client's requests separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.functions import floor_time, micros
from logrules.operators.scan import running

# Rows of one client per chunk of the ordered scans: one minute of its traffic.
CHUNK_SECONDS = 60


def client_sessions(records: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per session: a maximal run of a client's requests at most ``gap`` apart.

    Two chunked running scans give each request the time of the client's
    previous request and then the start of its session; the sessions are a
    plain aggregation after that. A client that never pauses still spreads
    over many tasks, and the distinct-page count aggregates partially first.
    """
    order = ["timestamp", "partition", "offset"]
    chunk = floor_time("timestamp", chunk_seconds)
    with_prev = running(records, ["id"], order, F.col("timestamp"), chunk, "_prev", agg="max", frame="before")
    gap_us = F.lit(int(gap_seconds) * 1_000_000)
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | ((micros("timestamp") - micros("_prev")) > gap_us),
                         F.col("timestamp")))
    sessions = running(starts, ["id"], order, F.col("_start"), chunk, "session_start", agg="max", frame="upto")
    return sessions.groupBy("id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("responseCode") == 404).alias("count_404"),
        F.count_distinct("requestPage").alias("pages"))
