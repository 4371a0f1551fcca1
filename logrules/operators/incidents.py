"""Outages and broken links, found in the parsed log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.functions import floor_time, micros
from logrules.operators.scan import running

#: Rows of one client per chunk of the scan for its previous request, and failing minutes per chunk.
CHUNK_SECONDS, DAY = 60, 86_400


def failing_minutes(records: DataFrame, min_errors: int, share: float) -> DataFrame:
    """``minute``, ``requests``, ``count_503`` and the ``outage_start`` it belongs to, for minutes that kept answering 503."""
    minutes = records.groupBy(floor_time("timestamp", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("responseCode") == 503).alias("count_503"))
    failing = minutes.where((F.col("count_503") >= min_errors) & (F.col("count_503") >= F.lit(share) * F.col("requests")))
    before = failing.select((F.col("minute") + F.expr("interval 1 minute")).alias("minute"), F.lit(True).alias("goes_on"))
    begun = failing.join(before, "minute", "left").withColumn("_log", F.lit(0))
    first = F.when(F.col("goes_on").isNull(), F.col("minute"))
    return running(begun, ["_log"], ["minute"], first, floor_time("minute", DAY), "outage_start", frame="upto") \
        .select("minute", "requests", "count_503", "outage_start")


def outages(records: DataFrame, errors: DataFrame, min_errors: int = 3, share: float = 0.2) -> DataFrame:
    """Runs of consecutive minutes in which at least ``min_errors`` and ``share`` of the requests got a 503.

    ``errors`` are the records with status 503, read apart so that only they are kept by client and page.
    """
    failing = failing_minutes(records, min_errors, share)
    extent = failing.groupBy("outage_start").agg(
        F.timestamp_micros(F.max(micros("minute")) + 60_000_000).alias("outage_end"),
        F.sum("requests").alias("requests"), F.sum("count_503").alias("count_503"))
    hit = errors.select(floor_time("timestamp", 60).alias("minute"), "id", "requestPage") \
        .join(failing.select("minute", "outage_start"), "minute")
    clients = hit.groupBy("outage_start").agg(F.count_distinct("id").alias("clients_hit"))
    pages = hit.groupBy("outage_start", "requestPage").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("outage_start").agg(F.min(F.struct(-F.col("n"), "requestPage")).alias("top"))
    return extent.join(clients, "outage_start").join(pages, "outage_start").select(
        "outage_start", "outage_end", "requests", "count_503", "clients_hit", F.col("top.requestPage").alias("top_page"))


def broken_links(records: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Pages whose readers went on to a missing page: a 200, then a 404 by the same client within ``gap_seconds``."""
    asked = records.select("id", "timestamp", "partition", "offset", "responseCode", "requestPage")
    previous = running(asked, ["id"], ["timestamp", "partition", "offset"],
                       F.struct("timestamp", "partition", "offset", "responseCode", "requestPage"),
                       floor_time("timestamp", chunk_seconds), "previous")
    broken = previous.where((F.col("responseCode") == 404) & (F.col("previous.responseCode") == 200)
                            & (micros("timestamp") - micros("previous.timestamp") <= gap_seconds * 1_000_000))
    return broken.groupBy(F.col("previous.requestPage").alias("source_page"), F.col("requestPage").alias("missing_page")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("id").alias("clients"))
