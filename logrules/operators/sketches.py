"""Approximate aggregates with stated error bounds, mergeable across tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.functions import floor_time
from logrules.schema import BATCH_SECONDS


def approx_distinct_ids(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct clients per arrival hour (HyperLogLog++, relative sd ``rsd``)."""
    return (records.withColumn("hour", floor_time("timestamp", 3600)).groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_distinct_ids")))


def approx_size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile size per status code; rank error at most 1/accuracy."""
    q = F.percentile_approx("responseSize", [0.5, 0.95, 0.99], accuracy)
    out = records.groupBy("responseCode").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("responseCode", "rows", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"))


def approx_top_pages(records: DataFrame, share: float = 0.01, tracked: int = 65_536) -> DataFrame:
    """Paths with at least ``share`` of all requests, with approximate counts.

    A frequent-items sketch per task is merged into one; with ``tracked``
    counters its count error is a small fraction of the row count, far below
    the 0.1 % of rows allowed, so the cut at 95 % of the share keeps every
    page at the share and drops every page below 90 % of it.
    """
    candidates = math.ceil(2 / share)  # at most 1 / share pages can have it
    tracked = max(tracked, 100 * candidates)
    top = records.agg(F.expr(f"approx_top_k(requestPage, {int(candidates)}, {int(tracked)})").alias("top"),
                      F.count(F.lit(1)).alias("total"))
    pages = top.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(share * 0.95) * F.col("total"))
    return pages.select(F.col("t.item").alias("requestPage"), F.col("t.count").cast("double").alias("approx_requests"))


def client_sketches(records: DataFrame, seconds: int = BATCH_SECONDS, precision: int = 14) -> DataFrame:
    """One small summary of the distinct clients of every ``seconds`` of the log: ``batch_start``, ``clients``."""
    return records.groupBy(floor_time("timestamp", seconds).alias("batch_start")).agg(
        F.hll_sketch_agg("id", precision).alias("clients"))


def rolling_active_clients(sketches: DataFrame, hours: tuple[int, int] = (24, 168)) -> DataFrame:
    """Estimated distinct clients in the last day and week up to the end of every hour that has a summary.

    Summaries merge without the log: first to hours, then each hour into the periods it belongs to.
    At a precision of 14 the standard error is 0.8 per cent.
    """
    hourly = sketches.groupBy(floor_time("batch_start", 3600).alias("at")).agg(F.hll_union_agg("clients").alias("clients"))
    ages = F.sequence(F.lit(0), F.lit(max(hours) - 1))
    spread = hourly.select(F.explode(ages).alias("age"), "at", "clients").select(
        F.timestamp_seconds(F.unix_seconds("at") + F.col("age") * 3600).alias("hour"), "age", "clients")
    short, long = (F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("clients")))).cast("double") for n in hours)
    return spread.join(hourly.select(F.col("at").alias("hour")), "hour", "left_semi").groupBy("hour").agg(
        short.alias("clients_24h"), long.alias("clients_7d"))
