"""Traffic aggregates per client, page, user agent, batch and hour.

Every aggregate here is a hash aggregation with a map-side partial step, so
a client that sends a large share of all lines costs one partial row per task
before the shuffle, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logrules.functions import floor_time
from logrules.operators.reports import earliest_largest
from logrules.schema import BATCH_SECONDS


def _code_is(code: int):
    return F.col("responseCode") == F.lit(code)


def client_error_summary(records: DataFrame) -> DataFrame:
    """Requests, 404s and 503s per client; most requests first, ties by address."""
    return (records.groupBy("id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_code_is(404)).alias("count_404"),
        F.count_if(_code_is(503)).alias("count_503"))
        .orderBy(F.desc("requests"), F.asc("id")))


def top_clients(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most active clients with their share of all requests.

    The total is a scalar subquery over the counts per client, whose shuffle
    Spark reuses, so the records are read once.
    """
    per_client = records.groupBy("id").agg(F.count(F.lit(1)).alias("requests"))
    total = per_client.select(F.sum("requests")).scalar()
    top = per_client.orderBy(F.desc("requests"), F.asc("id")).limit(int(k))
    # The ranking window sees at most k rows: the limit has already applied.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("id"))).cast("int"))
    return ranked.select("rank", "id", "requests",
                         (F.col("requests") / total.cast("double")).alias("share"))


def page_hits(records: DataFrame) -> DataFrame:
    """Requests, 404s, 5xx responses, bytes and distinct clients per request path."""
    return records.groupBy("requestPage").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_code_is(404)).alias("count_404"),
        F.count_if(F.col("responseCode").between(500, 599)).alias("count_5xx"),
        F.sum(F.col("responseSize").cast("long")).alias("bytes"),
        F.count_distinct("id").alias("distinct_ids"))


def bytes_per_client(records: DataFrame) -> DataFrame:
    """Bytes of 200 responses and of all other responses per client."""
    size = F.col("responseSize").cast("long")
    return records.groupBy("id").agg(
        F.coalesce(F.sum(F.when(_code_is(200), size)), F.lit(0).cast("long")).alias("bytes_200"),
        F.coalesce(F.sum(F.when(~_code_is(200), size)), F.lit(0).cast("long")).alias("bytes_other"))


def user_agent_counts(records: DataFrame) -> DataFrame:
    """Requests, distinct clients and 404s per user agent string."""
    return records.groupBy("userAgent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(_code_is(404)).alias("count_404"))


def status_by_hour(records: DataFrame) -> DataFrame:
    """Requests and bytes per hour of arrival (UTC) and status class."""
    return (records
            .withColumn("hour", floor_time("timestamp", 3600))
            .withColumn("status_class", F.floor(F.col("responseCode") / F.lit(100)).cast("int"))
            .groupBy("hour", "status_class").agg(
                F.count(F.lit(1)).alias("requests"),
                F.sum(F.col("responseSize").cast("long")).alias("bytes")))


def with_batch(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``: the message timestamp floored to the batch interval."""
    return records.withColumn("batch_start", floor_time("timestamp", seconds))


def status_counts_per_batch(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Requests per status code in every batch; one pass gives 404s, 503s and the rest."""
    return (with_batch(records, seconds).groupBy("batch_start", "responseCode")
            .agg(F.count(F.lit(1)).alias("requests")))


def _largest_200_struct():
    return F.max(F.when(_code_is(200), earliest_largest(
        F.col("responseSize"), F.col("id"), F.col("partition").alias("p"), F.col("offset").alias("o"),
        F.col("requestPage"))))


def largest_200_per_batch(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """The largest 200 response of every batch; ties to the earliest message."""
    best = (with_batch(records, seconds).where(_code_is(200))
            .groupBy("batch_start").agg(_largest_200_struct().alias("b")))
    return best.select("batch_start", F.col("b.id").alias("id"), F.col("b._size").alias("responseSize"),
                       F.col("b.p").alias("partition"), F.col("b.o").alias("offset"))


def largest_200_per_client(records: DataFrame) -> DataFrame:
    """Each client's largest 200 response; ties to the earliest message."""
    best = records.where(_code_is(200)).groupBy("id").agg(_largest_200_struct().alias("b"))
    return best.select("id", F.col("b._size").alias("responseSize"), F.col("b.requestPage").alias("requestPage"),
                       F.col("b.p").alias("partition"), F.col("b.o").alias("offset"))


def reports_per_batch(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """The stream's per-batch reports computed on a whole table in one aggregation."""
    agg = with_batch(records, seconds).groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_code_is(404)).alias("count_404"),
        F.count_if(_code_is(503)).alias("count_503"),
        F.count_distinct("id").alias("distinct_ids"),
        _largest_200_struct().alias("b"))
    return agg.select("batch_start", "rows", "count_404", "count_503", "distinct_ids",
                      F.col("b.id").alias("largest_200_id"), F.col("b._size").alias("largest_200_size"))


def host_page_counts(pages: DataFrame) -> DataFrame:
    """Messages per (host, page); null hosts form one group."""
    return pages.groupBy("host", "page").agg(F.count(F.lit(1)).alias("messages"))
