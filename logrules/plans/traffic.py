"""Traffic and per-batch reports over the whole parsed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.operators import traffic
from logrules.plans.ingest import ACCESS_LOG_VALID_ROWS_SQL, valid_rows
from logrules.schema import SITE_PAGES_TOPIC
from logrules.sources import messages as msg


def client_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which clients made the most requests, and how many were 404s or 503s."""
    return traffic.client_error_summary(valid_rows(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most active clients with their share of all requests."""
    return traffic.top_clients(valid_rows(spark, tables_dir), k)


def page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, bytes and clients per request path."""
    return traffic.page_hits(valid_rows(spark, tables_dir))


def bytes_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of 200 responses and of other responses per client."""
    return traffic.bytes_per_client(valid_rows(spark, tables_dir))


def user_agent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients and 404s per user agent string."""
    return traffic.user_agent_counts(valid_rows(spark, tables_dir))


def status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per arrival hour and status class."""
    return traffic.status_by_hour(valid_rows(spark, tables_dir))


def status_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status code in every 20-second batch."""
    return traffic.status_counts_per_batch(valid_rows(spark, tables_dir))


def largest_200_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest 200 response of every 20-second batch."""
    return traffic.largest_200_per_batch(valid_rows(spark, tables_dir))


def largest_200_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's largest 200 response."""
    return traffic.largest_200_per_client(valid_rows(spark, tables_dir))


def reports_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's per-batch reports, computed on the whole table at once."""
    return traffic.reports_per_batch(valid_rows(spark, tables_dir))


def site_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct host-and-page messages with a value: partition, offset, host, page."""
    pages = msg.topic_messages(msg.read_messages(spark, tables_dir), SITE_PAGES_TOPIC)
    return msg.once(pages.where(F.col("line").isNotNull())
                    .select("partition", "offset", F.col("key").alias("host"), F.col("line").alias("page")))


def host_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per (host, page) of the host-and-page topic."""
    return traffic.host_page_counts(site_pages(spark, tables_dir))


CLIENT_ERROR_SUMMARY_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT id, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE responseCode = 404)::BIGINT AS count_404,
       count(*) FILTER (WHERE responseCode = 503)::BIGINT AS count_503
FROM valid GROUP BY id ORDER BY requests DESC, id
"""

TOP_CLIENTS_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
, per AS (SELECT id, count(*)::BIGINT AS requests FROM valid GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, id) AS INTEGER) AS rank, id, requests,
       requests / (SELECT count(*) FROM valid)::DOUBLE AS share
FROM per ORDER BY requests DESC, id LIMIT 10
"""

PAGE_HITS_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT requestPage, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE responseCode = 404)::BIGINT AS count_404,
       count(*) FILTER (WHERE responseCode BETWEEN 500 AND 599)::BIGINT AS count_5xx,
       sum(responseSize)::BIGINT AS bytes, count(DISTINCT id)::BIGINT AS distinct_ids
FROM valid GROUP BY requestPage
"""

BYTES_PER_CLIENT_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT id, coalesce(sum(responseSize) FILTER (WHERE responseCode = 200), 0)::BIGINT AS bytes_200,
       coalesce(sum(responseSize) FILTER (WHERE responseCode <> 200), 0)::BIGINT AS bytes_other
FROM valid GROUP BY id
"""

USER_AGENT_COUNTS_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT userAgent, count(*)::BIGINT AS requests, count(DISTINCT id)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE responseCode = 404)::BIGINT AS count_404
FROM valid GROUP BY userAgent
"""

STATUS_BY_HOUR_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT date_trunc('hour', timestamp) AS hour, CAST(floor(responseCode / 100) AS INTEGER) AS status_class,
       count(*)::BIGINT AS requests, sum(responseSize)::BIGINT AS bytes
FROM valid GROUP BY ALL
"""

# DuckDB: the 20-second batch of a message, from epoch microseconds.
_BATCH_START_SQL = "make_timestamp(epoch_us(timestamp) - (epoch_us(timestamp) % 20000000))"

STATUS_COUNTS_PER_BATCH_SQL = ACCESS_LOG_VALID_ROWS_SQL + f"""
SELECT {_BATCH_START_SQL} AS batch_start, responseCode, count(*)::BIGINT AS requests
FROM valid GROUP BY ALL
"""

LARGEST_200_PER_BATCH_SQL = ACCESS_LOG_VALID_ROWS_SQL + f"""
, ranked AS (
  SELECT {_BATCH_START_SQL} AS batch_start, id, responseSize, partition, "offset",
         row_number() OVER (PARTITION BY {_BATCH_START_SQL}
                            ORDER BY responseSize DESC, timestamp, partition, "offset") AS rn
  FROM valid WHERE responseCode = 200)
SELECT batch_start, id, responseSize, partition, "offset" FROM ranked WHERE rn = 1
"""

LARGEST_200_PER_CLIENT_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
, ranked AS (
  SELECT id, responseSize, requestPage, partition, "offset",
         row_number() OVER (PARTITION BY id ORDER BY responseSize DESC, timestamp, partition, "offset") AS rn
  FROM valid WHERE responseCode = 200)
SELECT id, responseSize, requestPage, partition, "offset" FROM ranked WHERE rn = 1
"""

REPORTS_PER_BATCH_SQL = ACCESS_LOG_VALID_ROWS_SQL + f"""
, b AS (SELECT {_BATCH_START_SQL} AS batch_start, * FROM valid),
agg AS (
  SELECT batch_start, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE responseCode = 404)::BIGINT AS count_404,
         count(*) FILTER (WHERE responseCode = 503)::BIGINT AS count_503,
         count(DISTINCT id)::BIGINT AS distinct_ids
  FROM b GROUP BY batch_start),
best AS (
  SELECT batch_start, id, responseSize,
         row_number() OVER (PARTITION BY batch_start
                            ORDER BY responseSize DESC, timestamp, partition, "offset") AS rn
  FROM b WHERE responseCode = 200)
SELECT agg.*, best.id AS largest_200_id, best.responseSize AS largest_200_size
FROM agg LEFT JOIN best ON agg.batch_start = best.batch_start AND best.rn = 1
"""

HOST_PAGE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value
           FROM log_messages WHERE topic = 'site-pages')
SELECT decode(key) AS host, decode(value) AS page, count(*)::BIGINT AS messages
FROM m WHERE value IS NOT NULL GROUP BY ALL
"""
