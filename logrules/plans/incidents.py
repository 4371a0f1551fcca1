"""Jobs that look for trouble in the log: scanners, requests past a block, outages and broken links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.operators import alerts, asof, blocking, incidents
from logrules.operators.state import KeyValueClient, write_pairs
from logrules.plans.ingest import ACCESS_LOG_VALID_ROWS_SQL, valid_rows
from logrules.session import new_run_dir, table_path
from logrules.sources.versions import written


def block_scanners(spark: SparkSession, tables_dir: str, pages: int = 5, window_seconds: int = 86_400,
                   lifetime_seconds: int = 86_400, target: str | None = None,
                   client_factory: Callable[[], KeyValueClient] | None = None) -> DataFrame:
    """Clients to block for probing missing pages, and when.

    The blocks go to ``<target>/blocks`` and, as key-value pairs that expire, to ``<target>/pairs``;
    with a client factory the pairs are set in its key-value store too.
    """
    target = target or new_run_dir(spark, "block_scanners")
    misses = valid_rows(spark, tables_dir, keep=F.col("responseCode") == 404)
    blocks = written(blocking.block_scanners(misses, valid_rows(spark, tables_dir), pages, window_seconds, lifetime_seconds),
                     f"{target}/blocks")
    pairs = written(blocking.block_pairs(blocks), f"{target}/pairs")
    if client_factory:
        write_pairs(pairs, client_factory)
    return blocks


def requests_while_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that arrived while their client was on the block list."""
    return asof.requests_while_blocked(valid_rows(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "kv_writes")))


def outages(spark: SparkSession, tables_dir: str, min_errors: int = 3, share: float = 0.2) -> DataFrame:
    """Periods in which the service kept answering 503, with the clients and the page hit most."""
    errors = valid_rows(spark, tables_dir, keep=F.col("responseCode") == 503)
    return incidents.outages(valid_rows(spark, tables_dir), errors, min_errors, share)


def broken_links(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Pages that lead clients to missing pages."""
    return incidents.broken_links(valid_rows(spark, tables_dir), gap_seconds)


def threshold_rules(spark: SparkSession, tables_dir: str, rules: list[alerts.ThresholdRule] = alerts.DEFAULT_RULES) -> DataFrame:
    """Alerts by rules given as data: too many responses of one status for one client, page or user agent."""
    return alerts.threshold_alerts(valid_rows(spark, tables_dir), rules)


THRESHOLD_RULES_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
, hits AS (
  SELECT 'client_404' AS rule, id AS value, time_bucket(INTERVAL 60 MINUTE, timestamp) AS window_start, 5 AS least, id
  FROM valid WHERE responseCode = 404
  UNION ALL SELECT 'page_503', requestPage, time_bucket(INTERVAL 10 MINUTE, timestamp), 3, id FROM valid WHERE responseCode = 503
  UNION ALL SELECT 'agent_404', userAgent, time_bucket(INTERVAL 60 MINUTE, timestamp), 10, id FROM valid WHERE responseCode = 404)
SELECT rule, value, window_start, count(*)::BIGINT AS requests, count(DISTINCT id)::BIGINT AS clients
FROM hits GROUP BY rule, value, window_start, least HAVING count(*) >= least
"""

REQUESTS_WHILE_BLOCKED_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
, w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, written_at ORDER BY write_id DESC) AS rn
    FROM kv_writes WHERE (ttl_seconds IS NULL OR ttl_seconds > 0) AND starts_with(key, 'block:')) WHERE rn = 1)
SELECT v.partition, v."offset", v.timestamp, v.id, v.requestPage, v.responseCode, w.value AS reason, w.written_at AS blocked_at
FROM valid v ASOF JOIN w ON 'block:' || v.id = w.key AND v.timestamp >= w.written_at
WHERE w.value IS NOT NULL AND (w.ttl_seconds IS NULL OR w.written_at + to_seconds(w.ttl_seconds) > v.timestamp)
"""

OUTAGES_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
, m AS (SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS minute, count(*) AS n,
               count(*) FILTER (WHERE responseCode = 503) AS e FROM valid GROUP BY 1),
f AS (SELECT *, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS run FROM m WHERE e >= 3 AND 5 * e >= n),
o AS (SELECT run, min(minute) AS outage_start, max(minute) + INTERVAL 1 MINUTE AS outage_end, sum(n)::BIGINT AS requests,
             sum(e)::BIGINT AS count_503 FROM f GROUP BY run),
h AS (SELECT outage_start, id, requestPage FROM valid JOIN o ON timestamp >= outage_start AND timestamp < outage_end
      WHERE responseCode = 503),
p AS (SELECT outage_start, requestPage, row_number() OVER (PARTITION BY outage_start ORDER BY count(*) DESC, requestPage) AS rn
      FROM h GROUP BY outage_start, requestPage)
SELECT outage_start, outage_end, requests, count_503,
       (SELECT count(DISTINCT id) FROM h WHERE h.outage_start = o.outage_start) AS clients_hit,
       (SELECT requestPage FROM p WHERE p.outage_start = o.outage_start AND rn = 1) AS top_page
FROM o
"""

BROKEN_LINKS_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
, o AS (
  SELECT id, requestPage, responseCode, timestamp, lag(requestPage) OVER w AS source, lag(responseCode) OVER w AS code,
         lag(timestamp) OVER w AS prev
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY timestamp, partition, "offset"))
SELECT source AS source_page, requestPage AS missing_page, count(*)::BIGINT AS requests, count(DISTINCT id)::BIGINT AS clients
FROM o WHERE responseCode = 404 AND code = 200 AND epoch_us(timestamp) - epoch_us(prev) <= 1800000000 GROUP BY ALL
"""
