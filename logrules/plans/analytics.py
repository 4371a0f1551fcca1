"""Sessions, sketches, review labels and learned client behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logrules.operators import behaviour, sessions, sketches
from logrules.plans.ingest import ACCESS_LOG_VALID_ROWS_SQL, valid_rows
from logrules.session import new_run_dir, table_path
from logrules.sources.versions import written


# Browsers name their rendering engine in the user agent; crawlers, probes and scripts do not.
BROWSER_MARK = "Render/"


def client_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's requests grouped into sessions separated by 30 idle minutes."""
    return sessions.client_sessions(valid_rows(spark, tables_dir), gap_seconds)


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per hour."""
    return sketches.approx_distinct_ids(valid_rows(spark, tables_dir))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and tail sizes per status code."""
    return sketches.approx_size_quantiles(valid_rows(spark, tables_dir))


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths with at least one per cent of all requests, with approximate counts."""
    return sketches.approx_top_pages(valid_rows(spark, tables_dir))


def review_labels_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewed client's current label, review count and whether reviews disagree."""
    return behaviour.latest_labels(spark.read.parquet(table_path(tables_dir, "client_reviews")))


def bot_classifier(spark: SparkSession, tables_dir: str, browser_mark: str = BROWSER_MARK) -> DataFrame:
    """A learned bot score and label for every client of the log."""
    labels = review_labels_latest(spark, tables_dir)
    return behaviour.bot_scores(valid_rows(spark, tables_dir), labels, browser_mark)


def bot_score_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bot scores tested on audited clients kept out of training, threshold by threshold."""
    read = lambda name: spark.read.parquet(table_path(tables_dir, name))
    return behaviour.score_thresholds(bot_classifier(spark, tables_dir), read("client_audits"), read("client_reviews"))


def rolling_active_clients(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Distinct clients of the last day and week for every hour, from summaries stored in ``target`` per 20 seconds."""
    stored = written(sketches.client_sketches(valid_rows(spark, tables_dir)), target or new_run_dir(spark, "client_sketches"))
    return sketches.rolling_active_clients(stored)


def client_clusters(spark: SparkSession, tables_dir: str, k: int = 6, browser_mark: str = BROWSER_MARK) -> DataFrame:
    """Clients grouped by request behaviour."""
    return behaviour.client_clusters(valid_rows(spark, tables_dir), browser_mark, k)


CLIENT_SESSIONS_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
, o AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") AS prev FROM valid),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS sid
  FROM o)
SELECT id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE responseCode = 404)::BIGINT AS count_404,
       count(DISTINCT requestPage)::BIGINT AS pages
FROM s GROUP BY id, sid
"""

REVIEW_LABELS_LATEST_SQL = """
SELECT ip, arg_max(label, (reviewed_at, review_id)) AS label, count(*)::BIGINT AS reviews,
       count(DISTINCT label) > 1 AS disagree
FROM client_reviews GROUP BY ip
"""
