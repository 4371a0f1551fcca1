"""The six report rules, each over the whole parsed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.operators import reports
from logrules.plans.ingest import ACCESS_LOG_VALID_ROWS_SQL, valid_rows


def filter_status(spark: SparkSession, tables_dir: str, code: int = 200) -> DataFrame:
    """Parsed records with status ``code`` (default 200), all columns."""
    return reports.with_status(valid_rows(spark, tables_dir), code)


def alerts_404(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per 404 response: position, client address, user agent."""
    return reports.alerts(valid_rows(spark, tables_dir, keep=F.col("responseCode") == 404), 404)


def alerts_503(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per 503 response: position, client address, user agent."""
    return reports.alerts(valid_rows(spark, tables_dir, keep=F.col("responseCode") == 503), 503)


def count_404(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of 404 responses, as one row."""
    return reports.count_status(valid_rows(spark, tables_dir), 404, "count_404")


def count_503(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of 503 responses, as one row."""
    return reports.count_status(valid_rows(spark, tables_dir), 503, "count_503")


def id_repetitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per client address, most active first."""
    return reports.id_repetitions(valid_rows(spark, tables_dir))


def distinct_id_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact number of distinct client addresses, as one row."""
    return reports.distinct_id_count(valid_rows(spark, tables_dir))


def distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct client addresses of the parsed log."""
    return reports.distinct_ids(valid_rows(spark, tables_dir))


def largest_200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client and size of the largest 200 response; one row even on a tie."""
    return reports.largest_with_status(valid_rows(spark, tables_dir), 200)


def max_size_200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest size among 200 responses, as one row (null when none)."""
    return reports.max_size(valid_rows(spark, tables_dir), 200)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six rule results rendered as readable (rule, message) lines."""
    return reports.report_lines(valid_rows(spark, tables_dir))


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six rule results as one (rule, id, userAgent, value) table."""
    return reports.rule_report(valid_rows(spark, tables_dir))


FILTER_STATUS_200_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT partition, "offset", timestamp, id, date, requestType, requestPage, httpProtocolVersion,
       responseCode, responseSize, userAgent FROM valid WHERE responseCode = 200
"""

ALERTS_404_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT partition, "offset", id, userAgent FROM valid WHERE responseCode = 404
"""

ALERTS_503_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT partition, "offset", id, userAgent FROM valid WHERE responseCode = 503
"""

COUNT_404_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT count(*) FILTER (WHERE responseCode = 404)::BIGINT AS count_404 FROM valid
"""

COUNT_503_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT count(*) FILTER (WHERE responseCode = 503)::BIGINT AS count_503 FROM valid
"""

ID_REPETITIONS_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT id, count(*)::BIGINT AS Repetitions FROM valid GROUP BY id ORDER BY Repetitions DESC, id
"""

DISTINCT_ID_COUNT_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT count(DISTINCT id)::BIGINT AS distinct_ids FROM valid
"""

DISTINCT_IDS_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT DISTINCT id FROM valid
"""

LARGEST_200_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT id, responseSize, partition, "offset" FROM valid WHERE responseCode = 200
ORDER BY responseSize DESC, timestamp, partition, "offset" LIMIT 1
"""

MAX_SIZE_200_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT max(responseSize) FILTER (WHERE responseCode = 200) AS max_size_200 FROM valid
"""

RULE_REPORT_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT 'count_404' AS rule, NULL::VARCHAR AS id, NULL::VARCHAR AS userAgent,
       count(*) FILTER (WHERE responseCode = 404)::BIGINT AS value FROM valid
UNION ALL
SELECT 'count_503', NULL, NULL, count(*) FILTER (WHERE responseCode = 503)::BIGINT FROM valid
UNION ALL
SELECT 'alerts_503', id, userAgent, NULL FROM valid WHERE responseCode = 503
UNION ALL
SELECT 'alerts_404', id, userAgent, NULL FROM valid WHERE responseCode = 404
UNION ALL
(SELECT 'largest_200', id, NULL, responseSize::BIGINT FROM valid WHERE responseCode = 200
 ORDER BY responseSize DESC, timestamp, partition, "offset" LIMIT 1)
UNION ALL
SELECT 'id_repetitions', id, NULL, count(*)::BIGINT FROM valid GROUP BY id
"""
