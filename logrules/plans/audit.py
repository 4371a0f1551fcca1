"""Audits of the message log: delivery, ordering, repeats and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.operators import audit
from logrules.plans.ingest import ACCESS_LOG_VALID_ROWS_SQL, valid_rows
from logrules.schema import ACCESS_LOG_TOPIC
from logrules.sources import messages as msg


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return audit.offset_gaps(msg.read_messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Access-log messages created more than a threshold before an earlier-offset message."""
    messages = msg.read_messages(spark, tables_dir).where(F.col("topic") == ACCESS_LOG_TOPIC)
    return audit.late_messages(msg.once(messages.select("partition", "offset", "timestamp")),
                               threshold_seconds)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines sent more than once as separate messages."""
    messages = msg.read_messages(spark, tables_dir).where(F.col("topic") == ACCESS_LOG_TOPIC)
    return audit.repeated_lines(msg.once(messages.select("partition", "offset", "timestamp", "value")))


def id_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages whose key disagrees with the client address in the line."""
    return audit.id_key_mismatch(valid_rows(spark, tables_dir, extra=("key",), keep=F.col("key") != F.col("id")))


def parse_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log dates as UTC instants and the arrival lag of each message."""
    return audit.parse_log_time(valid_rows(spark, tables_dir))


def topic_ingest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access-log topic as text lines with position and time, read as a table."""
    return msg.topic_ingest(msg.read_messages(spark, tables_dir), ACCESS_LOG_TOPIC)


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM log_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp FROM log_messages WHERE topic = 'access-log'),
p AS (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT partition, "offset", timestamp, prior_max,
       (epoch_us(prior_max) - epoch_us(timestamp)) / 1e6 AS lag_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us(timestamp)) / 1e6 > 60
"""

REPEATED_LINES_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp, value FROM log_messages
           WHERE topic = 'access-log' AND value IS NOT NULL AND octet_length(value) > 0)
SELECT decode(value) AS line, count(*)::BIGINT AS messages,
       arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM m GROUP BY value HAVING count(*) > 1
"""

ID_KEY_MISMATCH_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT partition, "offset", key, id FROM valid WHERE key IS NOT NULL AND key <> id
"""

PARSE_LOG_TIME_SQL = ACCESS_LOG_VALID_ROWS_SQL + r"""
, t AS (
  SELECT partition, "offset", id, timestamp,
         CASE WHEN regexp_full_match(date, '- - [0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN try_strptime(substr(date, 5), '%d/%b/%Y:%H:%M:%S %z') END AS event_time
  FROM valid)
SELECT partition, "offset", id, event_time,
       (epoch_us(timestamp) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM t
"""

TOPIC_INGEST_SQL = """
SELECT DISTINCT partition, "offset", timestamp, decode(value) AS line
FROM log_messages WHERE topic = 'access-log'
"""
