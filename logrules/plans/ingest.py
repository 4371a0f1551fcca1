"""Jobs that read the message log: decoding, parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from logrules.operators import parse
from logrules.schema import ACCESS_LOG_TOPIC
from logrules.session import new_run_dir
from logrules.sources import messages as msg
from logrules.sources.versions import written


def valid_rows(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (),
               keep: Column | None = None) -> DataFrame:
    """The valid access-log records of the message log (those that ``keep`` accepts), one per distinct message."""
    return parse.valid_records(msg.read_messages(spark, tables_dir), ACCESS_LOG_TOPIC, extra, keep)


def decode_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message of every topic with key and value decoded as text."""
    return msg.decode_key_value(msg.read_messages(spark, tables_dir))


def parse_access_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed eight-field records of the access-log topic.

    They are written to ``<target>/records`` and bad lines, each with its reason, to ``<target>/rejects``.
    """
    target = target or new_run_dir(spark, "parse_access_log")
    parse_rejects(spark, tables_dir).write.parquet(f"{target}/rejects")
    return written(valid_rows(spark, tables_dir), f"{target}/records")


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log messages whose lines do not parse, each with one reason."""
    return parse.rejected_lines(msg.read_messages(spark, tables_dir), ACCESS_LOG_TOPIC)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered in more than one envelope, with their number of copies."""
    return msg.redelivered_messages(msg.read_messages(spark, tables_dir))


# DuckDB: the tagged lines of the access-log topic, one per distinct message.
ACCESS_LOG_TAGGED_SQL = """
msgs AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, key, value
  FROM log_messages WHERE topic = 'access-log'
),
lines AS (
  SELECT partition, "offset", timestamp, decode(key) AS key, decode(value) AS line,
         string_split(decode(value), '||') AS f
  FROM msgs
),
tagged AS (
  SELECT *,
    CASE WHEN line IS NULL OR len(f) < 8 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)
           THEN 'bad_response_code'
         WHEN NOT (regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL)
           THEN 'bad_response_size'
    END AS reason
  FROM lines
)"""

# DuckDB: the valid records (CTE ``valid``), for every job built on them.
ACCESS_LOG_VALID_ROWS_SQL = "WITH " + ACCESS_LOG_TAGGED_SQL + """,
valid AS (
  SELECT partition, "offset", timestamp, key, f[1] AS id, f[2] AS date, f[3] AS requestType,
         f[4] AS requestPage, f[5] AS httpProtocolVersion, CAST(f[6] AS INTEGER) AS responseCode,
         CAST(f[7] AS INTEGER) AS responseSize, f[8] AS userAgent
  FROM tagged WHERE reason IS NULL
)
"""

PARSE_ACCESS_LOG_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT partition, "offset", timestamp, id, date, requestType, requestPage, httpProtocolVersion,
       responseCode, responseSize, userAgent FROM valid
"""

PARSE_REJECTS_SQL = "WITH " + ACCESS_LOG_TAGGED_SQL + """
SELECT partition, "offset", timestamp, line AS raw, reason FROM tagged WHERE reason IS NOT NULL
"""

DECODE_KEY_VALUE_SQL = """
SELECT DISTINCT topic, partition, "offset", decode(key) AS key, decode(value) AS value
FROM log_messages
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies
FROM log_messages GROUP BY ALL HAVING count(*) > 1
"""
