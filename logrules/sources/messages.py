"""The message log: envelopes as a broker delivers them.

A message is identified by ``(topic, partition, offset)``. At-least-once
delivery leaves exact copies of some envelopes; every reader here counts a
message once. Copies are exact, so dropping them after a narrow projection is
the same as dropping them first, and the shuffle then carries only the columns
a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.functions import utf8
from logrules.schema import ENVELOPE
from logrules.session import table_path

MESSAGE_KEY = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, tables_dir: str, name: str = "log_messages") -> DataFrame:
    """The message log stored as a Parquet table with the broker's envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, name))


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Envelopes of one topic, key and value decoded as UTF-8, copies included.

    Columns: partition, offset, timestamp, key, line. The topic filter reaches
    the Parquet scan.
    """
    return (messages.where(F.col("topic") == topic)
            .select("partition", "offset", "timestamp",
                    utf8("key").alias("key"), utf8("value").alias("line")))


def once(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message; rows with equal keys are exact copies."""
    return df.dropDuplicates(key or ["partition", "offset"])


def decode_key_value(messages: DataFrame) -> DataFrame:
    """Every distinct message of every topic with key and value as text."""
    return once(messages.select("topic", "partition", "offset",
                                utf8("key").alias("key"), utf8("value").alias("value")),
                MESSAGE_KEY)


def topic_ingest(messages: DataFrame, topic: str) -> DataFrame:
    """Each distinct message of a topic as a text line with its position and time."""
    return once(topic_messages(messages, topic).select("partition", "offset", "timestamp", "line"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages that occur in more than one envelope, with the number of copies."""
    return (messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
