"""Audits of delivery and content: gaps, late messages, repeats, key mismatches, arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.functions import micros, parse_log_date
from logrules.operators.scan import running

# Offsets per chunk of the ordered scans: bounds the rows one task sorts.
OFFSET_CHUNK = 1_000_000


def offset_gaps(messages: DataFrame, offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Maximal runs of offsets missing between the smallest and largest of each partition.

    Runs one ordered scan per (topic, partition) in offset chunks, so a
    partition with billions of offsets is spread over many tasks.
    """
    present = messages.select("topic", "partition", "offset").distinct()
    with_next = running(present, ["topic", "partition"], ["offset"], F.col("offset"),
                        F.floor(F.col("offset") / F.lit(offset_chunk)), "next_offset",
                        agg="min", frame="after")
    gaps = with_next.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select("topic", "partition",
                       (F.col("offset") + 1).alias("gap_start"),
                       (F.col("next_offset") - 1).alias("gap_end"),
                       (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


def late_messages(lines: DataFrame, threshold_seconds: float = 60.0,
                  offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages whose create time lags the latest earlier-offset message of their partition.

    ``lines`` holds one row per distinct message with partition, offset and
    timestamp. A message is late when ``prior_max - timestamp`` exceeds the
    threshold.
    """
    scanned = running(lines.select("partition", "offset", "timestamp"), ["partition"], ["offset"],
                      F.col("timestamp"), F.floor(F.col("offset") / F.lit(offset_chunk)), "prior_max",
                      agg="max", frame="before")
    lag = (micros("prior_max") - micros("timestamp")) / F.lit(1e6)
    return (scanned.where(lag > F.lit(float(threshold_seconds)))
            .select("partition", "offset", "timestamp", "prior_max", lag.alias("lag_seconds")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines sent as more than one message, with the count and the earliest message.

    ``lines`` holds one row per distinct message with the raw ``value`` bytes.
    Grouping is by exact bytes; the partial aggregation absorbs a line that
    repeats millions of times.
    """
    first = F.min(F.struct(micros("timestamp").alias("t"), F.col("partition").alias("p"),
                           F.col("offset").alias("o")))
    grouped = (lines.where(F.col("value").isNotNull() & (F.length("value") > 0))
               .groupBy("value").agg(F.count(F.lit(1)).alias("messages"), first.alias("first")))
    return grouped.where(F.col("messages") > 1).select(
        F.col("value").cast("string").alias("line"), "messages",
        F.col("first.p").alias("first_partition"), F.col("first.o").alias("first_offset"))


def id_key_mismatch(records: DataFrame) -> DataFrame:
    """Records whose message key is set and differs, as exact text, from the line's id."""
    return (records.where(F.col("key").isNotNull() & (F.col("key") != F.col("id")))
            .select("partition", "offset", "key", "id"))


def parse_log_time(records: DataFrame) -> DataFrame:
    """Each record's log date as a UTC instant and the seconds the message took to arrive."""
    with_time = records.withColumn("event_time", parse_log_date("date"))
    lag = (micros("timestamp") - micros("event_time")) / F.lit(1e6)
    return with_time.select("partition", "offset", "id", "event_time", lag.alias("lag_seconds"))
