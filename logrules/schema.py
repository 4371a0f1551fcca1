"""Schemas and column names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of a message read from the broker: Spark's Kafka source schema.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ACCESS_LOG_TOPIC = "access-log"
SITE_PAGES_TOPIC = "site-pages"
FIELD_DELIMITER = "||"

# The eight fields of an access-log line, in wire order.
LINE_FIELDS = ["id", "date", "requestType", "requestPage", "httpProtocolVersion",
               "responseCode", "responseSize", "userAgent"]
# The seven fields stored per client (everything but the id).
PAYLOAD_FIELDS = LINE_FIELDS[1:]
TEXT_PAYLOAD_FIELDS = ["date", "requestType", "requestPage", "httpProtocolVersion", "userAgent"]
NUMERIC_PAYLOAD_FIELDS = ["responseCode", "responseSize"]

# Position of a message in the log; message order is ascending on these.
POSITION = ["partition", "offset"]
MESSAGE_ORDER = ["timestamp", "partition", "offset"]

# A parsed, valid access-log record.
RECORD_COLUMNS = ["partition", "offset", "timestamp"] + LINE_FIELDS

RECORD = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("requestType", T.StringType()),
    T.StructField("requestPage", T.StringType()),
    T.StructField("httpProtocolVersion", T.StringType()),
    T.StructField("responseCode", T.IntegerType()),
    T.StructField("responseSize", T.IntegerType()),
    T.StructField("userAgent", T.StringType()),
])

# Verdicts of the compare chain, in rule order.
VERDICTS = ["inserted", "identical", "same_response", "kept_old", "replaced"]

# The stream's batch interval: one batch per 20 seconds.
BATCH_SECONDS = 20
