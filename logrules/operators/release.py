"""The log without what could single out a client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as hexadecimal digits."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("a secret has at most 64 bytes")
    pad = lambda byte: F.lit(bytes(k ^ byte for k in key.ljust(64, b"\0")))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), text.cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def shareable_log(records: DataFrame, secret: str, min_clients: int = 5) -> DataFrame:
    """Records with a pseudonym for the client, no query string, and only user agents that many clients share.

    The pseudonym can't be found from an address without ``secret``. A user agent sent by fewer than
    ``min_clients`` clients becomes null.
    """
    common = records.groupBy("userAgent").agg(F.count_distinct("id").alias("clients")) \
        .where(F.col("clients") >= min_clients).select("userAgent", F.col("userAgent").alias("shared"))
    return records.join(common, "userAgent", "left").select(
        "partition", "offset", "timestamp", keyed_hash(F.col("id"), secret).alias("client"), "requestType",
        F.substring_index("requestPage", "?", 1).alias("requestPage"), "httpProtocolVersion", "responseCode", "responseSize",
        F.col("shared").alias("userAgent"))
