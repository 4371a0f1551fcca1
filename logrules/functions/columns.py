"""Small column builders shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits only; \z so that a trailing newline fails.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8(c: str | Column) -> Column:
    """Binary decoded as UTF-8 text; null stays null and empty stays empty."""
    return _col(c).cast("string")


def int32_text(c: str | Column) -> Column:
    """A 32-bit integer from text of an optional sign and ASCII digits only.

    Anything else (spaces, decimals, words, values out of range) gives null.
    The pattern check comes first because a cast alone would trim spaces.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_col(c))


def floor_time(c: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch, in UTC.

    Integer arithmetic on microseconds, so it is exact and does not depend on
    the session time zone.
    """
    us = micros(c)
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def order_key(timestamp: str | Column = "timestamp", partition: str | Column = "partition",
              offset: str | Column = "offset", descending_first: bool = True) -> list[Column]:
    """Fields that make the earliest message the largest in a struct comparison.

    Used inside ``max(struct(value, *order_key()))`` to pick, among equal
    values, the earliest message in message order.
    """
    sign = -1 if descending_first else 1
    return [
        (micros(timestamp) * sign).alias("_ts"),
        (_col(partition) * sign).alias("_partition"),
        (_col(offset) * sign).alias("_offset"),
    ]
