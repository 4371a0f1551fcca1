"""Parsing of the access log's textual date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '- - dd/Mon/yyyy:HH:mm:ss +hhmm'; the month is matched case-insensitively below.
LOG_DATE_PATTERN = (r"^- - ([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})"
                    r" ([+-])([0-9]{2})([0-9]{2})\z")

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def parse_log_date(c: str | Column) -> Column:
    """UTC instant of a log date such as ``- - 01/mar/2026:13:12:05 +0100``.

    Null when the text does not have exactly this form, when the month is not
    an English abbreviation, or when the fields name no real time (31 February,
    hour 24, second 60, an offset beyond 18 hours or with 60 minutes or more).
    """
    c = F.col(c) if isinstance(c, str) else c

    def part(i: int) -> Column:
        return F.regexp_extract(c, LOG_DATE_PATTERN, i)

    matched = c.rlike(LOG_DATE_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(part(2)))
    year, day = part(3).cast("int"), part(1).cast("int")
    hour, minute, second = part(4).cast("int"), part(5).cast("int"), part(6).cast("int")
    off_h, off_m = part(8).cast("int"), part(9).cast("int")
    sign = F.when(part(7) == "-", F.lit(-1)).otherwise(F.lit(1))
    local = F.try_make_timestamp(year, month.cast("int"), day, hour, minute, second.cast("decimal(8,6)"),
                                 F.lit("UTC"))
    ok = matched & (month > 0) & (second < 60) & (off_h <= 18) & (off_m < 60)
    offset_us = sign * (off_h * 3600 + off_m * 60).cast("long") * F.lit(1_000_000)
    return F.when(ok, F.timestamp_micros(F.unix_micros(local) - offset_us))
