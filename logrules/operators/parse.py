"""Parsing of raw access-log lines into typed records.

A line is eight fields joined by ``||`` with no quoting. Fields after the
eighth are ignored. Code and size must be an optional sign and ASCII digits
within the 32-bit range. Lines that fail go to a rejects table with one reason
instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.functions import int32_text
from logrules.schema import ACCESS_LOG_TOPIC, FIELD_DELIMITER, LINE_FIELDS, RECORD_COLUMNS
from logrules.sources.messages import once, topic_messages

REASON = "reject_reason"


def split_fields(line: Column, delimiter: str = FIELD_DELIMITER) -> Column:
    """Fields of a line split at every literal delimiter, trailing empties kept."""
    return F.split(line, re.escape(delimiter), -1)


def _typed(line: Column, f: Column) -> list[Column]:
    """The eight typed fields of a split line and the reason to reject it (null if valid)."""
    code = int32_text(F.get(f, 5))
    size = int32_text(F.get(f, 6))
    reason = (F.when(line.isNull() | (F.size(f) < len(LINE_FIELDS)), F.lit("too_few_fields"))
              .when(code.isNull(), F.lit("bad_response_code"))
              .when(size.isNull(), F.lit("bad_response_size")))
    typed = [F.get(f, i).alias(name) for i, name in enumerate(LINE_FIELDS)]
    typed[5] = code.alias("responseCode")
    typed[6] = size.alias("responseSize")
    return [*typed, reason.alias(REASON)]


def tag_lines(lines: DataFrame, line_col: str = "line", delimiter: str = FIELD_DELIMITER) -> DataFrame:
    """Add the eight typed fields and ``reject_reason`` (null for a valid line).

    Reasons, first match wins: ``too_few_fields`` (null line or fewer than
    eight fields), ``bad_response_code``, ``bad_response_size``.
    """
    fields = lines.withColumn("_fields", split_fields(F.col(line_col), delimiter))
    return fields.select(*lines.columns, *_typed(F.col(line_col), F.col("_fields")))


def parsed_messages(messages: DataFrame, topic: str = ACCESS_LOG_TOPIC) -> DataFrame:
    """Every envelope of the topic, copies included, tagged by :func:`tag_lines`."""
    return tag_lines(topic_messages(messages, topic))


def valid_records(messages: DataFrame, topic: str = ACCESS_LOG_TOPIC,
                  extra: tuple[str, ...] = (), keep: Column | None = None) -> DataFrame:
    """One typed record per distinct message whose line parses.

    Columns: partition, offset, timestamp, the eight fields, then ``extra``
    columns of the envelope (such as ``key``). The same line at two offsets
    gives two records. ``keep``, a condition that few records meet, is applied
    before copies are dropped, so that only those records are shuffled.
    """
    tagged = parsed_messages(messages, topic)
    if keep is not None:
        return once(tagged.where(F.col(REASON).isNull() & keep).select(*RECORD_COLUMNS, *extra))
    # Filtering after the de-duplication keeps the split to one evaluation per line: a filter
    # before it would be pushed under the projection and evaluate the split once per use of the fields.
    # A boolean flag (fixed width) keeps the de-duplication a hash aggregation where the other
    # carried columns are fixed width too.
    flagged = tagged.select(*RECORD_COLUMNS, *extra, F.col(REASON).isNull().alias("_valid"))
    return once(flagged).where(F.col("_valid")).drop("_valid")


def rejected_lines(messages: DataFrame, topic: str = ACCESS_LOG_TOPIC) -> DataFrame:
    """One row per distinct message whose line does not parse: position, raw line, reason."""
    tagged = parsed_messages(messages, topic)
    # Copies are exact, so only the few rejects need the de-duplication's shuffle.
    return once(tagged.where(F.col(REASON).isNotNull()).select(
        "partition", "offset", "timestamp", F.col("line").alias("raw"), F.col(REASON).alias("reason")))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Valid records, rejects) of what :func:`tag_lines` gave; persist that first, so lines are parsed once for both."""
    return tagged.where(F.col(REASON).isNull()).select(*RECORD_COLUMNS), tagged.where(F.col(REASON).isNotNull()).select(
        "partition", "offset", "timestamp", F.col("line").alias("raw"), F.col(REASON).alias("reason"))


def parse_stream_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split already-deduplicated lines into (valid records, rejects).

    A plain filter on the reason would be moved before the parsing and split each line once per use
    of a field. Here a line gives its parsed fields as a list of one or none, so it's split once.
    """
    def parsed(ok: bool, *columns: str) -> DataFrame:
        given = [c for c in lines.columns if c != "line"]
        fields = lines.select(*given, "line", split_fields(F.col("line")).alias("_fields"))
        tagged = _typed(F.col("line"), F.col("_fields"))
        kept = F.filter(F.array(F.struct(*tagged)), lambda r: r[REASON].isNull() if ok else r[REASON].isNotNull())
        return fields.select(*given, "line", F.inline(kept)).select(*columns)

    return parsed(True, *RECORD_COLUMNS), parsed(False, "partition", "offset", "timestamp", "line", REASON) \
        .withColumnsRenamed({"line": "raw", REASON: "reason"})
