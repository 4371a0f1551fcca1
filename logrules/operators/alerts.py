"""Alert rules that users write as data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ThresholdRule(NamedTuple):
    """At least ``minimum`` responses of one status for one value of a text column within a window."""

    name: str
    column: str
    response_code: int
    minutes: int
    minimum: int


DEFAULT_RULES = [ThresholdRule("client_404", "id", 404, 60, 5), ThresholdRule("page_503", "requestPage", 503, 10, 3),
                 ThresholdRule("agent_404", "userAgent", 404, 60, 10)]


def threshold_alerts(records: DataFrame, rules: list[ThresholdRule]) -> DataFrame:
    """``rule``, ``value``, ``window_start``, ``requests`` and ``clients`` for every window that reaches its rule's minimum.

    All rules share one pass: a record adds a row for each rule with its status, and windows are
    counted from the epoch. Without rules there are no alerts.
    """
    schema = "rule string, value string, window_start timestamp, requests long, clients long"
    if not rules:
        return records.sparkSession.createDataFrame([], schema)
    start = lambda minutes: F.unix_seconds("timestamp") - F.pmod(F.unix_seconds("timestamp"), F.lit(minutes * 60))
    hits = F.array(*[F.when(F.col("responseCode") == r.response_code, F.struct(
        F.lit(r.name).alias("rule"), F.col(r.column).alias("value"), F.timestamp_seconds(start(r.minutes)).alias("window_start"),
        F.lit(r.minimum).alias("minimum"))) for r in rules])
    matched = records.where(F.col("responseCode").isin(sorted({r.response_code for r in rules}))) \
        .select("id", F.explode(F.array_compact(hits)).alias("hit")).select("id", "hit.*")
    return matched.groupBy("rule", "value", "window_start", "minimum").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("id").alias("clients")) \
        .where("requests >= minimum").drop("minimum")
