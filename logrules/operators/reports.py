"""Report rules over parsed records.

The six report rules, in their fixed order: count of 404s, count
of 503s, 503 alerts, 404 alerts, the largest 200 response, and requests per
client. Each is a function from a records DataFrame to a result DataFrame, so
it serves a whole table, one micro-batch, or the emitted records of a
reconciliation alike. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.functions import order_key


def with_status(records: DataFrame, code: int = 200) -> DataFrame:
    """Records whose status code equals ``code``; repeated lines stay separate."""
    return records.where(F.col("responseCode") == F.lit(code))


def alerts(records: DataFrame, code: int) -> DataFrame:
    """One alert (client address and user agent) per record with ``code``."""
    return with_status(records, code).select("partition", "offset", "id", "userAgent")


def count_status(records: DataFrame, code: int, name: str) -> DataFrame:
    """Exactly one row: the number of records with ``code`` (0 when none)."""
    return records.agg(F.count_if(F.col("responseCode") == F.lit(code)).alias(name))


def id_repetitions(records: DataFrame) -> DataFrame:
    """Requests per client address, most active first, ties by address."""
    return (records.groupBy("id").agg(F.count(F.lit(1)).alias("Repetitions"))
            .orderBy(F.desc("Repetitions"), F.asc("id")))


def distinct_ids(records: DataFrame) -> DataFrame:
    """The distinct client addresses."""
    return records.select("id").distinct()


def distinct_id_count(records: DataFrame) -> DataFrame:
    """Exactly one row: the exact number of distinct client addresses."""
    return records.agg(F.count_distinct("id").alias("distinct_ids"))


def earliest_largest(size: Column, *payload: Column) -> Column:
    """Struct whose maximum is the largest ``size``, ties to the earliest message."""
    return F.struct(size.alias("_size"), *order_key(), *payload)


def largest_with_status(records: DataFrame, code: int = 200) -> DataFrame:
    """The record with ``code`` and the largest size; ties to the earliest message.

    At most one row. Planned as a distributed top-1 (each partition keeps its
    best row, then one small merge), never a full sort.
    """
    return (with_status(records, code)
            .orderBy(F.desc("responseSize"), F.asc("timestamp"), F.asc("partition"), F.asc("offset"))
            .limit(1)
            .select("id", "responseSize", "partition", "offset"))


def max_size(records: DataFrame, code: int = 200, name: str = "max_size_200") -> DataFrame:
    """Exactly one row: the largest size among records with ``code``; null when none."""
    return records.agg(F.max(F.when(F.col("responseCode") == F.lit(code), F.col("responseSize")))
                       .alias(name))


# The six report rules, in the order a report runs them.
RULE_ORDER = ["count_404", "count_503", "alerts_503", "alerts_404", "largest_200", "id_repetitions"]


def report_rules() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Rule name to rule function, in the fixed run order."""
    return {
        "count_404": lambda df: count_status(df, 404, "count_404"),
        "count_503": lambda df: count_status(df, 503, "count_503"),
        "alerts_503": lambda df: alerts(df, 503),
        "alerts_404": lambda df: alerts(df, 404),
        "largest_200": lambda df: largest_with_status(df, 200),
        "id_repetitions": id_repetitions,
    }


def _as_report_rows(rule: str, result: DataFrame) -> DataFrame:
    """One rule's result in the shared (rule, id, userAgent, value) shape."""
    null_s = F.lit(None).cast("string")
    if rule in ("count_404", "count_503"):
        cols = [null_s.alias("id"), null_s.alias("userAgent"), F.col(rule).cast("long").alias("value")]
    elif rule.startswith("alerts_"):
        cols = [F.col("id"), F.col("userAgent"), F.lit(None).cast("long").alias("value")]
    elif rule == "largest_200":
        cols = [F.col("id"), null_s.alias("userAgent"), F.col("responseSize").cast("long").alias("value")]
    else:
        cols = [F.col("id"), null_s.alias("userAgent"), F.col("Repetitions").cast("long").alias("value")]
    return result.select(F.lit(rule).alias("rule"), *cols)


def rule_report(records: DataFrame) -> DataFrame:
    """All six rule results as one table (rule, id, userAgent, value).

    Every rule runs whatever the others return, so a batch without 200 rows
    still gets its counts, alerts and repetitions. The records are read once:
    they are counted per client, alert status and user agent, each of these few
    rows adds its part to every rule it matters to, and the parts are summed.
    """
    code, null_s, null_l = F.col("responseCode"), F.lit(None).cast("string"), F.lit(None).cast("long")
    alert = code.isin(404, 503)
    best = earliest_largest(F.col("responseSize").cast("long"), F.col("id"))
    counted = records.groupBy("id", F.when(alert, code).alias("code"), F.when(alert, F.col("userAgent")).alias("agent")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(code == 200, best)).alias("best"))
    null_best = F.lit(None).cast(counted.schema["best"].dataType)
    part = lambda rule, id_, agent, n, top: F.struct(F.lit(rule).alias("rule") if isinstance(rule, str) else rule.alias("rule"),
                                                     id_.alias("id"), agent.alias("userAgent"), n.alias("n"), top.alias("best"))
    share = lambda status: F.when(F.col("code") == status, F.col("n")).otherwise(F.lit(0).cast("long"))
    parts = counted.select(F.explode(F.filter(F.array(
        part("id_repetitions", F.col("id"), null_s, F.col("n"), null_best),
        part("count_404", null_s, null_s, share(404), null_best),
        part("count_503", null_s, null_s, share(503), null_best),
        part("largest_200", null_s, null_s, null_l, F.col("best")),
        part(F.concat(F.lit("alerts_"), F.col("code").cast("string")), F.col("id"), F.col("agent"), F.col("n"), null_best)),
        lambda p: p["rule"].isNotNull())).alias("p")).select("p.*")
    # Both counts have a row even if there is no record.
    nothing = records.sparkSession.range(2).select(
        F.when(F.col("id") == 0, "count_404").otherwise("count_503").alias("rule"), null_s.alias("id"), null_s.alias("userAgent"),
        F.lit(0).cast("long").alias("n"), null_best.alias("best"))
    summed = parts.unionByName(nothing).groupBy("rule", "id", "userAgent").agg(F.sum("n").alias("n"), F.max("best").alias("best"))
    is_alert, is_largest = F.startswith("rule", F.lit("alerts_")), F.col("rule") == "largest_200"
    copies = F.when(is_alert, F.col("n")).otherwise(F.lit(1)).cast("int")
    return summed.where(~is_largest | F.col("best").isNotNull()).select(
        "rule", F.when(is_largest, F.col("best.id")).otherwise(F.col("id")).alias("id"), "userAgent",
        F.when(is_largest, F.col("best._size")).when(~is_alert, F.col("n")).alias("value"),
        F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).drop("_copy")


def report_lines(records: DataFrame) -> DataFrame:
    """Each rule result row rendered as one readable, untruncated message."""
    rules = report_rules()
    render = {
        "count_404": lambda df: F.format_string("Number of 404 responses: %d", F.col("count_404")),
        "count_503": lambda df: F.format_string("Number of 503 responses: %d", F.col("count_503")),
        "alerts_503": lambda df: F.format_string(
            "ALERT 503 from client %s with user agent [%s] (partition %d, offset %d)",
            F.col("id"), F.col("userAgent"), F.col("partition"), F.col("offset")),
        "alerts_404": lambda df: F.format_string(
            "ALERT 404 from client %s with user agent [%s] (partition %d, offset %d)",
            F.col("id"), F.col("userAgent"), F.col("partition"), F.col("offset")),
        "largest_200": lambda df: F.format_string(
            "Largest 200 response: client %s, %d bytes (partition %d, offset %d)",
            F.col("id"), F.col("responseSize"), F.col("partition"), F.col("offset")),
        "id_repetitions": lambda df: F.format_string("Client %s made %d requests",
                                                     F.col("id"), F.col("Repetitions")),
    }
    parts = []
    for name in RULE_ORDER:
        result = rules[name](records)
        parts.append(result.select(F.lit(name).alias("rule"), render[name](result).alias("message")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_report_by_batch(records: DataFrame, batches: DataFrame) -> DataFrame:
    """The six rules run on every batch of ``records`` at once, with the position of single records.

    Each ``batch_start`` of ``batches`` gets both counts (0 when none), its alerts, at most one
    largest 200 row, and one repetition row per client; all in a few grouped
    aggregations instead of one job per batch.
    """
    code, null_s, null_l = F.col("responseCode"), F.lit(None).cast("string"), F.lit(None).cast("long")
    nowhere = [F.lit(None).cast("int").alias("partition"), null_l.alias("offset")]
    found = records.groupBy("batch_start").agg(
        F.count_if(code == 404).alias("count_404"), F.count_if(code == 503).alias("count_503"),
        F.max(F.when(code == 200, earliest_largest(F.col("responseSize"), F.col("id"), F.col("partition"),
                                                   F.col("offset")))).alias("best"))
    counts = batches.join(found, "batch_start", "left").select("batch_start", F.explode(F.create_map(
        F.lit("count_404"), F.coalesce("count_404", F.lit(0)), F.lit("count_503"), F.coalesce("count_503", F.lit(0))))
        .alias("rule", "value"))
    parts = [
        counts.select("batch_start", "rule", *nowhere, null_s.alias("id"), null_s.alias("userAgent"),
                      F.col("value").cast("long")),
        records.where(code.isin(404, 503)).select(
            "batch_start", F.concat(F.lit("alerts_"), code.cast("string")).alias("rule"), "partition", "offset", "id",
            "userAgent", null_l.alias("value")),
        found.where("best is not null").select(
            "batch_start", F.lit("largest_200").alias("rule"), "best.partition", "best.offset", "best.id",
            null_s.alias("userAgent"), F.col("best._size").cast("long").alias("value")),
        records.groupBy("batch_start", "id").agg(F.count(F.lit(1)).alias("value")).select(
            "batch_start", F.lit("id_repetitions").alias("rule"), *nowhere, "id", null_s.alias("userAgent"), "value"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
