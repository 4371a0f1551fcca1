"""Reconciliation of incoming records with the record stored for each client.

Three compare rules run in a fixed order: drop a record identical to the
stored one; drop one with the same status code and size; emit the stored
record instead when it is at least as large; otherwise the incoming record
replaces it. They are built here as column predicates over one join of the
incoming records with the stored records, in three scopes:

* by key (:func:`reconcile_by_key`): every record against one snapshot;
* by batch (:func:`reconcile_by_batch`): one verdict per 20-second batch,
  gated on the batch's ids all being stored and strictly ascending, with sizes
  taken from the batch's first row;
* running (:func:`running_reconcile`): every record against its client's
  record as left by the records before it.

Because a record is replaced only by a strictly larger one, a client's
running record is the earliest record of largest size among its stored record
(counted first) and its records so far, which is a running ``max`` and needs
no row-by-row loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logrules.functions import floor_time, micros
from logrules.operators.scan import running
from logrules.operators.traffic import with_batch
from logrules.schema import BATCH_SECONDS, PAYLOAD_FIELDS, VERDICTS

# Rows of one client per chunk of the running scan: one minute of its traffic.
CHUNK_SECONDS = 60


def _stored_side(stored: DataFrame) -> DataFrame:
    return stored.select(F.col("id").alias("_sid"), *[F.col(c).alias(f"s_{c}") for c in PAYLOAD_FIELDS],
                         F.col("written_at").alias("s_written_at") if "written_at" in stored.columns
                         else F.lit(None).cast("timestamp").alias("s_written_at"))


def align_with_state(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Every incoming record next to its client's stored record (prefixed ``s_``), once.

    A left join on the id; an id that sends a large share of all records is a
    skewed join key, which adaptive execution splits across tasks.
    """
    s = _stored_side(stored)
    joined = records.join(s, records["id"] == s["_sid"], "left")
    return joined.withColumn("has_stored", F.col("_sid").isNotNull()).drop("_sid")


def _all_equal(prefix_a: str = "", prefix_b: str = "s_") -> Column:
    cond = F.lit(True)
    for c in PAYLOAD_FIELDS:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def _same_response(prefix_a: str = "", prefix_b: str = "s_") -> Column:
    return ((F.col(f"{prefix_a}responseCode") == F.col(f"{prefix_b}responseCode"))
            & (F.col(f"{prefix_a}responseSize") == F.col(f"{prefix_b}responseSize")))


def pairs(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The aligned pairs in the shape of the alignment report."""
    a = align_with_state(records, stored)
    return a.select("partition", "offset", "id", "responseCode", "responseSize", "has_stored",
                    F.col("s_responseCode").alias("stored_responseCode"),
                    F.col("s_responseSize").alias("stored_responseSize"),
                    F.col("s_written_at").alias("stored_written_at"))


def drop_unchanged(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming records except those equal in all seven fields to their stored record."""
    s = _stored_side(stored)
    cond = [records["id"] == s["_sid"]] + [records[c] == s[f"s_{c}"] for c in PAYLOAD_FIELDS]
    return records.join(s, cond, "left_anti")


def drop_same_response(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming records except those with the stored status code and size."""
    s = _stored_side(stored)
    cond = [records["id"] == s["_sid"], records["responseCode"] == s["s_responseCode"],
            records["responseSize"] == s["s_responseSize"]]
    return records.join(s, cond, "left_anti")


def keep_larger_response(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per incoming record, the stored record when it is at least as large, else the record."""
    a = align_with_state(records, stored)
    use_stored = a["has_stored"] & (F.col("s_responseSize") >= F.col("responseSize"))
    fields = [F.when(use_stored, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c) for c in PAYLOAD_FIELDS]
    return a.select("partition", "offset", "id", *fields,
                    F.when(use_stored, F.lit("stored")).otherwise(F.lit("incoming")).alias("source"))


def verdict(has_current: Column, prefix_current: str = "s_") -> Column:
    """The first matching compare rule for a record against a current record."""
    return (F.when(~has_current, F.lit("inserted"))
            .when(_all_equal("", prefix_current), F.lit("identical"))
            .when(_same_response("", prefix_current), F.lit("same_response"))
            .when(F.col(f"{prefix_current}responseSize") >= F.col("responseSize"), F.lit("kept_old"))
            .otherwise(F.lit("replaced")))


def _emitted(v: Column, prefix_current: str = "s_") -> list[Column]:
    return [F.when(v.isin("inserted", "replaced"), F.col(c))
            .when(v == "kept_old", F.col(f"{prefix_current}{c}")).alias(c) for c in PAYLOAD_FIELDS]


def reconcile_by_key(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Verdict and emitted record of every incoming record against one snapshot."""
    a = align_with_state(records, stored).withColumn("verdict", verdict(F.col("has_stored")))
    return a.select("partition", "offset", "id", "verdict", *_emitted(F.col("verdict")))


def reconcile_by_batch(records: DataFrame, stored: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """One verdict per batch for all of its records.

    The gate is open when every row's id is stored and the ids strictly
    ascend in message order. The order is checked first, on ids and positions
    alone. Only batches in order, which hold a client once, have their records
    compared with the stored ones, so a busy client's records don't meet in one
    task of the join.
    """
    batched = with_batch(records, seconds)
    order = batch_order(batched).select("batch_start", "rows", "breaks")
    in_order = order.where(F.col("breaks") == 0).select("batch_start")
    first = F.min(F.struct(micros("timestamp").alias("t"), F.col("partition").alias("p"),
                           F.col("offset").alias("o"), F.col("responseSize").alias("size"),
                           F.col("s_responseSize").alias("stored_size")))
    compared = align_with_state(batched.join(in_order, "batch_start", "left_semi"), stored).groupBy("batch_start").agg(
        F.bool_and("has_stored").alias("all_stored"),
        F.bool_and(F.coalesce(_all_equal(), F.lit(False))).alias("all_equal"),
        F.bool_and(F.coalesce(F.col("responseCode") == F.col("s_responseCode"), F.lit(False))).alias("codes_equal"),
        first.alias("first"))
    b = order.join(compared, "batch_start", "left")
    gate = F.col("all_stored")  # null for batches out of order
    v = (F.when(~F.coalesce(gate, F.lit(False)), F.lit("passthrough"))
         .when(F.col("all_equal"), F.lit("identical"))
         .when(F.col("codes_equal") & (F.col("first.size") == F.col("first.stored_size")), F.lit("same_response"))
         .when(F.col("first.stored_size") >= F.col("first.size"), F.lit("kept_old"))
         .otherwise(F.lit("replaced")))
    out = b.withColumn("verdict", v)
    emitted = F.when(F.col("verdict").isin("identical", "same_response"), F.lit(0)).otherwise(F.col("rows"))
    return out.select("batch_start", "rows", "verdict", emitted.cast("long").alias("emitted"))


def order_breaks(records: DataFrame, slice_micros: int = 100_000) -> DataFrame:
    """``batch_start`` and ``breaks``: how often an id doesn't come after the one before it in message order."""
    return batch_order(records, slice_micros).select("batch_start", "breaks")


def batch_order(records: DataFrame, slice_micros: int = 100_000) -> DataFrame:
    """Per batch: ``rows``, the position of the ``first`` (t, p, o), and ``breaks`` of the ascending order of ids.

    A batch is cut into slices of time. A slice is summed up by its first id, its last id and its own
    breaks, and neighbouring slices by comparing the last id of one with the first of the next, so no
    task has to sort a whole batch.
    """
    order = ["timestamp", "partition", "offset"]
    cut = records.select("batch_start", "id", *order, F.floor(micros("timestamp") / F.lit(slice_micros)).alias("slice"))
    before = F.lag("id").over(Window.partitionBy("batch_start", "slice").orderBy(*order))
    position = F.struct(micros("timestamp").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"))
    slices = cut.withColumn("before", before).groupBy("batch_start", "slice").agg(
        F.count(F.lit(1)).alias("rows"), F.min(position).alias("at"),
        F.count_if(F.col("before") >= F.col("id")).alias("inside"),
        F.min_by("id", F.struct(*order)).alias("first"), F.max_by("id", F.struct(*order)).alias("last"))
    seam = F.lag("last").over(Window.partitionBy("batch_start").orderBy("slice")) >= F.col("first")
    return slices.withColumn("seam", F.coalesce(seam.cast("int"), F.lit(0))).groupBy("batch_start").agg(
        F.sum("rows").alias("rows"), F.min("at").alias("first"), F.sum(F.col("inside") + F.col("seam")).alias("breaks"))


def _rank_struct(size: Column, stored_first: int, t: Column, p: Column, o: Column) -> Column:
    return F.struct(size.cast("long").alias("size"), F.lit(stored_first).alias("stored"),
                    (-t).alias("t"), (-p.cast("long")).alias("p"), (-o).alias("o"),
                    *[F.col(c).alias(c) for c in PAYLOAD_FIELDS])


def current_records(records: DataFrame, stored: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Each record with its client's current record before it, as ``cur`` (null when none).

    The current record is the largest of the stored record and the client's
    earlier records, ties to the stored record and then the earliest. The
    running ``max`` is chunked by time so a hot client spans many tasks.
    """
    rank = _rank_struct(F.col("responseSize"), 0, micros("timestamp"), F.col("partition"), F.col("offset"))
    scanned = running(records.withColumn("_rank", rank), ["id"], ["timestamp", "partition", "offset"],
                      F.col("_rank"), floor_time("timestamp", chunk_seconds), "_before",
                      agg="max", frame="before")
    seed = stored.select(F.col("id").alias("_sid"),
                         _rank_struct(F.col("responseSize"), 1, F.lit(0).cast("long"), F.lit(0),
                                      F.lit(0).cast("long")).alias("_seed"))
    joined = scanned.join(seed, scanned["id"] == seed["_sid"], "left").drop("_sid")
    return joined.withColumn("cur", F.greatest("_seed", "_before")).drop("_seed", "_before", "_rank")


def running_reconcile(records: DataFrame, stored: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Verdict and emitted size of every record against its client's running record."""
    cur = current_records(records, stored, chunk_seconds)
    flat = cur.select("*", *[F.col(f"cur.{c}").alias(f"c_{c}") for c in PAYLOAD_FIELDS])
    v = verdict(F.col("cur").isNotNull(), "c_")
    flat = flat.withColumn("verdict", v)
    size = (F.when(F.col("verdict").isin("inserted", "replaced"), F.col("responseSize"))
            .when(F.col("verdict") == "kept_old", F.col("c_responseSize")))
    return flat.select("partition", "offset", "id", "verdict", size.cast("int").alias("emitted_size"))


# Records that a client's running record went through: each larger than all before it.
VERSION_COLUMNS = ["id", *PAYLOAD_FIELDS, "timestamp", "partition", "offset"]
_ORDER = ["timestamp", "partition", "offset"]


def _chunk(chunk_seconds: int) -> Column:
    """Time chunk of a row; stored records have no time and come first."""
    return F.coalesce(floor_time("timestamp", chunk_seconds), F.timestamp_seconds(F.lit(0)))


def record_versions(rows: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The rows that were their client's running record at some time, in message order.

    A row counts if its response is larger than those of all earlier rows of its client; a stored
    record (null position) is the earliest. Rows left out can never count again, whatever arrives
    late, so versions of parts of the log can be merged by calling this on their union.
    """
    scanned = running(rows, ["id"], _ORDER, F.col("responseSize"), _chunk(chunk_seconds), "_largest")
    return scanned.where(F.col("_largest").isNull() | (F.col("responseSize") > F.col("_largest"))).drop("_largest")


def judge_against_versions(records: DataFrame, versions: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Each record with its ``verdict`` against the version current just before it, and what it ``emitted`` (null for nothing)."""
    payload = F.struct(*PAYLOAD_FIELDS)
    # A version has the position of the record it came from, which must not meet itself.
    both = records.select("id", *_ORDER, F.lit(0).alias("_late"), payload.alias("_new")).unionByName(
        versions.select("id", *_ORDER, F.lit(1).alias("_late"), F.struct("responseSize", payload.alias("record")).alias("_version")),
        allowMissingColumns=True)
    found = running(both, ["id"], [*_ORDER, "_late"], F.col("_version"), _chunk(chunk_seconds), "_current")
    flat = found.where("_late = 0").select("id", *_ORDER, "_new.*", *[F.col(f"_current.record.{c}").alias(f"c_{c}") for c in PAYLOAD_FIELDS],
                                           F.col("_current").isNotNull().alias("_known"), "_current")
    judged = flat.withColumn("verdict", verdict(F.col("_known"), "c_"))
    emitted = F.when(F.col("verdict").isin("inserted", "replaced"), payload).when(F.col("verdict") == "kept_old", F.col("_current.record"))
    return judged.select(*VERSION_COLUMNS, "verdict", emitted.alias("emitted"))


def verdict_counts(judged: DataFrame) -> DataFrame:
    """Rows and distinct ids per verdict, with a row for every verdict even when unused."""
    counts = judged.groupBy("verdict").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("id").alias("distinct_ids"))
    all_verdicts = judged.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(v) for v in VERDICTS])).alias("verdict"))
    out = F.broadcast(all_verdicts).join(counts, "verdict", "left")
    return out.select("verdict", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"))


def final_state_by_key(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Each client's record after every record is judged in running order.

    The earliest record of largest size among the stored record and all the
    client's records: one aggregation, whatever order or batches the records
    came in.
    """
    rank = F.struct(F.col("responseSize").cast("long").alias("size"), F.lit(0).alias("stored"),
                    (-micros("timestamp")).alias("t"), (-F.col("partition").cast("long")).alias("p"),
                    (-F.col("offset")).alias("o"), *[F.col(c) for c in PAYLOAD_FIELDS],
                    F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    from_records = records.select("id", rank.alias("r"))
    seed_rank = F.struct(F.col("responseSize").cast("long").alias("size"), F.lit(1).alias("stored"),
                         F.lit(0).cast("long").alias("t"), F.lit(0).cast("long").alias("p"),
                         F.lit(0).cast("long").alias("o"), *[F.col(c) for c in PAYLOAD_FIELDS],
                         F.lit(None).cast("int").alias("src_partition"),
                         F.lit(None).cast("long").alias("src_offset"))
    from_stored = stored.select("id", seed_rank.alias("r"))
    best = from_records.unionByName(from_stored).groupBy("id").agg(F.max("r").alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in PAYLOAD_FIELDS],
                       F.col("r.src_partition").alias("partition"), F.col("r.src_offset").alias("offset"))
