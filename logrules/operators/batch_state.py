"""Client state carried across 20-second batches with one verdict per batch.

This is the per-batch compare chain as a whole-table computation: batches
are taken in time order; a batch whose gate is closed (an id not yet known,
or ids not strictly ascending) passes through and every id in it takes its
last record; a batch whose gate is open is judged by the compare chain on its
first row, and only a ``replaced`` verdict changes state (every id in the
batch then takes its row).

The fold looks sequential but splits into parallel pieces:

* An id is known at a batch when it is stored or appeared in any earlier
  batch, whatever the verdicts were, so every gate is computed at once.
* In an open batch, ``replaced`` happens exactly when the first row's size is
  larger than its client's current record. For the first row's client this
  is one step of a running maximum.
* Per client, state is a sequence of segments: a reset (the stored record, a
  closed batch, or a replaced open batch where the client is not first) and
  then a running maximum over the open batches where it is first.

Only resets of the third kind depend on other batches' verdicts. They are
found by iterating to a fixed point: start with none, compute every open
batch's verdict from the segments, repeat until the verdicts stop changing.
Dependencies run forward in time, so the number of rounds is the length of
the longest chain of such resets, and each round is a few chunked scans over
sizes and times of the clients that open batches hold, without the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logrules.functions import floor_time, micros
from logrules.operators.reconcile import batch_order
from logrules.operators.scan import running
from logrules.schema import BATCH_SECONDS, PAYLOAD_FIELDS
from logrules.session import new_run_dir, scratch_root
from logrules.sources.versions import written

SEED_BUCKET = -(2 ** 62)


def _rank(size, seed_flag, bucket):
    """The larger record wins, then the stored one, then the earlier; a client has one record per batch."""
    return F.struct(size.cast("long").alias("size"), F.lit(seed_flag).alias("seed"), (-bucket).alias("nb"))


def _body():
    return F.struct(*PAYLOAD_FIELDS, "partition", "offset", "timestamp").alias("body")


def _buckets(rows: DataFrame, seeded_ids: DataFrame) -> DataFrame:
    """One row per batch: rows, whether its gate is open, and its first row's position."""
    # An id is unknown only in the batch that brings it first.
    unknown = (rows.groupBy("id").agg(F.min("bucket").alias("bucket")).join(seeded_ids, "id", "left_anti")
               .select("bucket").distinct().withColumn("unknown", F.lit(True)))
    order = batch_order(rows.select(F.timestamp_micros("bucket").alias("batch_start"), "id", "timestamp", "partition", "offset"))
    return order.select(micros("batch_start").alias("bucket"), "rows", "breaks", "first").join(unknown, "bucket", "left").select(
        "bucket", "rows", (F.col("unknown").isNull() & (F.col("breaks") == 0)).alias("open"), "first")


def _opened(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """One event per row of an open batch: ``F`` the first row, ``N`` another."""
    is_first = ((micros("timestamp") == F.col("first.t")) & (F.col("partition") == F.col("first.p"))
                & (F.col("offset") == F.col("first.o")))
    return rows.join(buckets.where("open").select("bucket", "first"), "bucket").select(
        "id", "bucket", F.when(is_first, F.lit("F")).otherwise(F.lit("N")).alias("kind"),
        _rank(F.col("responseSize"), 0, F.col("bucket")).alias("rank"), _body())


def _last_rows(closed: DataFrame) -> DataFrame:
    """Every client's last row in a closed batch."""
    last = F.max(F.struct(micros("timestamp").alias("_t"), F.col("partition").alias("_p"), F.col("offset").alias("_o"),
                          F.col("bucket"), _body())).alias("l")
    return closed.groupBy("id").agg(last).select(
        "id", "l.bucket", _rank(F.col("l.body.responseSize"), 0, F.col("l.bucket")).alias("rank"), "l.body")


def _before_open(closed: DataFrame, opened: DataFrame, chunk_us: int) -> DataFrame:
    """The events of open batches and, as ``C``, the closed batches that may come right before one.

    A closed batch followed by another one of its client in the same chunk of time can't matter.
    """
    passed = closed.select("id", "bucket", F.lit("C").alias("kind"),
                           _rank(F.col("responseSize"), 0, F.col("bucket")).alias("rank"), _body())
    chunked = passed.unionByName(opened).withColumn("chunk", F.floor(F.col("bucket") / F.lit(chunk_us))).repartition("id", "chunk")
    last = F.max(F.struct(micros("body.timestamp").alias("_t"), F.col("body.partition").alias("_p"),
                          F.col("body.offset").alias("_o"), "rank", "body")).alias("l")
    following = F.lead("kind").over(Window.partitionBy("id", "chunk").orderBy("bucket"))
    return chunked.groupBy("id", "chunk", "bucket", "kind").agg(last).withColumn("following", following) \
        .where("kind <> 'C' or following is null or following <> 'C'").select("id", "bucket", "kind", "l.rank", "l.body")


def _seeds(seed: DataFrame) -> DataFrame:
    start = F.lit(SEED_BUCKET).cast("long")
    return seed.select("id", start.alias("bucket"), F.lit("S").alias("kind"),
                       _rank(F.col("responseSize"), 1, start).alias("rank"), _body())


def _full_seed(seed: DataFrame) -> DataFrame:
    """Seed rows with position, time and last batch (null for records never seen in the log)."""
    extra = {"partition": "int", "offset": "long", "timestamp": "timestamp", "last_batch": "timestamp"}
    for name, kind in extra.items():
        if name not in seed.columns:
            seed = seed.withColumn(name, F.lit(None).cast(kind))
    return seed.select("id", *PAYLOAD_FIELDS, *extra)


def _current(events: DataFrame, replaced: DataFrame, chunk_us: int) -> DataFrame:
    """Each event with ``cur``: its client's record just before the event's batch."""
    ev = events.join(replaced, "bucket", "left").withColumn(
        "reset", F.col("kind").isin("S", "C") | ((F.col("kind") == "N") & F.coalesce("replaced", F.lit(False))))
    chunk = F.floor(F.col("bucket") / F.lit(chunk_us))
    ev = running(ev, ["id"], ["bucket"], F.when(F.col("reset"), F.col("bucket")), chunk, "seg",
                 agg="max", frame="before")
    resets = ev.where(F.col("reset")).select("id", F.col("bucket").alias("seg"), F.col("rank").alias("seg_rank"))
    scored = running(ev.where(F.col("seg").isNotNull()), ["id", "seg"], ["bucket"],
                     F.when(F.col("kind") == "F", F.col("rank")), chunk, "step_max", agg="max", frame="before")
    with_reset = scored.join(resets, ["id", "seg"], "left")
    cur = with_reset.withColumn("cur", F.greatest("seg_rank", "step_max")).drop("seg_rank", "step_max")
    unseeded = ev.where(F.col("seg").isNull()).withColumn("cur", F.lit(None).cast(cur.schema["cur"].dataType))
    return cur.unionByName(unseeded)


def batch_scope_state(records: DataFrame, seed: DataFrame, seconds: int = BATCH_SECONDS,
                      chunk_seconds: int = 3600, checkpoint: bool = True
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final state per client, the verdict of every batch, and the records each batch emits.

    ``seed`` holds the state before the first batch: id and the seven fields,
    optionally with partition, offset, timestamp and last_batch of a record
    left by an earlier run. Returns ``(state, batches, emitted)``: state has
    id, the seven fields, partition, offset, timestamp of the row holding the
    record (null for a stored record) and ``last_batch`` (the last
    passthrough or replaced batch with the id); batches has batch_start,
    rows, verdict and emitted; emitted has batch_start, the emitted record's
    id and seven fields, and the position of the incoming row it answers.

    ``records`` are read several times, each time with the columns needed.
    """
    spark = records.sparkSession
    scratch_root(spark)
    # Written tables tell the planner their size, so that small ones are broadcast and the records stay where they are.
    keep = (lambda df, name: written(df, new_run_dir(spark, name))) if checkpoint else (lambda df, name: df.persist())
    rows = records.withColumn("bucket", micros(floor_time("timestamp", seconds)))
    seed = _full_seed(seed)
    buckets = keep(_buckets(rows, seed.select("id")), "batches")
    closed = rows.join(buckets.where("not open").select("bucket"), "bucket")
    opened = keep(_opened(rows, buckets), "opened")
    # Verdicts depend on the clients of open batches only.
    clients = keep(opened.select("id").distinct(), "clients")
    chunk_us = int(chunk_seconds) * 1_000_000
    events = keep(_before_open(closed.join(clients, "id", "left_semi"), opened, chunk_us)
                  .unionByName(_seeds(seed.join(clients, "id", "left_semi"))), "events")
    slim = events.drop("body")
    replaced = buckets.where("open").select("bucket", F.lit(False).alias("replaced"))
    while True:  # verdicts settle after as many rounds as the longest chain of dependent batches
        cur = _current(slim, replaced, chunk_us)
        decided = (cur.where(F.col("kind") == "F")
                   .select("bucket", (F.col("rank.size") > F.col("cur.size")).alias("replaced")))
        decided = decided.checkpoint() if checkpoint else decided.persist()
        changed = (decided.join(replaced.withColumnRenamed("replaced", "was"), "bucket")
                   .where(F.col("replaced") != F.col("was")).limit(1).count())
        replaced = decided
        if changed == 0:
            break
    # Each row of an open batch next to its client's record just before the batch.
    held = events.select("id", (-F.col("bucket")).alias("nb"), F.col("body").alias("cur_body"))
    judged = keep(_current(slim, replaced, chunk_us).where(F.col("kind").isin("F", "N"))
                  .select("id", "bucket", "kind", F.col("cur.nb").alias("nb")).join(held, ["id", "nb"], "left").drop("nb")
                  .join(opened.select("id", "bucket", "body"), ["id", "bucket"]), "judged")
    batches = keep(_batch_verdicts(judged, buckets, replaced), "verdicts")
    state = _final_state(_last_rows(closed), opened.join(replaced, "bucket"), seed)
    return state, batches, _emitted(rows, judged, batches)


def _final_state(closed: DataFrame, opened: DataFrame, seed: DataFrame) -> DataFrame:
    """The last reset's record, raised by later first-row steps, for every client."""
    record = F.struct("rank", "body").alias("record")
    # ``wrote`` is the batch that wrote the record.
    seeded = _seeds(seed.select("id", *PAYLOAD_FIELDS, "partition", "offset", "timestamp")) \
        .join(seed.select("id", micros("last_batch").alias("wrote")), "id")
    resets = seeded.select("id", "bucket", "wrote", record) \
        .unionByName(closed.select("id", "bucket", F.col("bucket").alias("wrote"), record)) \
        .unionByName(opened.where("kind = 'N' and replaced").select("id", "bucket", F.col("bucket").alias("wrote"), record))
    last = resets.groupBy("id").agg(F.max(F.struct("bucket", "wrote", "record")).alias("lr"))
    steps = opened.where("kind = 'F'").join(last.select("id", F.col("lr.bucket").alias("since")), "id") \
        .where("bucket > since").groupBy("id").agg(
            F.max(record).alias("step"), F.max(F.when(F.col("replaced"), F.col("bucket"))).alias("stepped"))
    final = last.join(steps, "id", "left").select(
        "id", F.greatest("lr.record", "step").alias("r"), F.coalesce("stepped", "lr.wrote").alias("wrote"))
    return final.select("id", *[F.col(f"r.body.{c}").alias(c) for c in [*PAYLOAD_FIELDS, "partition", "offset", "timestamp"]],
                        F.timestamp_micros("wrote").alias("last_batch"))


def _batch_verdicts(judged: DataFrame, buckets: DataFrame, replaced: DataFrame) -> DataFrame:
    eq = F.lit(True)
    for c in PAYLOAD_FIELDS:
        eq = eq & (F.col(f"body.{c}") == F.col(f"cur_body.{c}"))
    first = lambda size: F.max(F.when(F.col("kind") == "F", F.col(size)))
    per = judged.groupBy("bucket").agg(
        F.bool_and(eq).alias("all_equal"),
        F.bool_and(F.col("body.responseCode") == F.col("cur_body.responseCode")).alias("codes_equal"),
        first("body.responseSize").alias("size"), first("cur_body.responseSize").alias("cur_size"))
    b = buckets.join(per, "bucket", "left")
    v = (F.when(~F.col("open"), F.lit("passthrough"))
         .when(F.col("all_equal"), F.lit("identical"))
         .when(F.col("codes_equal") & (F.col("size") == F.col("cur_size")), F.lit("same_response"))
         .when(F.col("cur_size") >= F.col("size"), F.lit("kept_old"))
         .otherwise(F.lit("replaced")))
    out = b.withColumn("verdict", v)
    emitted = F.when(F.col("verdict").isin("identical", "same_response"), F.lit(0)).otherwise(F.col("rows"))
    return out.select(F.timestamp_micros("bucket").alias("batch_start"), "rows", "verdict",
                      emitted.cast("long").alias("emitted"))


def _emitted(rows: DataFrame, judged: DataFrame, batches: DataFrame) -> DataFrame:
    """Records each batch emits: its rows when passthrough or replaced, the held records when kept_old."""
    verdicts = batches.select(micros("batch_start").alias("bucket"), "verdict")
    as_rows = (rows.join(verdicts.where(F.col("verdict").isin("passthrough", "replaced")), "bucket")
               .select("bucket", "id", *PAYLOAD_FIELDS, "partition", "offset", "timestamp"))
    held = (judged.join(verdicts.where(F.col("verdict") == "kept_old"), "bucket")
            .select("bucket", "id", *[F.col(f"cur_body.{c}").alias(c) for c in PAYLOAD_FIELDS],
                    "body.partition", "body.offset", "body.timestamp"))
    both = as_rows.unionByName(held)
    return both.select(F.timestamp_micros("bucket").alias("batch_start"), *[c for c in both.columns if c != "bucket"])
