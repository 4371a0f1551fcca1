"""Streaming jobs: ingest, archive, alerts, running counts, event-time counts, page documents,
and the main job that archives, parses, reconciles, stores, reports and indexes.

Each ``start_*`` function takes a streaming DataFrame of envelopes and output
folders and returns the started query. Outputs of micro-batch ``n`` go to
``<folder>/batch_id=<n>`` (overwritten on replay), state goes to versioned
tables, and the checkpoint records progress, so a stopped job resumes without
losing or repeating anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logrules.functions import floor_time, micros, parse_log_date
from logrules.operators import reconcile, reports
from logrules.operators.documents import IndexClient, apply_changes, publish
from logrules.operators.parse import REASON, parse_stream_lines, split_tagged, tag_lines
from logrules.operators.state import KeyValueClient, pairs_from_state, write_pairs
from logrules.schema import ACCESS_LOG_TOPIC, BATCH_SECONDS, LINE_FIELDS, PAYLOAD_FIELDS, RECORD_COLUMNS, SITE_PAGES_TOPIC
from logrules.sources.storage import located
from logrules.sources.versions import BucketedTable, VersionedTable, _fs
from logrules.streaming.ledger import MessageLedger


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": f"{BATCH_SECONDS} seconds"}))
    return writer.start()


def _messages(df: DataFrame, topic: str, *extra: str) -> DataFrame:
    """The messages of a topic with the columns a job needs, so that admitting them moves no others."""
    return df.where(F.col("topic") == topic).select("topic", "partition", "offset", "timestamp", "value", *extra)


def _lines(fresh: DataFrame) -> DataFrame:
    return fresh.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("line"))


def start_topic_ingest(stream: DataFrame, out: str, ledger_root: str, checkpoint: str,
                       topic: str = ACCESS_LOG_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Keep each message of ``topic`` as a text line with its position and time."""

    ledger = MessageLedger(stream.sparkSession, ledger_root)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = ledger.admit(_messages(df, topic), batch_id)
        write_batch(_lines(fresh), out, batch_id)
        fresh.unpersist()

    return _start(stream, run, checkpoint, trigger)


# What the archive writes for characters that would end or blur a text line; backslashes go first.
ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


# Messages of so many neighbouring broker partitions and offsets share a file of their time batch's folder, so a
# folder has few files, and a burst is written by several tasks.
FILE_PARTITIONS, FILE_OFFSETS = 8, 10_000_000


def archive_lines(lines: DataFrame, root: str, batch_id: int, seconds: int = BATCH_SECONDS) -> None:
    """Append raw lines as text, one folder per time batch and one sub-folder per micro-batch.

    Each text line is ``partition<TAB>offset<TAB>raw line``, with line feeds, carriage returns and
    backslashes in the raw line written as ``\\n``, ``\\r`` and ``\\s``. The messages alone decide which
    files there are, and a file appears whole under its name: earlier micro-batches' files stay, and a
    replay replaces its own.

    Tasks write the files themselves. Spark's text writer moves every folder twice on the driver, one
    after the other, which takes longer than all else when there are a folder for every 20 seconds.
    """
    file = ["batch", "partitions", "offsets"]
    tagged = lines.where(F.col("line").isNotNull()).select(
        F.unix_seconds(floor_time("timestamp", seconds)).alias("batch"),
        F.floor(F.col("partition") / F.lit(FILE_PARTITIONS)).alias("partitions"),
        F.floor(F.col("offset") / F.lit(FILE_OFFSETS)).alias("offsets"), "partition", "offset", "line")
    text = F.concat_ws("\t", F.col("partition").cast("string"), F.col("offset").cast("string"), _replaced(F.col("line"), ESCAPES))
    ordered = tagged.repartition(*file).sortWithinPartitions(*file, "partition", "offset").select(*file, text.alias("value"))
    store, folder = located(root)
    store.create_dir(folder, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = located(root)
        attempt, at, out, hidden, path = TaskContext.get().taskAttemptId(), None, None, "", ""

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(hidden, path)

        for rows in batches:
            if not rows.num_rows:
                continue
            keys = np.column_stack([rows.column(i).to_numpy() for i in range(len(file))])
            starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rows.column(len(file)).cast(pa.string())), "\n")
            for key, text in zip(keys[starts[:-1]].tolist(), texts):
                if key != at:
                    finish()
                    at, name = key, f"part-{key[1]}-{key[2]}.txt"
                    place = f"{folder}/batch={key[0]}/mb={int(batch_id)}"
                    store.create_dir(place, recursive=True)
                    hidden, path = f"{place}/.{name}-{attempt}", f"{place}/{name}"
                    out = store.open_output_stream(hidden)
                out.write(text.as_buffer())
                out.write(b"\n")
        finish()
        yield from ()

    ordered.mapInArrow(write, "nothing int").write.format("noop").mode("overwrite").save()


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_archive(spark, root: str) -> DataFrame:
    """The archive read back: batch_start, partition, offset, line.

    The archive has one folder per time batch; listing them runs as a Spark
    job with at most the cluster's default parallelism, not one task per folder.
    """
    previous = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    try:
        raw = spark.read.option("lineSep", "\n").text(root)
    finally:
        if previous is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, previous)
    parts = F.split(F.col("value"), "\t", 3)
    return raw.select(F.timestamp_seconds(F.col("batch")).alias("batch_start"),
                      F.get(parts, 0).cast("int").alias("partition"),
                      F.get(parts, 1).cast("long").alias("offset"),
                      _replaced(F.get(parts, 2), [(b, a) for a, b in reversed(ESCAPES)]).alias("line"))


def start_raw_archive(stream: DataFrame, archive_root: str, ledger_root: str, checkpoint: str,
                      topic: str = ACCESS_LOG_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Save every raw line of ``topic`` as text before any parsing."""

    ledger = MessageLedger(stream.sparkSession, ledger_root)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = ledger.admit(_messages(df, topic), batch_id)
        archive_lines(_lines(fresh), archive_root, batch_id)
        fresh.unpersist()

    return _start(stream, run, checkpoint, trigger)


def start_alerts(stream: DataFrame, out: str, ledger_root: str, checkpoint: str, code: int = 404,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per valid record with status ``code`` as each batch completes."""

    ledger = MessageLedger(stream.sparkSession, ledger_root)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = ledger.admit(_messages(df, ACCESS_LOG_TOPIC), batch_id)
        valid, _ = parse_stream_lines(_lines(fresh))
        alerts = reports.with_status(valid, code).select("partition", "offset", "timestamp", "id", "userAgent")
        write_batch(alerts, out, batch_id)
        fresh.unpersist()

    return _start(stream, run, checkpoint, trigger)


def start_running_client_counts(stream: DataFrame, state_root: str, updates: str, ledger_root: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-client request, 404 and 503 counts and first/last times across the stream.

    Version ``n + 1`` of the counts is version ``n`` merged with micro-batch
    ``n``'s partial counts, in the buckets of its clients only; a replay rebuilds
    ``n + 1`` from ``n``. Updated rows are also written per micro-batch.
    """
    ledger = MessageLedger(stream.sparkSession, ledger_root)
    counts = client_counts_table(stream.sparkSession, state_root)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = ledger.admit(_messages(df, ACCESS_LOG_TOPIC), batch_id)
        valid, _ = parse_stream_lines(_lines(fresh))
        partial = valid.groupBy("id").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("responseCode") == 404).alias("count_404"),
            F.count_if(F.col("responseCode") == 503).alias("count_503"),
            F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).persist()
        base, touched = counts.latest(before=batch_id + 1), counts.touched(partial)
        before = partial.where("false") if base is None else counts.read(base, touched)
        merged = before.unionByName(partial).groupBy("id").agg(
            *[F.sum(c).alias(c) for c in ["requests", "count_404", "count_503"]],
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        counts.write(merged, batch_id + 1, touched, base)
        write_batch(counts.read(batch_id + 1, touched).join(partial.select("id"), "id", "left_semi"), updates, batch_id)
        counts.drop_before(batch_id)
        partial.unpersist()
        fresh.unpersist()

    return _start(stream, run, checkpoint, trigger)


def client_counts_table(spark, root: str) -> BucketedTable:
    """The running counts per client."""
    return BucketedTable(spark, root, "id string, requests long, count_404 long, count_503 long, "
                                      "first_seen timestamp, last_seen timestamp")


def event_time_status_counts(stream: DataFrame, window: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Streaming counts per one-minute window of log time and status code.

    The watermark on the log time bounds lateness: a window is emitted once
    the watermark passes its end, and lines later than that are dropped.
    Copies of a message share their log time, so they are dropped within the
    watermark without unbounded state.
    """
    lines = stream.where(F.col("topic") == ACCESS_LOG_TOPIC).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("line"))
    valid, _ = parse_stream_lines(lines)
    timed = (valid.withColumn("event_time", parse_log_date("date")).where(F.col("event_time").isNotNull())
             .withWatermark("event_time", lateness)
             .dropDuplicatesWithinWatermark(["partition", "offset"]))
    counts = timed.groupBy(F.window("event_time", window).alias("w"), "responseCode").agg(
        F.count(F.lit(1)).alias("requests"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "responseCode", "requests")


def start_event_time_counts(stream: DataFrame, out: str, checkpoint: str, window: str = "1 minute",
                            lateness: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Append closed event-time windows to a Parquet sink."""
    writer = (event_time_status_counts(stream, window, lateness).writeStream
              .outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": f"{BATCH_SECONDS} seconds"})).start()


def start_host_page_index(stream: DataFrame, out: str, ledger_root: str, checkpoint: str,
                          client_factory: Callable[[], IndexClient] | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append (host, page) documents from the host-and-page topic, one commit per batch.

    A live document has the message's position as its ``id``, so sending it again replaces it.
    """

    ledger = MessageLedger(stream.sparkSession, ledger_root)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = ledger.admit(_messages(df, SITE_PAGES_TOPIC, "key"), batch_id)
        docs = (fresh.where(F.col("value").isNotNull())
                .select("partition", "offset", F.col("key").cast("string").alias("host"), F.col("value").cast("string").alias("page")))
        write_batch(docs, out, batch_id)
        if client_factory is not None:
            publish(docs.select(F.concat_ws("-", "partition", "offset").alias("id"), "host", "page"), client_factory)
        fresh.unpersist()

    return _start(stream, run, checkpoint, trigger)


# Versions of every client's record, with the micro-batch that added each.
VERSIONS = ("id string, date string, requestType string, requestPage string, httpProtocolVersion string, responseCode int, "
            "responseSize int, userAgent string, timestamp timestamp, partition int, offset long, added long")


def _versions_table(spark, root: str) -> BucketedTable:
    return BucketedTable(spark, f"{root}/state", VERSIONS)


def _judged_before(spark, root: str, batch_id: int, versions: DataFrame) -> DataFrame | None:
    """Records of earlier micro-batches that a version added by this one comes before; null if there can be none.

    A new version is current until the next larger one, which is judged against it too. Only the
    hours between them are read.
    """
    fs, folder = _fs(spark, f"{root}/judged")
    if not fs.exists(folder):
        return None
    place = lambda t: F.struct(F.col(t), F.col("partition"), F.col("offset"))
    following = Window.partitionBy("id").orderBy("timestamp", "partition", "offset")
    spans = versions.select("id", "added", place("timestamp").alias("since"), F.lead(place("timestamp")).over(following).alias("until")) \
        .where(F.col("added") == batch_id)
    hour = lambda t: F.unix_seconds(floor_time(t, 3600))
    first, last = spans.agg(F.min(hour("since.timestamp")), F.max(F.coalesce(hour("until.timestamp"), F.lit(1 << 62)))).first()
    hours = [int(s.getPath().getName()[5:]) for s in fs.listStatus(folder) if s.getPath().getName().startswith("hour=")]
    hours = [h for h in hours if first is not None and first <= h <= last]
    if not hours:
        return None
    stored = spark.read.option("basePath", f"{root}/judged").parquet(*[f"{root}/judged/hour={h}" for h in hours])
    at = F.struct("timestamp", "partition", "offset")
    return stored.where(F.col("mb") < batch_id).join(spans, "id") \
        .where((at > F.col("since")) & (F.col("until").isNull() | (at <= F.col("until")))) \
        .select(*RECORD_COLUMNS).dropDuplicates(["partition", "offset"])


def start_access_log_by_key(stream: DataFrame, seed: DataFrame, root: str, checkpoint: str,
                            client_factory: Callable[[], IndexClient] | None = None,
                            trigger: dict | None = None, archive: bool = True,
                            store_factory: Callable[[], KeyValueClient] | None = None) -> StreamingQuery:
    """The main job, judging each record against its client's running record.

    Per micro-batch: admit messages once, archive raw lines and quarantine
    unparsable lines; without valid records nothing else happens. Then merge the
    records into the versions of their clients' records, rewriting only the
    buckets of these clients, judge them, run the six report rules on what they
    emit, and index the clients with emitted records, one document each.

    A late record is judged against what came before it in message order. If it
    becomes a version itself, the later records it now precedes are judged again
    in the same micro-batch: read the verdicts in force with :func:`current_verdicts`.
    """
    versions = _versions_table(stream.sparkSession, root)
    ledger = MessageLedger(stream.sparkSession, f"{root}/ledger")
    if versions.latest() is None:
        versions.write(seed.select("id", *PAYLOAD_FIELDS, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("timestamp", "timestamp"), ("partition", "int"), ("offset", "long"), ("added", "long"))]), 0)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = ledger.admit(_messages(df, ACCESS_LOG_TOPIC), batch_id)
        lines = _lines(fresh)
        if archive:
            archive_lines(lines, f"{root}/archive", batch_id)
        tagged = tag_lines(lines).withColumn("line", F.when(F.col(REASON).isNotNull(), F.col("line"))).persist()
        valid, rejects = split_tagged(tagged)
        write_batch(rejects, f"{root}/quarantine", batch_id)
        if not valid.isEmpty():
            judge(valid, batch_id)
        tagged.unpersist()
        fresh.unpersist()

    def judge(valid: DataFrame, batch_id: int) -> None:
        base, touched = versions.latest(before=batch_id + 1), versions.touched(valid)
        added = valid.select(*reconcile.VERSION_COLUMNS, F.lit(batch_id).cast("long").alias("added"))
        versions.write(reconcile.record_versions(versions.read(base, touched).unionByName(added)), batch_id + 1, touched, base)
        now = versions.read(batch_id + 1, touched).persist()
        again = _judged_before(versions.spark, root, batch_id, now)
        todo = valid if again is None else valid.select(*RECORD_COLUMNS).unionByName(again)
        judged = reconcile.judge_against_versions(todo, now).withColumn("hour", F.unix_seconds(floor_time("timestamp", 3600))) \
            .withColumn("mb", F.lit(int(batch_id)))
        # Judging is the dearest step. Nothing samples it before the write, and what it emits is read back.
        judged.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("hour", "mb").parquet(f"{root}/judged")
        emitted = versions.spark.read.schema(judged.schema).option("basePath", f"{root}/judged") \
            .parquet(f"{root}/judged/hour=*/mb={int(batch_id)}").where("emitted is not null") \
            .select("partition", "offset", "timestamp", "id", "emitted.*")
        write_batch(reports.rule_report(emitted), f"{root}/reports", batch_id)
        current = _last_versions(now)
        if store_factory is not None:
            write_pairs(pairs_from_state(current.join(valid.select("id").distinct(), "id", "left_semi")), store_factory)
        if not emitted.isEmpty():
            docs = current.join(emitted.select("id").distinct(), "id", "left_semi").select(*LINE_FIELDS)
            write_batch(docs, f"{root}/index", batch_id)
            if client_factory is not None:
                publish(docs, client_factory)
        now.unpersist()
        versions.drop_before(batch_id)

    return _start(stream, run, checkpoint, trigger)


def _last_versions(versions: DataFrame) -> DataFrame:
    """The current record of every client: the largest version."""
    fields = [*PAYLOAD_FIELDS, "partition", "offset"]
    best = versions.groupBy("id").agg(F.max(F.struct(F.col("responseSize").alias("_size"), *fields)).alias("r"))
    return best.select("id", *[f"r.{c}" for c in fields])


def current_state(spark, root: str) -> DataFrame:
    """Every client's record as the per-client main job left it, with the position of its message (null if it was stored before)."""
    versions = _versions_table(spark, root)
    return _last_versions(versions.read(versions.latest()))


def current_verdicts(spark, root: str) -> DataFrame:
    """The verdict in force for every record that the per-client main job has judged, and what it emits."""
    newest = F.max(F.struct("mb", "id", "verdict", "emitted")).alias("j")
    return spark.read.parquet(f"{root}/judged").groupBy("partition", "offset").agg(newest) \
        .select("partition", "offset", "j.id", "j.verdict", "j.emitted")


def _snapshot_base(meta, b_min: int) -> tuple[int, int | None]:
    """The newest snapshot no later batch invalidated and that ends before ``b_min``.

    A snapshot holds the state through its ``through`` batch; a micro-batch
    that later brought records at or before that point makes it stale. One
    pass from the newest snapshot back, carrying the smallest batch brought
    by the micro-batches after it.
    """
    later_min = b_min
    for r in sorted(meta, key=lambda r: r["version"], reverse=True):
        through = r["through"]
        if through is None or through < later_min:
            return r["version"], through
        if r["b_min"] is not None:
            later_min = min(later_min, r["b_min"])
    return 0, None


def start_access_log_by_batch(stream: DataFrame, seed: DataFrame, root: str, checkpoint: str,
                              client_factory: Callable[[], IndexClient] | None = None,
                              trigger: dict | None = None, archive: bool = True,
                              store_factory: Callable[[], KeyValueClient] | None = None) -> StreamingQuery:
    """The main job with one verdict per 20-second batch for all of its records.

    Per micro-batch: admit messages once, archive raw lines, quarantine
    unparsable lines and keep valid records. Then the state is brought up to
    date from the newest snapshot that is still exact (no record arrived
    since for a batch it already covers), folding only the records after it;
    in-order traffic refolds a batch or two, a late message refolds from just
    before its batch. The six report rules run on every refolded batch's
    emitted records, and emitted records are indexed, skipping batches that
    emit none. Reports and index rows of a batch that is refolded later are
    superseded: read them with :func:`current_reports` and :func:`current_index`.

    A live index gets one document per client, equal to its state, and loses it if a
    late message leaves the client without any emitted record.
    """
    from logrules.operators.batch_state import SEED_BUCKET, _full_seed, batch_scope_state

    spark = stream.sparkSession
    versions = VersionedTable(spark, f"{root}/state")
    meta_root = f"{root}/meta"
    if versions.latest() is None:
        versions.write(_full_seed(seed), 0)
        spark.createDataFrame([(0, SEED_BUCKET, None)], "version long, through long, b_min long") \
            .write.mode("overwrite").parquet(f"{meta_root}/v=0")

    ledger = MessageLedger(spark, f"{root}/ledger")

    def run(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        fresh = ledger.admit(_messages(df, ACCESS_LOG_TOPIC), batch_id)
        lines = _lines(fresh)
        if archive:
            archive_lines(lines, f"{root}/archive", batch_id)
        valid, rejects = parse_stream_lines(lines)
        write_batch(rejects, f"{root}/quarantine", batch_id)
        write_batch(valid.withColumn("bucket", micros(floor_time("timestamp", BATCH_SECONDS))),
                    f"{root}/records", batch_id)
        fresh.unpersist()
        b_min = s.read.parquet(batch_folder(f"{root}/records", batch_id)).agg(F.min("bucket")).first()[0]
        if b_min is None:
            return
        # Snapshot bookkeeping: one small row per micro-batch.
        meta = [r.asDict() for r in s.read.parquet(meta_root).where(F.col("version") <= batch_id).collect()]
        base_version, through = _snapshot_base(meta, b_min)
        # Version v holds the micro-batches before v, and none of their records lies after its last batch.
        later = s.read.parquet(*[batch_folder(f"{root}/records", n) for n in range(base_version, batch_id + 1)]) \
            .where(F.col("bucket") > F.lit(through if through is not None else SEED_BUCKET))
        todo = later.drop("bucket")
        state, batches, emitted = batch_scope_state(todo, versions.read(base_version))
        versions.write(state, batch_id + 1)
        if store_factory is not None:
            touched = versions.read(batch_id + 1).join(todo.select("id").distinct(), "id", "left_semi")
            write_pairs(pairs_from_state(touched), store_factory)
        new_through = later.agg(F.max("bucket")).first()[0]
        s.createDataFrame([(batch_id + 1, new_through, b_min)], "version long, through long, b_min long") \
            .write.mode("overwrite").parquet(f"{meta_root}/v={batch_id + 1}")
        write_batch(batches, f"{root}/batches", batch_id)
        judged = s.read.parquet(batch_folder(f"{root}/batches", batch_id)).select("batch_start")
        write_batch(reports.rule_report_by_batch(emitted, judged), f"{root}/reports", batch_id)
        write_batch(changed_documents(batch_id, base_version), f"{root}/index", batch_id)
        if client_factory is not None:
            docs = s.read.parquet(batch_folder(f"{root}/index", batch_id))
            action = F.when(F.col("indexed_batch").isNull(), F.lit("delete")).otherwise(F.lit("update")).alias("action")
            apply_changes(docs.select(*LINE_FIELDS, action), client_factory)

    def changed_documents(batch_id: int, base_version: int) -> DataFrame:
        """Documents of the clients that the refolded batches emit, or did before they were refolded.

        Every refolded batch is later than all others, so it alone says when its clients were indexed
        last. Clients it no longer emits go back to an earlier batch, or leave the index (null).
        """
        last = F.max("batch_start").alias("indexed_batch")
        emits = spark.read.parquet(batch_folder(f"{root}/reports", batch_id)).where("rule = 'id_repetitions'").groupBy("id").agg(last)
        if base_version < batch_id:
            sent = _output(spark, root, "index").where(F.col("batch_id").between(base_version, batch_id - 1)).select("id").distinct()
            lost = sent.join(emits, "id", "left_anti")
            earlier = _current(spark, root, "reports").where("rule = 'id_repetitions'").join(lost, "id", "left_semi").groupBy("id").agg(last)
            emits = emits.unionByName(lost.join(earlier, "id", "left"))
        return versions.read(batch_id + 1).select(*LINE_FIELDS).join(emits, "id")

    return _start(stream, run, checkpoint, trigger)


_BATCH_OUTPUTS = {
    "batches": "batch_start timestamp, batch_id long",
    "reports": "batch_start timestamp, rule string, partition int, offset long, id string, userAgent string, value long, batch_id long",
    "index": "id string, date string, requestType string, requestPage string, httpProtocolVersion string, responseCode int, "
             "responseSize int, userAgent string, indexed_batch timestamp, batch_id long",
}


def _output(spark, root: str, name: str) -> DataFrame:
    """An output of the per-batch main job; empty if no micro-batch had a valid record."""
    fs, folder = _fs(spark, f"{root}/{name}")
    schema = _BATCH_OUTPUTS[name]
    return spark.read.schema(schema).parquet(f"{root}/{name}") if fs.exists(folder) else spark.createDataFrame([], schema)


def _current(spark, root: str, output: str) -> DataFrame:
    """An output of the per-batch main job without the rows of batches that were folded again later."""
    newest = _output(spark, root, "batches").groupBy("batch_start").agg(F.max("batch_id").alias("batch_id"))
    return _output(spark, root, output).join(newest, ["batch_start", "batch_id"], "left_semi")


def current_reports(spark, root: str) -> DataFrame:
    """The one valid set of reports for every 20-second batch."""
    return _current(spark, root, "reports").select(
        "batch_start", "rule", "partition", "offset", "id", "userAgent", "value")


def current_index(spark, root: str) -> DataFrame:
    """One document per client with ``indexed_batch``, the batch that wrote it last."""
    last = F.max(F.struct("batch_id", "indexed_batch", *PAYLOAD_FIELDS)).alias("last")
    return _output(spark, root, "index").groupBy("id").agg(last).where("last.indexed_batch is not null").select(
        "id", *[f"last.{c}" for c in PAYLOAD_FIELDS], "last.indexed_batch")
