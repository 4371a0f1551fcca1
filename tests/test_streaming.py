"""Streams equal the same job on the whole table, across micro-batches, restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logrules.operators import batch_state, reconcile
from logrules.operators.batch_state import batch_scope_state
from logrules.operators.parse import parse_stream_lines
from logrules.plans import audit, streams, traffic
from logrules.plans.ingest import valid_rows
from logrules.sources.state_store import stored_records
from logrules.sources.versions import BucketedTable, VersionedTable
from logrules.streaming import jobs
from logrules.streaming.ledger import MessageLedger
from logrules.streaming.source import file_message_stream
from tests.helpers import assert_same_rows, tables_dir
from tests.recording_index import RecordingIndex

DRAIN = {"availableNow": True}
PAYLOAD_ID = ["id", "date", "requestType", "requestPage", "httpProtocolVersion", "responseCode", "responseSize",
              "userAgent"]


def split_log(spark, folder, target, pieces=4, by_time=False):
    """Copy the message log into several files: cut by time, or spread so copies land in different files."""
    msgs = spark.read.parquet(f"{folder}/log_messages.parquet")
    if by_time:
        piece = F.least(F.floor(F.percent_rank().over(Window.orderBy("timestamp")) * pieces), F.lit(pieces - 1))
    else:
        piece = F.pmod(F.monotonically_increasing_id(), F.lit(pieces))
    with_piece = msgs.withColumn("_piece", piece)
    paths = []
    for i in range(pieces):
        path = os.path.join(target, f"part{i}")
        with_piece.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage_files(paths, inbox, upto):
    """Move the first ``upto`` parquet files into the stream's input folder, in order."""
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{i}-{name}")):
                os.link(os.path.join(p, name), os.path.join(inbox, f"{i}-{name}"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_drained_streams_equal_table_jobs(spark, tables):
    folder = tables_dir(tables)
    assert_same_rows(streams.topic_ingest(spark, folder).toPandas(),
                     audit.topic_ingest_table(spark, folder).toPandas())
    alerts = streams.stream_alerts_404(spark, folder).toPandas()
    expected = valid_rows(spark, folder).where("responseCode = 404").select(
        "partition", "offset", "timestamp", "id", "userAgent").toPandas()
    assert_same_rows(alerts, expected)
    assert_same_rows(streams.index_host_page(spark, folder).toPandas(),
                     traffic.site_pages(spark, folder).toPandas())


def test_archive_holds_every_line_once(spark):
    folder = tables_dir("odd")
    got = streams.raw_archive(spark, folder).toPandas()
    lines = audit.topic_ingest_table(spark, folder).where("line IS NOT NULL")
    expected = lines.select(jobs.floor_time("timestamp", 20).alias("batch_start"), "partition", "offset",
                            "line").toPandas()
    assert_same_rows(got, expected)


def test_streams_survive_cuts_and_restart(spark, tmp_path):
    folder = tables_dir("sf0.001")
    paths = split_log(spark, folder, str(tmp_path / "pieces"))
    inbox, run = str(tmp_path / "inbox"), str(tmp_path / "run")
    seed = stored_records(spark, folder)

    def drain():
        stream = file_message_stream(spark, inbox, "*.parquet", max_files_per_trigger=1)
        for q in [
            jobs.start_running_client_counts(stream, f"{run}/counts", f"{run}/updates", f"{run}/l1",
                                             f"{run}/c1", trigger=DRAIN),
            jobs.start_alerts(stream, f"{run}/alerts", f"{run}/l2", f"{run}/c2", trigger=DRAIN),
            jobs.start_access_log_by_key(stream, seed, f"{run}/main", f"{run}/c3", trigger=DRAIN, archive=False),
            jobs.start_access_log_by_batch(stream, seed.select(*PAYLOAD_ID), f"{run}/batch", f"{run}/c4",
                                           trigger=DRAIN, archive=False),
        ]:
            q.awaitTermination()
            assert q.exception() is None

    stage_files(paths, inbox, 2)
    drain()
    stage_files(paths, inbox, 4)
    drain()

    records = valid_rows(spark, folder)
    counts = jobs.client_counts_table(spark, f"{run}/counts")
    assert counts.latest() == 4
    seen = records.groupBy("id").agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    expected = traffic.client_error_summary(spark, folder).join(seen, "id").toPandas()
    assert_same_rows(counts.read(counts.latest()).toPandas(), expected)
    alerts = spark.read.parquet(f"{run}/alerts").select("partition", "offset").toPandas()
    assert_same_rows(alerts, records.where("responseCode = 404").select("partition", "offset").toPandas())
    assert_same_rows(jobs.current_state(spark, f"{run}/main").toPandas(), reconcile.final_state_by_key(records, seed).toPandas())
    assert_same_rows(latest_state(spark, f"{run}/batch"), whole_table_batch_state(records, seed))


def test_by_key_job_judges_late_messages_like_the_whole_table(spark, tmp_path):
    """Each file holds messages of every hour, so most come after later ones of their client; one file has no valid line."""
    folder = tables_dir("sf0.001")
    inbox, run = str(tmp_path / "inbox"), str(tmp_path / "run")
    pieces = split_log(spark, folder, str(tmp_path / "pieces"), pieces=3)
    spark.read.parquet(f"{folder}/log_messages.parquet").where("topic = 'site-pages'").write.parquet(str(tmp_path / "pieces/none"))
    stage_files([*pieces[:2], str(tmp_path / "pieces/none"), pieces[2]], inbox, 4)
    seed = stored_records(spark, folder)
    index = RecordingIndex(str(tmp_path / "live"))
    os.makedirs(index.folder)
    q = jobs.start_access_log_by_key(file_message_stream(spark, inbox, "*.parquet", max_files_per_trigger=1), seed, run,
                                     f"{run}/c", client_factory=index, trigger=DRAIN, archive=False)
    q.awaitTermination()
    assert q.exception() is None
    records = valid_rows(spark, folder)
    verdicts = jobs.current_verdicts(spark, run)
    expected = reconcile.running_reconcile(records, seed)
    assert_same_rows(verdicts.select("partition", "offset", "id", "verdict", F.col("emitted.responseSize").alias("emitted_size")).toPandas(),
                     expected.toPandas())
    emitted = verdicts.where("emitted is not null").count()
    assert emitted == expected.where("emitted_size is not null").count()
    batches = {int(n.split("=")[1]) for n in os.listdir(f"{run}/reports") if n.startswith("batch_id=")}
    assert len(batches) >= 3 and batches == {r.mb for r in spark.read.parquet(f"{run}/judged").select("mb").distinct().collect()}
    state = {r.id: {c: r[c] for c in PAYLOAD_ID} for r in jobs.current_state(spark, run).collect()}
    live = index.contents()
    assert {r.id for r in verdicts.where("emitted is not null").select("id").distinct().collect()} <= set(live)
    assert all(state[i] == doc for i, doc in live.items())


def test_bucketed_table_rewrites_only_touched_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id string, n long", buckets=8)
    rows = lambda pairs: spark.createDataFrame(pairs, "id string, n long")
    contents = lambda version: {r.id: r.n for r in table.read(version).collect()}
    table.write(rows([(str(i), 0) for i in range(50)]), 0)
    for version in (1, 2, 3):
        change = rows([("7", version), ("new", version)])
        touched = table.touched(change)
        kept = table.read(version - 1, touched).join(change, "id", "left_anti")
        table.write(kept.unionByName(change), version, touched, version - 1)
        assert sum(v == version for v in table.places(version).values()) == len(touched) <= 2
    expected = {str(i): 0 for i in range(50)} | {"7": 3, "new": 3}
    assert contents(3) == expected
    table.drop_before(3)
    assert contents(3) == expected and table.lists.versions() == [3]
    assert not os.path.exists(tmp_path / f"t/data/v=1/bucket={table.touched(rows([('7', 1)]))[0]}")
    table.write(rows([]), 4, table.touched(rows([("7", 0)])), 3)
    assert "7" not in contents(4) and BucketedTable(spark, str(tmp_path / "empty"), "id string").latest() is None


def latest_state(spark, root):
    state = VersionedTable(spark, f"{root}/state")
    return state.read(state.latest()).select(*PAYLOAD_ID, "last_batch").toPandas()


def whole_table_batch_state(records, seed):
    state, _, _ = batch_scope_state(records, seed.select(*PAYLOAD_ID))
    return state.select(*PAYLOAD_ID, "last_batch").toPandas()


def test_batch_scope_stream_in_time_order(spark, tmp_path):
    """Files cut by time: each micro-batch resumes from the previous snapshot."""
    folder = tables_dir("sf0.001")
    paths = split_log(spark, folder, str(tmp_path / "pieces"), pieces=3, by_time=True)
    inbox, run = str(tmp_path / "inbox"), str(tmp_path / "run")
    stage_files(paths, inbox, 3)
    seed = stored_records(spark, folder)
    stream = file_message_stream(spark, inbox, "*.parquet", max_files_per_trigger=1)
    q = jobs.start_access_log_by_batch(stream, seed.select(*PAYLOAD_ID), run, f"{run}/c", trigger=DRAIN,
                                       archive=False)
    q.awaitTermination()
    assert q.exception() is None
    assert_same_rows(latest_state(spark, run), whole_table_batch_state(valid_rows(spark, folder), seed))
    reports = spark.read.parquet(f"{run}/reports")
    assert set(r.rule for r in reports.select("rule").distinct().collect()) >= {"count_404", "id_repetitions"}


def fold_row_by_row(records, seed):
    """The per-batch main job in plain Python: state, and each batch's verdict and emitted (position, record)."""
    fields = PAYLOAD_ID[1:]
    state = {r.id: tuple(r[c] for c in fields) for r in seed.collect()}
    code, size = fields.index("responseCode"), fields.index("responseSize")
    batches = {}
    for r in sorted(records.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        start = r.timestamp.replace(second=r.timestamp.second // 20 * 20, microsecond=0)
        batches.setdefault(start, []).append((r.id, tuple(r[c] for c in fields), (r.partition, r.offset)))
    out = {}
    for start, rows in sorted(batches.items()):
        ids = [r[0] for r in rows]
        if not all(i in state for i in ids) or any(a >= b for a, b in zip(ids, ids[1:])):
            verdict = "passthrough"
        elif all(state[i] == new for i, new, _ in rows):
            verdict = "identical"
        elif all(state[i][code] == new[code] for i, new, _ in rows) and state[ids[0]][size] == rows[0][1][size]:
            verdict = "same_response"
        else:
            verdict = "kept_old" if state[ids[0]][size] >= rows[0][1][size] else "replaced"
        emitted = []
        if verdict == "kept_old":
            emitted = [(i, state[i], at) for i, _, at in rows]
        elif verdict in ("passthrough", "replaced"):
            emitted = rows
            state.update((i, new) for i, new, _ in rows)
        out[start] = verdict, emitted
    return state, out


def reports_of(emitted):
    """The six rules on one batch's emitted records, in message order: rule, partition, offset, id, agent, value."""
    found = [(f"count_{c}", None, None, None, None, sum(new[4] == c for _, new, _ in emitted)) for c in (404, 503)]
    found += [(f"alerts_{new[4]}", *at, i, new[6], None) for i, new, at in emitted if new[4] in (404, 503)]
    if good := [(i, new, at) for i, new, at in emitted if new[4] == 200]:
        i, new, at = max(good, key=lambda e: e[1][5])
        found.append(("largest_200", *at, i, None, new[5]))
    ids = [i for i, _, _ in emitted]
    return found + [("id_repetitions", None, None, i, None, ids.count(i)) for i in set(ids)]


def test_reports_and_index_stay_exact_when_batches_are_folded_again(spark, tmp_path):
    """Every file holds messages of every hour, so each micro-batch changes batches already reported."""
    folder = tables_dir("sf0.001")
    inbox, run = str(tmp_path / "inbox"), str(tmp_path / "run")
    stage_files(split_log(spark, folder, str(tmp_path / "pieces"), pieces=2), inbox, 2)
    seed = stored_records(spark, folder).select(*PAYLOAD_ID)
    index = RecordingIndex(str(tmp_path / "live"))
    os.makedirs(index.folder)
    q = jobs.start_access_log_by_batch(file_message_stream(spark, inbox, "*.parquet", max_files_per_trigger=1), seed,
                                       run, f"{run}/c", client_factory=index, trigger=DRAIN, archive=False)
    q.awaitTermination()
    assert q.exception() is None

    state, batches = fold_row_by_row(valid_rows(spark, folder), seed)
    key = lambda row: tuple(map(str, row))
    got = [tuple(r) for r in jobs.current_reports(spark, run).collect()]
    assert sorted(got, key=key) == sorted(((b, *r) for b, (_, e) in batches.items() for r in reports_of(e)), key=key)

    written = {i: b for b, (_, emitted) in sorted(batches.items()) for i, _, _ in emitted}
    found = jobs.current_index(spark, run).collect()
    assert {tuple(r) for r in found} == {(i, *state[i], b) for i, b in written.items()} and len(found) == len(written)
    live = index.contents()
    assert live == {i: dict(zip(PAYLOAD_ID, (i, *state[i]))) for i in written}
    assert index.commits() == 2


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_batch_scope_fold_equals_a_row_by_row_fold(spark, tables):
    records = valid_rows(spark, tables_dir(tables))
    seed = stored_records(spark, tables_dir(tables)).select(*PAYLOAD_ID)
    state, batches, emitted = batch_scope_state(records, seed)
    expected, judged = fold_row_by_row(records, seed)
    assert {r.id: tuple(r)[1:] for r in state.select(*PAYLOAD_ID).collect()} == expected
    assert {r.batch_start: r.verdict for r in batches.collect()} == {b: v for b, (v, _) in judged.items()}
    got = [tuple(r) for r in emitted.select("batch_start", "partition", "offset", *PAYLOAD_ID).collect()]
    assert sorted(got) == sorted((b, *at, i, *new) for b, (_, rows) in judged.items() for i, new, at in rows)


def test_batch_scope_stream_equals_fold(spark):
    folder = tables_dir("odd")
    got = streams.access_log_stream(spark, folder).toPandas()
    expected = whole_table_batch_state(valid_rows(spark, folder), stored_records(spark, folder))
    assert_same_rows(got, expected)


def test_by_key_stream_equals_whole_table(spark):
    folder = tables_dir("odd")
    assert_same_rows(streams.access_log_stream_by_key(spark, folder).toPandas(),
                     streams.final_state_by_key(spark, folder).toPandas())


def test_ledger_admits_once_and_replays(spark, tmp_path):
    folder = tables_dir("odd")
    msgs = spark.read.parquet(f"{folder}/log_messages.parquet")
    ledger = MessageLedger(spark, str(tmp_path / "ledger"), bucket_size=100)
    first = ledger.admit(msgs, 0)
    distinct = msgs.select("topic", "partition", "offset").distinct().count()
    assert first.count() == distinct
    replay = ledger.admit(msgs, 0)
    assert replay.count() == distinct
    assert ledger.admit(msgs, 1).count() == 0


def test_ledger_keeps_a_range_per_gap(spark, tmp_path):
    """Many micro-batches in order, with copies of old messages, one gap that is filled later and a replay."""
    ledger = MessageLedger(spark, str(tmp_path / "ledger"), bucket_size=50)
    message = lambda offsets: spark.createDataFrame([("t", n % 2, n // 2) for n in offsets], "topic string, partition int, offset long")
    admit = lambda offsets, batch: {2 * r.offset + r.partition for r in ledger.admit(message(offsets), batch).collect()}
    for batch in range(12):
        first = batch * 40
        new = set(range(first, first + 40)) - {100}
        assert admit([*new, *range(0, first, 7)], batch) == new | ({100} & {n for n in range(0, first, 7)})
    assert ledger.ranges.read(12).count() == 3
    assert admit([100, 101, 480], 12) == {100, 480}
    assert admit([100, 101, 480], 12) == {100, 480}
    assert admit([100, 480, 481], 13) == {481}
    assert {tuple(r) for r in ledger.ranges.read(14).collect()} == {("t", 0, 0, 240), ("t", 1, 0, 240)}
    assert ledger.ranges.versions() == [13, 14]


def test_event_time_counts_close_windows(spark):
    folder = tables_dir("sf0.001")
    out = streams.status_counts_event_time(spark, folder).toPandas()
    assert list(out.columns) == ["window_start", "window_end", "responseCode", "requests"]
    assert (out["requests"] > 0).all()
    assert not out.duplicated(["window_start", "responseCode"]).any()
    total = valid_rows(spark, folder).count()
    assert 0 < out["requests"].sum() <= total


def test_snapshot_choice_skips_stale_snapshots():
    from logrules.streaming.jobs import _snapshot_base
    meta = [{"version": 0, "through": -10, "b_min": None},
            {"version": 1, "through": 100, "b_min": 0},
            {"version": 2, "through": 200, "b_min": 120},
            {"version": 3, "through": 300, "b_min": 150}]
    assert _snapshot_base(meta, 400) == (3, 300)
    assert _snapshot_base(meta, 250) == (1, 100)
    assert _snapshot_base(meta, 90) == (0, -10)
    assert _snapshot_base(meta[:3], 250) == (2, 200)


def test_main_job_sets_changed_records_in_a_store(spark, tmp_path):
    from tests.recording_index import RecordingStore
    folder = tables_dir("odd")
    store = RecordingStore(str(tmp_path / "store"))
    os.makedirs(store.folder)
    run = str(tmp_path / "run")
    seed = stored_records(spark, folder)
    q = jobs.start_access_log_by_key(streams.message_stream(spark, folder), seed, run, f"{run}/c", trigger=DRAIN,
                                     archive=False, store_factory=store)
    q.awaitTermination()
    assert q.exception() is None
    sent = {p[0] for r in store.requests() for p in r}
    assert sent == {r.id for r in valid_rows(spark, folder).select("id").distinct().collect()}


def test_event_time_windows_equal_exact_counts(spark):
    """One micro-batch has no late lines: closed windows hold exact counts by log time."""
    from logrules.functions import parse_log_date
    folder = tables_dir("odd")
    got = streams.status_counts_event_time(spark, folder).toPandas()
    timed = valid_rows(spark, folder).withColumn("event_time", parse_log_date("date")).where("event_time IS NOT NULL")
    watermark = timed.agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=10)
    exact = (timed.groupBy(F.window("event_time", "1 minute").alias("w"), "responseCode")
             .agg(F.count(F.lit(1)).alias("requests"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "responseCode", "requests")
             .where(F.col("window_end") <= F.lit(watermark))).toPandas()
    assert_same_rows(got, exact)


def test_message_log_may_be_a_folder_of_files(spark, tmp_path):
    source = tables_dir("sf0.001")
    spark.read.parquet(f"{source}/log_messages.parquet").repartition(3).write.parquet(
        str(tmp_path / "log_messages.parquet"))
    assert_same_rows(streams.topic_ingest(spark, str(tmp_path)).toPandas(),
                     streams.topic_ingest(spark, source).toPandas())


def test_archive_keeps_line_feeds_tabs_and_backslashes(spark, tmp_path):
    # Made-up lines with the characters the archive's own format uses.
    lines = ["a\nb", "a\\nb", "tab\there", "back\\slash\\", "\\s\\\n", "", "a\rb\r\n", "\\r"]
    rows = [(0, i, dt.datetime(2026, 3, 1), line) for i, line in enumerate(lines)]
    jobs.archive_lines(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, line string"),
                       str(tmp_path / "archive"), 0)
    found = jobs.read_archive(spark, str(tmp_path / "archive")).orderBy("offset").collect()
    assert [r.line for r in found] == lines


def test_archive_replay_writes_the_same_files(spark, tmp_path):
    # Made-up lines of two time batches and two groups of broker partitions.
    rows = [(p, i, dt.datetime(2026, 3, 1, 0, 0, i), f"line {i}") for p in (0, 9) for i in range(40)]
    lines = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, line string")
    root = str(tmp_path / "archive")
    files = lambda: {os.path.join(os.path.relpath(d, root), n) for d, _, names in os.walk(root) for n in names if n.startswith("part-")}
    jobs.archive_lines(lines, root, 0)
    before = files()
    jobs.archive_lines(lines.repartition(3), root, 0)
    assert files() == before and len(before) == 4
    jobs.archive_lines(lines.where("offset = 0"), root, 1)
    assert before < files() and jobs.read_archive(spark, root).count() == 82


def test_closed_batches_count_only_right_before_open_ones(spark):
    # Made-up requests of one client: one every minute for an hour, of which two are in open batches.
    second = 1_000_000
    fields = ", ".join(f"'x' AS {c}" for c in PAYLOAD_ID[1:] if c not in ("responseCode", "responseSize"))
    rows = spark.sql(f"SELECT 'a' AS id, id * {60 * second} AS bucket, {fields}, 200 AS responseCode, 1 AS responseSize, "
                     "0 AS partition, id AS offset, timestamp_seconds(id * 60) AS timestamp FROM range(60)")
    is_open = F.col("offset").isin(10, 30)
    opened = rows.where(is_open).select("id", "bucket", F.lit("F").alias("kind"), batch_state._rank(F.col("responseSize"), 0, F.col("bucket")).alias("rank"),
                                        batch_state._body())
    events = batch_state._before_open(rows.where(~is_open), opened, 3600 * second)
    assert sorted(r.bucket // (60 * second) for r in events.collect()) == [9, 10, 29, 30, 59]


def test_stream_lines_are_split_once(spark):
    # Made-up lines; the columns come from a range, so Spark can't work them out while it plans.
    line = F.concat_ws("||", F.col("id"), *[F.lit(v) for v in ("d", "GET", "/", "HTTP/1.1")],
                       F.when(F.col("id") == 1, "x").otherwise("200"), F.lit("5"), F.lit("agent"))
    lines = spark.range(3).select(F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                  F.timestamp_seconds("id").alias("timestamp"), line.alias("line"))
    valid, rejects = parse_stream_lines(lines)
    assert sorted((r.offset, r.id, r.responseCode, r.userAgent) for r in valid.collect()) == [(0, "0", 200, "agent"), (2, "2", 200, "agent")]
    assert [(r.offset, r.raw, r.reason) for r in rejects.collect()] == [
        (1, "1||d||GET||/||HTTP/1.1||x||5||agent", "bad_response_code")]
    for df in (valid, rejects):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
