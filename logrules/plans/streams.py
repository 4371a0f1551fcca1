"""Streaming jobs run over the message-log table until it is drained.

Each function starts the stream with ``availableNow`` (every file present is
processed, in as many micro-batches as the engine cuts, then the query
stops), waits for it, and returns what the job's sink holds. The same start
functions run continuously with a processing-time trigger in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logrules.operators.state import DEFAULT_KV_AS_OF
from logrules.schema import ENVELOPE, PAYLOAD_FIELDS
from logrules.session import new_run_dir
from logrules.sources.state_store import DEFAULT_AS_OF, stored_records
from logrules.sources.versions import VersionedTable, _fs
from logrules.streaming import client_versions, expiries, jobs
from logrules.streaming.source import file_message_stream

DRAIN = {"availableNow": True}
MESSAGE_FILE = "log_messages.parquet"


def message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                   file: str = MESSAGE_FILE, schema: StructType | str = ENVELOPE) -> DataFrame:
    """The message-log table or another one, a file or a folder of files, read as a stream."""
    path = f"{tables_dir.rstrip('/')}/{file}"
    fs, location = _fs(spark, path)
    if fs.getFileStatus(location).isDirectory():
        return file_message_stream(spark, path, "*.parquet", max_files_per_trigger, schema)
    return file_message_stream(spark, tables_dir, file, max_files_per_trigger, schema)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """All micro-batch outputs under ``root`` as one table with ``columns``."""
    return spark.read.parquet(root).select(*columns)


def topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access-log topic kept as text lines with position and time, read as a stream."""
    run = new_run_dir(spark, "topic_ingest")
    _drain(jobs.start_topic_ingest(message_stream(spark, tables_dir), f"{run}/out", f"{run}/ledger",
                                   f"{run}/checkpoint", trigger=DRAIN))
    return read_batches(spark, f"{run}/out", ["partition", "offset", "timestamp", "line"])


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw access-log line archived as text per 20-second batch, read back."""
    run = new_run_dir(spark, "raw_archive")
    _drain(jobs.start_raw_archive(message_stream(spark, tables_dir), f"{run}/archive", f"{run}/ledger",
                                  f"{run}/checkpoint", trigger=DRAIN))
    return jobs.read_archive(spark, f"{run}/archive")


def stream_alerts_404(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 alerts appended as messages arrive; the sink's final content."""
    run = new_run_dir(spark, "stream_alerts_404")
    _drain(jobs.start_alerts(message_stream(spark, tables_dir), f"{run}/alerts", f"{run}/ledger",
                             f"{run}/checkpoint", code=404, trigger=DRAIN))
    return read_batches(spark, f"{run}/alerts", ["partition", "offset", "timestamp", "id", "userAgent"])


def running_client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client running counts once the whole table has streamed through."""
    run = new_run_dir(spark, "running_client_counts")
    _drain(jobs.start_running_client_counts(message_stream(spark, tables_dir), f"{run}/state", f"{run}/updates",
                                            f"{run}/ledger", f"{run}/checkpoint", trigger=DRAIN))
    counts = jobs.client_counts_table(spark, f"{run}/state")
    return counts.read(counts.latest())


def status_counts_event_time(spark: SparkSession, tables_dir: str, window: str = "1 minute",
                             lateness: str = "10 minutes") -> DataFrame:
    """Closed one-minute windows of log time with requests per status code."""
    run = new_run_dir(spark, "status_counts_event_time")
    _drain(jobs.start_event_time_counts(message_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint",
                                        window, lateness, trigger=DRAIN))
    return spark.read.parquet(f"{run}/out")


def index_host_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-and-page documents appended from the second topic."""
    run = new_run_dir(spark, "index_host_page")
    _drain(jobs.start_host_page_index(message_stream(spark, tables_dir), f"{run}/docs", f"{run}/ledger",
                                      f"{run}/checkpoint", trigger=DRAIN))
    return read_batches(spark, f"{run}/docs", ["partition", "offset", "host", "page"])


def access_log_stream_by_key(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The main job with per-client comparison; the final stored record per client."""
    run = new_run_dir(spark, "access_log_stream_by_key")
    seed = stored_records(spark, tables_dir, as_of)
    _drain(jobs.start_access_log_by_key(message_stream(spark, tables_dir, max_files_per_trigger), seed, run,
                                        f"{run}/checkpoint", trigger=DRAIN))
    return jobs.current_state(spark, run)


def stream_state(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Every version of every client's record, kept up to date while the log streams in."""
    run = new_run_dir(spark, "stream_state")
    _drain(client_versions.start_client_versions(message_stream(spark, tables_dir, max_files_per_trigger), f"{run}/versions",
                                                 f"{run}/checkpoint", trigger=DRAIN))
    return client_versions.client_versions(spark, f"{run}/versions", stored_records(spark, tables_dir, as_of))


def key_expiries(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_KV_AS_OF,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each key-value pair whose lifetime ran out not after ``as_of``, found while the writes stream in."""
    run = new_run_dir(spark, "key_expiries")
    writes = message_stream(spark, tables_dir, max_files_per_trigger, "kv_writes.parquet", expiries.WRITES)
    _drain(expiries.start_key_expiries(writes, f"{run}/expiries", f"{run}/checkpoint", trigger=DRAIN))
    expiries.close_expiries(spark, f"{run}/expiries", as_of)
    return expiries.reported_expiries(spark, f"{run}/expiries")


KEY_EXPIRIES_SQL = """
WITH w AS (
  SELECT *, written_at + to_seconds(ttl_seconds) AS expired_at,
         lead(written_at) OVER (PARTITION BY key ORDER BY written_at, write_id) AS next_at
  FROM kv_writes WHERE ttl_seconds IS NULL OR ttl_seconds > 0)
SELECT write_id, key, value, written_at, expired_at FROM w
WHERE value IS NOT NULL AND expired_at <= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND (next_at IS NULL OR next_at > expired_at)
"""


def _run_by_batch(spark: SparkSession, tables_dir: str, name: str, as_of: dt.datetime,
                  max_files_per_trigger: int | None, archive: bool = True) -> str:
    """Drain the per-batch main job; returns the folder that holds its outputs."""
    run = new_run_dir(spark, name)
    seed = stored_records(spark, tables_dir, as_of).select("id", *PAYLOAD_FIELDS)
    _drain(jobs.start_access_log_by_batch(message_stream(spark, tables_dir, max_files_per_trigger), seed, run,
                                          f"{run}/checkpoint", trigger=DRAIN, archive=archive))
    return run


def access_log_stream(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The main job with one verdict per 20-second batch; the final stored record per client."""
    run = _run_by_batch(spark, tables_dir, "access_log_stream", as_of, max_files_per_trigger)
    versions = VersionedTable(spark, f"{run}/state")
    return versions.read(versions.latest()).select("id", *PAYLOAD_FIELDS, "last_batch")


def stream_reports(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The main job's six reports for every 20-second batch, once the stream has been read."""
    return jobs.current_reports(spark, _run_by_batch(spark, tables_dir, "stream_reports", as_of,
                                                     max_files_per_trigger, archive=False))


def index_contents_after_stream(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The search index as the main job leaves it: one document per client, and the batch that wrote it."""
    return jobs.current_index(spark, _run_by_batch(spark, tables_dir, "index_contents", as_of,
                                                   max_files_per_trigger, archive=False))


def final_state_by_key(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The same final state computed on the whole table in one aggregation."""
    from logrules.operators.reconcile import final_state_by_key as compute
    from logrules.plans.ingest import valid_rows
    return compute(valid_rows(spark, tables_dir), stored_records(spark, tables_dir, as_of))
