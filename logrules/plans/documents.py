"""What leaves the library: search documents, index changes, the CSV round trip and the log for analysts."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logrules.operators import documents, release, state
from logrules.plans.ingest import ACCESS_LOG_VALID_ROWS_SQL, valid_rows
from logrules.plans.state import STATE_UPSERT_SQL, UNPACK_STATE_SQL, readable_state
from logrules.schema import LINE_FIELDS, PAYLOAD_FIELDS, RECORD
from logrules.session import new_run_dir, table_path
from logrules.sources import csv_io
from logrules.sources.state_store import stored_records
from logrules.sources.versions import written

# Person documents: search field -> column of the contacts table.
CONTACT_FIELDS = {"id": "id", "name": "name", "age": "age", "addr": "addr"}


def log_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed record as a JSON search document."""
    return documents.log_documents(valid_rows(spark, tables_dir))


def _indexed(docs: DataFrame, name: str, fields: list[str],
             client_factory: Callable[[], documents.IndexClient] | None) -> DataFrame:
    """Write documents as a table and, given a client, send each one's ``fields`` once and commit."""
    stored = written(docs, new_run_dir(docs.sparkSession, name))
    if client_factory is not None:
        documents.publish(stored.select(*fields), client_factory)
    return stored


def newest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's document after applying all records in message order."""
    return documents.index_upsert(valid_rows(spark, tables_dir))


def index_upsert(spark: SparkSession, tables_dir: str,
                 client_factory: Callable[[], documents.IndexClient] | None = None) -> DataFrame:
    """Index contents keyed by client id after applying all records in message order."""
    return _indexed(newest_documents(spark, tables_dir), "index_upsert", LINE_FIELDS, client_factory)


def index_any_table(spark: SparkSession, tables_dir: str,
                    client_factory: Callable[[], documents.IndexClient] | None = None) -> DataFrame:
    """Person documents as text, newest version per id."""
    contacts = spark.read.parquet(table_path(tables_dir, "contacts"))
    docs = documents.index_any_table(contacts, CONTACT_FIELDS, "id", "updated_at")
    return _indexed(docs, "index_any_table", list(CONTACT_FIELDS), client_factory)


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed log written as CSV with a header and read back with the record schema."""
    target = new_run_dir(spark, "csv_roundtrip")
    csv_io.write_csv(valid_rows(spark, tables_dir), target)
    return csv_io.read_csv(spark, target, RECORD)


def index_sync(spark: SparkSession, tables_dir: str, as_of: dt.datetime = state.DEFAULT_KV_AS_OF,
               client_factory: Callable[[], documents.IndexClient] | None = None) -> DataFrame:
    """What brings an index of all stored records in line with the clients' latest records.

    Given a client, the changes are sent to it and committed once.
    """
    wanted = state.upsert(stored_records(spark, tables_dir, as_of), valid_rows(spark, tables_dir))
    changes = written(documents.index_changes(readable_state(spark, tables_dir), wanted, PAYLOAD_FIELDS), new_run_dir(spark, "index_sync"))
    if client_factory is not None:
        documents.apply_changes(changes, client_factory)
    return changes


def shareable_log(spark: SparkSession, tables_dir: str, secret: str | None = None, min_clients: int = 5) -> DataFrame:
    """The log for analysts. Without a ``secret``, pseudonyms can't be linked to those of another release."""
    return release.shareable_log(valid_rows(spark, tables_dir), secret or secrets.token_hex(32), min_clients)


# The latest records at 8 March, next to the index with every readable stored record.
INDEX_SYNC_SQL = "WITH wanted AS (" + STATE_UPSERT_SQL.replace("2026-03-01 00:00:00+00", "2026-03-08 00:00:00+00") + "), " \
    + UNPACK_STATE_SQL.strip()[len("WITH"):].replace("FROM classified WHERE reason IS NULL", """FROM classified WHERE reason IS NULL
)
SELECT coalesce(w.id, i.id) AS id, CASE WHEN i.id IS NULL THEN 'add' WHEN w.id IS NULL THEN 'delete' ELSE 'update' END AS action,
       w.date, w.requestType, w.requestPage, w.httpProtocolVersion, w.responseCode, w.responseSize, w.userAgent
FROM wanted w FULL JOIN indexed i ON w.id = i.id
WHERE i.id IS NULL OR w.id IS NULL
   OR (w.date, w.requestType, w.requestPage, w.httpProtocolVersion, w.responseCode, w.responseSize, w.userAgent)
      IS DISTINCT FROM (i.date, i.requestType, i.requestPage, i.httpProtocolVersion, i.responseCode, i.responseSize, i.userAgent)
""").replace("\nSELECT key AS id", ",\nindexed AS (SELECT key AS id")

INDEX_UPSERT_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT id, date, requestType, requestPage, httpProtocolVersion, responseCode, responseSize, userAgent,
       partition, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
      FROM valid)
WHERE rn = 1
"""

CSV_ROUNDTRIP_SQL = ACCESS_LOG_VALID_ROWS_SQL + """
SELECT partition, "offset", timestamp, id, date, requestType, requestPage, httpProtocolVersion,
       responseCode, responseSize, userAgent FROM valid
"""
