"""Jobs over the stored records and key-value writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.operators import state
from logrules.plans.ingest import ACCESS_LOG_VALID_ROWS_SQL, valid_rows
from logrules.schema import PAYLOAD_FIELDS
from logrules.session import new_run_dir, table_path
from logrules.sources import state_store as store_src
from logrules.sources.state_store import DEFAULT_AS_OF
from logrules.sources.versions import VersionedTable, written


def readable_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stored records from both layouts; unreadable values are left out."""
    return store_src.unpack_state(store_src.read_state_store(spark, tables_dir))


def unpack_state(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the stored-record dump: typed records go to ``<target>/records``, unreadable values to ``<target>/rejects``."""
    target = target or new_run_dir(spark, "unpack_state")
    state_rejects(spark, tables_dir).write.parquet(f"{target}/rejects")
    return written(readable_state(spark, tables_dir), f"{target}/records")


def state_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values that cannot be read, with the reason."""
    return store_src.state_rejects(store_src.read_state_store(spark, tables_dir))


def state_lookup(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored record of every client that appears in the access log."""
    return state.state_lookup(store_src.stored_records(spark, tables_dir, as_of), valid_rows(spark, tables_dir))


def stale_state_keys(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored clients that never appear in the access log."""
    return state.stale_keys(store_src.stored_records(spark, tables_dir, as_of), valid_rows(spark, tables_dir))


def expired_state_keys(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored keys whose expiry has passed at ``as_of``."""
    return state.expired_keys(store_src.read_state_store(spark, tables_dir), as_of)


def state_upsert(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest record per client after the access log replaces stored records by id.

    The new state is written as a new version; the stored dump it was built
    from stays as it is.
    """
    stored = store_src.stored_records(spark, tables_dir, as_of).select("id", *PAYLOAD_FIELDS)
    result = state.upsert(stored, valid_rows(spark, tables_dir))
    versions = VersionedTable(spark, new_run_dir(spark, "state_upsert"))
    versions.write(result, 1)
    return versions.read(1)


def state_upsert_ttl(spark: SparkSession, tables_dir: str,
                     as_of: dt.datetime = state.DEFAULT_KV_AS_OF) -> DataFrame:
    """Live key-value pairs at ``as_of`` after applying the write history.

    Writes with a lifetime of zero or less are kept aside in a quarantine
    folder; the live pairs are written as a table unique on key.
    """
    writes = spark.read.parquet(table_path(tables_dir, "kv_writes"))
    run = new_run_dir(spark, "state_upsert_ttl")
    state.invalid_kv_writes(writes).write.parquet(f"{run}/quarantine")
    state.live_pairs(writes, as_of).write.parquet(f"{run}/live")
    return spark.read.parquet(f"{run}/live")


def pack_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed record as an id plus one lossless JSON payload."""
    records = valid_rows(spark, tables_dir)
    payload = F.to_json(F.struct(*[F.col(c) for c in PAYLOAD_FIELDS]))
    return records.select("partition", "offset", "id", payload.alias("payload"))


# DuckDB: stored pairs with layout, fields and reject reason (CTE ``classified``).
STATE_CLASSIFIED_SQL = """
WITH c AS (
  SELECT key, value, written_at, expires_at, starts_with(value, '(') AS legacy,
         CASE WHEN starts_with(value, '(') AND ends_with(value, ')') AND length(value) >= 2
              THEN string_split(substr(value, 2, length(value) - 2), ',') END AS parts,
         CASE WHEN NOT starts_with(value, '(') AND json_valid(value) THEN value::JSON END AS j
  FROM state_store),
classified AS (
  SELECT key, value, written_at, expires_at,
    CASE WHEN legacy THEN 'legacy' ELSE 'json' END AS layout,
    CASE WHEN legacy THEN parts[1] ELSE json_extract_string(j, '$.date') END AS date,
    CASE WHEN legacy THEN parts[2] ELSE json_extract_string(j, '$.requestType') END AS requestType,
    CASE WHEN legacy THEN parts[3] ELSE json_extract_string(j, '$.requestPage') END AS requestPage,
    CASE WHEN legacy THEN parts[4] ELSE json_extract_string(j, '$.httpProtocolVersion') END AS httpProtocolVersion,
    CASE WHEN legacy THEN TRY_CAST(parts[5] AS INTEGER)
         ELSE TRY_CAST(json_extract_string(j, '$.responseCode') AS INTEGER) END AS responseCode,
    CASE WHEN legacy THEN TRY_CAST(parts[6] AS INTEGER)
         ELSE TRY_CAST(json_extract_string(j, '$.responseSize') AS INTEGER) END AS responseSize,
    CASE WHEN legacy THEN parts[7] ELSE json_extract_string(j, '$.userAgent') END AS userAgent,
    CASE WHEN value = '' THEN 'empty'
         WHEN legacy THEN
           CASE WHEN parts IS NOT NULL AND len(parts) = 7
                 AND regexp_full_match(parts[5], '[+-]?[0-9]+') AND TRY_CAST(parts[5] AS INTEGER) IS NOT NULL
                 AND regexp_full_match(parts[6], '[+-]?[0-9]+') AND TRY_CAST(parts[6] AS INTEGER) IS NOT NULL
                THEN NULL ELSE 'bad_legacy' END
         ELSE
           CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT'
                 AND coalesce(json_type(j, '$.date') = 'VARCHAR', false)
                 AND coalesce(json_type(j, '$.requestType') = 'VARCHAR', false)
                 AND coalesce(json_type(j, '$.requestPage') = 'VARCHAR', false)
                 AND coalesce(json_type(j, '$.httpProtocolVersion') = 'VARCHAR', false)
                 AND coalesce(json_type(j, '$.userAgent') = 'VARCHAR', false)
                 AND coalesce(json_type(j, '$.responseCode') IN ('BIGINT', 'UBIGINT'), false)
                 AND TRY_CAST(json_extract_string(j, '$.responseCode') AS INTEGER) IS NOT NULL
                 AND coalesce(json_type(j, '$.responseSize') IN ('BIGINT', 'UBIGINT'), false)
                 AND TRY_CAST(json_extract_string(j, '$.responseSize') AS INTEGER) IS NOT NULL
                THEN NULL ELSE 'bad_json' END
    END AS reason
  FROM c)"""

UNPACK_STATE_SQL = STATE_CLASSIFIED_SQL + """
SELECT key AS id, date, requestType, requestPage, httpProtocolVersion, responseCode, responseSize,
       userAgent, written_at, expires_at, layout
FROM classified WHERE reason IS NULL
"""

STATE_REJECTS_SQL = STATE_CLASSIFIED_SQL + """
SELECT key, value, reason FROM classified WHERE reason IS NOT NULL
"""

# DuckDB: live stored records (CTE ``stored``) next to the valid rows.
STORED_RECORDS_SQL = ACCESS_LOG_VALID_ROWS_SQL.rstrip() + "," + STATE_CLASSIFIED_SQL.strip()[len("WITH"):] + """,
stored AS (
  SELECT key AS id, date, requestType, requestPage, httpProtocolVersion, responseCode, responseSize,
         userAgent, written_at, expires_at
  FROM classified
  WHERE reason IS NULL AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-01 00:00:00+00')
)
"""

STATE_LOOKUP_SQL = STORED_RECORDS_SQL + """
SELECT id, date, requestType, requestPage, httpProtocolVersion, responseCode, responseSize, userAgent,
       written_at
FROM stored WHERE id IN (SELECT id FROM valid)
"""

STALE_STATE_KEYS_SQL = STORED_RECORDS_SQL + """
SELECT id, written_at FROM stored WHERE id NOT IN (SELECT id FROM valid)
"""

EXPIRED_STATE_KEYS_SQL = """
SELECT key, expires_at FROM state_store
WHERE expires_at IS NOT NULL AND expires_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

STATE_UPSERT_SQL = STORED_RECORDS_SQL + """
, last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM valid) WHERE rn = 1)
SELECT id, date, requestType, requestPage, httpProtocolVersion, responseCode, responseSize, userAgent,
       'stored' AS source, NULL::INTEGER AS partition, NULL::BIGINT AS "offset"
FROM stored WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, date, requestType, requestPage, httpProtocolVersion, responseCode, responseSize, userAgent,
       'incoming', partition, "offset"
FROM last
"""

STATE_UPSERT_TTL_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS rn
    FROM kv_writes
    WHERE (ttl_seconds IS NULL OR ttl_seconds > 0) AND written_at <= TIMESTAMPTZ '2026-03-08 00:00:00+00')
  WHERE rn = 1),
e AS (
  SELECT key, value, written_at,
         CASE WHEN ttl_seconds IS NOT NULL THEN written_at + to_seconds(ttl_seconds) END AS expires_at
  FROM d)
SELECT * FROM e
WHERE value IS NOT NULL AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-08 00:00:00+00')
"""
