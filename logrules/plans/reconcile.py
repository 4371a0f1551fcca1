"""Reconciliation of the parsed log with the stored records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logrules.operators import reconcile
from logrules.plans.ingest import valid_rows
from logrules.plans.state import STORED_RECORDS_SQL
from logrules.sources.state_store import DEFAULT_AS_OF, stored_records


def _inputs(spark, tables_dir, as_of):
    return valid_rows(spark, tables_dir), stored_records(spark, tables_dir, as_of)


def align_with_state(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every incoming record paired with its client's stored record."""
    return reconcile.pairs(*_inputs(spark, tables_dir, as_of))


def drop_unchanged(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Incoming records except those identical to the stored record."""
    return reconcile.drop_unchanged(*_inputs(spark, tables_dir, as_of))


def drop_same_response(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Incoming records except those with the stored status code and size."""
    return reconcile.drop_same_response(*_inputs(spark, tables_dir, as_of))


def keep_larger_response(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stored record when it is at least as large as the incoming one, else the incoming."""
    return reconcile.keep_larger_response(*_inputs(spark, tables_dir, as_of))


def reconcile_by_key(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Verdict and emitted record of each incoming record against one snapshot."""
    return reconcile.reconcile_by_key(*_inputs(spark, tables_dir, as_of))


def reconcile_by_batch(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One verdict per 20-second batch for the whole batch, gated on its ids."""
    return reconcile.reconcile_by_batch(*_inputs(spark, tables_dir, as_of))


def running_reconcile(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Verdict of each incoming record against its client's running record."""
    return reconcile.running_reconcile(*_inputs(spark, tables_dir, as_of))


def reconcile_verdict_counts(spark: SparkSession, tables_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows and distinct ids per verdict of the running reconciliation."""
    return reconcile.verdict_counts(running_reconcile(spark, tables_dir, as_of))


ALIGN_WITH_STATE_SQL = STORED_RECORDS_SQL + """
SELECT v.partition, v."offset", v.id, v.responseCode, v.responseSize, s.id IS NOT NULL AS has_stored,
       s.responseCode AS stored_responseCode, s.responseSize AS stored_responseSize,
       s.written_at AS stored_written_at
FROM valid v LEFT JOIN stored s ON v.id = s.id
"""

_VALID_COLUMNS = """v.partition, v."offset", v.timestamp, v.id, v.date, v.requestType, v.requestPage,
       v.httpProtocolVersion, v.responseCode, v.responseSize, v.userAgent"""

DROP_UNCHANGED_SQL = STORED_RECORDS_SQL + f"""
SELECT {_VALID_COLUMNS} FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = v.id AND s.date = v.date
  AND s.requestType = v.requestType AND s.requestPage = v.requestPage
  AND s.httpProtocolVersion = v.httpProtocolVersion AND s.responseCode = v.responseCode
  AND s.responseSize = v.responseSize AND s.userAgent = v.userAgent)
"""

DROP_SAME_RESPONSE_SQL = STORED_RECORDS_SQL + f"""
SELECT {_VALID_COLUMNS} FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = v.id AND s.responseCode = v.responseCode
  AND s.responseSize = v.responseSize)
"""

KEEP_LARGER_RESPONSE_SQL = STORED_RECORDS_SQL + """
SELECT v.partition, v."offset", v.id,
  CASE WHEN k THEN s.date ELSE v.date END AS date,
  CASE WHEN k THEN s.requestType ELSE v.requestType END AS requestType,
  CASE WHEN k THEN s.requestPage ELSE v.requestPage END AS requestPage,
  CASE WHEN k THEN s.httpProtocolVersion ELSE v.httpProtocolVersion END AS httpProtocolVersion,
  CASE WHEN k THEN s.responseCode ELSE v.responseCode END AS responseCode,
  CASE WHEN k THEN s.responseSize ELSE v.responseSize END AS responseSize,
  CASE WHEN k THEN s.userAgent ELSE v.userAgent END AS userAgent,
  CASE WHEN k THEN 'stored' ELSE 'incoming' END AS source
FROM valid v LEFT JOIN stored s ON v.id = s.id,
LATERAL (SELECT coalesce(s.responseSize >= v.responseSize, false) AS k)
"""

# DuckDB: the compare chain of one record against stored columns ``s``.
_VERDICT_SQL = """CASE WHEN s.id IS NULL THEN 'inserted'
       WHEN s.date = v.date AND s.requestType = v.requestType AND s.requestPage = v.requestPage
        AND s.httpProtocolVersion = v.httpProtocolVersion AND s.responseCode = v.responseCode
        AND s.responseSize = v.responseSize AND s.userAgent = v.userAgent THEN 'identical'
       WHEN s.responseCode = v.responseCode AND s.responseSize = v.responseSize THEN 'same_response'
       WHEN s.responseSize >= v.responseSize THEN 'kept_old'
       ELSE 'replaced' END"""

RECONCILE_BY_KEY_SQL = STORED_RECORDS_SQL + f"""
, j AS (SELECT v.partition, v."offset", v.id, {_VERDICT_SQL} AS verdict,
        v.date AS v_date, v.requestType AS v_requestType, v.requestPage AS v_requestPage,
        v.httpProtocolVersion AS v_hpv, v.responseCode AS v_code, v.responseSize AS v_size,
        v.userAgent AS v_ua, s.date AS s_date, s.requestType AS s_requestType,
        s.requestPage AS s_requestPage, s.httpProtocolVersion AS s_hpv, s.responseCode AS s_code,
        s.responseSize AS s_size, s.userAgent AS s_ua
        FROM valid v LEFT JOIN stored s ON v.id = s.id)
SELECT partition, "offset", id, verdict,
  CASE WHEN verdict IN ('inserted', 'replaced') THEN v_date WHEN verdict = 'kept_old' THEN s_date END AS date,
  CASE WHEN verdict IN ('inserted', 'replaced') THEN v_requestType WHEN verdict = 'kept_old' THEN s_requestType END
    AS requestType,
  CASE WHEN verdict IN ('inserted', 'replaced') THEN v_requestPage WHEN verdict = 'kept_old' THEN s_requestPage END
    AS requestPage,
  CASE WHEN verdict IN ('inserted', 'replaced') THEN v_hpv WHEN verdict = 'kept_old' THEN s_hpv END
    AS httpProtocolVersion,
  CASE WHEN verdict IN ('inserted', 'replaced') THEN v_code WHEN verdict = 'kept_old' THEN s_code END
    AS responseCode,
  CASE WHEN verdict IN ('inserted', 'replaced') THEN v_size WHEN verdict = 'kept_old' THEN s_size END
    AS responseSize,
  CASE WHEN verdict IN ('inserted', 'replaced') THEN v_ua WHEN verdict = 'kept_old' THEN s_ua END AS userAgent
FROM j
"""

RECONCILE_BY_BATCH_SQL = STORED_RECORDS_SQL + """
, j AS (
  SELECT make_timestamp(epoch_us(v.timestamp) - (epoch_us(v.timestamp) % 20000000)) AS batch_start,
         v.*, s.id IS NOT NULL AS has_stored, s.responseCode AS s_code, s.responseSize AS s_size,
         coalesce(s.date = v.date AND s.requestType = v.requestType AND s.requestPage = v.requestPage
           AND s.httpProtocolVersion = v.httpProtocolVersion AND s.responseCode = v.responseCode
           AND s.responseSize = v.responseSize AND s.userAgent = v.userAgent, false) AS eq
  FROM valid v LEFT JOIN stored s ON v.id = s.id),
o AS (
  SELECT *, lag(id) OVER (PARTITION BY batch_start ORDER BY timestamp, partition, "offset") AS prev,
         row_number() OVER (PARTITION BY batch_start ORDER BY timestamp, partition, "offset") AS rn
  FROM j),
b AS (
  SELECT batch_start, count(*)::BIGINT AS rows,
         bool_and(has_stored) AND bool_and(prev IS NULL OR prev < id) AS gate,
         bool_and(eq) AS all_eq, bool_and(coalesce(responseCode = s_code, false)) AS codes_eq,
         max(responseSize) FILTER (WHERE rn = 1) AS first_size, max(s_size) FILTER (WHERE rn = 1) AS first_s_size
  FROM o GROUP BY batch_start),
verdicts AS (
  SELECT batch_start, rows,
    CASE WHEN NOT gate THEN 'passthrough' WHEN all_eq THEN 'identical'
         WHEN codes_eq AND first_size = first_s_size THEN 'same_response'
         WHEN first_s_size >= first_size THEN 'kept_old' ELSE 'replaced' END AS verdict
  FROM b)
SELECT batch_start, rows, verdict,
       CASE WHEN verdict IN ('identical', 'same_response') THEN 0 ELSE rows END::BIGINT AS emitted
FROM verdicts
"""
