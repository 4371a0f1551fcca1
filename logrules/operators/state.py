"""Keyed state: lookups, upserts with versions, expiring key-value pairs.

State is a table unique on its key. An upsert never edits files in place: it
writes a new version next to the previous one, so a failed or replayed run
can always read the last complete version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.functions import micros
from logrules.schema import PAYLOAD_FIELDS

# Writes of key-value pairs are judged at this instant unless told otherwise.
DEFAULT_KV_AS_OF = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def incoming_ids(records: DataFrame) -> DataFrame:
    """Distinct ids of the records; the partial aggregation collapses a hot id per task."""
    return records.select("id").distinct()


def state_lookup(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored records whose id appears among the records, once per id."""
    return (stored.join(incoming_ids(records), "id", "left_semi")
            .select("id", *PAYLOAD_FIELDS, "written_at"))


def stale_keys(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored records whose id never appears among the records."""
    return stored.join(incoming_ids(records), "id", "left_anti").select("id", "written_at")


def upsert(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Replace or add each id's record with its last incoming record.

    Result: id, seven fields, source (``stored`` or ``incoming``), partition
    and offset of the replacing record. Applying the same records again gives
    the same result. A stored record has no time here, so any incoming one of
    its id comes after it: one aggregation over both finds the last.
    """
    place = [F.col("partition"), F.col("offset")]
    both = records.select("id", micros("timestamp").alias("_t"), *place, F.lit("incoming").alias("source"), *PAYLOAD_FIELDS) \
        .unionByName(stored.select("id", F.lit("stored").alias("source"), *PAYLOAD_FIELDS), allowMissingColumns=True)
    last = both.groupBy("id").agg(F.max(F.struct("_t", *place, "source", *PAYLOAD_FIELDS)).alias("r"))
    return last.select("id", *[f"r.{c}" for c in [*PAYLOAD_FIELDS, "source", "partition", "offset"]])


def valid_kv_writes(writes: DataFrame) -> DataFrame:
    """Writes whose lifetime is absent or positive."""
    return writes.where(F.col("ttl_seconds").isNull() | (F.col("ttl_seconds") > 0))


def invalid_kv_writes(writes: DataFrame) -> DataFrame:
    """Writes with a lifetime of zero or less, kept aside with a reason."""
    return (writes.where(F.col("ttl_seconds") <= 0)
            .withColumn("reason", F.lit("non_positive_ttl")))


def live_pairs(writes: DataFrame, as_of: dt.datetime = DEFAULT_KV_AS_OF) -> DataFrame:
    """Live key-value pairs at ``as_of`` after applying a history of writes.

    Per key, the deciding write is the latest valid one not after ``as_of``,
    ties to the larger write id; a null value deletes the key, and a pair is
    gone from its expiry instant on.
    """
    at = F.lit(as_of)
    deciding = F.max(F.struct("written_at", "write_id", "value", "ttl_seconds"))
    decided = (valid_kv_writes(writes).where(F.col("written_at") <= at)
               .groupBy("key").agg(deciding.alias("w")))
    expires = F.when(F.col("w.ttl_seconds").isNotNull(),
                     F.timestamp_micros(micros("w.written_at") + F.col("w.ttl_seconds") * F.lit(1_000_000)))
    out = decided.select("key", F.col("w.value").alias("value"), F.col("w.written_at").alias("written_at"),
                         expires.alias("expires_at"))
    return out.where(F.col("value").isNotNull() & (F.col("expires_at").isNull() | (F.col("expires_at") > at)))


def expired_keys(store: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stored keys whose expiry is not later than ``as_of``, readable or not."""
    return (store.where(F.col("expires_at").isNotNull() & (F.col("expires_at") <= F.lit(as_of)))
            .select("key", "expires_at"))


class KeyValueClient(Protocol):
    """What a key-value store client must offer: set pairs, each with an optional lifetime."""

    def set_many(self, pairs: list[tuple[str, str, int | None]]) -> None: ...


def pairs_from_state(state: DataFrame, payload_fields: list[str] | None = None) -> DataFrame:
    """State rows as (key, value) pairs, the value a lossless JSON payload of the record."""
    fields = payload_fields or PAYLOAD_FIELDS
    return state.select(F.col("id").alias("key"), F.to_json(F.struct(*[F.col(c) for c in fields])).alias("value"))


def write_pairs(pairs: DataFrame, client_factory: Callable[[], KeyValueClient], chunk_size: int = 500,
                ttl_seconds: int | None = None) -> None:
    """Set every (key, value) pair in an external store, one client per partition, in bounded chunks.

    ``ttl_seconds`` applies one lifetime to all pairs; a ``ttl_seconds``
    column, when present, sets it per pair. Writes are idempotent, so a
    retried task only sets the same pairs again.
    """
    has_ttl = "ttl_seconds" in pairs.columns
    cols = ["key", "value"] + (["ttl_seconds"] if has_ttl else [])

    def send(rows):
        client = client_factory()
        chunk: list[tuple[str, str, int | None]] = []
        for row in rows:
            chunk.append((row["key"], row["value"], row["ttl_seconds"] if has_ttl else ttl_seconds))
            if len(chunk) >= chunk_size:
                client.set_many(chunk)
                chunk = []
        if chunk:
            client.set_many(chunk)

    pairs.select(*cols).foreachPartition(send)
