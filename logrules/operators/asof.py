"""Joins on time: each row with the newest event of its key at or before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.functions import floor_time, micros
from logrules.operators.scan import running
from logrules.operators.state import valid_kv_writes

#: Rows and events of one key in a chunk of the ordered scan: an hour's worth.
CHUNK_SECONDS = 3600


def with_latest(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_order: list[str],
                chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``rows`` with ``latest``: the newest event of the same ``key`` not after ``row_time``, or null.

    ``event_order`` names the event's time and then what breaks ties, the larger value winning.
    Rows and events go through one ordered scan, cut into chunks of time, so neither a key with
    very many rows nor one with very many events has to fit into a task. Keys must not be null.
    """
    event = F.struct(*event_order, *[c for c in events.columns if c not in (key, *event_order)])
    row_type = F.struct(*[F.col(c) for c in rows.columns])
    both = rows.select(F.col(key).alias("_key"), F.col(row_time).alias("_at"), F.lit(1).alias("_asks"), row_type.alias("_row")) \
        .unionByName(events.select(F.col(key).alias("_key"), F.col(event_order[0]).alias("_at"), F.lit(0).alias("_asks"),
                                   event.alias("_event")), allowMissingColumns=True)
    found = running(both, ["_key"], ["_at", "_asks"], F.col("_event"), floor_time("_at", chunk_seconds), "latest")
    return found.where("_asks = 1").select("_row.*", "latest")


def live_at(write: str, at: Column) -> Column:
    """Whether the pair set by the struct column ``write`` is readable at ``at``."""
    expiry = micros(f"{write}.written_at") + F.col(f"{write}.ttl_seconds") * 1_000_000
    return F.col(f"{write}.value").isNotNull() & (F.col(f"{write}.ttl_seconds").isNull() | (expiry > micros(at)))


def requests_while_blocked(records: DataFrame, writes: DataFrame, prefix: str = "block:") -> DataFrame:
    """Records whose client was on the block list, with the reason and time of the block.

    A client is blocked while the key ``prefix`` + id is live. Only clients that were ever on the
    list take part in the scan.
    """
    blocks = valid_kv_writes(writes).where(F.startswith("key", F.lit(prefix))).select(
        F.substring("key", len(prefix) + 1, 1 << 30).alias("id"), "written_at", "write_id", "value", "ttl_seconds")
    asked = records.join(blocks.select("id").distinct(), "id", "left_semi").select(
        "partition", "offset", "timestamp", "id", "requestPage", "responseCode")
    found = with_latest(asked, blocks, "id", "timestamp", ["written_at", "write_id"])
    return found.where(live_at("latest", F.col("timestamp"))).select(
        "partition", "offset", "timestamp", "id", "requestPage", "responseCode",
        F.col("latest.value").alias("reason"), F.col("latest.written_at").alias("blocked_at"))
