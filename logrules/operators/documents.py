"""Search documents: building them, keeping one per key, and publishing them.

A live index is reached through a client made per partition by a factory the
caller passes in. Each partition sends every document exactly once, in
chunks of bounded size, and the caller commits once per batch after all
partitions have sent. Offline, the index is a table keyed by the document id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.functions import micros
from logrules.schema import LINE_FIELDS


class IndexClient(Protocol):
    """What a search index client must offer."""

    def add(self, documents: list[dict]) -> None: ...

    def delete(self, ids: list[str]) -> None: ...

    def commit(self) -> None: ...


def log_documents(records: DataFrame) -> DataFrame:
    """Each record as a JSON document with its eight fields; code and size stay numbers."""
    doc = F.to_json(F.struct(*[F.col(c) for c in LINE_FIELDS]))
    return records.select("partition", "offset", "id", doc.alias("doc"))


def newest_per_key(df: DataFrame, key: str, order: list[Column], fields: list[str]) -> DataFrame:
    """One row per key: the row largest in ``order``, its fields taken whole.

    ``max(struct(order..., fields...))`` keeps whole rows together, so fields
    are never mixed across versions, and it aggregates partially before the
    shuffle, so a key with many versions costs one row per task.
    """
    best = df.groupBy(key).agg(F.max(F.struct(*order, *[F.col(f) for f in fields])).alias("_best"))
    return best.select(key, *[F.col(f"_best.{f}").alias(f) for f in fields])


def index_upsert(records: DataFrame) -> DataFrame:
    """Index contents after applying the records in message order, keyed by client id."""
    order = [micros("timestamp").alias("_t"), F.col("partition").alias("_p"), F.col("offset").alias("_o")]
    fields = LINE_FIELDS[1:] + ["partition", "offset"]
    return newest_per_key(records, "id", order, fields).select("id", *fields)


def index_any_table(df: DataFrame, mapping: dict[str, str], key_field: str, version_col: str) -> DataFrame:
    """Documents of any table through a field-to-column mapping, newest version per key."""
    docs = df.select(*[F.col(col).cast("string").alias(field) for field, col in mapping.items()],
                     F.col(version_col))
    fields = [f for f in mapping if f != key_field]
    out = newest_per_key(docs, key_field, [F.col(version_col).alias("_version")], fields + [version_col])
    return out.select(key_field, *fields, version_col)


def _chunks(rows: Iterable, size: int) -> Iterator[list[dict]]:
    chunk: list[dict] = []
    for row in rows:
        chunk.append(row.asDict())
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def index_changes(indexed: DataFrame, wanted: DataFrame, fields: list[str], key: str = "id") -> DataFrame:
    """What turns the documents ``indexed`` into those ``wanted``: the key, ``action`` and the fields as they should be.

    ``add`` for a key the index lacks, ``delete`` (with null fields) for one it should not have, and
    ``update`` where a field differs. Equal documents give no row, so comparing again after applying
    the changes gives none. Both tables are unique on the key.
    """
    side = lambda df, name: df.select(F.col(key), F.struct(*fields).alias(name))
    both = side(indexed, "_old").join(side(wanted, "_new"), key, "full_outer")
    action = F.when(F.col("_old").isNull(), "add").when(F.col("_new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(key, action.alias("action"), *[f"_new.{f}" for f in fields])


def apply_changes(changes: DataFrame, client_factory: Callable[[], IndexClient], key: str = "id", chunk_size: int = 500) -> bool:
    """Send the additions, updates and deletions of :func:`index_changes`, then commit once; nothing if there are none.

    Each change is sent as a whole document or a key, so a retried task only repeats itself.
    """
    if changes.isEmpty():
        return False
    fields = [c for c in changes.columns if c != "action"]

    def send(rows):
        client = client_factory()
        for chunk in _chunks(rows, chunk_size):
            if gone := [row[key] for row in chunk if row["action"] == "delete"]:
                client.delete(gone)
            if kept := [{f: row[f] for f in fields} for row in chunk if row["action"] != "delete"]:
                client.add(kept)

    changes.foreachPartition(send)
    client_factory().commit()
    return True


def publish(df: DataFrame, client_factory: Callable[[], IndexClient], chunk_size: int = 500) -> bool:
    """Send every row of ``df`` once, in chunks of at most ``chunk_size``, then commit once.

    Returns False without contacting the index when ``df`` is empty. The
    factory runs on the executors, one client per partition.
    """
    if df.isEmpty():
        return False

    def send(rows):
        client = client_factory()
        for chunk in _chunks(rows, chunk_size):
            client.add(chunk)

    df.foreachPartition(send)
    client_factory().commit()
    return True
