"""Every client's record and its earlier versions, kept in Spark's own state store while the log streams in.

The store holds, per client, the records that were current at some time: each larger than all before
it in message order. Merging more records into that list needs nothing else, so late messages and
copies change nothing that they shouldn't, and a micro-batch reads and writes its own clients only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logrules.functions import micros
from logrules.operators.parse import parse_stream_lines
from logrules.schema import ACCESS_LOG_TOPIC, BATCH_SECONDS, PAYLOAD_FIELDS

_PAYLOAD = ("date string, requestType string, requestPage string, httpProtocolVersion string, responseCode int, "
            "responseSize int, userAgent string")
ROWS = f"id string, at long, partition int, offset long, {_PAYLOAD}"
_ORDER = ["at", "partition", "offset"]
_FIELDS = [*_ORDER, *PAYLOAD_FIELDS]
_SIZE = _FIELDS.index("responseSize")


def larger_than_before(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows whose response is larger than all earlier ones of their client, in message order."""
    rows = rows.sort_values(["id", *_ORDER], kind="stable")
    before = rows.groupby("id")["responseSize"].cummax().groupby(rows["id"]).shift()
    return rows[before.isna() | (rows["responseSize"] > before)]


def _shrink(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop what can't be a version before the shuffle, so that a busy client sends few rows; each is packed as JSON."""
    for part in map(larger_than_before, parts):
        rows = zip(*(part[c].tolist() for c in _FIELDS))
        yield pd.DataFrame({"id": part["id"], "packed": pd.Series([json.dumps(row) for row in rows], part.index, "object")})


def _merge(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a client's new records to its versions; all of them are given out if any changed.

    Most clients have a few rows. One packed column and plain lists take a small part of the time that
    a data frame of all fields would for each of them.
    """
    old = json.loads(state.get[0]) if state.exists else []
    rows = old + [json.loads(row) for part in parts for row in part["packed"]]
    new = []
    for row in sorted(rows, key=lambda row: row[:len(_ORDER)]):
        if not new or row[_SIZE] > new[-1][_SIZE]:
            new.append(row)
    if new != old:
        packed = json.dumps(new)
        state.update((packed,))
        yield pd.DataFrame({"id": [key[0]], "packed": [packed]})


def start_client_versions(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the versions of every client whose record changed to ``<out>/batch_id=<n>`` after each micro-batch."""
    lines = stream.where(F.col("topic") == ACCESS_LOG_TOPIC).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("line"))
    valid, _ = parse_stream_lines(lines)
    packed = "id string, packed string"
    changed = valid.select("id", micros("timestamp").alias("at"), "partition", "offset", *PAYLOAD_FIELDS) \
        .mapInPandas(_shrink, packed).groupBy("id").applyInPandasWithState(
            _merge, packed, "versions string", "update", GroupStateTimeout.NoTimeout)
    types = {"at": "long", "partition": "int", "offset": "long", "responseCode": "int", "responseSize": "int"}

    def run(df: DataFrame, batch_id: int) -> None:
        rows = df.select("id", F.explode(F.from_json("packed", "array<array<string>>")).alias("row"))
        rows.select("id", *[F.col("row")[i].cast(types.get(c, "string")).alias(c) for i, c in enumerate(_FIELDS)]) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={int(batch_id)}")

    return changed.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": f"{BATCH_SECONDS} seconds"})).start()


def client_versions(spark, out: str, stored: DataFrame) -> DataFrame:
    """All versions of every client's record, numbered from 1, with the time each was current.

    A record of ``stored`` comes first, and only larger ones follow it.
    """
    written = spark.read.schema(f"{ROWS}, batch_id long").parquet(out)
    newest = written.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
    seed = stored.select("id", F.lit(None).cast("long").alias("at"), F.lit(None).cast("int").alias("partition"),
                         F.lit(None).cast("long").alias("offset"), *PAYLOAD_FIELDS)
    streamed = written.join(newest, ["id", "batch_id"], "left_semi").drop("batch_id") \
        .join(seed.select("id", F.col("responseSize").alias("stored_size")), "id", "left") \
        .where("stored_size is null or responseSize > stored_size").drop("stored_size")
    order = Window.partitionBy("id").orderBy(*_ORDER)
    return streamed.unionByName(seed).select(
        "id", F.row_number().over(order).cast("long").alias("version"), "partition", "offset",
        F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros(F.lead("at").over(order)).alias("valid_to"), *PAYLOAD_FIELDS)
