"""Which clients to block for probing missing pages, from when until when.

A client is blocked at the request that brings its recently missed pages to a limit. Whether a
request does so depends on where the client's last block ended, which looks like a scan over each
client's whole history. But all that a request needs to carry is ``since``: when the least recent of
its last few different pages was asked for. The rest is one small step per lifetime of a block,
because no client can be blocked twice within that time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrules.functions import micros
from logrules.session import new_run_dir

SECOND = 1_000_000
#: Missed pages of one client that a task scans together: an hour's worth.
CHUNK_SECONDS = 3600
_START = ["at", "partition", "offset"]


def _since(pages: int):
    """When the least recent of the last ``pages`` different pages was asked for, row by row."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, seen = None, {}
        for part in parts:
            since = []
            for client, number, at, page in zip(part["id"], part["chunk"], part["at"], part["page"]):
                if (client, number) != chunk:
                    chunk, seen = (client, number), {}
                seen.pop(page, None)
                seen[page] = at
                if len(seen) > pages:
                    del seen[next(iter(seen))]
                since.append(next(iter(seen.values())) if len(seen) == pages else None)
            out = part[["id", *_START]].assign(since=pd.array(since, "Int64"))
            yield out[out["since"].notna() & out["offset"].notna()]
    return run


def probing_requests(misses: DataFrame, pages: int, window_seconds: int, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Requests that end a run of ``pages`` different missing pages within the window, with the run's start ``since``.

    ``misses`` has ``id``, ``at`` (microseconds), ``partition``, ``offset`` and ``page``. Each chunk of a
    client's requests is scanned apart; it starts from the last few pages of the chunks before it.
    """
    chunked = misses.withColumn("chunk", F.floor(F.col("at") / (chunk_seconds * SECOND)))
    newest = Window.partitionBy("id", "chunk").orderBy(F.desc("at"), "page")
    last = chunked.groupBy("id", "chunk", "page").agg(F.max("at").alias("at")) \
        .withColumn("n", F.row_number().over(newest)).where(F.col("n") <= pages)
    reach = -(-window_seconds // chunk_seconds)
    earlier = Window.partitionBy("id").orderBy("chunk").rangeBetween(-reach, -1)
    carried = last.groupBy("id", "chunk").agg(F.collect_list(F.struct("at", "page")).alias("last")) \
        .select("id", "chunk", F.flatten(F.collect_list("last").over(earlier)).alias("before")) \
        .select("id", "chunk", F.inline("before"))
    scanned = chunked.unionByName(carried, allowMissingColumns=True).repartition("id", "chunk") \
        .sortWithinPartitions("id", "chunk", *_START)
    return scanned.mapInPandas(_since(pages), "id string, at long, partition int, offset long, since long") \
        .where(F.col("at") - F.col("since") <= window_seconds * SECOND)


def _starts(probing: DataFrame, window_seconds: int, lifetime_seconds: int) -> DataFrame:
    """The requests that start a block: each client's first one per lifetime that owes nothing to the last block."""
    folder, lifetime = new_run_dir(probing.sparkSession, "blocks"), lifetime_seconds * SECOND
    spark = probing.sparkSession
    probing.withColumn("span", F.floor(F.col("at") / lifetime)).write.partitionBy("span").parquet(f"{folder}/probing")
    schema = "id string, at long, partition int, offset long"
    waiting = spark.read.schema(f"{schema}, since long, span long").parquet(f"{folder}/probing")
    found: dict[int, str] = {}
    for span, in sorted(waiting.select("span").distinct().collect()):  # one per lifetime that the log covers
        free = waiting.where(F.col("span") == span)
        near = [path for s, path in found.items() if (span - s - 2) * lifetime_seconds <= window_seconds]
        if near:
            ends = spark.read.schema(schema).parquet(*near).groupBy("id").agg((F.max("at") + lifetime).alias("ended"))
            free = free.join(ends, "id", "left").where("ended is null or since >= ended")
        found[span] = f"{folder}/starts/{span}"
        free.groupBy("id").agg(F.min(F.struct(*_START)).alias("first")).select("id", "first.*").write.parquet(found[span])
    return spark.read.schema(schema).parquet(*found.values()) if found else spark.createDataFrame([], schema)


def block_scanners(misses: DataFrame, records: DataFrame, pages: int = 5, window_seconds: int = 86_400,
                   lifetime_seconds: int = 86_400) -> DataFrame:
    """Blocks of clients that asked for ``pages`` different missing pages within the window.

    ``misses`` are the records answered with 404, read apart so that only they are scanned in order;
    ``records`` are all. A block starts at the request that completes the pages and covers the client's
    later requests until ``expires_at``; only pages missed since the last block count for the next.
    ``requests_stopped`` is the number of requests that the block covers.
    """
    missed = misses.select("id", micros("timestamp").alias("at"), "partition", "offset", F.col("requestPage").alias("page"))
    lifetime = lifetime_seconds * SECOND
    starts = _starts(probing_requests(missed, pages, window_seconds), window_seconds, lifetime_seconds)
    # A block reaches into two lifetimes at most, so each request meets two blocks at most.
    span = F.floor(F.col("at") / lifetime)
    covers = starts.select("id", F.struct(*_START).alias("start"), F.explode(F.array(span, span + 1)).alias("span"))
    asked = records.select("id", micros("timestamp").alias("at"), "partition", "offset")
    stopped = asked.select("id", F.struct(*_START).alias("request"), span.alias("span")).join(covers, ["id", "span"]) \
        .where((F.col("request") > F.col("start")) & (F.col("request.at") < F.col("start.at") + lifetime)) \
        .groupBy("id", "start.at").agg(F.count(F.lit(1)).alias("stopped"))
    return starts.join(stopped, ["id", "at"], "left").select(
        "id", F.timestamp_micros("at").alias("blocked_at"), F.timestamp_micros(F.col("at") + lifetime).alias("expires_at"),
        "partition", "offset", F.coalesce("stopped", F.lit(0)).cast("long").alias("requests_stopped"))


def block_pairs(blocks: DataFrame, prefix: str = "block:", reason: str = "probed missing pages") -> DataFrame:
    """Blocks as key-value pairs that expire: ``key``, ``value``, ``ttl_seconds`` and ``written_at``."""
    return blocks.select(F.concat(F.lit(prefix), "id").alias("key"), F.lit(reason).alias("value"),
                         (F.unix_seconds("expires_at") - F.unix_seconds("blocked_at")).alias("ttl_seconds"),
                         F.col("blocked_at").alias("written_at"))
