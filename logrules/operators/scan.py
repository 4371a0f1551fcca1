"""Ordered running aggregates that stay parallel when one key holds most rows.

A running ``max`` (or ``min``) over a key's rows in some order is usually a
window partitioned by the key; a key holding a third of all rows then lands
in one task. Here the rows are cut into chunks along the order (a time bucket
or an offset range); the window runs per (key, chunk), and each chunk is
seeded with the aggregate of the chunks before it, which a second window
computes over one row per chunk. Both windows are bounded by the chunk size
and the number of chunks, not by the size of the key.

``max`` and ``min`` are associative, so the result equals the single window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_AGG = {"max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(df: DataFrame, key: list[str], order: list[str | Column], value: Column, chunk: Column,
            name: str, agg: str = "max", frame: str = "before") -> DataFrame:
    """Add ``name``: ``agg`` of ``value`` over the key's rows before (or after) each row.

    ``frame`` is ``"before"`` (rows strictly earlier), ``"upto"`` (earlier and
    the row itself) or ``"after"`` (rows strictly later). ``chunk`` must not
    decrease along ``order`` within a key; rows with equal order values must
    share a chunk. Key columns must not be null.
    """
    agg_fn, combine = _AGG[agg]
    d = df.withColumn("_chunk", chunk).withColumn("_v", value)
    per_chunk = d.groupBy(*key, "_chunk").agg(agg_fn("_v").alias("_chunk_v"))
    if frame == "after":
        # A frame reaching to the end of the partition is recomputed per row by Spark; the same
        # rows are a running frame over the reversed order, which is computed in one pass.
        backwards = [F.desc(c) if isinstance(c, str) else c.desc() for c in order]
        chunk_frame = Window.partitionBy(*key).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
        row_frame = (Window.partitionBy(*key, "_chunk").orderBy(*backwards)
                     .rowsBetween(Window.unboundedPreceding, -1))
    else:
        chunk_frame = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        end = Window.currentRow if frame == "upto" else -1
        row_frame = Window.partitionBy(*key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    seeds = per_chunk.select(*key, "_chunk", agg_fn("_chunk_v").over(chunk_frame).alias("_seed"))
    within = d.withColumn("_within", agg_fn("_v").over(row_frame))
    joined = within.join(seeds, on=[*key, "_chunk"], how="left")
    return joined.withColumn(name, combine(F.col("_seed"), F.col("_within"))).drop(
        "_chunk", "_v", "_within", "_seed")
