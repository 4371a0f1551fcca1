"""Mix sources to target weights by dependent rounding.

A source that should contribute 1.3 times its words takes every document once and three
tenths of them twice. Which documents go twice is settled by pivotal rounding: two open
documents trade word mass at random until one of them is decided, and the other goes on to
the next pair. Each trade keeps the sum of words and, on average, each document's share, so
a source misses its target by less than one document.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrules.llm.words import settled, word_count

#: Documents settled together in one task, and open documents combined per step above that.
BUCKET_ROWS = 4096
BROADCAST_SOURCES = 100_000


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   ceiling: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``totals`` has one row per source with its ``source_size``. Sources in code-point order,
    null last, get ``weights`` in turn and share ``share`` times all words. A target stops at
    ``ceiling`` times its source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = totals.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"))
    # Filled in ascending order of ceiling per weight, the level (words per unit of weight) rises
    # while sources are full and falls after that, so the final level is the largest one.
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(ceiling))
    before = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before(cap)) \
        / (F.sum("weight").over(everything) - before(F.col("weight")))
    return ranked.withColumn("level", level).select(
        "source", "source_size",
        F.least(cap, F.col("weight") * F.max("level").over(everything)).cast("double").alias("target"))


def _trade(size: list[int], part: list[float], draw: Callable[[], float], last: bool) -> list[float]:
    """Round ``part`` to 0 or 1 pair by pair; one may stay open unless ``last``."""
    part, held = list(part), -1
    for j, p in enumerate(part):
        if not 0 < p < 1:
            continue
        if size[j] == 0:
            part[j] = float(draw() < p)
        elif held < 0:
            held = j
        else:
            a, m, n = part[held], size[held], size[j]
            up, down = min((1 - a) * m, p * n), min(a * m, (1 - p) * n)
            if draw() * (up + down) < down:  # mass goes to the held document
                held_done, other_done, end, moved = (1 - a) * m <= up, p * n <= up, 1.0, up
            else:
                held_done, other_done, end, moved = a * m <= down, (1 - p) * n <= down, 0.0, -down
            part[held] = end if held_done else a + moved / m
            part[j] = 1 - end if other_done else p - moved / n
            if held_done:
                held = -1 if other_done else j
    if last and held >= 0:
        part[held] = float(draw() < part[held])
    return part


def _round_bucket(seed: int, last: bool):
    """Settle one bucket. The last document of a source is rounded alone."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("key", "ascending")])
        size, part = rows["size"].to_pylist(), rows["part"].to_pylist()
        draw = random.Random(f"{seed} {rows['bucket'][0]} {len(part)} {rows['key'][0]}").random
        return rows.set_column(rows.column_names.index("part"), "part", pa.array(_trade(size, part, draw, last), pa.float64()))
    return run


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``key`` (hash of id, source and text), ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``, one row per row of ``docs``. Reruns agree,
    however the rows are partitioned.

    Null and empty texts have size 0 and may be taken or not; a null source is a source of its
    own; equal rows are rounded one by one; an empty table gives an empty result. Other columns
    are not read.
    """
    sized = settled(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(id_col, source_col, text_col).alias("key"),
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    totals = settled(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("buckets")))
    sources, buckets = totals.agg(F.count(F.lit(1)), F.coalesce(F.max("buckets"), F.lit(0))).first()
    targets = source_targets(totals, weights, share, ceiling).join(
        totals.select(F.col("source").alias("name"), "buckets"), F.col("source").eqNullSafe(F.col("name"))) \
        .drop("source")
    if sources <= BROADCAST_SOURCES:  # then a source with many documents needn't meet in one task
        targets = F.broadcast(targets)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        *sized.columns, "source_size", "target", F.floor(ratio).cast("int").alias("whole"),
        (ratio - F.floor(ratio)).alias("part"),
        F.pmod(F.xxhash64("key", F.lit(seed)), F.col("buckets")).alias("bucket"))
    undecided = (F.col("part") > 0) & (F.col("part") < 1)
    done = []
    while True:  # each step leaves at most one open document per bucket, for the next step to combine
        rows = settled(rows.groupBy("source", "bucket").applyInArrow(
            _round_bucket(seed, buckets <= 1), rows.schema))
        done.append(rows.where(~undecided))
        if buckets <= 1:
            break
        rows = rows.where(undecided).withColumn("bucket", F.floor(F.col("bucket") / BUCKET_ROWS))
        buckets = math.ceil(buckets / BUCKET_ROWS)
    return reduce(DataFrame.unionAll, done).select(
        *sized.columns, "source_size", "target", (F.col("whole") + F.col("part").cast("int")).alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: some left out, some twice. Equal rows share their copies."""
    names = docs.columns
    keyed = docs.select(F.xxhash64("doc_id", "source", "text").alias("key"), F.struct(*names).alias("row"))
    copies = mix(docs, **options).groupBy("key").agg(F.sum("copies").cast("int").alias("copies")) \
        .where("copies > 0")
    return keyed.dropDuplicates(["key"]).join(copies, "key") \
        .select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
