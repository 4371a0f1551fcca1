"""Spread rows over shards as one uniform shuffle with exact shard sizes.

How many rows each partition sends to each shard is drawn first, as a matrix whose rows add
up to the partitions' counts and whose columns add up to the shards' sizes (a multivariate
hypergeometric draw). Each partition then deals its rows out in random order, and each shard
orders what it received at random again. Every assignment of rows to slots is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrules.llm.words import settled

#: Rows ordered together inside a shard; a shard of any size is a sequence of such cells.
CELL_ROWS = 10_000


def draw_share(rng: np.random.Generator, good: int, rest: int, drawn: int) -> int:
    """How many of ``drawn`` rows come from the ``good`` ones: an exact hypergeometric draw for any size."""
    total = good + rest
    if total < 1_000_000_000:
        return int(rng.hypergeometric(good, rest, drawn)) if drawn else 0
    # Two binomials of equal rate, given that they add up to ``drawn``, have the same law.
    while True:
        a, b = rng.binomial(good, drawn / total, 4096), rng.binomial(rest, drawn / total, 4096)
        if len(hit := np.flatnonzero(a + b == drawn)):
            return int(a[hit[0]])


def communication_matrix(sends: list[int], capacities: list[int], seed: int) -> np.ndarray:
    """Rows each sender passes to each shard; both margins are met exactly."""
    rng, left = np.random.default_rng(seed), list(capacities)
    matrix = np.zeros((len(sends), len(left)), dtype=np.int64)
    for i, n in enumerate(sends):
        rest = sum(left)
        for k, room in enumerate(left):
            rest -= room
            matrix[i, k] = took = draw_share(rng, room, rest, n)
            n -= took
            left[k] -= took
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = 8, seed: int = 29) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Values play no part, so nulls, repeated rows and hot
    keys need no care; fewer rows than shards leave some shards empty. Columns of ``df`` named
    ``shard`` or ``slot`` are replaced. The driver holds one row of ``shards`` counts per partition.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    dealt = settled(df.select(F.struct(*names).alias("row"), F.spark_partition_id().alias("sender")))
    counts = sorted((r.sender, r["count"]) for r in dealt.groupBy("sender").count().collect())
    total = sum(n for _, n in counts)
    capacities = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([n for _, n in counts], capacities, seed)
    sends = {sender: matrix[i] for i, (sender, _) in enumerate(counts)}
    cells = max(1, -(-capacities[0] // CELL_ROWS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, at = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if target is None:
                sender = batch.column(1)[0].as_py()
                rng = np.random.default_rng([seed, sender])
                target = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), sends[sender]))
            part, at = target[at:at + batch.num_rows], at + batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(part), pa.array(rng.integers(0, cells, len(part))),
                 pa.array(rng.random(len(part)))], ["row", "shard", "cell", "place"])

    row = dealt.schema["row"].dataType.simpleString()
    placed = settled(dealt.mapInArrow(deal, f"row {row}, shard int, cell bigint, place double"))
    sizes = placed.groupBy("shard", "cell").count()
    starts = sizes.select("shard", "cell", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("place"))
    return placed.withColumn("rank", rank).join(starts, ["shard", "cell"]).select(
        "row.*", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
