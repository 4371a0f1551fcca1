"""Exact top-k search by inner product as a Voronoi join.

Inner products become distances in one more dimension: with x' = (x, sqrt(M - |x|²)) and
q' = (q, 0), the nearest x' are those with the largest inner product q·x. Data vectors join the
cell of their nearest pivot and, inside it, a ring by distance. Summaries of the rings bound how
far a query's k-th neighbour can be; a ring goes only to query groups that it could serve, and
each pair of blocks is solved where it meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrules.llm.words import bounded_sample, settled

#: Cells, rings per cell, and vectors in one block of a ring or of queries.
PIVOTS, RINGS, BLOCK_ROWS = 32, 4, 2048
_FLOAT_EXACT = 2.0 ** 53


def in_steps(vector: Column, steps: int) -> Column:
    """Each component in whole ``steps``, rounded down; null for a vector with a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def _lifted(vectors: np.ndarray, bound: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(bound - (vectors * vectors).sum(axis=1), 0.0))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0.0))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    ends = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (ends == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(ends), width))
    out[np.arange(width) < ends[:, None]] = values
    return out


def top_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                   vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other rows.

    ``vectors`` holds whole numbers as doubles; ``is_query`` is a condition on its rows. Ties go to
    the smaller id. Rows with a null id, or a vector that is null or
    holds a null or non-finite value, take no part; shorter vectors count as filled up with zeros, and
    rows that share an id never find each other. Fewer than ``k`` rows give fewer ranks.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    clean = vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    width, bound = clean.agg(F.max(F.size("v")), F.max(square)).first()
    if not width:
        return clean.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    picked = bounded_sample(clean.select("id", "v"), "id", 4 * PIVOTS).orderBy(F.xxhash64("id"), "id").limit(PIVOTS)
    pivots = np.zeros((picked.count(), width))
    for row, (_, v) in zip(pivots, picked.collect()):
        row[:len(v)] = v
    pivots = np.unique(_lifted(pivots, bound), axis=0)
    reach = 2 * np.sqrt(bound) + 1e-9
    slack = 1e-6 * (1 + reach)  # covers rounding in distances

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                far = _distances(_lifted(_rows(b.column(1), width), bound), pivots)
                cell = far.argmin(axis=1)
                near = far[np.arange(len(cell)), cell]
                ring = np.minimum((near / reach * 2 * RINGS).astype(int), 2 * RINGS - 1)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array(cell * 2 * RINGS + ring), pa.array(near)], ["id", "v", "asks", "ring", "near"])

    placed = settled(clean.mapInArrow(assign, "id long, v array<double>, asks boolean, ring long, near double"))
    summary = placed.groupBy("ring").agg(F.count(F.lit(1)), F.min("near"), F.max("near")).orderBy("ring").collect()
    rings, sizes, low, high = (np.array(c) for c in zip(*summary))  # at most PIVOTS * 2 * RINGS rows
    centre = pivots[rings // (2 * RINGS)]
    blocks = {int(r): -(-int(n) // BLOCK_ROWS) for r, n in zip(rings, sizes)}

    def packed(rows: DataFrame, key: str) -> DataFrame:
        """Rows of a key and block as two binary columns."""
        def pack(table: pa.Table) -> pa.Table:
            table = table.combine_chunks()
            ids = table["id"].to_numpy()
            data = np.concatenate([_rows(c, width) for c in table["v"].chunks])
            return pa.table({key: table[key][:1], "block": table["block"][:1], "ids": pa.array([ids.tobytes()]),
                             "data": pa.array([data.astype("<f8").tobytes()])})
        return rows.select(key, "block", "id", "v").groupBy(key, "block").applyInArrow(
            pack, f"{key} long, block long, ids binary, data binary")

    counts = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("ring").cast("int"))
    data = packed(placed.withColumn("block", F.pmod(F.xxhash64("id"), counts)), "ring")
    asking = placed.where("asks").withColumn("cell", F.floor(F.col("ring") / (2 * RINGS)))
    n_queries = asking.count()
    queries = packed(asking.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, -(-n_queries // BLOCK_ROWS))))), "cell")

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries once for every ring that may hold one of its neighbours."""
        for b in batches:
            for i in range(b.num_rows):
                asked = np.frombuffer(b.column(3)[i].as_py()).reshape(-1, width)
                to_pivot = _distances(np.column_stack([asked, np.zeros(len(asked))]), centre)
                # The k-th neighbour, the query itself aside, is no farther than this.
                most = to_pivot + high
                order = most.argsort(axis=1)
                enough = (np.cumsum(sizes[order], axis=1) >= k + 1).argmax(axis=1)
                limit = np.where(sizes.sum() > k, most[np.arange(len(asked)), order[np.arange(len(asked)), enough]], np.inf)
                least = np.maximum(np.maximum(to_pivot - high, low - to_pivot), 0)
                use = np.flatnonzero((least <= limit[:, None] + slack).any(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rings[use]), pa.array([b.column(2)[i].as_py()] * len(use), pa.binary()),
                     pa.array([b.column(3)[i].as_py()] * len(use), pa.binary())], ["ring", "q_ids", "q_data"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for q_ids, q_data, ids, found in zip(*(c.to_pylist() for c in b.columns)):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                order = ids.argsort(kind="stable")  # equal scores stay in the order of their ids
                ids = ids[order]
                q, x = np.frombuffer(q_data).reshape(-1, width), np.frombuffer(found).reshape(-1, width)[order]
                if np.abs(q).max() * np.abs(x).max() * width >= _FLOAT_EXACT:
                    q, x = q.astype(np.int64), x.astype(np.int64)
                scores = q @ x.T
                for query, row in zip(q_ids, scores):
                    others = np.flatnonzero(ids != query)
                    row = row[others]
                    if len(row) > k:
                        bar = np.partition(row, len(row) - k)[len(row) - k]
                        at = np.flatnonzero(row > bar)
                        at = np.concatenate([at, np.flatnonzero(row == bar)[:k - len(at)]])
                        others, row = others[at], row[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), query)), pa.array(ids[others]), pa.array(row.astype(np.int64))],
                        ["query_id", "vec_id", "score"])

    pairs = queries.select("cell", "block", "ids", "data").mapInArrow(needed, "ring long, q_ids binary, q_data binary")
    best = pairs.join(data, "ring").select("q_ids", "q_data", "ids", "data") \
        .mapInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
