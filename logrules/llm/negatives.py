"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

Anchors and candidates are packed into tiles of whole numbers. Strassen's scheme multiplies two
tiles in seven half-size products instead of eight; integer sums stay exact. Each product gives
every anchor a short heap of its best rows, and heaps of different tiles merge by keeping the best
of both. The first pass finds the positives, the second the negatives in each positive's window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrules.llm.neighbours import in_steps
from logrules.llm.words import settled

#: Candidates and anchors in one tile, and the width below which tiles are multiplied directly.
TILE_ROWS, TILE_ANCHORS, DIRECT = 4096, 512, 32


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)  # every sum is exact in a double
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, direct: int = DIRECT) -> np.ndarray:
    """The product of two int64 matrices, exact wherever it fits into 64 bits.

    Odd sides are filled up with a row or column of zeros.
    """
    rows, columns = a.shape[0], b.shape[1]
    if min(*a.shape, columns) <= direct:
        return _direct(a, b)
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    m1 = strassen(a11 + a22, b11 + b22, direct)
    m2 = strassen(a21 + a22, b11, direct)
    m3 = strassen(a11, b12 - b22, direct)
    m4 = strassen(a22, b21 - b11, direct)
    m5 = strassen(a11 + a12, b22, direct)
    m6 = strassen(a21 - a11, b11 + b12, direct)
    m7 = strassen(a12 - a22, b21 + b22, direct)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _tiles(size: int, width: int):
    """Rows ``id``, ``label``, ``v`` and any further columns, packed ``size`` at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                ids, labels, vectors, *more = batch.slice(at, size).columns
                data = np.zeros((len(ids), width), np.int64)
                lengths = vectors.value_lengths().to_numpy()
                data[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
                labels = labels.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([labels.min()]), pa.array([labels.max()]), pa.array([ids.to_numpy().tobytes()]),
                     pa.array([labels.tobytes()]), pa.array([data.tobytes()]),
                     *[pa.array([c.to_pylist()], pa.list_(c.type)) for c in more]],
                    ["low", "high", "ids", "labels", "data", *["windows" for _ in more]])
    return run


_TILE = "low long, high long, ids binary, labels binary, data binary"


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id; ``ids`` ascend."""
    if len(scores) > k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > bar)
        return np.concatenate([above, np.flatnonzero(scores == bar)[:k - len(above)]])
    return np.arange(len(scores))


def _solve(width: int, k: int, windows: bool):
    """Heaps of each anchor over one tile: of its own label, or of other labels in each of its windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, kinds = np.frombuffer(row["a_ids"], np.int64), np.frombuffer(row["a_labels"], np.int64)
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids, labels = ids[order], labels[order]
                scores = strassen(np.frombuffer(row["a_data"], np.int64).reshape(-1, width),
                                  np.frombuffer(row["data"], np.int64).reshape(-1, width)[order].T)
                found = []
                for n, (anchor, kind, line) in enumerate(zip(anchors.tolist(), kinds.tolist(), scores)):
                    if windows:
                        free = np.flatnonzero(labels != kind)
                        asked = [(w["positive_id"], w["score"], free[(line[free] >= w["least"]) & (line[free] <= w["most"])])
                                 for w in row["windows"][n]]
                    else:
                        asked = [(None, None, np.flatnonzero((labels == kind) & (ids != anchor)))]
                    for positive, score, at in asked:
                        at = at[_best(line[at], ids[at], k)]
                        found += zip([anchor] * len(at), [positive] * len(at), [score] * len(at), ids[at].tolist(), line[at].tolist())
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _merged(heaps: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, steps: int = 256, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Components are rounded down to whole ``steps``; a score is the integer inner product with the
    anchor. An anchor's positives are its ``positives`` best other rows of its label. Each of them
    gets the ``negatives`` best rows of other labels that score ``least`` to ``most`` per cent of it.
    Ties go to the smaller id; fewer rows give fewer results, and a negative positive score none.

    ``label_col`` holds whole numbers. Rows with a null id, label or vector, or a null or non-finite
    component, take no part. Shorter vectors count as filled up with zeros. Rows that share an id
    never find each other, and one of them asks.
    """
    clean = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           in_steps(F.col(vector_col), steps).cast("array<long>").alias("v"),
                           F.coalesce(is_anchor, F.lit(False)).alias("asks")) \
        .where("id is not null and label is not null and v is not null")
    width = clean.agg(F.max(F.size("v"))).first()[0] or 1
    # In order of labels, so that few tiles hold an anchor's own label, however many rows have it.
    tiles = settled(clean.select("id", "label", "v").repartitionByRange("label", F.xxhash64("id"))
                    .mapInArrow(_tiles(TILE_ROWS, width), _TILE).withColumn("part", F.spark_partition_id()))
    parts = tiles.agg(F.max("part")).first()[0] or 0
    anchors = settled(clean.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("one"))
                      .select("id", "one.label", "one.v"))

    def met(asking: DataFrame, schema: str, own_label: bool) -> DataFrame:
        """Every tile of anchors beside each tile of candidates that can hold what it asks for."""
        packed = asking.repartitionByRange("label", "id").mapInArrow(_tiles(TILE_ANCHORS, width), schema)
        names = {"low": "a_low", "high": "a_high", "ids": "a_ids", "labels": "a_labels", "data": "a_data"}
        sent = packed.withColumnsRenamed(names).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts))))
        if own_label:
            useful = (F.col("low") <= F.col("a_high")) & (F.col("a_low") <= F.col("high"))
        else:
            useful = (F.col("low") != F.col("high")) | (F.col("a_low") != F.col("a_high")) | (F.col("low") != F.col("a_low"))
        return sent.join(tiles, "part").where(useful)

    heap = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    own = _merged(met(anchors, _TILE, True).mapInArrow(_solve(width, positives, False), heap), ["anchor_id"], positives)
    window = F.struct(F.col("vec_id").alias("positive_id"), "score",
                      F.ceil(F.col("score") * least / F.lit(100)).cast("long").alias("least"),
                      F.floor(F.col("score") * most / F.lit(100)).cast("long").alias("most"))
    windows = own.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    asking = anchors.join(windows, anchors["id"] == windows["anchor_id"]).select("id", "label", "v", "windows")
    window_type = asking.schema["windows"].dataType.simpleString()
    found = met(asking, f"{_TILE}, windows array<{window_type}>", False).mapInArrow(_solve(width, negatives, True), heap)
    return _merged(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
