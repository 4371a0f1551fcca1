"""Hard negatives against a search through all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from logrules.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(1)
    for _ in range(30):
        a = rng.integers(-1000, 1000, rng.integers(1, 40, 2))
        b = rng.integers(-2 ** 45, 2 ** 45, (a.shape[1], rng.integers(1, 40)))
        assert (negatives.strassen(a, b, direct=3) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_ROWS", 16)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 3)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=3) + 1, 1)], 0 if i % 3 else int(i % 4), "x") for i in range(90)]
    rows += [(90, rows[10][1], 0, "x"), (100, None, 0, "x"), (110, [1.0, math.nan, 1.0], 0, "x"), (120, [1.0, None, 1.0], 1, "x"),
             (130, [math.inf, 1.0, 1.0], 1, "x"), (140, [1.0, 1.0, 1.0], None, "x"), (150, [1.0, 2.0], 2, "x"), (None, [1.0] * 3, 1, "x")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, steps=16, positives=3, negatives=4)

    clean = [(i, np.array([math.floor(16 * np.float32(x)) for x in v] + [0] * (3 - len(v))), k) for i, v, k, _ in rows
             if i is not None and k is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for anchor, v, kind in clean:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ w), i, k) for i, w, k in clean if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == kind][:3]:
            within = [s for s in scored if s[2] != kind and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            expected += [(anchor, i, n, s[1], -positive, -s[0]) for n, s in enumerate(within[:4], 1)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_vectors_give_no_negatives(spark):
    nothing = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    assert negatives.hard_negatives(nothing, F.lit(True)).count() == 0
    assert negatives.hard_negatives(nothing.where("false"), F.lit(True)).count() == 0
