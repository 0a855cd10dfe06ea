"""Nearest vectors from several cells (random vectors made for the test)."""

import numpy as np
from pyspark.sql import functions as F

from docfold.llm import neighbours


def test_small_parts_share_cells_and_large_parts_have_several(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 10)
    assert neighbours.cells_of_parts([4, 6, 1, 25, 0, 3]) == ([0, 0, 1, 2, 5, 5], [1, 1, 1, 3, 1, 1])


def test_cells_together_find_what_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 150)
    monkeypatch.setattr(neighbours, "CHUNK", 7)
    monkeypatch.setattr(neighbours, "PROBED", 1.1)  # every part, so that the result is exact
    x = np.random.default_rng(5).integers(-3, 4, (1200, 6)).astype(float)  # many equal scores and equal vectors
    x[0] = 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5).collect()
    kept = [i for i in range(len(x)) if x[i].any()]
    expected = set()
    for q in (i for i in kept if i % 20 == 0):
        best = sorted((-float(x[q] @ x[i]), i) for i in kept if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
