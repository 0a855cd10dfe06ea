"""Hard negatives against a plain loop over all pairs (vectors made up for the tests)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docfold.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, embedding array<float>, id string, band string, positive_id string"


def plain(rows, wanted, positives=5, negatives=3):
    """Every pair compared, one anchor after another."""
    x = {i: (label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, label, v in rows}
    out = []
    for a in filter(wanted, x):
        score = {i: int(v @ x[a][1]) for i, (_, v) in x.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if x[i][0] == x[a][0]][:positives]:
            fits = [i for i in order if x[i][0] != x[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.fixture(params=[(1_000, 16_000), (7, 40)])
def cells(request, monkeypatch):
    monkeypatch.setattr(hard, "ANCHORS", request.param[0])
    monkeypatch.setattr(hard, "ROWS", request.param[1])


def test_equal_to_all_pairs(spark, cells):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 8))
    rows = [(i, int(draw.integers(0, 3)), (centres[i % 4] * 0.2 + draw.normal(size=8) * 0.1).round(2).tolist()) for i in range(240)]
    rows += [(300 + i, i % 3, rows[5][2]) for i in range(60)]  # copies: ties in every order
    rows += [(400, 1, [0.0] * 8), (410, 7, rows[0][2])]  # scores of 0; a label of its own
    odd = [(500, None, rows[0][2]), (510, 1, None), (520, 1, [float("nan")] * 8), (530, 1, [0.5]), (None, 1, rows[0][2]), rows[0]]
    table = spark.createDataFrame([(*r, "i", "b", "p") for r in rows + odd], SCHEMA).repartition(3)
    found = hard.hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain(rows, lambda i: i % 10 == 0)


def test_empty_table_has_no_negatives(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0
