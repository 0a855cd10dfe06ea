"""Whitening against plain arithmetic on whole matrices (vectors made up for the tests)."""

import numpy as np

from docfold.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, deviation string"


def table(spark, vectors):
    rows = [(i, None if v is None else [float(c) for c in v], "n", "d") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_cross_products_are_exact():
    draw = np.random.default_rng(1)
    for spread in (1, 50, 5_000, 1 << 40):
        x = draw.integers(-spread, spread, (201, 5))
        assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_rows_equal_a_plain_version(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) * 0.1 + 0.3).astype(np.float32)
    vectors[50:150] = vectors[50]  # repeated rows
    odd = [None, [], [0.5] * 3, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11]
    found = whitening.whitened_components(table(spark, [*vectors, *odd]), 4).collect()
    assert len(found) == 400 * 4

    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 400)
    for r in found:
        k, own = 12 - r.component, x[r.vec_id].astype(object)
        assert r.n == 400
        assert r.deviation == sum((400 * own - x.astype(object).sum(axis=0)) ** 2)
        assert abs(abs(r.whitened) - abs(centred[r.vec_id] @ directions[:, k] / np.sqrt(values[k]))) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-12
        assert r.identity_error < 1e-9


def test_vectors_that_do_not_vary_have_no_component(spark):
    assert whitening.whitened_components(table(spark, [[0.1, 0.2]] * 5)).count() == 0
    assert whitening.whitened_components(table(spark, [None])).count() == 0
    two = whitening.whitened_components(table(spark, [[0.0, 0.0], [0.5, 0.0]])).collect()
    assert sorted((r.component, round(r.whitened, 9)) for r in two) == [(1, -1.0), (1, 1.0)]
