"""The next row in falling order, over the edges of ranges (rows made up for the test)."""

import pytest

from docfold.llm import fingerprints


@pytest.mark.parametrize("ids", [[], [5], [None, 7, 3], [*range(0, 400, 7), 10**6, 10**6 + 1, -4]])
def test_every_row_finds_its_next_one(spark, monkeypatch, ids):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 0.2)  # many ranges
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "id long, text string").repartition(5)
    found = fingerprints.with_next(rows, "id", "text", "next")
    assert found.columns == ["id", "text", "next"]
    falling = sorted(ids, key=lambda i: (i is None, -(i or 0)))
    assert {(r.id, r.text, r.next) for r in found.collect()} == {
        (i, f"text {i}", f"text {after}") for i, after in zip(falling, falling[1:] + falling[:1])
    }
    assert found.count() == len(ids)
