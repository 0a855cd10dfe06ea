"""Lines of one pattern, of which very many share a segment (lines made up for the tests)."""

import random
import time

import numpy as np

from docfold.llm import lines
from docfold.llm.ragged import StretchHash


def test_hashes_without_a_character():
    text = "abcabd é"
    data = np.frombuffer(("xy" + text).encode("utf-32-le"), "<u4")
    at = np.arange(2, len(data))
    found = StretchHash(data).without(np.full(len(at), 2), np.full(len(at), len(data)), at)
    for k in range(len(text)):
        short = np.frombuffer((text[:k] + text[k + 1 :]).encode("utf-32-le"), "<u4")
        assert found[k] == StretchHash(short).of(np.array([0]), np.array([len(short)]))[0]


def classes(rows: list[str]) -> list[int]:
    """Least index linked to each line, all pairs compared."""
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(rows):
        for j in range(i):
            if lines.within_edits(a, rows[j], 1):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [top(i) for i in range(len(rows))]


def test_large_groups_lose_the_lines_that_all_pairs_would(spark, monkeypatch):
    monkeypatch.setattr(lines, "LARGE", 20)
    draw = random.Random(4)
    rows = [f"Order number {draw.randrange(10**k)} was sent to you" for k in (3, 6) for _ in range(150)]
    rows += ["Order number was sent to you", "Order numbers was sent to you", rows[0]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert [found[i] == "" for i in range(len(rows))] == [c != i for i, c in enumerate(classes(rows))]


def test_work_grows_with_the_lines_of_a_pattern(spark):
    docs = spark.range(0, 100_000, 1, 4).selectExpr("id AS doc_id", "concat('Reference ', hex(xxhash64(id)), ' of the same long pattern') AS text")
    start = time.monotonic()
    assert lines.without_repeated_lines(docs).filter("text = ''").count() == 0
    assert time.monotonic() - start < 240
