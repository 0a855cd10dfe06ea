"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Contrastive training learns most from negatives close below a positive; those
closer still are often wrongly labelled.  For each of an anchor's first
positives, ``hard_negatives`` returns the first negatives whose score lies in
a window of shares of the positive's score.

Scores are inner products of integer vectors, so order and windows are exact.
Anchors meet all rows in a grid of cells of bounded size.  A cell hands on
only what can be among the results: its best positives for each anchor, and
in a second pass its first negatives in each positive's window.  These pairs
are shuffled by anchor and sorted by (anchor, falling score, id).  A task then
reads them as a stream: a positive opens its window, a negative goes to the
open windows it fits, and nothing but the open windows is held.

Defined results: rows with a null id, a null label or no usable vector (see
``finite_vectors``) take no part; of rows with the same id, only the least by
(label, vector) does; an anchor without positives, or a window without
negatives, has no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.vectors import finite_vectors
from docfold.session import new_run_folder

#: Anchors and rows that meet in one cell, on average.
ANCHORS = 1_000
ROWS = 16_000
#: Anchors compared at once inside a cell.
AT_ONCE = 128

FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def integer_vectors(rows: DataFrame, steps: int, column: str = "embedding") -> DataFrame:
    """One row (id, label, vector) per ``vec_id``, with every component as ``floor(steps * component)``."""
    labelled = finite_vectors(rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()), column)
    vector = F.transform(F.col(column), lambda c: F.floor(c.cast("double") * steps))
    return labelled.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct("label", vector.alias("vector"))).alias("least")
    ).select("id", "least.label", "least.vector")


def first_in_each(score: np.ndarray, ids: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest wanted scores of every row, ties by smaller id.

    ``ids`` must ascend.
    """
    lowest = np.iinfo(score.dtype).min
    score = np.where(wanted, score, lowest)
    if score.shape[1] > count:
        floor = np.partition(score, -count, axis=1)[:, -count]
        wanted = wanted & (score >= floor[:, None])
    who, which = np.nonzero(wanted)
    order = np.lexsort((ids[which], -score[who, which], who))
    who, which = who[order], which[order]
    best = np.arange(len(who)) - np.searchsorted(who, who) < count
    return who[best], which[best]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors as doubles where every inner product is exact in them, else as Python integers."""
    x = np.stack(vectors)
    exact = x.shape[1] * (int(np.abs(x).max()) + 1) ** 2 < 1 << 52
    return x.astype(np.float64) if exact else x.astype(object)


def _in_cells(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(some anchors, some rows)`` for every cell of the grid of anchors and rows."""
    bands, blocks = -(-anchors.count() // ANCHORS) or 1, -(-rows.count() // ROWS) or 1
    own = lambda parts, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = anchors.select("*", own(bands, "band").alias("band"), every(blocks).alias("block"))
    right = rows.select("*", own(blocks, "block").alias("block"), every(bands).alias("band"))

    def cell(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(others):
            others = others.sort_values("id", ignore_index=True)
            ids, labels, matrix = others["id"].to_numpy(), others["label"].to_numpy(), _matrix(others["vector"])
            for a in range(0, len(some), AT_ONCE):
                part = some.iloc[a : a + AT_ONCE]
                score = (_matrix(part["vector"]) @ matrix.T).astype(np.int64)
                same = part["label"].to_numpy()[:, None] == labels
                found += compare(part, ids, score, same)
        names = [c.split()[0] for c in schema.split(", ")]
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))) if found else {c: [] for c in names})

    return left.groupBy("band", "block").cogroup(right.groupBy("band", "block")).applyInPandas(cell, schema)


def first_positives(anchors: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """(anchor, id, score) of every anchor's ``count`` best other rows of its label."""

    def compare(part: pd.DataFrame, ids: np.ndarray, score: np.ndarray, same: np.ndarray) -> list:
        own = part["id"].to_numpy()
        who, which = first_in_each(score, ids, same & (own[:, None] != ids), count)
        return [(own[who], ids[which], score[who, which])]

    pairs = _in_cells(anchors, rows, compare, "anchor long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("place", place).filter(F.col("place") <= count).drop("place")


def negatives_in_windows(anchors: DataFrame, rows: DataFrame, count: int, low: int, high: int) -> DataFrame:
    """(anchor, id, score) of each cell's first ``count`` negatives in the window of each of an anchor's ``positives``."""

    def compare(part: pd.DataFrame, ids: np.ndarray, score: np.ndarray, same: np.ndarray) -> list:
        own, found = part["id"].to_numpy(), []
        for k in range(part["positives"].map(len).max()):
            positive = np.array([p[k] if len(p) > k else -1 for p in part["positives"]])[:, None]
            inside = ~same & (100 * score >= low * positive) & (100 * score <= high * positive)
            found.append(first_in_each(score, ids, inside, count))
        pairs = np.unique(np.concatenate([np.stack(x) for x in found], axis=1), axis=1)
        return [(own[pairs[0]], ids[pairs[1]], score[pairs[0], pairs[1]])]

    return _in_cells(anchors, rows, compare, "anchor long, id long, score long")


def _open_windows(count: int, low: int, high: int):
    """Reads pairs in order (anchor, falling score, positives first, id) and emits negatives as they come."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FOUND.split(", ")]
        types = {"rank": pa.int32()}
        anchor, windows = None, []  # open windows: [positive id, its score, negatives given]
        for batch in batches:
            out = []
            for at, score, negative, other in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "negative", "id"))):
                if at != anchor:
                    anchor, windows = at, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                windows = [w for w in windows if w[2] < count and 100 * score >= low * w[1]]
                for window in windows:
                    if 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((at, window[0], window[2], other, window[1], score))
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns)], names)

    return emit


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, steps: int = 256
) -> DataFrame:
    """The first ``negatives`` for each of the first ``positives`` of every anchor.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    ``id``.  A negative's score is between ``low`` and ``high`` percent of the
    positive's.
    """
    spark, folder = rows.sparkSession, new_run_folder(rows.sparkSession, "hard-negatives")
    integer_vectors(rows, steps).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    anchors = spark.read.parquet(f"{folder}/vectors").filter(is_anchor)
    first_positives(anchors, vectors, positives).write.parquet(f"{folder}/positives")
    first = spark.read.parquet(f"{folder}/positives")
    scores = first.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    second = negatives_in_windows(anchors.join(scores, "id"), vectors, negatives, low, high)
    pairs = first.withColumn("negative", F.lit(False)).union(second.withColumn("negative", F.lit(True)))
    ordered = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(_open_windows(negatives, low, high), FOUND)
