"""Approximate nearest neighbours by learned partitions.

An index is fitted on a bounded sample: its neighbour graph is cut into parts
of equal size with few edges between them, and a small classifier learns from
a vector how its neighbours are spread over the parts.  Every vector of the
table is then put into its most probable part, and a query is compared with
all vectors of its most probable parts, so many that together they are
expected to hold PROBED of its neighbours.

Parts are searched in cells of bounded size, so neither a large part nor many
queries in it meet in one task.  A query is first compared in the cell of its
most probable part; the other cells then hand on only what can still be among
its nearest, so what is shuffled grows little with the number of parts.
Nearness is the inner product in double
precision; equal scores go to the smaller id.

Defined results: vectors that are null, zero, of another length than the
sample's first, or hold null or non-finite components take no part; a query
with fewer candidates than wanted gets them all; a table with fewer vectors
than two parts need is one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.session import new_run_folder

#: Vectors the index is fitted on, at most.
SAMPLE = 8192
#: Parts grow in number with the table: one for so many vectors, but FEWEST_PARTS at least.
ROWS_PER_PART = 1_000
FEWEST_PARTS = 16
#: Sampled vectors that a part has at least.
LEAST_IN_PART = 64
GRAPH_NEIGHBOURS = 16
HIDDEN = 128
STEPS = 250
PROBED = 0.985
#: Vectors of a cell, and queries, that meet in one task.
BLOCK = 20_000
CHUNK = 2_000


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """A part for each vector: equal sizes (within 5%), few graph edges between parts.

    Halving along the main direction gives the start; then vectors move to
    the part that most of their neighbours are in while there is room.
    """
    n = len(vectors)
    part = np.zeros(n, dtype=np.int64)

    def halve(members: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            part[members] = first
            return
        centred = vectors[members] - vectors[members].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        left = count // 2
        cut = len(members) * left // count
        order = np.argsort(along, kind="stable")
        halve(members[order[:cut]], first, left)
        halve(members[order[cut:]], first + left, count - left)

    halve(np.arange(n), 0, parts)
    room = int(np.ceil(1.05 * n / parts))
    for _ in range(20):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        to = votes.argmax(axis=1)
        gain = votes[np.arange(n), to] - votes[np.arange(n), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[to[i]] < room and rng.random() < 0.7:  # not all at once: neighbours would swap places
                size[part[i]] -= 1
                size[to[i]] += 1
                part[i] = to[i]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer: from a vector to the spread of its neighbours over the parts."""

    def __init__(self, vectors: np.ndarray, spread: np.ndarray, rng: np.random.Generator) -> None:
        self.scale = 1 / max(float(np.sqrt((vectors**2).sum(axis=1)).mean()), 1e-12)
        width, parts = vectors.shape[1], spread.shape[1]
        self.weights = [rng.normal(0, 1 / np.sqrt(width), (width, HIDDEN)) * 3, np.zeros(HIDDEN), rng.normal(0, 0.05, (HIDDEN, parts)), np.zeros(parts)]
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, STEPS + 1):
            some = rng.integers(0, len(vectors), min(len(vectors), 2048))
            x, hidden, out = self._forward(vectors[some])
            error = (out - spread[some]) / len(some)
            back = error @ self.weights[2].T * (hidden > 0)
            slopes = [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for w, a, b, slope in zip(self.weights, first, second, slopes):
                a += 0.1 * (slope - a)
                b += 0.001 * (slope**2 - b)
                w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)

    def _forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = vectors * self.scale
        hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        out = hidden @ self.weights[2] + self.weights[3]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return x, hidden, out / out.sum(axis=1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return self._forward(vectors)[2]


def fit_router(vectors: np.ndarray, parts: int, seed: int = 0) -> Router:
    """Cut the neighbour graph of sampled ``vectors`` and learn the way to its parts."""
    rng = np.random.default_rng(seed)
    near = np.empty((len(vectors), min(GRAPH_NEIGHBOURS, len(vectors) - 1)), dtype=np.int64)
    for a in range(0, len(vectors), 1024):
        score = vectors[a : a + 1024] @ vectors.T
        score[np.arange(len(score)), np.arange(a, a + len(score))] = -np.inf
        near[a : a + 1024] = np.argpartition(-score, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
    part = balanced_parts(vectors, near, parts, rng)
    spread = np.zeros((len(vectors), parts))
    np.add.at(spread, (np.repeat(np.arange(len(vectors)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    return Router(vectors, spread, rng)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) with a vector that can be compared, in double precision."""
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists(doubles, lambda x: x != 0))
    return kept.select(F.col("vec_id").cast("long"), doubles.alias("embedding"))


def nearest(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``; every usable row but the
    query's own is a candidate.
    """
    rows = usable(vectors)
    n = rows.count()
    share = min(1.0, SAMPLE / max(n, 1))
    chosen = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = rows.filter(chosen).orderBy("vec_id").limit(SAMPLE + SAMPLE // 8).toPandas()["embedding"]
    if not len(sample):
        return rows.limit(0).selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "embedding[0] AS score")
    width = len(sample[0])
    rows = rows.filter(F.size("embedding") == width)
    sample = np.stack([x for x in sample if len(x) == width])
    parts = max(1, min(max(FEWEST_PARTS, n // ROWS_PER_PART), len(sample) // LEAST_IN_PART))
    router = fit_router(sample, parts) if parts > 1 else None

    def spread(x: np.ndarray) -> np.ndarray:
        return router.probabilities(x) if router else np.ones((len(x), 1))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(part=spread(np.stack(batch["embedding"])).argmax(axis=1).astype("int32"))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                chance = spread(np.stack(batch["embedding"]))
                order = np.argsort(-chance, axis=1)
                sums = np.take_along_axis(chance, order, axis=1).cumsum(axis=1)
                probes = (sums < PROBED).sum(axis=1) + 1
                yield batch.assign(parts=[o[:p].astype("int32") for o, p in zip(order, probes)])

    placed = rows.mapInPandas(place, "vec_id long, embedding array<double>, part int")
    routed = rows.filter(is_query).dropDuplicates(["vec_id"]).mapInPandas(route, "vec_id long, embedding array<double>, parts array<int>")
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    first, count = cells_of_parts([sizes.get(p, 0) for p in range(parts)])
    first, count = (F.array(*map(F.lit, x)) for x in (first, count))
    own = F.get(first, F.col("part")) + F.pmod(F.xxhash64("vec_id"), F.get(count, F.col("part")))
    placed = placed.withColumn("cell", own.cast("int"))

    # A query's cells, that of its most probable part first.
    to_cells = F.flatten(F.transform("parts", lambda p: F.sequence(F.get(first, p), F.get(first, p) + F.get(count, p) - 1)))
    routed = routed.withColumn("cells", F.array_distinct(to_cells))
    begun = routed.select("vec_id", "embedding", "parts", F.col("cells")[0].alias("cell"), F.lit(float("-inf")).alias("floor"))
    folder = new_run_folder(rows.sparkSession, "nearest-vectors")
    search(begun, placed, k).write.parquet(folder)
    found = rows.sparkSession.read.parquet(folder)

    # What they found there bounds what the other cells hand on.
    floors = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = routed.withColumn("cell", F.explode(F.slice("cells", 2, F.size("cells")))).join(floors, "vec_id", "left")
    others = others.select("vec_id", "embedding", "parts", "cell", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    pairs = found.unionByName(search(others, placed, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def cells_of_parts(sizes: list[int]) -> tuple[list[int], list[int]]:
    """The first cell and the number of cells of each part, for cells of about BLOCK vectors.

    Small parts next to each other, which the index cut apart last, share a cell; large ones have several.
    """
    first, count, cell, filled = [], [], 0, 0
    for size in sizes:
        if filled and filled + size > BLOCK:
            cell, filled = cell + 1, 0
        first.append(cell)
        count.append(max(1, -(-size // BLOCK)))
        filled += size
        if count[-1] > 1:
            cell, filled = cell + count[-1], 0
    return first, count


def search(queries: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` vectors for each row of ``queries``, from its ``parts`` in its ``cell``, scoring ``floor`` or more.

    A cell's queries fall into chunks; each chunk meets the cell's vectors in a task of its own.
    """
    schema = "query_id long, vec_id long, score double"
    asked = [(r["cell"], -(-r["count"] // CHUNK)) for r in queries.groupBy("cell").count().collect()]  # a row per cell
    if not asked:
        return placed.sparkSession.createDataFrame([], schema)
    chunks = placed.sparkSession.createDataFrame(asked, "cell int, chunks int")
    own = F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")
    queries = queries.join(chunks, "cell").withColumn("chunk", own).drop("chunks")
    placed = placed.join(chunks, "cell").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")

    def compare(some: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        visits = some["parts"].explode()
        for part, members in candidates.groupby("part"):
            visitors = some.loc[visits.index[visits == part]]
            if len(visitors):
                found.append(closest(visitors, members, k))
        best = pd.concat(found[1:] or found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        best = best[best.groupby("query_id").cumcount() < k]
        return best[best["score"] >= best["query_id"].map(some.set_index("vec_id")["floor"])]

    same = ["cell", "chunk"]
    return queries.groupBy(same).cogroup(placed.groupBy(same)).applyInPandas(compare, schema)


def closest(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of every query, compared as whole matrices.

    Of equal vectors only the k + 1 smallest ids can be among a query's best
    (one may be the query's own), so the others are left out first.
    """
    candidates = candidates.sort_values("vec_id", ignore_index=True)
    matrix = np.stack(candidates["embedding"])
    copies = pd.Series([x.tobytes() for x in matrix + 0.0])
    rank = copies.groupby(copies).cumcount().to_numpy()
    matrix, ids = matrix[rank <= k], candidates["vec_id"].to_numpy()[rank <= k]
    out = []
    for a in range(0, len(queries), 256):
        part = queries.iloc[a : a + 256]
        asked, own = np.stack(part["embedding"]), part["vec_id"].to_numpy()
        score = asked @ matrix.T
        score[own[:, None] == ids[None, :]] = -np.inf
        most = min(k, len(ids))
        floor = -np.partition(-score, most - 1, axis=1)[:, most - 1]
        # Rounding may differ between equal vectors in a matrix product: rescore all that come close.
        who, which = np.nonzero((score >= (floor - 1e-9 * (1 + np.abs(floor)))[:, None]) & np.isfinite(score))
        exact = (asked[who] * matrix[which]).sum(axis=1)
        order = np.lexsort((ids[which], -exact, who))
        who, which, exact = who[order], which[order], exact[order]
        first = np.searchsorted(who, who, side="left")
        best = np.arange(len(who)) - first < k
        out.append(pd.DataFrame({"query_id": own[who[best]], "vec_id": ids[which[best]], "score": exact[best]}))
    return pd.concat(out)
