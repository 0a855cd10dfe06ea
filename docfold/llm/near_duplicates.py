"""Near-duplicate documents by a forest of sorted MinHash signatures.

Two documents are linked when their sets of word shingles share at least 80%
of what they have together.  Equal sets are one *node*, so copies never meet
each other.  A node's signature holds the least value of its set under many
hash functions; two nodes agree in each place with the probability of their
likeness.

The nodes stand in TREES sorted orders, each starting at another place of the
signature.  Nodes whose first DEPTH values agree are neighbours; where more
than REGION nodes do, only longer common prefixes count, as long as it takes.
Among neighbours the whole signatures estimate the likeness, and each node
proposes its closest ones together with a spanning forest of all that may be
linked.  Proposals are confirmed on the full sets, and confirmed links make
groups.

Estimates err, and large regions are compared in parts, so groups that belong
together may still be apart.  Wherever nodes of different groups agree in a
prefix, all their pairs that may be linked are then compared on the full sets.
Where more than REGION nodes agree, each group is first tried against the
largest one there, which joins the many variants of one text at little cost.
What is connected in the end are the groups of near-duplicates.

Defined results: texts without a word have an empty set and are linked with
nothing; a text shorter than a shingle is one shingle; rows with a null id
never name a group unless all of its rows do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.components import least_members
from docfold.llm.membership import bitmap_of, may_hold
from docfold.llm.ragged import StretchHash, flat_bytes, mixed, ranges, text_slices
from docfold.session import new_run_folder

TREES = 20
DEPTH = 4
VALUES = TREES * DEPTH
#: Neighbours compared with each other at once.
REGION = 2048
#: Closest neighbours that a node proposes in each order.
PROPOSED = 3
#: Estimates this far below the wanted likeness are still confirmed (over four standard deviations).
SLACK = 0.2
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of every text's distinct shingles, ascending; end of each text's stretch of them)."""
    column = pc.ascii_lower(pc.fill_null(column, ""))
    data, starts, ends = flat_bytes(column)
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACES[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a new text also ends a word
    edge[starts], edge[ends] = True, True
    first = np.flatnonzero(~space[1:-1] & (space[:-2] | edge[:-1]))
    last = np.flatnonzero(~space[1:-1] & (space[2:] | edge[1:])) + 1
    word = StretchHash(data).of(first, last)
    text = np.searchsorted(ends, first, side="right")
    count = np.bincount(text, minlength=len(starts))
    begin = np.cumsum(count) - count
    n = np.where(count >= words, count - words + 1, 0)
    at = np.flatnonzero(np.arange(len(word)) - begin[text] < n[text])
    run = np.zeros(len(at), np.uint64)
    for k in range(words):
        run = (run + word[at + k]) * np.uint64(0xD1342543DE82EF95 + 2 * k)
    owner = text[at]
    short = np.flatnonzero((count > 0) & (count < words))  # a text's whole sequence of words
    whole = count[short].astype(np.uint64)
    for k in range(words - 1):
        more = count[short] > k
        whole[more] = mixed(whole[more] * np.uint64(31) + word[begin[short[more]] + k])
    run, owner = np.append(run, whole), np.append(owner, short)
    run = mixed(run)
    order = np.argsort(run)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(starts) < 65536 else np.int64), kind="stable")]
    run, owner = run[order], owner[order]
    new = np.ones(len(run), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    return run[new], np.cumsum(np.bincount(owner[new], minlength=len(starts)))


def _signed(column: pa.Array, words: int) -> dict[str, pa.Array]:
    """Size, node (a hash of the set), signature and the prefix of each order, for every text."""
    shingles, ends = shingle_sets(column, words)
    size = np.diff(ends, prepend=0)
    full = np.flatnonzero(size)
    heads = (ends - size)[full]
    values = np.zeros((VALUES, len(size)), np.uint64)
    node = np.zeros(len(size), np.uint64)
    if len(full):
        node[full] = mixed(np.add.reduceat(mixed(shingles * np.uint64(0x2545F4914F6CDD1D)), heads) + size[full].astype(np.uint64))
        # Multiplying by an odd number and looking at the high bits orders the set anew each time.
        factors = mixed(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        work = np.empty_like(shingles)
        for k, factor in enumerate(factors):
            np.multiply(shingles, factor, out=work)
            values[k, full] = np.minimum.reduceat(work, heads)
    spread = mixed(values)
    prefixes = np.zeros((TREES, len(size)), np.uint64)
    for k in range(DEPTH):
        prefixes = (prefixes + spread[k::DEPTH]) * np.uint64(0xD1342543DE82EF95)
    signature = np.ascontiguousarray((spread & np.uint64(0xFF)).astype(np.uint8).T)
    offsets = pa.array(np.arange(len(size) + 1, dtype=np.int32) * TREES)
    return {
        "n_shingles": pa.array(size),
        "node": pa.array(node.view(np.int64), mask=size == 0),
        "signature": pa.FixedSizeBinaryArray.from_buffers(pa.binary(VALUES), len(size), [None, pa.py_buffer(signature)]).cast(pa.binary()),
        "prefixes": pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mixed(prefixes).T).ravel().view(np.int64))),
    }


def _regions(signatures: np.ndarray, lo: int, hi: int, depth: int, most: int) -> Iterator[tuple[int, int]]:
    """Stretches of at most ``most`` sorted neighbours with the longest common prefixes."""
    if hi - lo <= most:
        yield lo, hi
    elif depth == signatures.shape[1]:
        for a in range(lo, hi - 1, most - 1):  # agree in all places: a chain connects them
            yield a, min(a + most, hi)
    else:
        cuts = np.flatnonzero(np.diff(signatures[lo:hi, depth])) + lo + 1
        for a, b in zip([lo, *cuts.tolist()], [*cuts.tolist(), hi]):
            yield from _regions(signatures, a, b, depth + 1, most)


def _closest(signatures: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Proposed pairs of one region: each row's closest, and a forest over all pairs that may be linked."""
    n = len(signatures)
    alike = np.empty((n, n), np.int16)
    step = max(1, (1 << 23) // (n * signatures.shape[1]))
    for a in range(0, n, step):
        alike[a : a + step] = (signatures[a : a + step, None, :] == signatures[None, :, :]).sum(axis=2, dtype=np.int16)
    np.fill_diagonal(alike, -1)
    alike[alike < least * signatures.shape[1]] = -1
    if n == 2:
        return (np.array([0]), np.array([1])) if alike[0, 1] >= 0 else (np.zeros(0, int),) * 2
    best = np.argpartition(-alike, min(PROPOSED, n - 1) - 1, axis=1)[:, :PROPOSED]
    rows = np.repeat(np.arange(n), best.shape[1])
    pairs = [(rows, best.ravel())]
    group = np.arange(n)
    while True:  # each group takes its closest pair to another group, until none is left
        other = np.where(group[:, None] != group[None, :], alike, -1)
        to = other.argmax(axis=1)
        value = other[np.arange(n), to]
        order = np.lexsort((-value, group))
        heads = order[np.flatnonzero(np.diff(group[order], prepend=-1))]
        heads = heads[value[heads] >= 0]
        if not len(heads):
            break
        pairs.append((heads, to[heads]))
        for a, b in zip(heads.tolist(), to[heads].tolist()):
            x, y = sorted((group[a], group[b]))
            if x != y:
                group[group == y] = x
    a, b = (np.concatenate(x) for x in zip(*pairs))
    real = alike[a, b] >= 0
    return a[real], b[real]


def _proposal_rows(least: float, region: int):
    """Pairs (u, v) to confirm; a node whose neighbours were not all compared with it is also paired with itself."""

    def of(tree: np.ndarray, prefix: np.ndarray, node: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((np.diff(prefix) != 0) | (np.diff(tree) != 0)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(node))
        # Other tasks or batches may hold more of the first and the last region.
        apart = np.repeat(ends - starts > region, ends - starts)
        apart[: ends[0]] = apart[starts[-1] :] = True
        u, v = [node[apart]], [node[apart]]
        pairs = starts[ends - starts == 2]
        alike = (signatures[pairs] == signatures[pairs + 1]).mean(axis=1) >= least
        u.append(node[pairs[alike]])
        v.append(node[pairs[alike] + 1])
        for lo, hi in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            own, names = signatures[lo:hi], node[lo:hi]
            if hi - lo > region:
                turned = np.roll(own, -DEPTH * (int(tree[lo]) + 1), axis=1)
                order = np.lexsort(turned.T[::-1])
                own, names, turned = own[order], names[order], turned[order]
            for a, b in _regions(turned, 0, hi - lo, 0, region) if hi - lo > region else [(0, hi - lo)]:
                if b - a > 1:
                    x, y = _closest(own[a:b], least)
                    u.append(names[a + x])
                    v.append(names[a + y])
        u, v = np.concatenate(u), np.concatenate(v)
        found = np.unique(np.stack([np.minimum(u, v), np.maximum(u, v)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["u", "v"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            tree, prefix, node = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("tree", "prefix", "node"))
            data = pc.fill_null(batch.column("signature"), b"").cast(pa.large_binary())
            own = [tree, prefix, node, np.frombuffer(b"".join(data.to_pylist()), np.uint8).reshape(-1, VALUES)]
            held = own if held is None else [np.concatenate(x) for x in zip(held, own)]
            # The last region may go on in the next batch.
            cut = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            cut = int(cut[-1]) + 1 if len(cut) else 0
            if cut == 0 and len(held[0]) > 16 * region:
                cut = len(held[0]) - 1  # a very large region: this part of its order is done
            if cut:
                yield of(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield of(*held)

    return rows


def _links_between(part: pa.Table, least: float, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the groups (``root``) of one part: its ``left`` nodes against its ``right`` ones, on full sets."""
    tree = part.column("tree")[0].as_py()
    node, root, left, right, other = (part.column(k).to_numpy() for k in ("node", "root", "left", "right", "other"))
    signatures = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
    prefixes = pc.list_flatten(part.column("prefixes")).to_numpy().reshape(-1, TREES)[:, :tree]
    size = pc.list_value_length(part.column("shingles")).to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    group = np.unique(root, return_inverse=True)[1]
    shingles: np.ndarray | None = None
    u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a in np.flatnonzero(left):
        # Two nodes outside the largest group meet twice, and sets of too different sizes are never alike.
        to = np.flatnonzero(right & (group != group[a]) & ~(other & (node < node[a])))
        to = to[100 * np.minimum(size[to], size[a]) >= percent * np.maximum(size[to], size[a])]
        to = to[(signatures[to] == signatures[a]).mean(axis=1) >= least]
        to = to[~(prefixes[to] == prefixes[a]).any(axis=1)]  # those are compared in an earlier order
        if not len(to):
            continue
        if shingles is None:
            values, shingles = np.unique(pc.list_flatten(part.column("shingles")).to_numpy(), return_inverse=True)
            own = np.zeros(len(values), bool)
        own[shingles[start[a] : start[a] + size[a]]] = True
        shared = np.add.reduceat(own[shingles[ranges(start[to], size[to])]], np.cumsum(size[to]) - size[to], dtype=np.int64)
        own[shingles[start[a] : start[a] + size[a]]] = False
        to = to[100 * shared >= percent * (size[to] + size[a] - shared)]
        joined, one = np.unique(group[to], return_index=True)
        u.append(np.repeat(root[a], len(one)))
        v.append(root[to[one]])
        group[np.isin(group, joined)] = group[a]
    return np.concatenate(u), np.concatenate(v)


def _link_rows(least: float, percent: int):
    keys = ("tree", "prefix", "part")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def links() -> pa.RecordBatch:
            found = _links_between(pa.Table.from_batches(held), least, percent)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["u", "v"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in keys], axis=1)
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
            for lo, hi in zip(cuts, cuts[1:]):
                if held and tuple(key[lo]) != last:
                    yield links()
                    held.clear()
                held.append(batch.slice(lo, hi - lo))
                last = tuple(key[lo])
        if held:
            yield links()

    return rows


def _regrouped(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """``grouped`` (node, root and others) with the groups joined that ``links`` (u, v: roots) connect."""
    tops = least_members(links).toDF("of_root", "top")
    joined = grouped.join(tops, grouped.root == tops.of_root, "left")
    return joined.withColumn("root", F.coalesce("top", "root")).select(grouped.columns)


def _joined_groups(grouped: DataFrame, full: DataFrame, percent: int, region: int, folder: str) -> DataFrame:
    """(node, root) with no link left between groups, from ``grouped`` (node, root, signature, prefixes) and ``full`` sets."""
    spark, step, place, more = grouped.sparkSession, 0, ["tree", "prefix"], True
    while True:
        # Per prefix: its groups, with one node of each, and the largest of them.
        groups = grouped.select("node", "root", F.posexplode("prefixes").alias(*place)).groupBy(*place, "root")
        groups = groups.agg(F.count("*").alias("n"), F.min("node").alias("one"))
        shared = groups.groupBy(*place).agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "root", "one")).alias("main"), F.count("*").alias("groups")
        )
        shared.filter("groups > 1").write.parquet(f"{folder}/shared-{step}")
        shared = spark.read.parquet(f"{folder}/shared-{step}")
        if not more or shared.filter(F.col("n") > region).isEmpty():
            break
        tried = groups.drop("n").join(shared.filter(F.col("n") > region), place).filter("root != main.root")
        tried = tried.select(F.col("one").alias("u"), F.col("main.one").alias("v"), "root", F.col("main.root").alias("to_root"))
        tried.distinct().write.parquet(f"{folder}/tried-{step}")
        tried = spark.read.parquet(f"{folder}/tried-{step}")
        _confirmed(tried, full, percent).select(F.col("root").alias("u"), F.col("to_root").alias("v")).write.parquet(f"{folder}/joined-{step}")
        joined = spark.read.parquet(f"{folder}/joined-{step}")
        found = joined.count()
        if found:
            _regrouped(grouped, joined).write.parquet(f"{folder}/grouped-{step}")
            grouped = spark.read.parquet(f"{folder}/grouped-{step}")
        # What few of these trials join is left to the comparison of all pairs.
        more, step = 10 * found >= tried.count(), step + 1

    # Nodes outside the largest group meet all others; many of them do so in parts of about ``region`` nodes.
    parts, other_parts = (F.ceil(n / region).cast("int") for n in (F.col("n"), F.col("n") - F.col("main.n")))
    met = grouped.select("node", "root", F.posexplode("prefixes").alias(*place)).join(shared, place)
    met = met.select(
        *place, "node", "root", (F.col("root") != F.col("main.root")).alias("other"), parts.alias("parts"), other_parts.alias("other_parts")
    )
    row, column = (F.pmod(F.xxhash64("node", F.lit(k)), F.col(k)).cast("int") for k in ("other_parts", "parts"))
    met = met.withColumns({"row": row, "column": column})
    down = F.transform(F.sequence(F.lit(0), F.col("other_parts") - 1), lambda i: i * F.col("parts") + F.col("column"))
    across = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.col("row") * F.col("parts") + j)
    met = met.withColumn("part", F.explode(F.when(F.col("other"), F.array_union(down, across)).otherwise(down)))
    met = met.select(
        *place, "part", "node", "root", "other",
        (F.col("other") & (F.floor(F.col("part") / F.col("parts")) == F.col("row"))).alias("left"),
        (F.col("part") % F.col("parts") == F.col("column")).alias("right"),
    )
    met = met.join(grouped.select("node", "signature", "prefixes"), "node").join(full, "node")
    met = met.repartition(*place, "part").sortWithinPartitions(*place, "part")
    met.mapInArrow(_link_rows(percent / 100 - SLACK, percent), "u long, v long").distinct().write.parquet(f"{folder}/last")
    return _regrouped(grouped, spark.read.parquet(f"{folder}/last")).select("node", "root")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (u, v and others) whose ``full`` sets (node, shingles) are alike."""
    one, two = (full.select(F.col("node").alias(k), F.col("shingles").alias(f"{k}_set")) for k in ("u", "v"))
    shared = F.size(F.array_intersect("u_set", "v_set"))
    together = F.size("u_set") + F.size("v_set") - shared
    return pairs.join(one, "u").join(two, "v").filter(100 * shared >= percent * together).select(pairs.columns)


def near_duplicate_groups(docs: DataFrame, words: int, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept, key_a and key_b.

    ``component_id`` is the least doc_id among all documents reachable over
    links; ``kept`` marks the rows that have it.  The keys name the row's id
    and text.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "near-duplicates")
    keys = {"key_a": F.xxhash64("doc_id", "text"), "key_b": F.xxhash64("text", F.lit(1), "doc_id")}
    rows = docs.select("doc_id", "text").withColumns(keys)
    id_type = dict(docs.dtypes)["doc_id"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                made = _signed(part.column("text"), words)
                yield pa.RecordBatch.from_pydict({k: part.column(k) for k in ("doc_id", "key_a", "key_b")} | made)

    columns = f"doc_id {id_type}, key_a long, key_b long"
    rows.mapInArrow(sign, f"{columns}, n_shingles long, node long, signature binary, prefixes array<bigint>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    # One row for each distinct set, with the row whose text stands for it.
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("key_a", "key_b", "signature", "prefixes")).alias("one")
    )
    ordered = (
        nodes.select("node", "one.signature", F.posexplode("one.prefixes").alias("tree", "prefix"))
        # Each order starts at its own place of the signature.
        .withColumn("order", F.expr(f"substring(signature, tree * {DEPTH} + {DEPTH} + 1, 8)"))
        .repartitionByRange("tree", "prefix", "order")
        .sortWithinPartitions("tree", "prefix", "order")
    )
    proposals = ordered.select("tree", "prefix", "node", "signature").mapInArrow(_proposal_rows(percent / 100 - SLACK, REGION), "u long, v long")
    proposals.distinct().write.parquet(f"{folder}/proposed")
    proposed = spark.read.parquet(f"{folder}/proposed")

    ends = proposed.select(F.col("u").alias("node")).union(proposed.select("v")).distinct()
    wanted = nodes.join(ends, "node").select("node", "one.*")
    wanted.write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    bitmap = spark.sparkContext.broadcast(bitmap_of(wanted, "key_a"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bitmap.value, batch.column("key_a").to_numpy(zero_copy_only=False))))
            for part in text_slices(batch, "text"):
                shingles, ends = shingle_sets(part.column("text"), words)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("key_a"), part.column("key_b"), lists], ["key_a", "key_b", "shingles"])

    made = rows.select("key_a", "key_b", "text").mapInArrow(sets, "key_a long, key_b long, shingles array<bigint>")
    made.join(wanted.select("node", "key_a", "key_b"), ["key_a", "key_b"]).dropDuplicates(["node"]).select("node", "shingles").write.parquet(f"{folder}/sets")
    full = spark.read.parquet(f"{folder}/sets")
    _confirmed(proposed.filter("u != v"), full, percent).write.parquet(f"{folder}/links")

    roots = least_members(spark.read.parquet(f"{folder}/links"))
    grouped = wanted.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "signature", "prefixes")
    grouped.write.parquet(f"{folder}/grouped")
    roots = _joined_groups(spark.read.parquet(f"{folder}/grouped"), full, percent, REGION, folder)
    named = nodes.select("node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component"))
    named = named.join(least, "root").select("node", "component")
    component = F.coalesce("component", "doc_id")
    return signed.join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "key_a", "key_b",
    )


def without_near_duplicates(docs: DataFrame, words: int, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the least doc_id."""
    kept = near_duplicate_groups(docs, words, percent).filter("kept or doc_id is null").select("key_a", "key_b").distinct()
    keys = {"key_a": F.xxhash64("doc_id", "text"), "key_b": F.xxhash64("text", F.lit(1), "doc_id")}
    return docs.withColumns(keys).join(kept, ["key_a", "key_b"]).dropDuplicates(["key_a", "key_b"]).select(docs.columns)
