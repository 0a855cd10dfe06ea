"""Removing passages that occur more than once in a corpus.

A byte goes when it is covered by a string of ``length`` bytes (400) that also
starts at another place, in the same text or another.  Texts are compared as
UTF-8, strings never cross texts, and all are judged on the input.

Strings of one content have to meet before they can be compared.  Each string
has an *anchor*: the place of the smallest hash among its runs of ANCHOR
bytes, which depends on its content alone.  Only anchors whose bytes occur
more than once matter; the text around each of them, reaching over all strings
that it anchors, is a *segment*, and segments are grouped by their anchor.

Within a group the segments are a collection of texts that is indexed column
by column, as external constructions of a collection's Burrows-Wheeler
transform do: every round inserts one symbol of each segment and updates the
order of the segments by what they have shown so far, with the length that
neighbours have in common.  A string is repeated when neighbours share
``length`` symbols.  As segments are aligned at their anchors and short, a
round touches each segment once, and the rounds do not grow with the texts.

Groups too large for one task are cut finer: each of their strings becomes a
segment with its own content as its group.  Equal segments of one slice of
text travel once, with the list of their places.

Defined results: a null text is empty; texts shorter than ``length`` lose
nothing; repeated rows count as places of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.ragged import StretchHash, flat_bytes, mixed, ranges, text_slices
from docfold.session import new_run_folder

LENGTH = 400
#: Bytes of an anchor (a power of two).
ANCHOR = 64
#: Segments that are indexed together; larger groups are cut finer.
GROUP_LIMIT = 20_000
TOGETHER = 8_000
#: Parts in which the rows of one anchor are dealt out.
SHARES = 64
#: Stands for "no text here"; UTF-8 never has this byte.
NOTHING = 0xFF

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_KEYS = ["key_a", "key_b"]
_PLACE = pa.struct([("key_a", pa.int64()), ("key_b", pa.int64()), ("start", pa.int64())])
_SEGMENT = pa.schema([
    ("grp", pa.int64()), ("digest_a", pa.int64()), ("digest_b", pa.int64()), ("offset", pa.int32()),
    ("content", pa.binary()), ("places", pa.list_(_PLACE)),
])
_SEGMENT_SQL = (
    "grp long, digest_a long, digest_b long, offset int, content binary, "
    "places array<struct<key_a: bigint, key_b: bigint, start: bigint>>"
)


def find_anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(hash of the anchor's bytes, anchor, first string, last string) for all strings of ``length`` bytes."""
    span = length - ANCHOR + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    run, base, k = data.astype(np.uint64) + np.uint64(1), _BASES[0], 1
    while k < ANCHOR:
        m = len(run) - k
        run, base, k = run[:m] * np.uint64(base) + run[k:], base * base % (1 << 64), 2 * k
    run = mixed(run)
    # The first 32 bits of a hash, then the first place: the same choice wherever a string stands.
    lowest = run >> np.uint64(32) << np.uint64(32) | np.arange(len(run), dtype=np.uint64)
    k = 1
    while 2 * k <= span:
        lowest, k = np.minimum(lowest[:-k], lowest[k:]), 2 * k
    n = len(data) - length + 1
    at = (np.minimum(lowest[:n], lowest[span - k : span - k + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = ends - starts >= length
    first = ranges(starts[whole], (ends - starts)[whole] - length + 1)
    at = at[first]
    cuts = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(first, prepend=-2) != 1))
    last = first[np.append(cuts[1:], len(first)) - 1] if len(cuts) else cuts
    return run[at[cuts]].view(np.int64), at[cuts], first[cuts], last


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, starts, ends = flat_bytes(part.column("text"))
                value, at, first, last = find_anchors(data, starts, ends, length)
                text = np.searchsorted(starts, at, side="right") - 1
                keys = [part.column(k).take(pa.array(text)) for k in _KEYS]
                numbers = [pa.array((x - starts[text]).astype(np.int32)) for x in (at, first, last)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(value), *numbers], [*_KEYS, "anchor", "at", "first", "last"])

    return rows


def _segment_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, starts, _ = flat_bytes(part.column("text"))
                lists = part.column("anchors")
                counts = np.diff(lists.offsets.to_numpy())
                found = lists.flatten()
                text = np.repeat(np.arange(len(counts)), counts)
                group, at, first, last, large = (found.field(i).to_numpy(zero_copy_only=False) for i in range(5))
                at, first, last = (x + starts[text] for x in (at, first, last))
                # Strings of large groups travel alone.
                size = np.where(large, last - first + 1, 1)
                alone = np.repeat(large, size)
                first = ranges(first, size)
                last = np.where(alone, first, np.repeat(last, size))
                group, text, at = (np.repeat(x, size) for x in (group, text, at))
                one, two = (StretchHash(data, base).of(first, last + length).view(np.int64) for base in _BASES)
                at = np.where(alone, first, at)
                group = np.where(alone, one, group)
                order = np.lexsort((two, one, at - first, group))
                keys = np.stack([group, one, two, at - first])[:, order]
                heads = np.flatnonzero((np.diff(keys, axis=1, prepend=keys[:, :1] - 1) != 0).any(axis=0)) if len(order) else order
                kept = order[heads]
                sizes = np.where(alone[kept], 0, last[kept] - first[kept] + length)  # one string: its digest is enough
                content = data[ranges(first[kept], sizes)]
                place = pa.StructArray.from_arrays(
                    [*(part.column(k).take(pa.array(text[order])) for k in _KEYS), pa.array((first - starts[text])[order])],
                    fields=list(_PLACE),
                )
                out = [
                    pa.array(group[kept]), pa.array(one[kept]), pa.array(two[kept]), pa.array((at - first)[kept].astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(content)]),
                    pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)).astype(np.int32)), place),
                ]
                table = pa.RecordBatch.from_arrays(out, schema=_SEGMENT)
                for k in range(0, len(kept), TOGETHER):
                    yield table.slice(k, TOGETHER)

    return rows


def repeated_strings(groups: np.ndarray, offsets: np.ndarray, content: list[bytes], length: int) -> np.ndarray:
    """Which strings of each segment occur in another segment of its group.

    ``groups`` is ascending; ``offsets`` are the anchors' places in the
    segments.  Returns a row per segment with a flag for each string, counted
    from ``length - ANCHOR`` before the anchor.

    ``order`` lists the segments by their symbols up to the current column,
    the last one first, within their group; ``since[k]`` is the first column
    from which the segments at k - 1 and k agree up to here.
    """
    n, left = len(groups), length - ANCHOR
    symbols = np.full((left + length, n), NOTHING, np.uint8)
    for k, (offset, text) in enumerate(zip(offsets, content)):
        symbols[left - offset : left - offset + len(text), k] = np.frombuffer(text, np.uint8)
    flags = np.zeros((left + 1, n), dtype=bool)
    never = np.int32(left + length + 1)
    number = np.cumsum(np.diff(groups, prepend=groups[:1]) != 0)
    order, since = np.arange(n), np.zeros(n, np.int32)
    head = np.diff(number, prepend=-1) != 0
    since[head] = never
    for column in range(left + length):
        shown = symbols[column][order]
        differ = (shown[1:] != shown[:-1]) & ~head[1:]
        if differ.any():
            touched = np.zeros(number[-1] + 1, dtype=bool)
            touched[number[1:][differ]] = True
            at = np.flatnonzero(touched[number])
            key = number[at] * 256 + shown[at]
            sort = np.argsort(key, kind="stable")
            key, old = key[sort], since[at]
            fresh = np.full(len(at), column + 1, np.int32)
            same = np.flatnonzero(key[1:] == key[:-1])
            if len(same):
                pairs = np.stack([sort[same] + 1, sort[same + 1] + 1], axis=1).ravel()
                fresh[same + 1] = np.maximum.reduceat(np.append(old, 0), pairs)[::2]
            order[at] = order[at][sort]
            since[at] = fresh
            since[head] = never
        start = column + 1 - length
        if start >= 0:
            alike = np.flatnonzero(since <= start)
            flags[start, order[alike]] = True
            flags[start, order[alike - 1]] = True
    return flags.T


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of each text with overlapping ones joined."""
    if not len(text):
        return text, start, end
    order = np.lexsort((start, text))
    text, start, end = text[order], start[order], end[order]
    wide = int(end.max()) + 1
    reach = np.maximum.accumulate(text * wide + end)  # texts are apart by more than any span's end
    heads = np.flatnonzero(np.append(True, text[1:] * wide + start[1:] > reach[:-1]))
    return text[heads], start[heads], reach[np.append(heads[1:], len(text)) - 1] - text[heads] * wide


def _spans_of(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated spans within whole groups of segments."""
    keys = np.stack([rows[k].to_numpy().astype(np.int64) for k in ("grp", "digest_a", "digest_b", "offset")])
    new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    heads, segment = np.flatnonzero(new), np.cumsum(new) - 1
    places = rows["places"].combine_chunks()
    counts = np.diff(places.offsets.to_numpy())
    several = np.bincount(segment, weights=counts) > 1
    group, offset = keys[0, heads], keys[3, heads]
    content = rows["content"].take(pa.array(heads)).to_pylist()
    sizes = np.fromiter(map(len, content), np.int64, len(content))
    alone, strings = sizes == 0, np.maximum(sizes - length, 0)  # strings after a segment's first
    first = length - ANCHOR - offset
    first[alone] = 0
    flags = np.zeros((len(heads), length - ANCHOR + 1), dtype=bool)
    number = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
    at = np.flatnonzero((np.bincount(number) > 1)[number] & ~alone)
    if len(at):
        flags[at] = repeated_strings(group[at], offset[at], [content[i] for i in at], length)
    column = np.arange(flags.shape[1])
    flags = (flags | several[:, None]) & (column >= first[:, None]) & (column <= (first + strings)[:, None])
    edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (who, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    # Every span of a segment holds at all of the segment's places.
    of_place = np.repeat(segment, counts)
    spans = np.bincount(who, minlength=len(heads))
    index = ranges((np.cumsum(spans) - spans)[of_place], spans[of_place])
    where = np.repeat(np.arange(len(of_place)), spans[of_place])
    flat = places.flatten()
    one, two, start = (flat.field(i).to_numpy(zero_copy_only=False)[where] for i in range(3))
    shift = first[who[index]]
    names, text = np.unique(np.stack([one, two]), axis=1, return_inverse=True)
    text, low, high = _merged(text.ravel(), start + begin[index] - shift, start + end[index] - shift - 1 + length)
    columns = [pa.array(x) for x in (names[0][text], names[1][text], low, high)]
    return pa.RecordBatch.from_arrays(columns, [*_KEYS, "start", "end"])


def _span_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            own = pa.Table.from_batches([batch])
            held = own if held is None else pa.concat_tables([held, own])
            if held.num_rows >= TOGETHER:
                group = held["grp"].to_numpy()
                other = np.flatnonzero(group != group[-1])
                if len(other):
                    yield _spans_of(held.slice(0, other[-1] + 1), length)
                    held = held.slice(other[-1] + 1)
        if held is not None and held.num_rows:
            yield _spans_of(held, length)

    return rows


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a 128-bit key made of each row's id and text."""
    return docs.withColumns({"key_a": F.xxhash64("doc_id", "text"), "key_b": F.xxhash64("text", F.lit(1), "doc_id")})


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per keyed row of ``docs`` with repeated passages: key_a, key_b and spans (start, end), unmerged."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "passages")
    docs.select(*_KEYS, "text").mapInArrow(
        _anchor_rows(length), "key_a long, key_b long, anchor long, at int, first int, last int"
    ).write.parquet(folder)
    anchors = spark.read.parquet(folder)
    # An anchor's rows are counted and joined in SHARES parts: one anchor may hold much of a corpus.
    anchors = anchors.withColumn("share", F.pmod("key_a", F.lit(SHARES)).cast("int"))
    parts = anchors.groupBy("anchor", "share").agg(F.count("*").alias("n"))
    counts = parts.select("anchor", "share", F.sum("n").over(Window.partitionBy("anchor")).alias("count")).filter("count > 1")
    known = anchors.join(counts, ["anchor", "share"]).groupBy(*_KEYS).agg(
        F.collect_set(F.struct("anchor", "at", "first", "last", (F.col("count") > GROUP_LIMIT).alias("large"))).alias("anchors")
    )
    # All of ``docs`` goes along, so that joining the spans to it can use the same shuffle again.
    segments = docs.join(known, _KEYS).mapInArrow(_segment_rows(length), _SEGMENT_SQL)
    grouped = segments.repartition("grp").sortWithinPartitions("grp", "digest_a", "digest_b", "offset")
    spans = grouped.mapInArrow(_span_rows(length), "key_a long, key_b long, start long, end long")
    return spans.groupBy(*_KEYS).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes."""
    rows = keyed(docs.select("doc_id", "text"))
    found = rows.join(repeated_spans(rows, length), _KEYS, "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                out = []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    data, merged = (text or "").encode(), []
                    for start, end in sorted((x["start"], x["end"]) for x in spans or []):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(end, merged[-1][1])
                        else:
                            merged.append([start, end])
                    edges = [0, *(x for span in merged for x in span), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append((len(data), len(data) - len(kept), len(merged), kept))
                names = ["n_bytes", "n_removed", "n_spans"]
                numbers = [pa.array([x[i] for x in out], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *numbers, pa.array([x[3] for x in out], pa.binary())], ["doc_id", *names, "kept"]
                )

    kind = dict(docs.dtypes)["doc_id"]
    return found.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
