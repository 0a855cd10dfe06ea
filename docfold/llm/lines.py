"""Removing lines that repeat, exactly or within a few edits, across a corpus.

Lines within ``edits`` single-character edits of each other are linked, and
linked lines are one class.  The first occurrence of a class (least doc_id,
then place) stays and all others go.

Links come from a segment-partition join.  A line is cut into ``edits + 1``
segments; ``edits`` changes leave one of them whole, so a similar line of a
given length has that segment at one of a few places, which the lengths
narrow down further.  Lines meet at the hash of a segment with the line's
length and the segment's number.  Distinct lines that meet are compared by a
bit-parallel edit distance inside a band of ``edits`` diagonals on either
side, and not at all when other links connect them already.

Lines are compared without the white space around them.  Lines under SHORTEST
characters are too little to tell repetition from chance: they go only as
exact repeats, and only where the nearest longer lines on both sides go too.
When no visible line is left, blank ones go as well.

Defined results: null texts stay null; a text whose lines all go becomes
empty; repeated rows are documents of their own with the same id, of which
the first in the order of their keys keeps its lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.components import least_members
from docfold.llm.membership import bitmap_of, may_hold
from docfold.llm.ragged import StretchHash, mixed, ranges, text_slices, texts, whole_groups
from docfold.session import new_run_folder

EDITS = 1
SHORTEST = 20
#: Meeting lines up to this number form pairs; more are compared as one bucket.
FEW = 8
#: Distinct lines that are compared within one task, at most (for one edit).
LARGE = 256
#: Characters whose lines are sent out for every character at once.
SLICE_LETTERS = 1 << 19
#: Stands for the bucket of lines that are not compared in one.
NO_BUCKET = 0
SPACES = " \t\n\v\f\r\xa0"
_KEYS = ["row_a", "row_b"]


def cut_lines(column: pa.Array, shortest: int = SHORTEST) -> tuple[np.ndarray, ...]:
    """(characters, start, end, text, number in its text) of every line long enough, without white space around it."""
    column = texts(column).to_pylist()
    data = np.frombuffer("\n".join(column).encode("utf-32-le"), "<u4")
    breaks = np.append(np.flatnonzero(data == 10), len(data))
    start, end = np.append(0, breaks[:-1] + 1), breaks
    per_text = np.fromiter((x.count("\n") + 1 for x in column), np.int64, len(column))
    text = np.repeat(np.arange(len(column)), per_text)
    number = ranges(np.zeros(len(column), np.int64), per_text)
    solid = np.flatnonzero(~((data == 32) | ((data >= 9) & (data <= 13)) | (data == 0xA0)))
    lo, hi = np.searchsorted(solid, start), np.searchsorted(solid, end)
    start = np.append(solid, 0)[lo]
    end = np.where(hi > lo, np.append(solid, 0)[hi - 1] + 1, start)
    long = end - start >= shortest
    return data, start[long], end[long], text[long], number[long]


def meeting_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, line) for each line's own segments and for all places where a line may have another's segment."""
    hashes, length, parts = StretchHash(data), end - start, edits + 1
    keys, lines = [], []
    for less in range(edits + 1):  # the other line is this much shorter
        other = length - less
        for part in range(parts):
            size = other // parts + (part >= parts - other % parts)
            place = part * (other // parts) + np.maximum(0, part - (parts - other % parts))
            low = max(-part, less - (edits - part))
            high = min(part, less + (edits - part))
            for shift in range(low, high + 1):
                at = place + shift
                fits = np.flatnonzero((at >= 0) & (at + size <= length) & (size > 0))
                value = hashes.of(start[fits] + at[fits], start[fits] + at[fits] + size[fits])
                key = mixed(value + (other[fits] * parts + part).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
                keys.append(key)
                lines.append(fits)
    return np.concatenate(keys), np.concatenate(lines)


def lines_to_drop(lines: list[str], repeated: set[int]) -> set[int]:
    """Which ``repeated`` lines go: long ones, and short ones between long ones that go; all if nothing visible is left."""
    sizes = [len(x.strip(SPACES)) for x in lines]
    long = [k for k, size in enumerate(sizes) if size >= SHORTEST]
    out = {k for k in long if k in repeated}
    if not out:
        return out
    for a, b in zip([None, *long], [*long, None]):
        if (a is None or a in out) and (b is None or b in out):
            out |= repeated.intersection(range(0 if a is None else a + 1, len(lines) if b is None else b))
    return set(range(len(lines))) if all(k in out or not size for k, size in enumerate(sizes)) else out


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` single-character changes, insertions or deletions turn ``a`` into ``b``.

    ``reached[d]`` has a bit for each diagonal of the band: set when the part
    of ``a`` up to it turns into the part of ``b`` read so far with d edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = _common(a, b)
    a, b = a[same:][::-1], b[same:][::-1]
    same = _common(a, b)
    a, b = a[same:], b[same:]
    if max(len(a), len(b)) <= edits:
        return True
    places: dict[str, int] = {}
    for j, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << j
    band = (1 << (2 * edits + 1)) - 1
    reached = [((1 << (d + 1)) - 1) << edits & band for d in range(edits + 1)]
    for i, char in enumerate(b):
        match = places.get(char, 0) << edits >> i & band
        before, reached = reached, [reached[0] & match]
        for d in range(1, edits + 1):
            reached.append((before[d] & match | before[d - 1] | before[d - 1] >> 1 | reached[d - 1] << 1) & band)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + edits) & 1)


def _meetings(large: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(bucket, line) of distinct lines that meet; equal sets of lines share a bucket, those over ``large`` have none."""

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, line in whole_groups(batches, 1):  # ``line`` ascends within a key
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
            key, line = key[new], line[new]
            heads = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            sizes = np.diff(np.append(heads, len(key)))
            buckets, lines = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for size in range(2, FEW + 1):
                at = heads[sizes == size]
                for i in range(size):
                    for j in range(i + 1, size):
                        pair = mixed(line[at + i].view(np.uint64) * np.uint64(31) + line[at + j].view(np.uint64)).view(np.int64)
                        buckets += [pair, pair]
                        lines += [line[at + i], line[at + j]]
            for at, size in zip(heads[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
                members = line[at : at + size]
                bucket = mixed(np.atleast_1d(mixed(members.view(np.uint64)).sum(dtype=np.uint64) + np.uint64(size))).view(np.int64)
                buckets.append(np.repeat(bucket if size <= large else NO_BUCKET, size))
                lines.append(members)
            found = np.unique(np.stack([np.concatenate(buckets), np.concatenate(lines)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["bucket", "line"])

    return meetings


def shortened(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, line, leads) of every line as it is and with each of its characters left out.

    Lines with a key in common are an edit apart if one of them leads.
    """
    written = lines.to_pylist()
    data = np.frombuffer("".join(written).encode("utf-32-le"), "<u4")
    size = np.fromiter(map(len, written), np.int64, len(written))
    end = np.cumsum(size)
    start = end - size
    hashes = StretchHash(data)
    line = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(data))
    short = hashes.without(start[line], end[line], at)
    place = (at - start[line] + 1).astype(np.uint64)
    replaced = mixed(short + place * np.uint64(0xD1342543DE82EF95) + size[line].astype(np.uint64))
    key = np.concatenate([hashes.of(start, end), short, replaced])
    leads = np.repeat([True, False, True], [len(size), len(data), len(data)])
    return key, np.concatenate([np.arange(len(size)), line, line]), leads


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "written", SLICE_LETTERS):
            key, line, leads = shortened(part.column("written"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), part.column("line").take(pa.array(line)), pa.array(leads)], ["key", "line", "leads"]
            )


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every line of a key to the key's leading line, which comes first if there is one."""
    for key, leads, line in whole_groups(batches, 1):
        first = np.searchsorted(key, key)
        linked = leads[first].astype(bool) & (line != line[first])
        yield pa.RecordBatch.from_arrays([pa.array(line[first][linked]), pa.array(line[linked])], ["u", "v"])


def _linker(edits: int):
    def links(rows: list[tuple[int, str]]) -> list[tuple[int, int]]:
        rows.sort(key=lambda x: (len(x[1]), x[1]))
        root, found = list(range(len(rows))), []

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        first = 0
        for k, (line, text) in enumerate(rows):
            while len(rows[first][1]) < len(text) - edits:
                first += 1
            for j in range(k - 1, first - 1, -1):
                if top(j) != top(k) and within_edits(rows[j][1], text, edits):
                    root[top(j)] = top(k)
                    found.append((rows[j][0], line))
        return found

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            out = []
            for own, line, text in zip(*(c.to_pylist() for c in batch.columns)):
                if own != bucket:
                    out += links(held)
                    bucket, held = own, []
                held.append((line, text))
            yield pa.RecordBatch.from_pydict({"u": pa.array([x[0] for x in out], pa.int64()), "v": pa.array([x[1] for x in out], pa.int64())})
        last = links(held)
        yield pa.RecordBatch.from_pydict({"u": pa.array([x[0] for x in last], pa.int64()), "v": pa.array([x[1] for x in last], pa.int64())})

    return of


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, n_chars brought up to date, and ``n_lines_removed``."""
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "lines")
    keys = {"row_a": F.xxhash64("doc_id", "text"), "row_b": F.xxhash64("text", F.lit(1), "doc_id")}
    keyed = docs.withColumns(keys)
    id_type = dict(docs.dtypes)["doc_id"]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, start, end, _, _ = cut_lines(part.column("text"))
                line = StretchHash(data).of(start, end).view(np.int64)
                _, one = np.unique(line, return_index=True)
                key, at = meeting_keys(data, start[one], end[one], edits)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(line[one][at])], ["key", "line"])

    def occur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, start, end, text, number = cut_lines(part.column("text"), shortest=1)
                line = StretchHash(data).of(start, end).view(np.int64)
                own = [part.column(c).take(pa.array(text)) for c in ("doc_id", *_KEYS)]
                yield pa.RecordBatch.from_arrays([pa.array(line), *own, pa.array(number)], ["line", "doc_id", *_KEYS, "number"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, start, end, _, _ = cut_lines(part.column("text"))
                line = StretchHash(data).of(start, end).view(np.int64)
                _, one = np.unique(line, return_index=True)
                one = one[may_hold(wanted.value, line[one])]
                written = [data[a:b].tobytes().decode("utf-32-le") for a, b in zip(start[one], end[one])]
                yield pa.RecordBatch.from_arrays([pa.array(line[one]), pa.array(written, pa.string())], ["line", "written"])

    texts_only = docs.select("text")
    met = texts_only.mapInArrow(meet, "key long, line long")
    met.repartition("key").sortWithinPartitions("key", "line").mapInArrow(_meetings(LARGE if edits == 1 else 1 << 62), "bucket long, line long").distinct().write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    wanted = spark.sparkContext.broadcast(bitmap_of(met, "line"))
    written = texts_only.mapInArrow(spell, "line long, written string")
    written = written.join(met.select("line").distinct(), "line", "left_semi").dropDuplicates(["line"])
    written.write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    small, large = met.filter(F.col("bucket") != NO_BUCKET), met.filter(F.col("bucket") == NO_BUCKET)
    buckets = small.join(written, "line").select("bucket", "line", "written").repartition("bucket").sortWithinPartitions("bucket")
    links = buckets.mapInArrow(_linker(edits), "u long, v long")
    keys_of = written.join(large, "line", "left_semi").mapInArrow(_shortened, "key long, line long, leads boolean")
    by_key = keys_of.select("key", "leads", "line").repartition("key").sortWithinPartitions("key", F.desc("leads"), "line")
    links.union(by_key.mapInArrow(_follow, "u long, v long")).distinct().write.parquet(f"{folder}/links")
    classes = least_members(spark.read.parquet(f"{folder}/links"))

    rows = keyed.select("doc_id", "text", *_KEYS)
    rows.mapInArrow(occur, f"line long, doc_id {id_type}, row_a long, row_b long, number long").write.parquet(f"{folder}/occurrences")
    occurrences = spark.read.parquet(f"{folder}/occurrences")
    named = occurrences.join(classes, occurrences.line == classes.node, "left").withColumn("root", F.coalesce("root", "line"))
    place = F.struct("doc_id", *_KEYS, "number")
    firsts = named.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    gone = named.join(firsts, "root").filter(~place.eqNullSafe(F.col("first")))
    gone = gone.groupBy(*_KEYS).agg(F.collect_set("number").alias("gone"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, removed = [], []
            for text, numbers in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
                own = text.split("\n") if numbers else []
                out = lines_to_drop(own, set(numbers or ()))
                left.append("\n".join(x for k, x in enumerate(own) if k not in out) if out else text)
                removed.append(len(out))
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(left, pa.string())).drop_columns(["gone"])
            yield batch.append_column("n_lines_removed", pa.array(removed, pa.int64()))

    names = [c for c in docs.columns if c != "n_lines_removed"]
    found = keyed.join(gone, _KEYS, "left").select(*names, "gone")
    done = found.mapInArrow(drop, docs.select(names).schema.add("n_lines_removed", "long"))
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done
