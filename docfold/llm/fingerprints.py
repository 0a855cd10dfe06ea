"""Document fingerprints: bottom-k sketches of word shingles.

A text's sketch is the ``k`` smallest hashes of its distinct shingles (runs of
``words`` lower-cased words; a shorter text is one shingle).  Two sketches of
the same kind merge into the sketch of both texts together, so the parts of a
very large document or a whole source can be sketched apart.  From sketches
alone one estimates how alike two texts are (shared over all shingles), how
much of one lies in the other, and how many distinct shingles a text has.

Everything is DataFrame expressions.  Defined results: null and empty texts
have an empty sketch; two empty sketches are alike (1.0), an empty and a full
one are not (0.0).  Equal texts have equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
WORDS = 5
SIZE = 128
#: Hashes keep 48 bits: eight letters of base64 each.
HASH_BITS = 48
#: Rows whose neighbours one task finds.
BUCKET_ROWS = 20_000
STRATA = 64


def with_sketch(df: DataFrame, text: str, name: str, words: int = WORDS, size: int = SIZE) -> DataFrame:
    """``df`` with column ``name``: the ``size`` smallest shingle hashes of column ``text``, ascending.

    Each step is a column of its own, so that it is worked out once per row.
    """
    hashes = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), lambda w: F.when(w != "", F.xxhash64(w)))
    df = df.withColumn("_words", F.array_compact(hashes))
    n = F.size("_words")
    run = F.transform("_words", lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, words))))
    run = F.when(n >= words, F.slice(run, 1, F.greatest(n - words + 1, F.lit(1)))).when(n > 0, F.array(F.xxhash64("_words")))
    df = df.withColumn("_runs", F.coalesce(run, F.array().cast("array<bigint>"))).drop("_words")
    kept = F.transform("_runs", lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct(kept)), 1, size)).drop("_runs")


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two sketched texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merged_by(sketches: DataFrame, keys: list[str], column: str, size: int = SIZE) -> DataFrame:
    """One sketch per group of rows: only each group's smallest hashes are gathered."""
    hashes = sketches.select(*keys, F.explode(column).alias("_hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy("_hash")
    kept = hashes.withColumn("_n", F.row_number().over(smallest)).filter(F.col("_n") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have (0 to 1)."""
    both = merge(a, b, size)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles (exact below ``size``)."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * float(1 << HASH_BITS) / F.element_at(a, -1)
    )


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has (0 to 1)."""
    union = distinct_shingles(merge(a, b, size), size)
    shared = resemblance(a, b, size) * union
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as text: eight base64 letters for each hash."""
    padded = F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0"))
    return F.regexp_replace(F.base64(F.unhex(F.array_join(padded, ""))), r"[\r\n]", "")


def with_next(docs: DataFrame, order: str, column: str, name: str) -> DataFrame:
    """``docs`` with ``name``: ``column`` of the next row in descending ``order`` (a number), the first's after the last.

    Rows are dealt into ranges of ``order``, each sorted by its own task: a few
    quantiles cut the table into strata, and each stratum into equal steps of
    ``order``.  The first row of a range also goes to the end of the range before
    it, so the last row there finds its next one.
    """
    cuts = [i / STRATA for i in range(STRATA + 1)]
    n, bounds = docs.agg(F.count(order), F.percentile_approx(order, cuts, 10 * STRATA)).first()
    steps = n // (STRATA * BUCKET_ROWS) + 1
    edges = F.array(*(F.lit(b) for b in sorted({*(bounds or [0]), (bounds or [0])[-1] + 1})))
    stratum = F.greatest(F.size(F.filter(edges, lambda b: b <= F.col(order))), F.lit(1))
    low, high = F.element_at(edges, stratum), F.element_at(edges, F.least(stratum + 1, F.size(edges)))
    step = F.floor((F.col(order) - low) / F.greatest(high - low, F.lit(1)) * steps)
    bucket = stratum * F.lit(steps) + F.greatest(F.lit(0), F.least(step, F.lit(steps - 1)))
    bucket = F.when(F.col(order).isNull(), -1).otherwise(bucket)  # last in descending order
    placed = docs.withColumn("_bucket", bucket)
    falling = [F.col(order).desc_nulls_last(), F.xxhash64(column), F.col(column)]
    # Where each range's first row goes a second time: one row of numbers per range.
    around = Window.orderBy(F.col("_bucket").desc())
    last = F.last("_bucket").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = placed.groupBy("_bucket").agg(F.max(order).alias("_key"))
    firsts = firsts.select(F.col("_bucket").alias("_of"), "_key", F.coalesce(F.lag("_bucket").over(around), last).alias("_before"))
    own = F.struct("_bucket", F.lit(False).alias("_again"))
    again = F.struct(F.col("_before").alias("_bucket"), F.lit(True).alias("_again"))
    dealt = placed.join(F.broadcast(firsts), F.col("_bucket") == F.col("_of")).select(
        *docs.columns, F.inline(F.when(F.col(order).eqNullSafe(F.col("_key")), F.array(own, again)).otherwise(F.array(own)))
    )
    inside = Window.partitionBy("_bucket").orderBy("_again", *falling)
    return dealt.withColumn(name, F.lead(column).over(inside)).where(~F.col("_again")).drop("_bucket", "_again")


def edited(text: Column, next_text: Column) -> Column:
    """``text`` with its last third (rounded down) replaced by as many characters from the start of ``next_text``."""
    text, third = F.coalesce(text, F.lit("")), F.floor(F.length(F.coalesce(text, F.lit(""))) / 3).cast("int")
    return F.concat(F.substr(text, F.lit(1), F.length(text) - third), F.substr(F.coalesce(next_text, F.lit("")), F.lit(1), third))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint beside those of an edited copy and of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  Each text is sketched once; the next
    document's sketch travels with its text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = with_sketch(texts, "text", "sketch").select("doc_id", F.struct("text", "sketch").alias("own"))
    near = with_next(sketched, "doc_id", "own", "next")
    changed = near.withColumn("changed", edited(F.col("own.text"), F.col("next.text")))
    changed = with_sketch(changed, "changed", "changed_sketch")
    unions = changed.select(
        "doc_id",
        F.length("own.text").cast("long").alias("n_chars"),
        F.sha2(F.col("changed").cast("binary"), 256).alias("edited_sha256"),
        F.col("own.sketch").alias("a"),
        F.col("changed_sketch").alias("b"),
        F.col("next.sketch").alias("c"),
    )
    return unions.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("a")).alias("fingerprint"),
        as_text(F.col("b")).alias("edited_fingerprint"),
        resemblance(F.col("a"), F.col("b")).alias("near_edited"),
        resemblance(F.col("a"), F.col("c")).alias("near_next"),
    )
