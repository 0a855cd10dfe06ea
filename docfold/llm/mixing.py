"""Mixing text sources to target weights, in blocks of words.

Every source's documents are laid out one after the other, in an order given
by a hash, and cut into blocks of equal length.  A source gets as many slots
as its target needs; each slot falls into one of the output shards with equal
chance, so the numbers of slots that the sources have in a shard are a
multinomial draw, while the totals are those of the targets.  Slot *k* of a
source takes block ``k mod blocks`` of a pseudorandom permutation of its
blocks, another one for each pass, so a source is used up before any block
repeats; slots and blocks are joined by index.  A source's last slot is cut to
the words still due.

Targets: sources in code-point order (null last) have the weights of a
repeating list and share ``share`` times the words of all documents.  No
target exceeds ``most_repeats`` times its source's words; what it would get
beyond that goes to the others by weight.

Defined results: a null text has size 0 and takes nothing; a null source is a
source of its own; an empty table gives an empty mix.  Everything is
DataFrame expressions, and all draws are hashes: a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.session import new_run_folder

#: White space between words, and a word with the white space after it.
GAP = r"[\x20\x09-\x0D]+"
WORD_STARTS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: Most words of a block. A source's blocks differ by one word at most.
BLOCK_WORDS = 4096
#: Slots of one output shard, on average.
SHARD_SLOTS = 4096
#: Slots of a source that are made by one task.
TASK_SLOTS = 100_000
#: Times that a permutation swaps half of all pairs of blocks.
SWAPS = 64
#: Words of a source whose documents are laid out by one task.
LAYOUT_WORDS = 2_000_000
#: What names a row inside this module.
KEYS = ["_key", "_copy"]


def n_words(text: Column) -> Column:
    """The number of words; null has none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^{GAP}|{GAP}\z", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Per source of ``sized`` (source, size): source_size, target and place (from 1).

    A target is ``min(level * weight, most_repeats * source_size)`` with one
    level for all sources, found by passing the sources in the order in which
    a rising level reaches their limits.  One row per source is compared.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name)
    all_weights = F.array(*map(F.lit, map(float, weights)))
    limit = most_repeats * F.col("source_size")
    weighed = sources.select(
        "source", "source_size", place.alias("place"),
        F.element_at(all_weights, (place - 1) % len(weights) + 1).alias("weight"), limit.alias("limit"),
    ).withColumn("reach", F.col("limit") / F.col("weight"))
    rising = Window.orderBy("reach", "place")
    upto = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    wanted = share * F.sum("source_size").over(every)
    level = (wanted - (F.sum("limit").over(upto) - F.col("limit"))) / (
        F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight")
    )
    # The first source that its own level does not fill to the limit fixes the level of all after it.
    levelled = weighed.withColumn("level", F.when(level < F.col("reach"), level))
    final = F.first("level", ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("limit"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))
    return levelled.select("source", "place", "source_size", target.alias("target"))


def layout(sized: DataFrame, keys: list[str]) -> DataFrame:
    """``sized`` with source_size, target, place and ``begin``: words of the source before each document.

    A large source is laid out by many tasks: its documents fall into hashed
    stretches, whose sizes are added up first.
    """
    stretches = F.greatest(F.lit(1), F.ceil(F.col("source_size") / LAYOUT_WORDS)).cast("int")
    spread = sized.withColumn("stretch", F.pmod(F.xxhash64(*keys, F.lit("stretch")), stretches.cast("long")))
    same = ["place", "stretch"]
    sums = spread.groupBy(*same).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("place").orderBy("stretch")
    sums = sums.select(*same, (F.sum("words").over(before) - F.col("words")).alias("before"))
    inside = Window.partitionBy(*same).orderBy(F.xxhash64(*keys), *keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spread.join(sums, same).withColumn("begin", F.col("before") + F.sum("size").over(inside) - F.col("size")).drop("before", "stretch")


def n_blocks(source_size: Column) -> Column:
    return F.ceil(source_size / BLOCK_WORDS)


def block_start(block: Column, source_size: Column) -> Column:
    """The words of the source before a block: the first blocks are a word longer where words are left over."""
    blocks = n_blocks(source_size)
    return block * F.floor(source_size / blocks) + F.least(block, source_size % blocks)


def block_at(word: Column, source_size: Column) -> Column:
    """The block that holds a word of the source."""
    blocks = n_blocks(source_size)
    length, longer = F.floor(source_size / blocks), source_size % blocks
    in_longer = word < longer * (length + 1)
    return F.when(in_longer, F.floor(word / (length + 1))).otherwise(longer + F.floor((word - longer * (length + 1)) / length))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to n - 1 that ``key`` names.

    Each of SWAPS turns pairs every index with another one and swaps the pair
    or not, by a hash: a permutation for any n that needs no table.
    """

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, turn), n) - at, n)
        swaps = F.pmod(F.xxhash64(*key, turn, F.greatest(at, other)), F.lit(2)) == 1
        return F.when(swaps, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), index.cast("long"), swap)


def draw_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """The slots of the mix: place, block, pass (0 for the first time, 1 for the second, ...), shard and words.

    ``sources`` has place, source_size and target; ``words`` is how many of the block's words are taken.
    """
    size, blocks = F.col("source_size"), F.col("blocks")
    whole = F.floor(F.col("target") / size)
    due = sources.filter("target > 0").select(
        "place", "source_size", n_blocks(size).alias("blocks"), whole.alias("whole"), (F.floor("target") - whole * size).alias("rest")
    )
    counted = due.withColumn("slots", F.col("whole") * blocks + F.ceil(F.col("rest") * (blocks / size)))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS))
    # Few rows become many slots: ranges of slots are dealt out first.
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(TASK_SLOTS).cast("long")))
    ranges = counted.filter("slots > 0").withColumn("shards", shards).withColumn("first", first)
    ranges = ranges.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "place", "first")
    last = F.least(F.col("first") + TASK_SLOTS, F.col("slots")) - 1
    slots = ranges.withColumn("k", F.explode(F.sequence("first", last))).withColumn("pass", F.floor(F.col("k") / blocks))
    left = F.col("rest") - F.floor((F.col("k") % blocks) * (size / blocks))
    return slots.select(
        "place", "pass", permuted(F.col("k") % blocks, blocks, F.lit(seed), F.col("place"), F.col("pass")).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed), "k", "place"), F.col("shards")).alias("shard"),
        F.when(F.col("pass") < F.col("whole"), BLOCK_WORDS).otherwise(F.least(left, F.lit(BLOCK_WORDS))).alias("words"),
    )


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row: a hash of its id, text and source, and a number for equal rows."""
    key = F.xxhash64("doc_id", "text", "source")
    same = Window.partitionBy("_key").orderBy("doc_id", "source")
    return docs.withColumn("_key", key).withColumn("_copy", F.row_number().over(same))


def mix_blocks(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """(documents laid out, their taken stretches), for ``docs`` with doc_id, text and source.

    The first has KEYS, doc_id, size, source_size, target, place and begin.
    The second has KEYS, pass, shard, from_word and n (words of the document taken).
    """
    sized = docs.select("doc_id", "source", F.xxhash64("doc_id", "text", "source").alias("_key"), n_words(F.col("text")).alias("size"))
    same = Window.partitionBy("_key").orderBy("doc_id", "source")
    sized = sized.withColumn("_copy", F.row_number().over(same))
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "mix")
    sized.write.parquet(folder)  # texts are read once
    sized = spark.read.parquet(folder)
    sources = source_targets(sized, weights, share, most_repeats)
    placed = layout(sized.join(sources, sized.source.eqNullSafe(sources.source)).drop("source"), KEYS)
    drawn = draw_blocks(sources, seed)
    size, end = F.col("source_size"), F.col("begin") + F.col("size")
    touched = F.explode(F.sequence(block_at(F.col("begin"), size), block_at(end - 1, size)))
    parts = placed.filter("size > 0").withColumn("block", touched)
    parts = parts.withColumn("from", block_start(F.col("block"), size)).withColumn("to", block_start(F.col("block") + 1, size))
    start = F.greatest("begin", "from")
    taken = parts.join(drawn.hint("merge"), ["place", "block"]).select(
        *KEYS, "pass", "shard", (start - F.col("begin")).alias("from_word"),
        (F.least(end, "to", F.col("from") + F.col("words")) - start).alias("n"),
    ).filter("n > 0")
    return placed, taken


def mixed_totals(docs: DataFrame, **options: object) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (its words in the mix, repeats counted) and shards (where they go)."""
    placed, taken = mix_blocks(docs, **options)
    per_doc = taken.groupBy(*KEYS).agg(F.sum("n").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    return placed.join(per_doc, KEYS, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "shards"
    )


def mixed_documents(docs: DataFrame, shard_column: str | None = None, **options: object) -> DataFrame:
    """The mix as documents: for each pass, a row of ``docs`` for every unbroken stretch of words that the pass takes.

    A document taken whole keeps its text as it is; stretches with words
    missing between them are rows of their own.  ``shard_column`` names a
    further column with the output shard, for a write partitioned by it; a
    stretch over several blocks is in the shard of the first.
    """
    _, taken = mix_blocks(docs, **options)
    # Blocks that follow each other are as far from their document's start as from the words taken before them.
    before = Window.partitionBy(*KEYS, "pass").orderBy("from_word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = taken.withColumn("gap", F.col("from_word") + F.col("n") - F.sum("n").over(before)).groupBy(*KEYS, "pass", "gap")
    stretches = stretches.agg(
        F.sum("n").alias("_words"), F.min("from_word").alias("_from"), F.min_by("shard", "from_word").alias("_shard")
    ).drop("pass", "gap")
    lead = F.regexp_extract("text", rf"^{GAP}", 0)
    words = F.split(F.substr("text", F.length(lead) + 1), WORD_STARTS)
    cut = F.array_join(F.slice(words, (F.col("_from") + 1).cast("int"), F.col("_words").cast("int")), "")
    text = F.when(F.col("_words") == n_words(F.col("text")), F.col("text")).otherwise(cut)
    out = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    shard = [F.col("_shard").alias(shard_column)] if shard_column else []
    return numbered(docs).join(stretches, KEYS).withColumns(out).select(*docs.columns, *shard)
