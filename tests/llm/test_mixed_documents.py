"""Texts of a mix (documents made up for the tests)."""

from pyspark.sql import functions as F

from docfold.llm import mixing
from tests.llm.rows import frame


def test_mixed_texts_are_unbroken_stretches(spark):
    rows = [(i, " ".join(f"{i}.{k}" for k in range(150 + i)), None, "ab"[i % 2]) for i in range(120)]
    texts = {r[0]: r[1] for r in rows}
    docs = frame(spark, rows)
    found = mixing.mixed_documents(docs, weights=(1, 3), share=0.8).collect()
    assert all(f" {r.text.strip()} " in f" {texts[r.doc_id]} " for r in found)
    assert sum(r.text.strip() != texts[r.doc_id] for r in found) <= 2 * 2 * 2  # two ends of each pass over each source
    assert sum(len(r.text.split()) for r in found) == sum(r.taken for r in mixing.mixed_totals(docs, weights=(1, 3), share=0.8).collect())


def test_permutations_hold_every_block_once(spark):
    for n in (1, 2, 3, 10, 97, 1000):
        at = [mixing.permuted(F.col("id"), F.lit(n), F.lit(5), F.lit(turn)) for turn in range(2)]
        found = spark.range(n).select("id", at[0].alias("a"), at[1].alias("b")).collect()
        assert {r.a for r in found} == {r.b for r in found} == set(range(n))
        if n >= 97:  # by chance, one place in n is kept and one step in n follows the last
            a = [r.a for r in sorted(found)]
            assert sum(i == x for i, x in enumerate(a)) < 10 and sum(y - x == 1 for x, y in zip(a, a[1:])) < 10
            assert sum(r.a == r.b for r in found) < 10


def test_blocks_cover_a_source_without_gaps(spark):
    for size in (1, 5, 4096, 4097, 12_289, 40_000):
        n = F.lit(size).cast("long")
        block = mixing.block_at(F.col("id"), n)
        found = spark.range(size).select("id", block.alias("b"), mixing.block_start(block, n).alias("s")).groupBy("b", "s").agg(F.min("id").alias("low"), F.count("*").alias("n"))
        rows = sorted(found.collect())
        assert [r.b for r in rows] == list(range(-(-size // mixing.BLOCK_WORDS)))
        assert all(r.low == r.s for r in rows) and max(r.n for r in rows) - min(r.n for r in rows) <= 1


def test_slots_fill_the_targets_over_all_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 100)
    monkeypatch.setattr(mixing, "TASK_SLOTS", 64)
    rows = [(1, 4_000_000, 8_000_000.0), (2, 1_000_003, 700_000.5), (3, 10, 15.0), (4, 0, 0.0)]
    drawn = mixing.draw_blocks(spark.createDataFrame(rows, "place int, source_size long, target double"), 0).collect()
    for place, size, target in rows[:3]:
        mine = [r for r in drawn if r.place == place]
        blocks = -(-size // mixing.BLOCK_WORDS)
        words = sum(min(r.words, size / blocks) for r in mine)
        assert abs(words - target) <= len(mine)
        assert len({(r["pass"], r.block) for r in mine}) == len(mine)
    slots = [sum(r.shard == s for r in drawn if r.place == 1) for s in range(-(-len(drawn) // 100))]
    # Counts of a multinomial draw: about as far from their mean as its root, neither equal nor lumped.
    mean = sum(slots) / len(slots)
    assert 0.3 < sum((n - mean) ** 2 for n in slots) / len(slots) / mean < 3


def test_mixed_rows_name_their_shard(spark):
    rows = [(i, f"{i} word", None, "a") for i in range(20)]
    found = mixing.mixed_documents(frame(spark, rows), "shard")
    assert found.columns[-1] == "shard" and {r.shard for r in found.collect()} == {0}
