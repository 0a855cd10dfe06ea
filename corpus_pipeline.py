"""A training corpus from raw documents, in stages that are written and read again.

Each stage takes (spark, docs, folder of tables) and returns what the next one
works on; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import languages, lines, mixing, near_duplicates
from docfold.llm.queries import with_pieces
from docfold.session import new_run_folder
from docfold.sources.tables import read_table

SHINGLE_WORDS = 5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts in some language; those without a letter go. A missing ``lang`` gets the predicted one.

    Without any labelled text no language is known: all texts with letters stay, as ``und``.
    """
    found = languages.with_language(docs, languages.learn_languages(docs)).filter(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that stand elsewhere already; documents with no other lines go."""
    found = lines.without_repeated_lines(docs)
    return found.filter((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, SHINGLE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that a mix of all sources at their target weights takes, as documents."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a sampled segmentation into pieces that decodes to their text.

    A document that the mix took twice gets two segmentations.
    """
    repeats = mixing.numbered(docs)
    return with_pieces(repeats, F.xxhash64("doc_id", *mixing.KEYS)).drop(*mixing.KEYS)


STAGES = [
    ("identify language", identify_language),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to a new run folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
