"""The operators applied to a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import (
    byte_pairs,
    fingerprints,
    languages,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    pages,
    passages,
    sentence_pieces,
    token_files,
    whitening,
)
from docfold.session import new_run_folder
from docfold.sources.tables import read_table

END_OF_TEXT = 2


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token-id files: where each document starts, its length and a checksum of its ids."""
    files = new_run_folder(spark, "token-files")
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer, files, END_OF_TEXT)
    return token_files.read_tokens(spark, files, token_files.ids_crc32, "ids_crc32")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the document's text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_pieces(docs).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")


def with_pieces(docs: DataFrame, key: str | Column = "doc_id") -> DataFrame:
    """``docs`` with sampled ``pieces``, seeded by ``key``, and ``lossless``: whether they decode to the text."""
    return sentence_pieces.encode_sampled(docs, tokenizer_file("piece_bpe_32k.model"), key, lossless="lossless")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, by sets of four-word shingles."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is kept from learning."""
    docs = read_table(spark, folder, "documents")
    model = languages.learn_languages(docs.filter(~languages.held_out(F.col("doc_id"))))
    found = languages.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mixed_totals(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or within an edit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that repeat.

    ``text`` has U+FFFD where a passage ended inside a character; the digest is of the bytes as they are.
    """
    found = passages.without_repeats(read_table(spark, folder, "documents"))
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), left.alias("text"))


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = byte_pairs.encode_texts(docs, ranks, outputs=("token_ids", "decoded"))
    return found.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened coordinates of every vector; ``deviation`` is null where a long cannot hold it."""
    found = whitening.whitened_components(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), 8)
    return found.select(
        "vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error"
    )
