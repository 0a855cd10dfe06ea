"""Append-only streams over table folders or single table files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _stream_path(path: str) -> str:
    """A glob that names exactly ``path``.

    A file source needs a folder or a glob; wrapping the last character in
    brackets turns a single-file table into a one-match glob, and a folder
    path still matches the folder.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def stream_table(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An append stream of the Parquet files at ``path``, in file order.

    The schema is taken from the files already there; files added later
    must share it.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def stream_tables(
    spark: SparkSession,
    paths: dict[str, str],
    names: Iterable[str],
    *,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    return {n: stream_table(spark, paths[n], max_files_per_trigger=max_files_per_trigger) for n in names}
