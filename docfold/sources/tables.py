"""Reading the source tables of a collection from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

#: The relational source of the policy collection.
SOURCE_TABLES = ("policy", "holder", "nominee", "rider", "annuity", "bank")
#: The landed flat extract of an earlier run.
EXTRACT_TABLE = "policy_extract"
#: The document store's current contents.
TARGET_TABLE = "policy_master"
#: Raw lines of the loader's log files.
LOG_TABLE = "load_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (stored as ``<name>.parquet``) with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Several tables of ``folder`` by name."""
    return {n: read_table(spark, folder, n) for n in names}
