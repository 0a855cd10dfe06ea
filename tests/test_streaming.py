"""Streaming jobs converge to the batch results across micro-batches and restarts."""

import tempfile

from pyspark.sql import functions as F

from docfold.operators import load as L
from docfold.operators import logs, nest
from docfold.sources.tables import read_table
from docfold.spec import POLICY_SPEC as S
from docfold.streaming import documents as SD
from docfold.streaming import logs as SL
from docfold.streaming.sources import stream_table, stream_tables
from tests.helpers import assert_same_multiset

FIVE = ["policy", "nominee", "rider", "annuity", "bank"]


def _land(df, folder, part, parts=3):
    """Append one share of a table's rows as several files (file order = arrival order)."""
    share = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == part)
    share.repartition(parts).write.mode("append").parquet(folder)


def test_documents_survive_restart(spark, sf0001):
    land = tempfile.mkdtemp(prefix="docfold-stream-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="docfold-stream-run-", dir="/tmp")
    tables = {n: read_table(spark, sf0001, n) for n in FIVE}
    paths = {n: f"{land}/{n}" for n in FIVE}
    for n in FIVE:
        _land(tables[n], paths[n], 0)
    streams = stream_tables(spark, paths, FIVE, max_files_per_trigger=2)
    SD.maintain_documents(streams, S, work).awaitTermination()
    SD.maintain_target(spark, streams, S, read_table(spark, sf0001, "policy_master"), f"{work}/t").awaitTermination()
    for n in FIVE:
        _land(tables[n], paths[n], 1)
    streams = stream_tables(spark, paths, FIVE, max_files_per_trigger=2)
    SD.maintain_documents(streams, S, work).awaitTermination()
    SD.maintain_target(spark, streams, S, read_table(spark, sf0001, "policy_master"), f"{work}/t").awaitTermination()
    expected = nest.fold_tables_by_key(tables, S)
    assert_same_multiset(SD.current_documents(spark, work, S), expected)
    versions = spark.read.parquet(f"{work}/changes").select("version").distinct().count()
    assert versions > 2
    merged = L.upsert(read_table(spark, sf0001, "policy_master"), expected, S.doc_keys)
    assert_same_multiset(SD.latest_target(spark, f"{work}/t"), merged)


def test_log_totals_stream(spark, sf0001):
    land = tempfile.mkdtemp(prefix="docfold-stream-log-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="docfold-stream-log-run-", dir="/tmp")
    lines = read_table(spark, sf0001, "load_log")
    _land(lines, land, 0)
    SL.maintain_daily_totals(stream_table(spark, land, max_files_per_trigger=1), work).awaitTermination()
    _land(lines, land, 1)
    _land(lines, land, 0, parts=1)
    SL.maintain_daily_totals(stream_table(spark, land, max_files_per_trigger=1), work).awaitTermination()
    expected = logs.daily_totals(logs.parsed_unique(lines))
    assert_same_multiset(SL.latest_totals(spark, work), expected)
