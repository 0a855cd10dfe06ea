"""Parsing and totalling the loader's log lines (lines made up for the test)."""

import datetime as dt

from docfold.operators import logs

LINES = [
    ("a.log", "2025-01-01 10:00:00,001 | INFO | docload.writer | Batch 1: Inserted=10, Updated=2"),
    ("a.log", "2025-01-01 10:00:00,001 | INFO | docload.writer | Batch 1: Inserted=10, Updated=2"),
    ("a.log", "2025-01-01 10:00:59,999 | INFO | docload.writer | Batch 2: Inserted=5, Updated=0"),
    ("a.log", "2025-01-01 10:02:00,000 | INFO | docload.writer | No data to load"),
    ("a.log", "2025-01-01 10:03:00,000 | ERROR | docload.writer | DocumentStore error: AutoReconnect"),
    ("a.log", "2025-01-01 10:03:00,000 | ERROR | docload.writer | DocumentStore error: AutoReconnect"),
    ("a.log", "Traceback (most recent call last):"),
    ("a.log", "2025-01-01 10:0"),
    ("a.log", "2025-02-30 10:00:00,000 | INFO | docload.writer | No data to load"),
    ("a.log", "2025-01-02 00:00:00,000 | WARN | docload.writer | something else"),
    ("b.log", "2025-01-01 10:03:00,000 | ERROR | docload.writer | DocumentStore error: AutoReconnect"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "log_file string, line string")


def test_parse(spark):
    rows = logs.parse_lines(_lines(spark)).collect()
    assert len(rows) == len(LINES)
    first = rows[0]
    assert first.ts == dt.datetime(2025, 1, 1, 10, 0, 0, 1000)
    assert (first.level, first.logger, first.kind, first.batch, first.inserted, first.updated) == (
        "INFO", "docload.writer", "batch", 1, 10, 2)
    assert rows[3].kind == "empty" and rows[3].batch is None
    assert rows[4].kind == "error" and rows[4].error_class == "AutoReconnect"
    assert all(r.kind is None and r.ts is None for r in rows[6:9])
    assert rows[9].kind == "other"


def test_runs_split_on_gaps_over_a_minute(spark):
    runs = logs.load_runs(logs.parsed_unique(_lines(spark))).orderBy("log_file", "run_start").collect()
    a = [r for r in runs if r.log_file == "a.log"]
    assert [(r.lines, r.batches, r.inserted, r.empty, r.errors) for r in a] == [
        (2, 2, 15, 0, 0), (2, 0, 0, 1, 1), (1, 0, 0, 0, 0)]


def test_daily_totals_and_errors(spark):
    parsed = logs.parsed_unique(_lines(spark))
    days = {r.day: r for r in logs.daily_totals(parsed).collect()}
    jan1 = days[dt.date(2025, 1, 1)]
    assert (jan1.batches, jan1.inserted, jan1.updated, jan1.empty_loads, jan1.errors) == (2, 15, 2, 1, 2)
    (err,) = logs.errors_by_class(parsed).collect()
    assert (err.error_class, err.occurrences, err.days) == ("AutoReconnect", 2, 1)
