"""Analytics over the loader's raw log lines.

A line parses when it reads ``yyyy-MM-dd HH:mm:ss,SSS | LEVEL | logger |
message`` exactly, the fields split on `` | ``.  Messages come in three
kinds: ``Batch <n>: Inserted=<i>, Updated=<u>`` (batch), ``No data to
load`` (empty) and ``<text> error: <Class>`` (error); anything else is
``other``.  Tracebacks and truncated lines do not parse and are kept
aside.  Log files repeat lines (a line written twice counts once per
file), so every report first drops identical lines within a file.

Everything is built-in column expressions (regular expressions, a
``try_`` constructor for the timestamp), so parsing runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The line layout: a millisecond timestamp and three fields, ' | ' apart.
_LINE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d),(\d{3}) \| (.*)\z"
_BATCH = r"^Batch (\d+): Inserted=(\d+), Updated=(\d+)\z"
_ERROR = r"^.+? error: (.+)\z"
_EMPTY = "No data to load"

#: A gap longer than this between consecutive lines of a file starts a new load run.
RUN_GAP = "60 seconds"


def parse_lines(lines: DataFrame, file_col: str = "log_file", line_col: str = "line") -> DataFrame:
    """One typed record per raw line; unparsed lines have ``kind`` and all parsed fields null."""
    line = F.col(line_col)

    def g(i: int) -> SparkColumn:
        return F.regexp_extract(line, _LINE, i)

    head_ok = line.rlike(_LINE)
    rest = F.regexp_extract(line, _LINE, 8)
    parts = F.split(rest, r" \| ")
    millis = g(7).cast("int")
    ts = F.try_make_timestamp_ntz(
        g(1).cast("int"), g(2).cast("int"), g(3).cast("int"), g(4).cast("int"), g(5).cast("int"),
        (g(6).cast("int") + millis / F.lit(1000)).cast("decimal(8,6)"),
    )
    ok = head_ok & (F.size(parts) == 3) & ts.isNotNull()
    msg = F.get(parts, 2)
    is_batch = msg.rlike(_BATCH)
    is_empty = msg == F.lit(_EMPTY)
    is_error = msg.rlike(_ERROR)
    kind = F.when(is_batch, "batch").when(is_empty, "empty").when(is_error, "error").otherwise("other")
    return lines.select(
        F.col(file_col).alias("log_file"),
        line.alias("line"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, F.get(parts, 0)).alias("level"),
        F.when(ok, F.get(parts, 1)).alias("logger"),
        F.when(ok, kind).alias("kind"),
        F.when(ok & is_batch, F.regexp_extract(msg, _BATCH, 1).try_cast("bigint")).alias("batch"),
        F.when(ok & is_batch, F.regexp_extract(msg, _BATCH, 2).try_cast("bigint")).alias("inserted"),
        F.when(ok & is_batch, F.regexp_extract(msg, _BATCH, 3).try_cast("bigint")).alias("updated"),
        F.when(ok & ~is_batch & ~is_empty & is_error, F.regexp_extract(msg, _ERROR, 1)).alias("error_class"),
    )


def parsed_unique(lines: DataFrame) -> DataFrame:
    """Parsed records of distinct (file, line) pairs; unparsed lines dropped."""
    return parse_lines(lines.dropDuplicates(["log_file", "line"])).where(F.col("kind").isNotNull())


def daily_totals(parsed: DataFrame) -> DataFrame:
    """Per calendar day: batch lines, inserted and updated sums, empty loads, errors."""
    return parsed.groupBy(F.to_date("ts").alias("day")).agg(*_totals("empty_loads"))


def _totals(empty_name: str) -> list[SparkColumn]:
    return [
        F.count_if(F.col("kind") == "batch").cast("bigint").alias("batches"),
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum("updated"), F.lit(0)).cast("bigint").alias("updated"),
        F.count_if(F.col("kind") == "empty").cast("bigint").alias(empty_name),
        F.count_if(F.col("kind") == "error").cast("bigint").alias("errors"),
    ]


def load_runs(parsed: DataFrame, gap: str = RUN_GAP) -> DataFrame:
    """Group each file's lines into runs separated by gaps longer than ``gap``.

    Lines are first grouped within each day of a file, so that a large file is
    read by many tasks.  A session window joins lines closer than ``gap``, and
    those exactly ``gap`` apart.  The few runs of each file are then put in
    order, and those that a day's end cut in two are joined again.
    """
    slices = parsed.groupBy("log_file", F.to_date("ts").alias("_day"), F.session_window("ts", gap).alias("_session")).agg(
        F.min("ts").alias("run_start"),
        F.max("ts").alias("run_end"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        *_totals("empty"),
    )
    in_order = Window.partitionBy("log_file").orderBy("run_start")
    apart = F.col("run_start") > F.lag("run_end").over(in_order) + F.expr(f"INTERVAL {gap}")
    runs = slices.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
    runs = runs.withColumn("_run", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    counts = ["lines", "batches", "inserted", "updated", "empty", "errors"]
    return runs.groupBy("log_file", "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), *[F.sum(c).alias(c) for c in counts]
    ).drop("_run")


def outages(runs: DataFrame) -> DataFrame:
    """Periods in which every load of a file's log failed, until one succeeded.

    ``runs`` are those of :func:`load_runs`.  A run fails with an error line
    and succeeds with a batch line and no error; others say nothing.  Failed
    runs with the same number of successes before them are one outage, and the
    success that follows ends it.
    """
    failed = F.col("errors") > 0
    told = runs.where(failed | (F.col("batches") > 0)).withColumn("_ok", (~failed).cast("int"))
    in_order = Window.partitionBy("log_file").orderBy("run_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = told.withColumn("_series", F.sum("_ok").over(in_order) - F.col("_ok"))
    found = series.groupBy("log_file", "_series").agg(
        F.min(F.when(failed, F.col("run_start"))).alias("outage_start"),
        F.count_if(failed).cast("bigint").alias("failed_runs"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.max(F.when(~failed, F.col("run_end"))).alias("recovered_at"),
    ).where(F.col("failed_runs") > 0)
    seconds = F.timestamp_diff("SECOND", F.col("outage_start"), F.col("recovered_at")).cast("bigint")
    return found.drop("_series").withColumn("outage_seconds", seconds)


def errors_by_class(parsed: DataFrame) -> DataFrame:
    """Per error class: occurrences, first and last time, distinct days affected."""
    return parsed.where(F.col("kind") == "error").groupBy("error_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct(F.to_date("ts")).cast("bigint").alias("days"),
    )
