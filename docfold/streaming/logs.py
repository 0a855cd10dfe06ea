"""Daily load totals kept up to date while log lines stream in.

Lines are parsed on arrival, identical lines of a file are dropped with a
stateful deduplication (kept forever, so a repeat arriving late is still
recognised), and the daily totals are a streaming aggregation in complete
mode: every micro-batch writes the full, small table of days as a new
version.  No watermark is set, so late and swapped lines always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators import logs
from docfold.sources.stage import newest_version


def streaming_daily_totals(lines: DataFrame) -> DataFrame:
    parsed = logs.parse_lines(lines).dropDuplicates(["log_file", "line"]).where(F.col("kind").isNotNull())
    return logs.daily_totals(parsed)


def maintain_daily_totals(lines: DataFrame, folder: str, *, available_now: bool = True):
    """Start the query writing ``folder/totals/version=<batch>``; checkpoint in ``folder/checkpoint``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/totals/version={batch_id}")

    writer = (
        streaming_daily_totals(lines).writeStream.outputMode("complete").foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint").queryName("maintain_daily_totals")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(newest_version(spark, f"{folder}/totals"))
