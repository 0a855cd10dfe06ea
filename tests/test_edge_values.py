"""Values at the edge of a rule: hand-worked results (all rows made up for the tests)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions.types import decimal_to_decimal128
from docfold.operators import logs, quality
from docfold.session import work_root


def test_small_decimal_has_few_digits(spark):
    kind = T.DecimalType(38, 37)
    df = spark.createDataFrame([(Decimal("1E-37"),)], T.StructType([T.StructField("x", kind)]))
    assert df.select(decimal_to_decimal128("x", kind).alias("x")).first().x == Decimal("1E-37")


def test_log_lines_need_a_real_second_and_no_line_break(spark):
    lines = ["2026-01-01 00:00:59,000 | INFO | load | No data to load", "2026-01-01 00:00:60,000 | INFO | load | No data to load",
             "2026-01-01 00:00:59,000 | INFO | load | No data to load\n"]
    df = spark.createDataFrame([("a.log", x) for x in lines], "log_file string, line string")
    assert [r.kind is not None for r in logs.parse_lines(df).collect()] == [True, False, False]


def test_codes_end_where_the_value_ends(spark):
    df = spark.createDataFrame([("HDFC0001234",), ("HDFC0001234\n",)], "code string")
    assert [r[0] for r in df.select(F.col("code").rlike(quality.IFSC_PATTERN)).collect()] == [True, False]


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Session())
