"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def canon(v):
    """A hashable, order-preserving form of a value (struct fields by name)."""
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x) for x in v))
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v, str(v.as_tuple().exponent))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(canon(r[c]) for c in df.columns) for r in df.collect()]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(canon(v) for v in r) for r in cur.fetchall()]
    return names, rows


def assert_same_rows(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> None:
    names, expected = duck_rows(folder, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    if ordered:
        assert got == expected
        return
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )


def assert_same_multiset(a: DataFrame, b: DataFrame) -> None:
    assert list(a.columns) == list(b.columns)
    ra, rb = Counter(spark_rows(a)), Counter(spark_rows(b))
    assert ra == rb, (f"{sum(ra.values())} vs {sum(rb.values())} rows; only left e.g. {list(ra - rb)[:2]}; "
                      f"only right e.g. {list(rb - ra)[:2]}")
