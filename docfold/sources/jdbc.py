"""Relational sources and sinks over JDBC.

* :func:`read_query` runs one SQL statement inside the database (the
  database does the joins) and returns its rows; with a partition column
  it delegates to :func:`read_partitioned`.
* :func:`read_partitioned` reads a query as parallel ranges of a numeric
  column.  The bounds only set the stride: the first range also takes
  values below the lower bound and nulls, the last takes values above the
  upper bound, so every row comes back exactly once whatever the bounds.
  Without bounds they are looked up with one ``min``/``max`` query.
* :func:`append_table` appends a DataFrame to a table; appending is not
  idempotent.

The six-table extract statement of the policy collection is
:data:`SIX_TABLE_EXTRACT`; the five-table one (without holders) is
:data:`FIVE_TABLE_EXTRACT`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_COLUMNS = """p.policy_no AS policyNo, p.owning_location AS owningLocation, p.policy_type AS policyType,
  p.issue_date AS issueDate, p.maturity_date AS maturityDate, p.sum_assured AS sumAssured,
  n.nominee_name AS nomineeName, n.relationship AS relationship, n.nominee_age AS nomineeAge,
  n.key_tail AS nkeyTail, r.key_tail AS rkeyTail, r.rider_type AS riderType,
  r.rider_sum_assured AS riderSumAssured, r.rider_premium AS riderPremium,
  a.annuity_frequency AS annuityFrequency, a.annuity_type AS annuityType, a.annuity_amount AS annuityAmount,
  b.bank_name AS bankName, b.account_number AS accountNumber, b.ifsc_code AS ifscCode,
  b.account_holder_name AS accountHolderName"""


def _join(alias: str, table: str) -> str:
    return (f"LEFT JOIN {table} {alias} ON {alias}.policy_no = p.policy_no "
            f"AND {alias}.owning_location = p.owning_location")


#: The five-table extract: policy left-joined to nominee, rider, annuity and bank.
FIVE_TABLE_EXTRACT = (f"SELECT {_COLUMNS} FROM policy p {_join('n', 'nominee')} {_join('r', 'rider')} "
                      f"{_join('a', 'annuity')} {_join('b', 'bank')}")
#: The six-table extract: as above plus holder, which only repeats rows.
SIX_TABLE_EXTRACT = (f"SELECT {_COLUMNS} FROM policy p {_join('h', 'holder')} {_join('n', 'nominee')} "
                     f"{_join('r', 'rider')} {_join('a', 'annuity')} {_join('b', 'bank')}")


def _reader(spark: SparkSession, url: str, options: Mapping[str, str]):
    return spark.read.format("jdbc").option("url", url).options(**options)


def read_partitioned(
    spark: SparkSession,
    url: str,
    query: str,
    column: str,
    *,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    fetch_size: int = 10_000,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``query`` as ``partitions`` parallel ranges of ``column``.

    Missing bounds come from one ``min``/``max`` query.  Rows outside the
    bounds and rows with a null column are still read, each once.
    """
    options = dict(options or {})
    table = f"({query}) docfold_extract"
    if lower is None or upper is None:
        bounds = _reader(spark, url, options).option(
            "query", f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}"
        ).load().first()
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if lower is None or upper is None:
        return _reader(spark, url, options).option("dbtable", table).option("fetchsize", str(fetch_size)).load()
    return (
        _reader(spark, url, options)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(max(upper, lower + 1)))
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetch_size))
        .load()
    )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    fetch_size: int = 10_000,
    options: Mapping[str, str] | None = None,
    **partitioning,
) -> DataFrame:
    """Rows of ``query`` run in the database; parallel when a partition column is given."""
    if partition_column:
        return read_partitioned(spark, url, query, partition_column, fetch_size=fetch_size, options=options,
                                **partitioning)
    return _reader(spark, url, dict(options or {})).option("query", query).option("fetchsize", str(fetch_size)).load()


def append_table(
    df: DataFrame,
    url: str,
    table: str,
    *,
    options: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to ``table``; repeated appends store the rows again."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**dict(options or {}))
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("append").save()
