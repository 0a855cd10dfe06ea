"""Date and decimal normalisation for the document store.

The store keeps datetimes, not dates, and 128-bit decimals with at most 34
significant digits.  Dates therefore become naive midnight timestamps
(``TIMESTAMP_NTZ``, so the session time zone never shifts them) and
decimals keep their value and scale; a decimal type wide enough to exceed
34 digits gets a runtime guard that fails the job on such a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Significant digits a 128-bit decimal (IEEE 754 decimal128) can hold.
DECIMAL128_DIGITS = 34


def date_to_midnight(col: Column | str) -> Column:
    """A date as the naive datetime at 00:00 of the same calendar day.

    Timestamps of either kind pass through (``TIMESTAMP_NTZ`` unchanged).
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.TimestampNTZType())


def decimal_to_decimal128(col: Column | str, dtype: T.DecimalType) -> Column:
    """Carry a decimal into the store's 128-bit decimal exactly.

    Value and scale are kept.  Types of at most 34 digits cannot overflow,
    so they pass through untouched; wider types fail the job on a value
    whose unscaled digits exceed 34.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype.precision <= DECIMAL128_DIGITS:
        return c
    unscaled = F.regexp_replace(F.abs(c).cast("string"), r"[.]", "")
    digits = F.length(F.regexp_replace(unscaled, r"^0+", ""))
    return F.when(
        c.isNotNull() & (digits > DECIMAL128_DIGITS),
        F.raise_error(F.lit("decimal value exceeds 34 significant digits")),
    ).otherwise(c).cast(dtype)


def decimal_text(col: Column | str) -> Column:
    """Plain text of a decimal with exactly its scale (``1.50`` stays ``1.50``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def naive_timestamp(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive ``datetime``, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def normalize_types(df: DataFrame) -> DataFrame:
    """Apply the date and decimal conversions to every top-level column by type.

    Only top-level columns change; fields inside structs and arrays do not.
    Column names and order are kept, and applying it twice equals applying
    it once.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(date_to_midnight(F.col(f"`{f.name}`")).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(decimal_to_decimal128(F.col(f"`{f.name}`"), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)
