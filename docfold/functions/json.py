"""Typed JSON for a document store's bulk import.

Plain JSON loses types: decimals become binary floats and timestamps become
strings.  The store's extended JSON keeps them: a decimal is written as
``{"$numberDecimal": "<plain text with its scale>"}`` and a timestamp as
``{"$date": "yyyy-MM-ddTHH:mm:ss.SSSZ"}`` (naive timestamps read as UTC).
:func:`typed_value` rewrites a column of any nested type into that form
with built-in expressions, so ``to_json`` can render it on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def typed_value(col: Column, dtype: T.DataType) -> Column:
    """``col`` of type ``dtype`` with decimals and datetimes wrapped as typed objects."""
    if isinstance(dtype, T.DecimalType):
        return F.when(col.isNotNull(), F.struct(col.cast("string").alias("$numberDecimal")))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(col.isNotNull(), F.struct(F.date_format(col, _DATE_FORMAT).alias("$date")))
    if isinstance(dtype, T.TimestampType):
        utc = F.to_utc_timestamp(col, F.current_timezone())
        return F.when(col.isNotNull(), F.struct(F.date_format(utc, _DATE_FORMAT).alias("$date")))
    if isinstance(dtype, T.DateType):
        return F.when(col.isNotNull(), F.struct(F.date_format(col.cast(T.TimestampNTZType()), _DATE_FORMAT).alias("$date")))
    if isinstance(dtype, T.StructType):
        inner = F.struct(*[typed_value(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(col.isNotNull(), inner)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: typed_value(x, dtype.elementType))
    return col


def typed_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row holding ``columns`` (default all), in order, nulls written."""
    names = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    doc = F.struct(*[typed_value(F.col(f"`{n}`"), fields[n]).alias(n) for n in names])
    return F.to_json(doc, {"ignoreNullFields": "false"})
