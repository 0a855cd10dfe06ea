"""Stable pseudonyms for personal data, also inside arrays and sub-documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pseudonym(text: Column, secret: str) -> Column:
    """The SHA-256 digest of ``secret`` followed by ``text``: equal texts stay equal, null stays null."""
    return F.sha2(F.concat(F.lit(secret), text), 256)


def masked(docs: DataFrame, fields: Mapping[str, Sequence[str]], secret: str, blank: Sequence[str] = ()) -> DataFrame:
    """``docs`` with pseudonyms in the named ``fields`` of structs and of arrays of structs; ``blank`` columns are null."""

    def replaced(names: Sequence[str]) -> Callable[[Column], Column]:
        def replace(struct: Column) -> Column:
            for name in names:
                struct = struct.withField(name, pseudonym(struct[name], secret))
            return struct

        return replace

    new = {
        column: F.transform(column, replaced(names))
        if isinstance(docs.schema[column].dataType, T.ArrayType) else replaced(names)(F.col(column))
        for column, names in fields.items()
    }
    return docs.withColumns(new | {c: F.lit(None).cast(docs.schema[c].dataType) for c in blank})
