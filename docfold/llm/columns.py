"""Names for columns that an operator adds to a user's table for its own work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``table`` has no such column (upper and lower case are equal)."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
