"""Telling rows apart where ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame, *columns: str, row: str | None = None) -> Column:
    """The column that ``row`` names, else a 64-bit hash of the given columns (all, if none are given).

    It follows from the row alone, so it is the same whenever the rows are read again."""
    if row is not None:
        return F.col(row).cast("long")
    own = [F.col(f"`{c}`") for c in columns or docs.columns]
    return F.xxhash64(*own, *(c.isNull() for c in own))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no column of that name in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
