"""Groups of rows that must all be compared, in cells of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_cells(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """``rows`` with a number ``cell`` in place of ``key``, so that any two rows with the same key meet in at least one cell.

    A key with at most ``most`` rows is one cell.  A larger one is split by a hash of ``item`` into parts of about
    that size, and each pair of parts is a cell, so none holds much more than twice ``most`` rows.  Now and then two
    keys share a cell."""
    large = (rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > most)
             .select(key, F.ceil(F.col("_n") / most).cast("int").alias("_parts")))
    dealt = (rows.join(large, key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("_part", F.pmod(F.xxhash64(item), F.col("_parts")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    cell = F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other"))
    return dealt.withColumn("cell", cell).drop(key, "_parts", "_part", "_other")
