"""Neighbouring rows within a key, without giving any key to one task.

Rows are dealt out by ranges of (key, order), so a key that holds a large share
of them spans many ranges.  Each range finds its rows' neighbours with windows of its
own; the neighbours across its ends come from a small summary of first and
last rows per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def with_neighbours(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the key's row before, ``_before``, and after, ``_after``, each as a
    struct of all other columns, and ``_part``, the number of the row's range.

    ``order`` tells the rows of a key apart."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range id is written with the rows: every branch below must see the
    # same ranges, which re-running the exchange per branch would not promise.
    ranged = materialize(rows.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()), name)
    row = F.struct(*order, *[c for c in rows.columns if c not in (key, *order)])
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    by_part = Window.partitionBy(key).orderBy("_part")
    ends = (ranged.groupBy(key, "_part").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
            .select(key, "_part", F.lag("_last").over(by_part).alias("_from"), F.lead("_first").over(by_part).alias("_to")))
    return (ranged.withColumns({"_before": F.lag(row).over(inside), "_after": F.lead(row).over(inside)})
            .join(ends, [key, "_part"])
            .withColumns({"_before": F.coalesce("_before", "_from"), "_after": F.coalesce("_after", "_to")})
            .drop("_from", "_to"))
