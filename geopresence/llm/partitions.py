"""Running a function on whole partitions, each of which holds one number's rows.

Grouping by a bucket number hashes it once more, so that some partitions get
several buckets and others none.  Here bucket k is partition k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_by_number(rows: DataFrame, number: str, count: int, use: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``use(rows)`` for each value of ``number``, from 0 to less than ``count``, that has rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if len(b)]:
            yield from use(pa.Table.from_batches(held)).to_batches()
    return rows.repartitionById(count, number).mapInArrow(run, schema)


def apply_to_both(left: DataFrame, right: DataFrame, number: str, count: int,
                  use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``use(left rows, right rows)`` for each value of ``number`` that has left rows.

    Apart from ``number``, the two have no column in common."""
    columns, others = left.columns, right.columns
    both = left.withColumn("_left", F.lit(True)).unionByName(right.withColumn("_left", F.lit(False)), allowMissingColumns=True)

    def run(rows: pa.Table) -> pa.Table:
        is_left = rows.column("_left")
        own = rows.filter(is_left).select(columns)
        return use(own, rows.filter(pa.compute.invert(is_left)).select(others)) if len(own) else pa.table({})
    return apply_by_number(both, number, count, run, schema)
