"""A small versioned Parquet table for upserts without a table format.

Each upsert writes a complete new version under ``<path>/v=<n>`` and never
touches older ones, so a failed write leaves the previous version current and
a retried upsert recomputes from it.  Readers take the highest complete
version (one holding a ``_SUCCESS`` marker).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path


class StateTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def versions(self) -> list[int]:
        """Complete versions, oldest first (a listing of the table folder)."""
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                    self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self.versions()
        if not v:
            return None
        return self.spark.read.parquet(join_path(self.path, f"v={v[-1]}"))

    def upsert(self, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Write ``merge(current)`` as the next version and return it."""
        v = self.versions()
        nxt = (v[-1] + 1) if v else 1
        target = join_path(self.path, f"v={nxt}")
        merge(self.current()).write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)
