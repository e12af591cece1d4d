"""Intermediate tables on the cluster's shared storage.

``save`` cuts a plan's lineage by writing it as Parquet under the folder that
``spark.checkpoint.dir`` names, so a lost executor never costs more than the
running step.  The shuffle files of the writing job go as soon as it ends, and
``drop`` removes tables that this process wrote and no longer needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopresence.session import join_path, new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: dict[str, bool] = {}


def save(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back."""
    spark = df.sparkSession
    path = join_path(new_run_dir(spark, name), "data")
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    _written[path] = True
    saved = spark.read.schema(df.schema).parquet(path)
    saved.saved_path = path
    return saved


def drop(*tables: DataFrame) -> None:
    """Delete tables that ``save`` wrote in this process, once nothing reads them."""
    for table in tables:
        path = getattr(table, "saved_path", None)
        if path is None or not _written.pop(path, False):
            continue
        jvm = table.sparkSession._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which follows the input's size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
