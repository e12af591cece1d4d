"""Session settings and shared scratch storage.

Jobs that write intermediate tables (buffers, archives, maps, streaming
checkpoints) place them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage visible to every executor.  When the
setting is absent and Spark runs in local mode, a private folder is created
for the session; on a cluster an absent setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# (broadcasting a side only when its measured size is under the threshold, and
# falling back to a sort-merge join otherwise), splits skewed join partitions
# and coalesces small shuffle partitions.  Streaming state lives in RocksDB so
# that large keyed state (per-message de-duplication) spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "geopresence",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    In local mode an unset value is replaced by a fresh private folder (and
    recorded in the session so later calls agree); on a cluster it must be set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: point it at shared storage (for example an "
            "object-store or HDFS folder) so intermediate tables survive executor loss")
    root = tempfile.mkdtemp(prefix="geopresence-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


# Folders created by this process; only files under them may be removed.
_OWN_RUN_DIRS: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    path = _join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    _OWN_RUN_DIRS.add(path.rstrip("/"))
    return path


def remove_own_files(files) -> int:
    """Delete the files that the column ``file`` of a DataFrame names, in parallel on the executors.

    All must lie in run folders that this process created; if any does not (because its path
    came from an argument, a setting or the data), nothing is deleted.  Returns the number deleted."""
    from pyspark.sql import functions as F

    from .sources.stores import remove_files
    plain = F.regexp_replace("file", "^file:/*", "/")
    own = F.lit(False)
    for folder in _OWN_RUN_DIRS:
        own |= plain.startswith(re.sub("^file:/*", "/", folder).rstrip("/") + "/")
    foreign = files.where(~own).select("file").first()
    if foreign:
        raise PermissionError(f"refusing to delete {foreign[0]}: not created by this run")
    # A small table of names would else be a few tasks, however many files it names.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("file").repartition(tasks).mapInArrow(remove_files, "n bigint")
            .agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    return _join(base, *parts)


def materialize(df, job: str):
    """Write ``df`` as Parquet in a fresh run folder and return it read back.

    Used where one intermediate feeds several branches of a plan: it is
    computed once, its lineage is cut, and it survives executor loss (the
    folder is on shared storage)."""
    path = join_path(new_run_dir(df.sparkSession, job), "data")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
