"""Telemetry buffer and daily Parquet archive.

Valid messages are staged as JSON in a buffer laid out by micro-batch,
vehicle and event day (``batch_id=…/vin=…/event_date=…``), at most 1000
records per file.  A nightly job compacts one event day into the archive, one Parquet
file per vehicle per day under ``year=…/month=…/day=…/vin=…``, merging rows
archived earlier so late arrivals are added without doubling anything.  Buffer
files are removed only once every row they hold is in the archive.

A buffer batch replaces exactly its own ``batch_id=…`` folder.  Staging and compaction
write new files to a fresh folder and move it into place once they
are complete; the folder it replaces is moved aside, never deleted, and a run
that finds a day moved aside but not replaced starts from there.  A job that
fails at any point therefore loses nothing when it is run again.
"""

from __future__ import annotations

import itertools
import sys
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.telemetry import utc_day
from ..sources import stores

# Executors may not have this package installed: ship this module's code with the tasks that write files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_PARTITIONS = ["vin", "event_date"]
ARCHIVE_PARTITIONS = ["year", "month", "day", "vin"]
BUFFER_FILE_RECORDS = 1000
# JSON timestamps keep microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Arrow's files have dates of today's calendar, however old the dates.
CALENDAR = ("datetimeRebaseMode", "CORRECTED")

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

BUFFER_SCHEMA = ("message_id bigint, ts timestamp, payload string, kafka_ts timestamp, "
                 "kafka_partition int, kafka_offset bigint")
ARCHIVE_SCHEMA = f"{BUFFER_SCHEMA}, year int, month int, day int, vin string"
ARCHIVE_COLUMNS = ["vin", "message_id", "ts", "payload", "kafka_ts", "kafka_partition", "kafka_offset"]


def _write_tasks(df: DataFrame) -> int:
    """Tasks for a write that makes one file per key: the shuffle partition
    count, stated explicitly so adaptive coalescing cannot fold thousands of
    small per-vehicle files into a few sequential writers."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def buffer_rows(records: DataFrame) -> DataFrame:
    """Valid records of one batch in buffer form, copies within the batch
    collapsed onto the earliest (kafka_ts, partition, offset)."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    kept = F.struct("ts", F.col("value").alias("payload"), "kafka_ts", "kafka_partition", "kafka_offset")
    return (records.groupBy("vin", "message_id").agg(F.min_by(kept, order).alias("r"))
            .select("vin", "message_id", "r.*")
            .withColumn("event_date", utc_day("ts")))


def _write_files(rows: DataFrame, folders: list[str], root: str, write_part) -> None:
    """Write sorted ``rows`` as files under ``root``, in a folder for each value of the columns ``folders``.

    The rows of a folder lie together in each partition; ``write_part(folder, runs, task)`` writes them from
    their record batches.  Vehicles times days are very many small files, each of which costs Spark's own
    writers far more than its rows."""
    def write(batches):
        task = TaskContext.get().partitionId()

        def runs():
            for batch in batches:
                keys = pa.StructArray.from_arrays([batch.column(c) for c in folders], folders)
                # Arrow finds runs of plain values only.
                names = ["/".join(stores.partition_folder(c, v) for c, v in key.items()) for key in keys.to_pylist()]
                kept = batch.drop_columns(folders)
                for begin, end in stores.equal_runs(pa.array(names, pa.string())):
                    yield names[begin], kept.slice(begin, end - begin)
        n = 0
        for folder, own in itertools.groupby(runs(), lambda run: run[0]):
            write_part(f"{root}/{folder}", (batch for _, batch in own), task)
            n += 1
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})
    _make_folder(rows.sparkSession, root)
    rows.mapInArrow(write, "n bigint").agg(F.sum("n")).collect()


def _make_folder(spark: SparkSession, path: str) -> None:
    folder, fs = _folder(spark, path)
    fs.mkdirs(folder)


def _write_json(max_records: int):
    """A writer of lines in JSON, at most ``max_records`` to a file."""
    def write_part(folder: str, runs, task: int) -> None:
        lines = (line for batch in runs for line in batch.column("line").to_pylist())
        for number in itertools.count():
            if not (some := list(itertools.islice(lines, max_records))):
                return
            stores.write_file(f"{folder}/part-{task:05d}-{number:05d}.json", [("\n".join(some) + "\n").encode()], uuid.uuid4().hex)
    return write_part


def _write_parquet(folder: str, runs, task: int) -> None:
    """One Parquet file of all rows."""
    first = next(runs)
    with stores.new_file(f"{folder}/part-{task:05d}.parquet", uuid.uuid4().hex) as out, pq.ParquetWriter(out, first.schema) as writer:
        for batch in itertools.chain([first], runs):
            writer.write_batch(batch)


def write_buffer(rows: DataFrame, buffer_path: str, batch_id: int,
                 max_records: int = BUFFER_FILE_RECORDS) -> None:
    """Stage one batch as JSON under ``batch_id=<n>/``, one folder per
    vehicle and day, at most ``max_records`` per file.  Re-running a batch
    replaces exactly its own folder, once the new one is complete.

    A vehicle numbers its messages, so blocks of ``max_records`` numbers fill about a file each;
    a busy vehicle's day is written block by block, by as many tasks."""
    spark, root = rows.sparkSession, buffer_path.rstrip("/")
    block = F.floor(F.col("message_id") / F.lit(max_records))
    line = F.to_json(F.struct(*[c for c in rows.columns if c not in BUFFER_PARTITIONS]), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    # Names that begin with "_" are no part of the table.
    staged = f"{root}/_staged/{uuid.uuid4().hex}"
    _write_files(rows.repartition(_write_tasks(rows), "vin", "event_date", block)
                 .sortWithinPartitions(*BUFFER_PARTITIONS, "message_id").select(*BUFFER_PARTITIONS, line.alias("line")),
                 BUFFER_PARTITIONS, staged, _write_json(max_records))
    _put_in_place(spark, staged, f"{root}/batch_id={batch_id}", f"{root}_replaced/batch_id={batch_id}")


def _with_folder_keys(rows: DataFrame, keys: dict[str, str]) -> DataFrame:
    """``rows`` with the columns ``keys``, taken from the names of the folders that their ``file`` is in."""
    # Signs are escaped once in folders' names and once more in addresses; a plus stands for itself in both.
    plain = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return rows.withColumns({k: plain(plain(F.regexp_extract("file", f"/{k}=([^/]*)/", 1))).cast(t) for k, t in keys.items()})


def _read_small_files(spark: SparkSession, form: str, path: str, schema: str, keys: dict[str, str], **options) -> DataFrame:
    """All files below ``path`` (a pattern may stand for several folders) with the ``file`` each row came from.

    The columns ``keys`` come from the folders' names here, as Spark's own search for partitions takes time with
    the square of their number.  As many tasks as a shuffle has list and read the files: a task for each few of
    them would take longer than its work."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(tasks))
    try:
        rows = spark.read.schema(schema).options(recursiveFileLookup=True, **options).format(form).load(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    return _with_folder_keys(rows.select("*", F.col("_metadata.file_path").alias("file")).coalesce(tasks), keys)


def read_buffer(spark: SparkSession, buffer_path: str, day: str | None = None) -> DataFrame:
    """Staged rows, of one event day or all, with the file each came from (``file``).  Of one
    day, only that day's folders are listed and read."""
    path, keys = buffer_path.rstrip("/"), {"vin": "string", "event_date": "date", "batch_id": "bigint"}
    if day is None:
        return _with_folder_keys(_read_whole_buffer(spark, path), keys)
    path += f"/batch_id=*/vin=*/event_date={day}"
    pattern, fs = _folder(spark, path)
    if not fs.globStatus(pattern):
        return spark.createDataFrame([], f"{BUFFER_SCHEMA}, vin string, event_date date, batch_id bigint, file string")
    return _read_small_files(spark, "json", path, BUFFER_SCHEMA, keys, timestampFormat=JSON_TIMESTAMP_FORMAT)


def _read_whole_buffer(spark: SparkSession, path: str) -> DataFrame:
    """All staged rows with their ``file``.

    Tasks list the folders and read the files.  Over all days there are so many small files that a list of them
    would fill the driver's memory, and Spark's reader takes far longer to open one than to read it."""
    folder, fs = _folder(spark, path)
    if not fs.exists(folder):
        raise FileNotFoundError(f"no buffer at {path}")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = spark.createDataFrame([(fs.makeQualified(folder).toString(),)], "folder string")
    for _level in ("batch_id", "vin"):
        folders = folders.mapInArrow(stores.list_folders, "folder string").repartition(tasks)
    row = F.from_json("line", BUFFER_SCHEMA, {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    return folders.mapInArrow(stores.read_lines, "file string, line string").select("file", row.alias("r")).select("r.*", "file")


def distinct_staged(rows: DataFrame) -> DataFrame:
    """One row per (vin, message_id): the copy with the earliest kafka_ts
    (ties: lowest partition, then offset)."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    kept = F.struct("ts", "payload", "kafka_ts", "kafka_partition", "kafka_offset")
    return (rows.groupBy("vin", "message_id").agg(F.min_by(kept, order).alias("r"))
            .select("vin", "message_id", "r.*"))


def with_archive_keys(rows: DataFrame) -> DataFrame:
    d = utc_day("ts")
    return rows.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def _move_aside(spark: SparkSession, target, aside_path: str) -> None:
    """Move a folder under ``aside_path``, where later ones sort after earlier ones."""
    aside, fs = _folder(spark, aside_path)
    fs.mkdirs(aside)
    number = len(fs.listStatus(aside))
    if not fs.rename(target, _folder(spark, f"{aside.toString()}/{number:08d}")[0]):
        raise OSError(f"cannot move {target.toString()} aside")


def _put_in_place(spark: SparkSession, staged: str, path: str, aside_path: str) -> None:
    """Move a complete folder to ``path``; one that is there already is moved aside."""
    target, fs = _folder(spark, path)
    if fs.exists(target):
        _move_aside(spark, target, aside_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_folder(spark, staged)[0], target):
        raise OSError(f"cannot move {staged} to {path}")


def write_archive(rows: DataFrame, archive_path: str) -> None:
    """Write a whole archive, one file per vehicle and day; one that is there already is
    moved aside once the new one is complete."""
    spark = rows.sparkSession
    staged = f"{archive_path.rstrip('/')}_staged/{uuid.uuid4().hex}"
    _write_files(with_archive_keys(rows).select(*ARCHIVE_COLUMNS, "year", "month", "day")
                 .repartition(_write_tasks(rows), *ARCHIVE_PARTITIONS)
                 .sortWithinPartitions(*ARCHIVE_PARTITIONS, "message_id"), ARCHIVE_PARTITIONS, staged, _write_parquet)
    _put_in_place(spark, staged, archive_path.rstrip("/"), replaced_folder(archive_path, "all"))


def day_folder(archive_path: str, day: str) -> str:
    y, m, d = (int(x) for x in day.split("-"))
    return f"{archive_path.rstrip('/')}/year={y}/month={m}/day={d}"


def _folder(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def replaced_folder(archive_path: str, day: str) -> str:
    """Where the folders of a day go that newer ones have replaced."""
    return f"{archive_path.rstrip('/')}_replaced/{day}"


def write_archive_day(rows: DataFrame, archive_path: str, day: str, staging_path: str) -> None:
    """Replace one day of the archive with ``rows`` (all of that day), one
    file per vehicle; other days are untouched.

    The files are written to a new folder under ``staging_path``, which must
    be on the archive's file system, and moved into place when complete."""
    spark = rows.sparkSession
    staged = f"{staging_path.rstrip('/')}/{uuid.uuid4().hex}"
    _write_files(rows.select(*ARCHIVE_COLUMNS).repartition(_write_tasks(rows), "vin")
                 .sortWithinPartitions("vin", "message_id"), ["vin"], staged, _write_parquet)
    _put_in_place(spark, staged, day_folder(archive_path, day), replaced_folder(archive_path, day))


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with its partition columns; filters on year, month, day
    and vin prune folders."""
    return spark.read.schema(ARCHIVE_SCHEMA).option(*CALENDAR).option("basePath", archive_path).parquet(archive_path)


def read_whole_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with its partition columns, for jobs that read all of it."""
    return _read_small_files(spark, "parquet", archive_path, BUFFER_SCHEMA, {"year": "int", "month": "int", "day": "int", "vin": "string"},
                             **dict([CALENDAR])).drop("file")


def archive_day(spark: SparkSession, archive_path: str, day: str) -> DataFrame | None:
    """Archived rows of one day, or None when the day has none yet.

    Only the day's folder is listed.  If a run failed after it moved the day
    aside, the folder it moved is read."""
    y, m, d = (int(x) for x in day.split("-"))
    path, fs = _folder(spark, day_folder(archive_path, day))
    if not fs.exists(path):
        aside, _ = _folder(spark, replaced_folder(archive_path, day))
        older = sorted(x.getPath().toString() for x in fs.listStatus(aside)) if fs.exists(aside) else []
        if not older:
            return None
        path, _ = _folder(spark, older[-1])
    return (_read_small_files(spark, "parquet", path.toString(), BUFFER_SCHEMA, {"vin": "string"}, **dict([CALENDAR])).drop("file")
            .withColumns({"year": F.lit(y), "month": F.lit(m), "day": F.lit(d)}))


def day_summary(archive: DataFrame) -> DataFrame:
    """Per (day, vin) of archive rows: rows and first/last event time."""
    return (archive.withColumn("day", F.make_date("year", "month", "day"))
            .groupBy("day", "vin").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def reconcile_buffer(buffer: DataFrame, archive: DataFrame) -> DataFrame:
    """Per buffer file: rows, rows not yet in the archive, and whether the
    file may be removed (every row archived)."""
    archived = archive.select("vin", "message_id").distinct().withColumn("_archived", F.lit(True))
    return (buffer.select("file", "vin", "message_id")
            .join(archived, ["vin", "message_id"], "left")
            .groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.count_if(F.col("_archived").isNull()).alias("n_unarchived"))
            .withColumn("purgeable", F.col("n_unarchived") == 0))


def previous_day_messages(msgs: DataFrame, run_date: str, ts: str = "ts") -> DataFrame:
    """Messages of the UTC day before ``run_date`` (a one-day tumbling
    window taken from an argument, never from the clock): 23:59:59.999999
    and the next 00:00:00 fall on different days."""
    day = F.date_sub(F.lit(run_date).cast("date"), 1)
    return msgs.where(utc_day(ts) == day)


def history_from_archive(spark: SparkSession, archive_path: str, vin: str, first_day: str,
                         last_day: str) -> DataFrame:
    """One vehicle's archived messages over ``[first_day, last_day]``.

    Filters on the partition columns (``vin`` and the date parts), so only
    that vehicle's folders of those days are listed and read; nothing else
    of the archive is touched."""
    lo = F.lit(first_day).cast("date")
    hi = F.lit(last_day).cast("date")
    day = F.make_date("year", "month", "day")
    return (read_archive(spark, archive_path)
            .where((F.col("vin") == vin) & day.between(lo, hi)
                   & F.col("year").between(F.year(lo), F.year(hi)))
            .select("vin", "message_id", "ts", "payload", day.alias("day")))
