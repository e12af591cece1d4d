"""Buffer, archive and streaming behaviour on small made-up telemetry
records, plus streaming restarts over the real raw table split in files."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from geopresence.operators import archive as ops
from geopresence.operators import fleet
from geopresence.session import join_path, new_run_dir, remove_own_files
from geopresence.sources.tables import Tables
from geopresence.streaming import telemetry as st
from sparkfixtures import assert_same_rows

RAW = "kafka_partition int, kafka_offset bigint, vin_key string, value string, kafka_ts timestamp"


def _msg(vin, mid, ts):
    # A made-up vehicle message in the broker's JSON layout.
    return json.dumps({"vin": vin, "message_id": mid, "ts": ts, "kind": "drive",
                       "data": {"odometer_km": 1.0, "soc": 0.5, "lat": 45.0, "lon": 2.0}})


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def _at(s):
    return dt.datetime.fromisoformat(s)


def test_only_own_files_can_be_removed(spark, tmp_path):
    foreign = tmp_path / "keep.json"
    foreign.write_text("{}")
    with pytest.raises(PermissionError):
        remove_own_files(spark.createDataFrame([(str(foreign),)], "file string"))
    assert foreign.exists()


@pytest.fixture(scope="module")
def raw_parts(spark, sf001):
    """The raw table split in three files by arrival time, to feed streams."""
    run = new_run_dir(spark, "raw-parts")
    raw = Tables(spark, sf001).telemetry_raw
    cuts = ["2024-03-11", "2024-03-21"]
    parts = [raw.where(F.col("kafka_ts") < F.lit(cuts[0]).cast("timestamp")),
             raw.where((F.col("kafka_ts") >= F.lit(cuts[0]).cast("timestamp"))
                       & (F.col("kafka_ts") < F.lit(cuts[1]).cast("timestamp"))),
             raw.where(F.col("kafka_ts") >= F.lit(cuts[1]).cast("timestamp"))]
    paths = []
    for i, p in enumerate(parts):
        path = join_path(run, f"part{i}")
        p.coalesce(1).write.parquet(path)
        paths.append(glob.glob(os.path.join(path, "*.parquet"))[0])
    return run, paths, raw


def _feed(run, paths):
    src = os.path.join(run, "feed")
    os.makedirs(src, exist_ok=True)
    for p in paths:
        target = os.path.join(src, os.path.basename(os.path.dirname(p)) + ".parquet")
        if not os.path.exists(target):
            with open(p, "rb") as a, open(target, "wb") as b:
                b.write(a.read())
    return src


def test_hourly_counts_resume_without_double_counting(spark, raw_parts):
    run, paths, raw = raw_parts
    out, ckpt = join_path(run, "hourly"), join_path(run, "hourly-ckpt")
    src = _feed(run, paths[:2])
    st.start_hourly_counts(st.file_source(spark, src, 1), out, ckpt, "available_now").awaitTermination()
    src = _feed(run, paths)
    st.start_hourly_counts(st.file_source(spark, src, 1), out, ckpt, "available_now").awaitTermination()
    from geopresence.functions.telemetry import utc_hour
    want = (fleet.messages(raw).groupBy(utc_hour("ts").alias("hour"), "kind").count())
    assert_same_rows(st.hourly_counts_table(spark, out), [tuple(r) for r in want.collect()])


def test_latest_state_resumes_with_the_same_state(spark, raw_parts):
    run, paths, raw = raw_parts
    out, ckpt = join_path(run, "latest"), join_path(run, "latest-ckpt")
    st.start_latest_state(st.file_source(spark, _feed(run, paths[:1]), 1), out, ckpt,
                          "available_now").awaitTermination()
    st.start_latest_state(st.file_source(spark, _feed(run, paths), 1), out, ckpt,
                          "available_now").awaitTermination()
    want = fleet.latest_state(fleet.messages(raw), ["soc", "charging_state"])
    assert_same_rows(st.latest_state_table(spark, out), [tuple(r) for r in want.collect()])


def test_stream_buffer_stages_each_message_once(spark, raw_parts):
    run, paths, raw = raw_parts
    buffer_path, ckpt = join_path(run, "buf"), join_path(run, "buf-ckpt")
    rejects = join_path(run, "rejects")
    st.start_buffer(st.file_source(spark, _feed(run, paths[:2]), 1), buffer_path, rejects, ckpt,
                    "available_now").awaitTermination()
    st.start_buffer(st.file_source(spark, _feed(run, paths), 1), buffer_path, rejects, ckpt,
                    "available_now").awaitTermination()
    msgs = fleet.messages(raw).select("vin", "message_id", "ts", F.col("day").alias("event_date"),
                                      "payload", F.col("arrival").alias("kafka_ts"))
    assert_same_rows(st.buffered_messages(spark, buffer_path), [tuple(r) for r in msgs.collect()])
    n_rejects = spark.read.parquet(rejects).count()
    assert n_rejects == fleet.rejected_records(raw).count()


def test_buffer_files_are_listed_and_read_by_tasks(spark):
    """The driver holds no list of the buffer's files, and rows and file names are those that Spark's reader gives."""
    buffer_path = join_path(new_run_dir(spark, "listed_by_tasks"), "buffer")
    # Vehicle names made up for the test, with signs that folders or addresses escape.
    vins = ["V1", "a b", "50%", "x+y", "é/ü", "q?#[1]"]
    rows = spark.createDataFrame([(v, i) for v in vins for i in range(3)], "vin string, message_id bigint").selectExpr(
        "vin", "message_id", "timestamp'2024-03-05 10:00:00.000001Z' ts", "'{\"a\": \"é\\u2028\"}' payload",
        "timestamp'2024-03-05 11:00:00Z' kafka_ts", "0 kafka_partition", "message_id kafka_offset", "date'2024-03-05' event_date")
    ops.write_buffer(rows, buffer_path, 7, max_records=2)
    staged = ops.read_buffer(spark, buffer_path)
    assert staged.inputFiles() == []
    assert_same_rows(staged.select(*rows.columns), [tuple(r) for r in rows.collect()])
    assert {r[0] for r in staged.select("batch_id").collect()} == {7}
    by_spark = (spark.read.schema("message_id bigint").option("recursiveFileLookup", True).json(buffer_path)
                .selectExpr("_metadata.file_path", "message_id"))
    assert_same_rows(staged.select("file", "message_id"), [tuple(r) for r in by_spark.collect()])
