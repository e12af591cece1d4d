"""Streaming jobs run to completion over the raw record table.

Each function streams ``telemetry_raw`` through its Structured Streaming
query with an ``availableNow`` trigger (process what exists, then stop),
checkpointing in a fresh folder of the session's shared storage, and returns
the resulting table.  In production the same ``start_*`` functions run
continuously on a Kafka source with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path, new_run_dir
from ..sources.tables import TELEMETRY_RAW, table_path
from ..streaming import telemetry as st


def _source(spark: SparkSession, folder: str) -> DataFrame:
    """The record table as a stream, whether it is one file or a folder of part files.

    A plain stream path must be a folder; a pattern, here one that fits this name only, may also be a file."""
    path = table_path(folder, TELEMETRY_RAW)
    return st.file_source(spark, f"{path[:-1]}[{path[-1]}]")


def telemetry_stream_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw records into the JSON buffer; return the distinct messages staged."""
    run = new_run_dir(spark, "stream_buffer")
    buffer_path = join_path(run, "buffer")
    q = st.start_buffer(_source(spark, folder), buffer_path, join_path(run, "rejects"),
                        join_path(run, "checkpoint"), trigger="available_now")
    q.awaitTermination()
    return st.buffered_messages(spark, buffer_path)


def streaming_vehicle_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw records into the per-vehicle latest state; return it."""
    run = new_run_dir(spark, "stream_state")
    out = join_path(run, "updates")
    q = st.start_latest_state(_source(spark, folder), out, join_path(run, "checkpoint"), trigger="available_now")
    q.awaitTermination()
    return st.latest_state_table(spark, out)


def streaming_hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw records into hourly distinct-message counts; return them."""
    run = new_run_dir(spark, "stream_hourly")
    out = join_path(run, "updates")
    q = st.start_hourly_counts(_source(spark, folder), out, join_path(run, "checkpoint"),
                               trigger="available_now")
    q.awaitTermination()
    return st.hourly_counts_table(spark, out)
