"""Structured Streaming jobs over raw vehicle telemetry.

The source is any stream with the broker record columns
``(kafka_partition, kafka_offset, vin_key, value, kafka_ts)``: Kafka in
production (``kafka_source``), or a folder of record files (``file_source``).
Progress and state live in the checkpoint folder, so a stopped query resumes
from its last committed batch without losing or repeating records; every
sink write is keyed by the batch id and overwrites its own output, so a batch
replayed after a failure replaces what it wrote before.

* ``start_buffer``        validate, quarantine rejects, stage JSON per vehicle and day
* ``start_latest_state``  per-vehicle latest message, kept in streaming state
* ``start_hourly_counts`` distinct messages per UTC hour and kind, late records included
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.telemetry import parse_records, utc_day, utc_hour, valid_messages
from ..operators import archive
from ..session import join_path

RAW_SCHEMA = "kafka_partition int, kafka_offset bigint, vin_key string, value string, kafka_ts timestamp"
FLUSH_INTERVAL = "30 seconds"


def file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Raw records from Parquet files appearing in folder ``path`` (only
    those whose name matches ``file_glob``, when given)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Raw records from a Kafka topic (needs the Kafka connector on the
    classpath), in the same columns as ``file_source``."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
            .option("startingOffsets", starting_offsets).load()
            .select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                    F.col("key").cast("string").alias("vin_key"), F.col("value").cast("string").alias("value"),
                    F.col("timestamp").alias("kafka_ts")))


def _trigger(writer, trigger):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_buffer(raw: DataFrame, buffer_path: str, rejects_path: str, checkpoint: str,
                 trigger: str = FLUSH_INTERVAL, max_records: int = archive.BUFFER_FILE_RECORDS) -> StreamingQuery:
    """Validate records, write rejects with their reason to their own table,
    and stage valid ones as JSON per vehicle, event day and batch (at most
    ``max_records`` per file), flushing every ``trigger`` interval."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch).persist()
        (parsed.where(F.col("reason").isNotNull())
         .select("kafka_partition", "kafka_offset", "vin_key", "reason", F.col("value").alias("raw"))
         .write.mode("overwrite").parquet(join_path(rejects_path, f"batch_id={batch_id}")))
        archive.write_buffer(archive.buffer_rows(parsed.where(F.col("reason").isNull())),
                             buffer_path, batch_id, max_records)
        parsed.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def buffered_messages(spark: SparkSession, buffer_path: str) -> DataFrame:
    """Distinct staged messages: ``(vin, message_id, ts, event_date, payload,
    kafka_ts)``, keeping the copy that arrived first."""
    rows = archive.distinct_staged(archive.read_buffer(spark, buffer_path).select(*archive.ARCHIVE_COLUMNS))
    return rows.select("vin", "message_id", "ts", utc_day("ts").alias("event_date"), "payload", "kafka_ts")


def _log_updates(out_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(out_path, f"batch_id={batch_id}"))
    return write_batch


def start_latest_state(raw: DataFrame, out_path: str, checkpoint: str,
                       trigger: str = FLUSH_INTERVAL) -> StreamingQuery:
    """Keep, per vin, the message with the greatest ``(ts, message_id)`` in
    streaming state; each batch logs the vins it changed.  A late record older
    than the kept one changes nothing."""
    valid = valid_messages(raw)
    latest = (valid.groupBy("vin")
              .agg(F.max(F.struct("ts", "message_id", "soc", "charging_state")).alias("s"))
              .select("vin", "s.ts", "s.message_id", "s.soc", "s.charging_state"))
    writer = (latest.writeStream.outputMode("update").foreachBatch(_log_updates(out_path))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def latest_state_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Current state per vin from the logged updates."""
    log = spark.read.parquet(out_path)
    return (log.groupBy("vin").agg(F.max(F.struct("ts", "message_id", "soc", "charging_state")).alias("s"))
            .select("vin", "s.ts", "s.message_id", "s.soc", "s.charging_state"))


def start_hourly_counts(raw: DataFrame, out_path: str, checkpoint: str,
                        trigger: str = FLUSH_INTERVAL) -> StreamingQuery:
    """Distinct messages per UTC event hour and kind.  De-duplication state
    holds every seen ``(vin, message_id)``, so copies never count twice and
    late records count whenever they arrive; each batch logs the counts it
    changed."""
    valid = valid_messages(raw)
    counts = (valid.dropDuplicates(["vin", "message_id"])
              .groupBy(utc_hour("ts").alias("hour"), "kind")
              .agg(F.count(F.lit(1)).alias("n_messages")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_log_updates(out_path))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def hourly_counts_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Current count per (hour, kind): counts only grow, so the largest
    logged value is the latest."""
    return spark.read.parquet(out_path).groupBy("hour", "kind").agg(F.max("n_messages").alias("n_messages"))
