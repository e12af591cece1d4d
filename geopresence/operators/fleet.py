"""Fleet telemetry: validated messages, de-duplication and daily reports.

Raw broker records are parsed once into typed messages (``valid_records``).  A message is a
distinct ``(vin, message_id)``; re-sent copies collapse onto the copy that
arrived first.  Every report is an aggregation with map-side partial
aggregation, so a vehicle that sends a large share of all records does not
concentrate its raw rows in one task: the de-duplication key includes the
message id, and later groupings see one row per message or per vehicle-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.telemetry import (MESSAGE_FIELDS, RAW_KEYS, READINGS, hours_between, invalid_records,
                                   seconds_between, utc_day, valid_messages)
from .ranges import with_neighbours

MESSAGE_KEY = ["vin", "message_id"]
MESSAGE_COLUMNS = ["vin", "message_id", "ts", "day", *MESSAGE_FIELDS]


def valid_records(raw: DataFrame) -> DataFrame:
    """One row per valid record, copies included."""
    return valid_messages(raw)


def rejected_records(raw: DataFrame) -> DataFrame:
    """One row per invalid record with its reason and the raw value."""
    return invalid_records(raw).select(*RAW_KEYS, "vin_key", "reason", F.col("value").alias("raw"))


def ingested_messages(raw: DataFrame) -> DataFrame:
    """Typed messages, one per valid record (copies included), with the raw
    payload kept."""
    return valid_records(raw).select(*RAW_KEYS, "vin", "message_id", "ts", *MESSAGE_FIELDS,
                                     F.col("value").alias("payload"))


ALL_MESSAGE_COLUMNS = ["ts", "day", *MESSAGE_FIELDS, "payload"]
# Message columns the cleaning and segmentation jobs read (no raw payload).
CLEAN_COLUMNS = ["ts", "day", *MESSAGE_FIELDS]


def distinct_messages(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse copies: one row per ``(vin, message_id)``, taken from the copy
    with the earliest ``kafka_ts`` (ties: lowest partition, then offset).

    Output: ``vin, message_id``, the message ``columns`` (default: all of
    ``ALL_MESSAGE_COLUMNS``) and ``arrival``, that earliest ``kafka_ts``.
    ``min_by`` aggregates partially on the map side, so copies merge before
    the shuffle; naming only the columns a report needs keeps the raw payload
    (the widest column) out of the shuffle, since fields inside the
    aggregated struct cannot be pruned later.
    """
    columns = ALL_MESSAGE_COLUMNS if columns is None else columns
    source = {c: F.col("value") if c == "payload" else F.col(c) for c in columns}
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    kept = F.struct(*[source[c].alias(c) for c in columns], "kafka_ts")
    return (records.groupBy(*MESSAGE_KEY)
            .agg(F.min_by(kept, order).alias("m"))
            .select(*MESSAGE_KEY, *[f"m.{c}" for c in columns], F.col("m.kafka_ts").alias("arrival")))


def messages(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid messages of a raw record table (see ``distinct_messages``)."""
    return distinct_messages(valid_records(raw), columns)


def unregistered_vehicle_messages(msgs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Payload vins absent from the register, with message counts and span."""
    return (msgs.join(vehicles.select("vin"), "vin", "left_anti")
            .groupBy("vin").agg(F.count(F.lit(1)).alias("n_messages"),
                                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


STATE_FIELDS = ["odometer_km", "soc", "lat", "lon", "charging_state"]


def latest_state(msgs: DataFrame, fields: list[str] = STATE_FIELDS) -> DataFrame:
    """Per vin, the message with the greatest ``ts`` (ties: greatest
    ``message_id``).  ``max`` over a struct is a partial aggregate."""
    best = F.max(F.struct("ts", "message_id", *fields)).alias("s")
    return msgs.groupBy("vin").agg(best).select("vin", "s.ts", "s.message_id", *[f"s.{f}" for f in fields])


def latest_state_per_day(msgs: DataFrame, fields: list[str] = STATE_FIELDS) -> DataFrame:
    """Each day's increment to the state table: per (vin, day) the latest
    message, by ``(ts, message_id)``."""
    best = F.max(F.struct("ts", "message_id", *fields)).alias("s")
    return (msgs.groupBy("vin", "day").agg(best)
            .select("vin", "day", "s.ts", "s.message_id", *[f"s.{f}" for f in fields]))


def merge_latest_state(state: DataFrame | None, incoming: DataFrame,
                       fields: list[str] = STATE_FIELDS) -> DataFrame:
    """Upsert ``incoming`` messages into a current-state table by vin: a row
    changes only when the incoming message is later by ``(ts, message_id)``.

    The merge is a per-vin maximum, so applying days in any order, or one day
    twice, gives the same table.
    """
    cols = ["vin", "ts", "message_id", *fields]
    fresh = latest_state(incoming, fields).select(*cols)
    if state is None:
        return fresh
    return latest_state(state.select(*cols).unionByName(fresh), fields)


def vehicle_daily_stats(msgs: DataFrame) -> DataFrame:
    """Per (day, vin): messages, odometer distance and state-of-charge range."""
    return msgs.groupBy("day", "vin").agg(
        F.count(F.lit(1)).alias("n_messages"),
        (F.max("odometer_km") - F.min("odometer_km")).alias("distance_km"),
        F.min("soc").alias("min_soc"), F.max("soc").alias("max_soc"))


def fleet_daily_summary(msgs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per (fleet, day): registered vehicles reporting and their messages.

    Messages are first reduced to (vin, day) counts, so the join with the
    register sees one row per vehicle-day rather than one per message.
    """
    per_vehicle_day = msgs.groupBy("vin", "day").agg(F.count(F.lit(1)).alias("n"))
    fleet = vehicles.where(F.col("fleet_id").isNotNull()).select("vin", "fleet_id")
    return (per_vehicle_day.join(fleet, "vin")
            .groupBy("fleet_id", "day")
            .agg(F.count(F.lit(1)).alias("n_vehicles"), F.sum("n").cast("bigint").alias("n_messages")))


def busiest_vin(records: DataFrame) -> DataFrame:
    """One-row frame: the payload vin with the most valid records (ties:
    smallest vin)."""
    counts = records.groupBy("vin").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("vin", F.struct(-F.col("n"), F.col("vin"))).alias("vin"))


def of_vehicles(records: DataFrame, vin_frame: DataFrame) -> DataFrame:
    """Records of the vehicles in ``vin_frame``, a frame of a few vins that is broadcast."""
    return records.join(F.broadcast(vin_frame.select("vin")), "vin", "left_semi")


def vehicle_history(msgs: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Messages over ``[first_day, last_day]``; the day range is a literal
    predicate (pushed into the scan of an archive partitioned by day)."""
    return (msgs.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .select("message_id", "ts", "kind", "payload"))


def telemetry_daily_audit(records: DataFrame) -> DataFrame:
    """Per arrival day (UTC date of ``kafka_ts``): records, invalid, valid,
    distinct messages among the valid ones, and copies.

    ``records`` is ``parse_records`` output.  One pass: records are first
    counted per (arrival day, vin, message_id), where every invalid record
    of a day falls in the one null key, then rolled up per day.
    """
    per_key = (records.withColumn("arrival_day", utc_day("kafka_ts"))
               .groupBy("arrival_day", *MESSAGE_KEY)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNull()).alias("v")))
    return (per_key.groupBy("arrival_day").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.sum("v").cast("bigint").alias("n_valid"),
        F.count_if(F.col("vin").isNotNull()).alias("n_distinct"))
        .select("arrival_day", "n_records", (F.col("n_records") - F.col("n_valid")).alias("n_invalid"),
                "n_valid", "n_distinct", (F.col("n_valid") - F.col("n_distinct")).alias("n_copies")))


def late_arrivals_report(msgs: DataFrame) -> DataFrame:
    """Per event day: messages, those arriving at or after the next UTC
    midnight, their distinct vins, and the greatest delay in hours."""
    late = utc_day("arrival") > F.col("day")
    return msgs.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(late).alias("n_late"),
        F.count_distinct(F.when(late, F.col("vin"))).alias("n_vehicles_late"),
        F.max(hours_between(F.col("arrival"), F.col("ts"))).alias("max_delay_hours"))


def approx_active_vehicles_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vins per day; copies of a record
    never change a sketch."""
    return records.groupBy("day").agg(
        F.approx_count_distinct("vin", rsd).cast("double").alias("approx_vehicles"))


def approx_arrival_delay_quantiles(msgs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event day: exact message count and approximate 50/95/99th
    percentiles of arrival delay in seconds (rank error about 1/accuracy;
    each value is an observed delay)."""
    delay = seconds_between(F.col("arrival"), F.col("ts"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (msgs.groupBy("day").agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
            .select("day", "n_messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def top_vehicles_per_day(msgs: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` vins with the most distinct messages (ties by vin).
    The rank filter runs as a partial group limit before the shuffle."""
    counts = msgs.groupBy("day", "vin").agg(F.count(F.lit(1)).alias("n_messages"))
    w = Window.partitionBy("day").orderBy(F.col("n_messages").desc(), F.col("vin"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "vin", "n_messages"))


__all__ = ["READINGS", "valid_records", "rejected_records", "ingested_messages", "distinct_messages",
           "messages", "unregistered_vehicle_messages", "latest_state", "merge_latest_state",
           "vehicle_daily_stats", "fleet_daily_summary", "busiest_vin", "vehicle_history",
           "telemetry_daily_audit", "late_arrivals_report", "approx_active_vehicles_per_day",
           "approx_arrival_delay_quantiles", "top_vehicles_per_day"]


def lost_messages(msgs: DataFrame) -> DataFrame:
    """Gaps in each vehicle's message counter, which counts up by one: ``(vin, first_missing, last_missing,
    n_missing, before_ts, after_ts)``, one row per run of ids that no message has, between two that have one.

    A busy vehicle's messages are looked at in many ranges of ids.  ``n_missing`` is null if it exceeds a bigint."""
    m = with_neighbours(msgs.select("vin", "message_id", "ts"), "vin", ["message_id"], "message_id_ranges")
    before = F.col("_before.message_id")
    return (m.where(before + 1 < F.col("message_id"))
            .select("vin", (before + 1).alias("first_missing"), (F.col("message_id") - 1).alias("last_missing"),
                    F.try_subtract(F.try_subtract("message_id", before), F.lit(1).cast("long")).alias("n_missing"),
                    F.col("_before.ts").alias("before_ts"), F.col("ts").alias("after_ts")))
