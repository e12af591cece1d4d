"""Jobs over raw vehicle telemetry, one per named query.

Each takes a session and the folder holding the tables.  Jobs whose purpose
includes writing a table (rejects, the current-state table) write it under a
fresh folder in the session's shared storage (``spark.checkpoint.dir``) and
return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import pad_postal
from ..operators import battery, fleet, spatial, vehicle_data, zones
from ..session import join_path, materialize, new_run_dir
from ..sources.state_table import StateTable
from ..sources.tables import Tables

HISTORY_FIRST_DAY = "2024-03-04"
HISTORY_LAST_DAY = "2024-03-10"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).telemetry_raw


def ingest_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Typed messages, one per valid broker record."""
    return fleet.ingested_messages(_raw(spark, folder))


def write_rejects(rejects: DataFrame, path: str) -> DataFrame:
    """Write quarantined records to their own Parquet table; return it."""
    rejects.write.parquet(path)
    return rejects.sparkSession.read.parquet(path)


def telemetry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid broker records with a reason, written to a rejects table."""
    path = join_path(new_run_dir(spark, "telemetry_rejects"), "rejects")
    return write_rejects(fleet.rejected_records(_raw(spark, folder)), path)


def unregistered_vehicle_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles sending messages without being registered."""
    t = Tables(spark, folder)
    return fleet.unregistered_vehicle_messages(fleet.messages(t.telemetry_raw, ["ts"]), t.vehicles)


def vehicle_latest_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table per vehicle, upserted from each day's messages.

    Every day's increment (its latest message per vehicle) is merged into
    the table by vin in one job; the merge is a per-vin maximum, so this
    equals merging the days one night at a time, in any order.
    """
    table = StateTable(spark, join_path(new_run_dir(spark, "vehicle_state"), "state"))
    msgs = fleet.messages(_raw(spark, folder), ["ts", "day", *fleet.STATE_FIELDS])
    daily = fleet.latest_state_per_day(msgs)
    return table.upsert(lambda current: fleet.merge_latest_state(current, daily))


def nightly_state_upsert(spark: SparkSession, state_path: str, raw: DataFrame, day: str) -> DataFrame:
    """Merge one UTC day's messages into the state table at ``state_path``
    (a new version is written; a row changes only for a later message)."""
    msgs = fleet.messages(raw, ["ts", "day", *fleet.STATE_FIELDS])
    increment = msgs.where(F.col("day") == F.lit(day).cast("date"))
    return StateTable(spark, state_path).upsert(lambda current: fleet.merge_latest_state(current, increment))


def vehicle_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, distance and charge range per vehicle and day."""
    return fleet.vehicle_daily_stats(fleet.messages(_raw(spark, folder), ["day", "odometer_km", "soc"]))


def fleet_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting vehicles and messages per fleet and day."""
    t = Tables(spark, folder)
    return fleet.fleet_daily_summary(fleet.messages(t.telemetry_raw, ["day"]), t.vehicles)


def vehicle_history_lookup(spark: SparkSession, folder: str, first_day: str = HISTORY_FIRST_DAY,
                           last_day: str = HISTORY_LAST_DAY) -> DataFrame:
    """One week of the busiest vehicle's messages."""
    records = fleet.valid_records(_raw(spark, folder))
    # Only the vehicle's own records are shuffled with their payload.
    own = fleet.of_vehicles(records, fleet.busiest_vin(records))
    return fleet.vehicle_history(fleet.distinct_messages(own, ["ts", "day", "kind", "payload"]), first_day, last_day)


def telemetry_daily_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality ledger per arrival day."""
    from ..functions.telemetry import parse_records
    return fleet.telemetry_daily_audit(parse_records(_raw(spark, folder)))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per event day that missed the nightly compaction."""
    return fleet.late_arrivals_report(fleet.messages(_raw(spark, folder), ["ts", "day"]))


def approx_active_vehicles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vehicles per day."""
    return fleet.approx_active_vehicles_per_day(fleet.valid_records(_raw(spark, folder)))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay percentiles per event day."""
    return fleet.approx_arrival_delay_quantiles(fleet.messages(_raw(spark, folder), ["ts", "day"]))


def top_vehicles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest vehicles of each day."""
    return fleet.top_vehicles_per_day(fleet.messages(_raw(spark, folder), ["day"]))


def fleet_presence_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Postal zones of the most-used layer where vehicles reported a position."""
    t = Tables(spark, folder)
    ref = F.broadcast(zones.reference_upload(t.code_lists))
    layer = t.zone_features
    features = (layer.join(ref, layer.upload_id == ref.reference_upload)
                .select("feature_id", pad_postal("ID").alias("code"), "geometry")
                .where(F.col("code").isNotNull()))
    msgs = fleet.messages(t.telemetry_raw, ["lat", "lon"]).select(
        "vin", "message_id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    hits = spatial.points_in_features(msgs, features.select("feature_id", "geometry"))
    coded = hits.join(features.select("feature_id", "code"), "feature_id")
    return (coded.select("code", "vin", "message_id").distinct()
            .groupBy("code").agg(F.count(F.lit(1)).alias("n_messages"),
                                 F.count_distinct("vin").alias("n_vehicles")))


def vehicle_data_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid messages with implausible readings removed and flagged."""
    t = Tables(spark, folder)
    return vehicle_data.clean_messages(fleet.messages(t.telemetry_raw, fleet.CLEAN_COLUMNS), t.vehicles)


def vehicle_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Driving, charging and idle periods of every vehicle."""
    t = Tables(spark, folder)
    clean = vehicle_data.clean_messages(fleet.messages(t.telemetry_raw, fleet.CLEAN_COLUMNS), t.vehicles)
    return vehicle_data.segment_activity(clean)


def battery_results(spark: SparkSession, folder: str) -> DataFrame:
    """Battery figures per vehicle from cleaned messages, charging periods and battery readings."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "battery_results")
    clean_path = join_path(run, "clean")
    clean = vehicle_data.clean_messages(fleet.messages(t.telemetry_raw, fleet.CLEAN_COLUMNS), t.vehicles)
    clean.write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    health = battery.battery_health(t.battery_readings, t.vehicle_batteries)
    return vehicle_data.battery_results(clean, vehicle_data.segment_activity(clean), t.vehicles, health)


def battery_health_vs_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's battery health against its model's at the same mileage."""
    t = Tables(spark, folder)
    health = materialize(battery.battery_health(t.battery_readings, t.vehicle_batteries), "battery_health")
    return battery.health_against_model(health, t.vehicles)


def vehicle_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Hours driving, charging and idle per vehicle and UTC day."""
    t = Tables(spark, folder)
    clean = vehicle_data.clean_messages(fleet.messages(t.telemetry_raw, fleet.CLEAN_COLUMNS), t.vehicles)
    return vehicle_data.activity_per_day(vehicle_data.segment_activity(clean))


def telemetry_lost_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that never arrived, as gaps in each vehicle's counter."""
    return fleet.lost_messages(fleet.messages(_raw(spark, folder), ["ts"]))
