"""Vehicle data preparation: cleaning, activity segmentation, battery figures.

* ``clean_messages``: distinct valid messages with out-of-range readings
  nulled and listed in ``issues``, tagged with the vehicle register.
* ``segment_activity``: consecutive messages of a vehicle in the same
  activity (driving, charging, idle) with no gap over ``max_gap`` form one
  period.  Islands are found by a range-partitioned scan, so a vehicle
  sending a large share of all records is split over many tasks.
* ``battery_results``: per-vehicle battery figures from clean messages and
  charging periods.
* ``activity_per_day``: hours per vehicle and UTC day in each activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.telemetry import READINGS, seconds_between
from .ranges import with_neighbours

# Plausible ranges of each reading; values outside are treated as sensor errors.
READING_RANGES = {
    "odometer_km": (0.0, 2_000_000.0),
    "soc": (0.0, 1.0),
    "speed_kmh": (0.0, 300.0),
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
    "battery_temp_c": (-40.0, 90.0),
}
DRIVING, CHARGING, IDLE = "driving", "charging", "idle"
CHARGING_STATES = ("Charging",)
MAX_GAP_SECONDS = 2 * 3600
HOT_BATTERY_C = 40.0


def clean_messages(msgs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distinct messages with implausible readings set to null (and named in
    ``issues``), plus the register's brand, model and fleet."""
    cleaned = {}
    issues = []
    for name, (lo, hi) in READING_RANGES.items():
        bad = F.col(name).isNotNull() & ~F.col(name).between(lo, hi)
        cleaned[name] = F.when(bad, F.lit(None).cast("double")).otherwise(F.col(name))
        issues.append(F.when(bad, F.lit(f"{name}_out_of_range")))
    issues.append(F.when(F.col("_registered").isNull(), F.lit("unregistered_vin")))
    register = vehicles.select("vin", "brand", "model", "fleet_id", F.lit(True).alias("_registered"))
    return (msgs.join(register, "vin", "left")
            .withColumn("issues", F.filter(F.array(*issues), lambda x: x.isNotNull()))
            .withColumns(cleaned)
            .select("vin", "message_id", "ts", "day", "kind", *READINGS, "brand", "model", "fleet_id",
                    F.col("_registered").isNotNull().alias("registered"), "issues"))


def activity(kind="kind", speed="speed_kmh", charging_state="charging_state"):
    """Activity of one message: charging when charging, driving when moving
    or reporting a drive, idle otherwise."""
    return (F.when(F.col(charging_state).isin(*CHARGING_STATES) | (F.col(kind) == "charge"), F.lit(CHARGING))
             .when((F.col(kind) == "drive") | (F.coalesce(F.col(speed), F.lit(0.0)) > 0), F.lit(DRIVING))
             .otherwise(F.lit(IDLE)))


def segment_activity(msgs: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Activity periods: ``(vin, start_ts, end_ts, activity, n_messages,
    duration_s, soc_start, soc_end, odometer_start, odometer_end)``.

    A message's activity lasts until the vehicle's next message, whose readings are
    those at its end, unless that comes after more than ``max_gap_seconds``; then the
    period ends with the message itself.  So the periods of a vehicle that never falls
    silent add up to its whole span.

    A distributed scan: messages are dealt by ranges of (vin, ts,
    message_id), so one vehicle's history can span many tasks; each range
    finds its period starts with windows over its own rows, and the last
    period start of earlier ranges comes from a small per-range summary."""
    m = with_neighbours(msgs.select("vin", "ts", "message_id", "soc", "odometer_km", activity().alias("activity")),
                        "vin", ["ts", "message_id"], "activity_ranges")
    in_range = Window.partitionBy("vin", "_part").orderBy("ts", "message_id")
    earlier = Window.partitionBy("vin").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prev_act, prev_ts = F.col("_before.activity"), F.col("_before.ts")
    lasts = seconds_between(F.col("_after.ts"), F.col("ts")) <= max_gap_seconds
    m = m.withColumn("_until", F.when(lasts, F.struct("_after.ts", F.coalesce("_after.soc", "soc").alias("soc"),
                                                      F.coalesce("_after.odometer_km", "odometer_km").alias("odometer_km")))
                     .otherwise(F.struct("ts", "soc", "odometer_km")))
    starts = (prev_act.isNull() | (prev_act != F.col("activity"))
              | (seconds_between(F.col("ts"), prev_ts) > max_gap_seconds))
    m = m.withColumn("_start", F.when(starts, F.struct("ts", "message_id")))
    # Start of each message's period: the last start so far in its range,
    # else the last start of the vehicle's earlier ranges.
    upto = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumn("_start_here", F.last("_start", ignorenulls=True).over(upto))
    carried = (m.groupBy("vin", "_part").agg(F.max("_start").alias("_range_start"))
               .select("vin", "_part", F.max("_range_start").over(earlier).alias("_carried")))
    m = (m.join(carried, ["vin", "_part"])
         .withColumn("_period", F.coalesce("_start_here", "_carried")))
    order = F.struct("ts", "message_id")
    return (m.groupBy("vin", "_period").agg(
        F.first("activity").alias("activity"),
        F.min("ts").alias("start_ts"), F.max("_until.ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min_by("soc", order).alias("soc_start"), F.max_by("_until.soc", order).alias("soc_end"),
        F.min_by("odometer_km", order).alias("odometer_start"),
        F.max_by("_until.odometer_km", order).alias("odometer_end"))
        .select("vin", "start_ts", "end_ts", "activity", "n_messages",
                seconds_between(F.col("end_ts"), F.col("start_ts")).alias("duration_s"),
                "soc_start", "soc_end", "odometer_start", "odometer_end"))


def battery_results(clean: DataFrame, periods: DataFrame, vehicles: DataFrame, health: DataFrame) -> DataFrame:
    """Per vehicle: reporting span, state-of-charge and temperature figures,
    time spent hot, charging sessions and charge gained, mileage and state of health.

    Vehicles known only from messages, or only from battery readings (``health``), have a row too."""
    per_vehicle = clean.groupBy("vin").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("soc").alias("mean_soc"), F.min("soc").alias("min_soc"),
        F.percentile_approx("soc", [0.1, 0.9], 1000).alias("_soc_q"),
        F.avg("battery_temp_c").alias("mean_battery_temp_c"),
        F.max("battery_temp_c").alias("max_battery_temp_c"),
        (F.count_if(F.col("battery_temp_c") > HOT_BATTERY_C) / F.count("battery_temp_c")).alias("share_hot"))
    charging = (periods.where(F.col("activity") == CHARGING).groupBy("vin").agg(
        F.count(F.lit(1)).alias("n_charge_sessions"),
        F.sum(F.greatest(F.col("soc_end") - F.col("soc_start"), F.lit(0.0))).alias("soc_charged")))
    register = vehicles.select("vin", "brand", "model", "model_year")
    return (per_vehicle.join(charging, "vin", "left").join(health, "vin", "full").join(register, "vin", "left")
            .select("vin", "brand", "model", "model_year", F.coalesce("n_messages", F.lit(0).cast("bigint")).alias("n_messages"), "first_ts", "last_ts",
                    "mean_soc", "min_soc", F.col("_soc_q")[0].alias("p10_soc"), F.col("_soc_q")[1].alias("p90_soc"),
                    "mean_battery_temp_c", "max_battery_temp_c", "share_hot",
                    F.coalesce("n_charge_sessions", F.lit(0).cast("bigint")).alias("n_charge_sessions"),
                    F.coalesce("soc_charged", F.lit(0.0)).alias("soc_charged"), "odometer_km", "measured_kwh", "soh_pct"))


def activity_per_day(periods: DataFrame) -> DataFrame:
    """Hours per vehicle and UTC day spent in each activity: every period is
    cut at UTC midnights and each piece counts toward its own day."""
    from ..functions.telemetry import MICROS_PER_DAY, utc_day
    days = F.sequence(utc_day("start_ts"), utc_day("end_ts"))
    pieces = periods.select("vin", "activity", "start_ts", "end_ts", F.explode(days).alias("day"))
    day_start = F.unix_date("day").cast("bigint") * F.lit(MICROS_PER_DAY)
    lo = F.greatest(F.unix_micros("start_ts"), day_start)
    hi = F.least(F.unix_micros("end_ts"), day_start + F.lit(MICROS_PER_DAY))
    hours = (hi - lo) / F.lit(3_600_000_000.0)
    return (pieces.select("vin", "day", "activity", hours.alias("h"))
            .groupBy("day", "vin").agg(
                *[F.sum(F.when(F.col("activity") == a, F.col("h")).otherwise(0.0)).alias(f"{a}_hours")
                  for a in (DRIVING, CHARGING, IDLE)],
                F.count(F.lit(1)).alias("n_periods")))
