"""Battery health from readings of charge and charged energy.

While a battery charges, its energy counter and its state of charge rise
together; their ratio is the capacity it has now, and that over its capacity when
new is its state of health.  Steps between readings count only while the vehicle stands
still and both values rise, so counters that restart and charge levels that are
recalibrated downwards take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranges import with_neighbours

# Share of a full charge that must have been seen for a capacity to mean something.
LEAST_CHARGED = 0.05


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One reading per vehicle and time; of those sent again, the one with the smallest id."""
    first = F.min(F.struct("reading_id", "soc", "energy_kwh", "odometer_km")).alias("r")
    return readings.groupBy("vin", "ts").agg(first).select("vin", "ts", "r.soc", "r.energy_kwh", "r.odometer_km")


def battery_health(readings: DataFrame, batteries: DataFrame) -> DataFrame:
    """``vin, odometer_km, charged_share, measured_kwh, soh_pct`` per vehicle with readings.

    ``odometer_km`` is the latest known, ``charged_share`` the charge seen in full charges.  ``measured_kwh`` is null if
    that is under ``LEAST_CHARGED``, and ``soh_pct``, in percent, also if the capacity when new is unknown."""
    distinct = distinct_readings(readings)
    latest = distinct.groupBy("vin").agg(F.max(F.when(F.col("odometer_km").isNotNull(), F.struct("ts", "odometer_km")))["odometer_km"].alias("odometer_km"))
    steps = with_neighbours(distinct.where("soc IS NOT NULL AND energy_kwh IS NOT NULL"), "vin", ["ts"], "battery_reading_ranges")
    gained, energy = F.col("soc") - F.col("_before.soc"), F.col("energy_kwh") - F.col("_before.energy_kwh")
    moved = F.coalesce(F.col("odometer_km") != F.col("_before.odometer_km"), F.lit(False))
    charged = (steps.where((gained > 0) & (energy > 0) & ~moved)
               .groupBy("vin").agg(F.sum(gained).alias("charged_share"), F.sum(energy).alias("_energy")))
    measured = F.when(F.col("charged_share") >= LEAST_CHARGED, F.col("_energy") / F.col("charged_share"))
    return (latest.join(charged, "vin", "left").join(batteries.select("vin", "capacity_kwh"), "vin", "left")
            .select("vin", "odometer_km", F.coalesce("charged_share", F.lit(0.0)).alias("charged_share"), measured.alias("measured_kwh"),
                    F.when(F.col("capacity_kwh") > 0, 100 * measured / F.col("capacity_kwh")).alias("soh_pct")))


def health_against_model(health: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each registered vehicle's health beside what its model shows at the same mileage:
    ``(vin, brand, model, odometer_km, soh_pct, expected_soh_pct)``.

    Expected is the least-squares line of health over mileage of all vehicles of the brand and model, null
    where they have fewer than two different mileages."""
    known = (health.where("odometer_km IS NOT NULL AND soh_pct IS NOT NULL").join(vehicles.select("vin", "brand", "model"), "vin")
             .select("vin", "brand", "model", "odometer_km", "soh_pct"))
    lines = known.groupBy("brand", "model").agg(
        F.regr_slope("soh_pct", "odometer_km").alias("_slope"), F.avg("odometer_km").alias("_km"), F.avg("soh_pct").alias("_soh"),
        (F.min("odometer_km") < F.max("odometer_km")).alias("_spread"))
    expected = F.when(F.col("_spread"), F.col("_soh") + F.col("_slope") * (F.col("odometer_km") - F.col("_km")))
    return known.join(lines, ["brand", "model"]).select("vin", "brand", "model", "odometer_km", "soh_pct", expected.alias("expected_soh_pct"))
