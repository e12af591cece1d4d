"""Vehicle data preparation: segmentation against a brute-force walk over
each vehicle's messages, and cleaning rules on made-up readings."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from geopresence.operators import fleet, vehicle_data
from geopresence.sources.tables import Tables
from sparkfixtures import assert_same_rows


def _activity(kind, speed, charging_state):
    if charging_state == "Charging" or kind == "charge":
        return "charging"
    if kind == "drive" or (speed or 0.0) > 0:
        return "driving"
    return "idle"


def test_segmentation_matches_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    msgs = fleet.messages(t.telemetry_raw).cache()
    rows = msgs.select("vin", "ts", "message_id", "kind", "speed_kmh", "charging_state").collect()
    per_vin = defaultdict(list)
    for r in rows:
        per_vin[r["vin"]].append(r)
    want = []
    for vin, items in per_vin.items():
        items.sort(key=lambda r: (r["ts"], r["message_id"]))
        cur = None
        for r, later in zip(items, [*items[1:], None]):
            # A message's activity lasts until the next message, unless that comes too late.
            lasts = later and (later["ts"] - r["ts"]).total_seconds() <= vehicle_data.MAX_GAP_SECONDS
            act = _activity(r["kind"], r["speed_kmh"], r["charging_state"])
            if cur is None or act != cur[2] or r["ts"] > cur[1]:
                if cur is not None:
                    want.append((vin, cur[0], cur[1], cur[2], cur[3]))
                cur = [r["ts"], r["ts"], act, 0]
            cur[1] = later["ts"] if lasts else r["ts"]
            cur[3] += 1
        want.append((vin, cur[0], cur[1], cur[2], cur[3]))
    got = vehicle_data.segment_activity(msgs).select("vin", "start_ts", "end_ts", "activity", "n_messages")
    assert_same_rows(got, want)
    msgs.unpersist()


def test_cleaning_nulls_implausible_readings(spark):
    # Made-up messages and register rows.
    ts = dt.datetime(2024, 3, 5, 10)
    msgs = spark.createDataFrame(
        [("V1", 1, ts, ts.date(), "drive", 10.0, 1.7, 50.0, 45.0, 2.0, 20.0, "NoPower"),
         ("V2", 1, ts, ts.date(), "park", -5.0, 0.5, 0.0, 95.0, 2.0, 20.0, "NoPower")],
        "vin string, message_id long, ts timestamp, day date, kind string, odometer_km double, soc double, "
        "speed_kmh double, lat double, lon double, battery_temp_c double, charging_state string")
    vehicles = spark.createDataFrame([("V1", "B", "M", "F1")], "vin string, brand string, model string, fleet_id string")
    got = {r["vin"]: r for r in vehicle_data.clean_messages(msgs, vehicles).collect()}
    assert got["V1"]["soc"] is None and got["V1"]["issues"] == ["soc_out_of_range"]
    assert got["V2"]["odometer_km"] is None and got["V2"]["lat"] is None
    assert got["V2"]["issues"] == ["odometer_km_out_of_range", "lat_out_of_range", "unregistered_vin"]
    assert got["V1"]["registered"] and not got["V2"]["registered"]


def test_activity_hours_split_at_midnight(spark):
    # Made-up periods: one crossing midnight, one instant.
    periods = spark.createDataFrame(
        [("V1", dt.datetime(2024, 3, 5, 22), dt.datetime(2024, 3, 6, 1, 30), "driving"),
         ("V1", dt.datetime(2024, 3, 6, 2), dt.datetime(2024, 3, 6, 2), "idle")],
        "vin string, start_ts timestamp, end_ts timestamp, activity string")
    got = {r["day"]: r for r in vehicle_data.activity_per_day(periods).collect()}
    assert got[dt.date(2024, 3, 5)]["driving_hours"] == 2.0
    assert got[dt.date(2024, 3, 6)]["driving_hours"] == 1.5
    assert got[dt.date(2024, 3, 6)]["n_periods"] == 2 and got[dt.date(2024, 3, 6)]["idle_hours"] == 0.0


def test_activity_hours_add_up_to_period_durations(spark, sf001):
    t = Tables(spark, sf001)
    periods = vehicle_data.segment_activity(fleet.messages(t.telemetry_raw)).cache()
    per_day = vehicle_data.activity_per_day(periods)
    total = per_day.selectExpr("sum(driving_hours + charging_hours + idle_hours) AS h").first()["h"]
    want = periods.selectExpr("sum(duration_s) / 3600 AS h").first()["h"]
    assert abs(total - want) < 1e-6
    periods.unpersist()


def test_a_day_adds_up_to_its_span_and_charge(spark):
    # A made-up day: idle, a drive, a charge that ends between two messages, then silence.
    at = lambda h, m=0: dt.datetime(2024, 3, 5, h, m)
    msgs = spark.createDataFrame(
        [("V", 1, at(8), 0.5, 0.0, None, "park"), ("V", 2, at(9), 0.5, 50.0, None, "drive"), ("V", 3, at(10), 0.4, 0.0, "Charging", "charge"),
         ("V", 4, at(11, 30), 0.9, 0.0, None, "park"), ("V", 5, at(20), 0.9, 0.0, None, "park")],
        "vin string, message_id long, ts timestamp, soc double, speed_kmh double, charging_state string, kind string")
    periods = vehicle_data.segment_activity(msgs.selectExpr("*", "0D AS odometer_km")).cache()
    charge = periods.where("activity = 'charging'").first()
    assert (charge["end_ts"], charge["soc_start"], charge["soc_end"]) == (at(11, 30), 0.4, 0.9)
    [day] = vehicle_data.activity_per_day(periods).collect()
    assert (day["idle_hours"], day["driving_hours"], day["charging_hours"]) == (1.0, 1.0, 1.5)
