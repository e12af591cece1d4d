"""Battery health on made-up charges, and lines per model against numpy."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from geopresence.operators import battery
from geopresence.plans import fleet


def test_health_of_made_up_charges(spark):
    at = lambda h: dt.datetime(2024, 3, 5, h)
    # (soc, energy, odometer) per hour: A charges 40 kWh for 0.8, drives, restarts its counter and is recalibrated; B barely charges.
    a = [(0.1, 100.0, 5.0), (0.5, 120.0, 5.0), (0.5, 120.0, 5.0), (None, 130.0, 5.0), (0.9, 140.0, None), (0.6, 140.0, 90.0),
         (0.7, 2.0, 90.0), (0.65, 4.0, 90.0), (0.8, 30.0, 200.0)]
    rows = [(i, "A", at(i), *r) for i, r in enumerate(a)] + [(50, "A", at(1), 0.5, 120.0, 5.0), (60, "B", at(1), 0.5, 1.0, 7.0), (61, "B", at(2), 0.51, 2.0, None)]
    readings = spark.createDataFrame(rows, "reading_id long, vin string, ts timestamp, soc double, energy_kwh double, odometer_km double")
    batteries = spark.createDataFrame([("A", 62.5), ("B", 50.0)], "vin string, capacity_kwh double")
    got = {r["vin"]: r for r in battery.battery_health(readings, batteries).collect()}
    assert got["A"]["odometer_km"] == 200.0 and abs(got["A"]["measured_kwh"] - 50) < 1e-9 and abs(got["A"]["soh_pct"] - 80) < 1e-9
    assert (got["B"]["odometer_km"], got["B"]["measured_kwh"], got["B"]["soh_pct"]) == (7.0, None, None)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_lines_per_model_equal_numpy(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    results = {r["vin"]: (r["odometer_km"], r["soh_pct"]) for r in fleet.battery_results(spark, folder).collect()}
    groups = defaultdict(list)
    for v in spark.read.parquet(os.path.join(folder, "vehicles.parquet")).collect():
        km, soh = results.get(v["vin"], (None, None))
        if km is not None and soh is not None:
            groups[v["brand"], v["model"]].append((v["vin"], km, soh))
    want = {}
    for (brand, model), own in groups.items():
        km, soh = np.array([x[1:] for x in own]).T
        line = np.polyfit(km - km.mean(), soh, 1) if len(set(km)) > 1 else None
        want |= {vin: (brand, model, x, y, None if line is None else line[0] * (x - km.mean()) + line[1]) for vin, x, y in own}
    got = {r["vin"]: tuple(r)[1:] for r in fleet.battery_health_vs_model(spark, folder).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    for vin, row in want.items():
        assert got[vin][:4] == row[:4] or np.allclose(got[vin][2:4], row[2:4])
        assert (got[vin][4] is None) == (row[4] is None) and (row[4] is None or abs(got[vin][4] - row[4]) < 1e-6)
