"""Telemetry jobs against expected-result SQL, approximate jobs against exact
figures, and the current-state upsert against day-by-day application."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geopresence.operators import fleet as ops
from geopresence.operators import fleet_sql as sql
from geopresence.plans import fleet
from geopresence.session import join_path, new_run_dir
from geopresence.sources.state_table import StateTable
from geopresence.sources.tables import Tables
from sparkfixtures import assert_same_rows, duck

CASES = {
    "ingest_telemetry": sql.INGEST_TELEMETRY_SQL,
    "telemetry_rejects": sql.TELEMETRY_REJECTS_SQL,
    "unregistered_vehicle_messages": sql.UNREGISTERED_VEHICLE_MESSAGES_SQL,
    "vehicle_latest_state_upsert": sql.VEHICLE_LATEST_STATE_SQL,
    "vehicle_daily_stats": sql.VEHICLE_DAILY_STATS_SQL,
    "fleet_daily_summary": sql.FLEET_DAILY_SUMMARY_SQL,
    "vehicle_history_lookup": sql.VEHICLE_HISTORY_LOOKUP_SQL,
    "telemetry_daily_audit": sql.TELEMETRY_DAILY_AUDIT_SQL,
    "late_arrivals_report": sql.LATE_ARRIVALS_REPORT_SQL,
    "top_vehicles_per_day": sql.TOP_VEHICLES_PER_DAY_SQL,
    "telemetry_lost_messages": sql.TELEMETRY_LOST_MESSAGES_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = getattr(fleet, name)(spark, folder)
    want = duck(folder).execute(CASES[name]).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_active_vehicles_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r["day"]: r["approx_vehicles"] for r in fleet.approx_active_vehicles_per_day(spark, folder).collect()}
    exact = dict(duck(folder).execute(sql.EXACT_ACTIVE_VEHICLES_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_delay_quantiles_are_observed_values_near_their_rank(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    delays = defaultdict(list)
    for day, d in duck(folder).execute(sql.DELAYS_SQL).fetchall():
        delays[day].append(round(float(d), 6))
    rows = fleet.approx_arrival_delay_quantiles(spark, folder).collect()
    assert {r["day"] for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r["day"]])
        n = len(values)
        assert r["n_messages"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = round(r[col], 6)
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r["day"], col, v)


def test_state_upsert_is_order_and_repeat_insensitive(spark, sf001):
    msgs = ops.messages(Tables(spark, sf001).telemetry_raw)
    days = sorted(r["day"] for r in msgs.select("day").distinct().collect())[:6]
    shuffled = days[:]
    random.Random(7).shuffle(shuffled)
    table = StateTable(spark, join_path(new_run_dir(spark, "state-test"), "state"))
    for day in shuffled + shuffled[:2]:
        increment = msgs.where(F.col("day") == day)
        table.upsert(lambda current, inc=increment: ops.merge_latest_state(current, inc))
    at_once = ops.merge_latest_state(None, msgs.where(F.col("day").isin(days)))
    assert len(table.versions()) == len(shuffled) + 2
    assert_same_rows(table.current(), [tuple(r) for r in at_once.collect()])


def test_rejects_cover_all_invalid_records(spark, odd):
    raw = Tables(spark, odd).telemetry_raw
    n_valid = ops.valid_records(raw).count()
    n_rejects = ops.rejected_records(raw).count()
    assert n_valid + n_rejects == raw.count()


def test_nightly_upserts_reach_the_full_state(spark, sf001):
    from geopresence.plans import fleet as jobs
    raw = Tables(spark, sf001).telemetry_raw
    path = join_path(new_run_dir(spark, "nightly"), "state")
    for day in ["2024-03-09", "2024-03-02", "2024-03-09"]:
        state = jobs.nightly_state_upsert(spark, path, raw, day)
    msgs = ops.messages(raw).where(F.col("day").isin(dt.date(2024, 3, 2), dt.date(2024, 3, 9)))
    assert_same_rows(state, [tuple(r) for r in ops.merge_latest_state(None, msgs).collect()])


def test_lost_messages_of_a_hot_vehicle_and_far_ids(spark):
    # Made-up messages: one vehicle with most of them, one whose ids are far apart.
    at = dt.datetime(2024, 3, 1)
    ids = [i for i in range(2000) if i % 100 != 7]
    rows = [("hot", i, at + dt.timedelta(seconds=i)) for i in ids]
    rows += [("far", -5, at), ("far", 2 ** 40, at), ("one", 3, at)]
    got = ops.lost_messages(spark.createDataFrame(rows, "vin string, message_id bigint, ts timestamp"))
    want = [("hot", i, i, 1, at + dt.timedelta(seconds=i - 1), at + dt.timedelta(seconds=i + 1)) for i in range(7, 2000, 100)]
    assert_same_rows(got, [*want, ("far", -4, 2 ** 40 - 1, 2 ** 40 + 4, at, at)])
