"""Plan shape of the read-only jobs: no Python evaluation, no cartesian or
nested-loop joins, and the table scans read only the columns they need."""

from __future__ import annotations

import pytest

from geopresence.plans import fleet, presence, sessions, uploads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "FlatMapGroupsInArrow")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [(m, n) for m, names in (
    (presence, ["zone_key_binding", "zone_catalog", "map_extent", "postal_zone_multiplicity",
                "geometry_quality_audit", "catalog_gaps_vs_reference_layer", "postal_code_normalization",
                "inline_code_lists", "requested_codes", "code_quality_profile", "duplicate_request_rows",
                "code_column_errors", "matched_codes", "unmatched_codes", "match_summary", "flag_presence",
                "style_features", "present_zones", "presence_summary", "coverage", "coverage_by_department",
                "top_unmatched_codes", "top_requested_zones", "load_summary", "resolve_selection",
                "invert_selection"]),
    (sessions, ["search_zones", "default_selection", "select_all_or_none"]),
    (fleet, ["ingest_telemetry", "unregistered_vehicle_messages", "vehicle_daily_stats", "fleet_daily_summary",
             "vehicle_history_lookup", "telemetry_daily_audit", "late_arrivals_report",
             "approx_active_vehicles_per_day", "approx_arrival_delay_quantiles", "top_vehicles_per_day",
             "vehicle_data_cleaning", "vehicle_segmentation", "vehicle_activity_daily"]),
    (uploads, ["zip_bundle_members", "loose_file_bundles", "bundle_validation_audit"]),
) for n in names]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_stays_in_the_jvm_without_products(spark, sf0001, module, name):
    df = getattr(module, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [p for p in PYTHON_NODES if p in plan]
    assert not [p for p in PRODUCT_NODES if p in plan]


def test_scans_prune_columns(spark, sf0001):
    plan = presence.coverage(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "geometry" not in plan and "NOM" not in plan and "POPULATION" not in plan
    plan = fleet.vehicle_daily_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "vin_key" not in plan
