"""Each code-list and zone job against its expected-result SQL, on the regular
tables and on the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from geopresence.operators import matching_sql as sql
from geopresence.plans import presence
from sparkfixtures import assert_same_rows, duck

CASES = {
    "zone_key_binding": sql.ZONE_KEY_BINDING_SQL,
    "zone_catalog": sql.ZONE_CATALOG_SQL,
    "map_extent": sql.MAP_EXTENT_SQL,
    "postal_zone_multiplicity": sql.POSTAL_ZONE_MULTIPLICITY_SQL,
    "geometry_quality_audit": sql.GEOMETRY_QUALITY_AUDIT_SQL,
    "catalog_gaps_vs_reference_layer": sql.CATALOG_GAPS_SQL,
    "postal_code_normalization": sql.POSTAL_CODE_NORMALIZATION_SQL,
    "inline_code_lists": sql.INLINE_CODE_LISTS_SQL,
    "requested_codes": sql.REQUESTED_CODES_SQL,
    "code_quality_profile": sql.CODE_QUALITY_PROFILE_SQL,
    "duplicate_request_rows": sql.DUPLICATE_REQUEST_ROWS_SQL,
    "code_column_errors": sql.CODE_COLUMN_ERRORS_SQL,
    "matched_codes": sql.MATCHED_CODES_SQL,
    "unmatched_codes": sql.UNMATCHED_CODES_SQL,
    "match_summary": sql.MATCH_SUMMARY_SQL,
    "code_repair_suggestions": sql.CODE_REPAIR_SUGGESTIONS_SQL,
    "flag_presence": sql.FLAG_PRESENCE_SQL,
    "style_features": sql.STYLE_FEATURES_SQL,
    "present_zones": sql.PRESENT_ZONES_SQL,
    "presence_summary": sql.PRESENCE_SUMMARY_SQL,
    "coverage": sql.COVERAGE_SQL,
    "coverage_by_department": sql.COVERAGE_BY_DEPARTMENT_SQL,
    "top_unmatched_codes": sql.TOP_UNMATCHED_CODES_SQL,
    "top_requested_zones": sql.TOP_REQUESTED_ZONES_SQL,
    "load_summary": sql.LOAD_SUMMARY_SQL,
    "resolve_selection": sql.RESOLVE_SELECTION_SQL,
    "invert_selection": sql.INVERT_SELECTION_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job = getattr(presence, name)
    got = job(spark, folder)
    want = duck(folder).execute(CASES[name]).fetchall()
    assert_same_rows(got, want)
