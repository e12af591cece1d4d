"""Jobs over zone layers and code lists, one per named query.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import matching, requests, selection, zones
from ..sources.tables import Tables


class _Inputs:
    """The shared derived frames of the code-list jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        t = Tables(spark, folder)
        self.features = t.zone_features
        self.lists = t.code_lists
        self.rows = t.code_requests
        self.catalog = zones.zone_catalog(self.features)
        self.requested = requests.requested_codes(self.lists, self.rows)


def zone_key_binding(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's postal code (padded) and department code."""
    return zones.bind_zone_keys(Tables(spark, folder).zone_features)


def zone_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct zone codes per upload and mode, in display order."""
    return zones.ordered_zone_catalog(Tables(spark, folder).zone_features)


def map_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of every upload's features."""
    return zones.map_extent(Tables(spark, folder).zone_features)


def postal_zone_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Features and departments per postal code of each upload."""
    return zones.postal_zone_multiplicity(Tables(spark, folder).zone_features)


def geometry_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ring profile of every feature's geometry."""
    return zones.geometry_quality_audit(Tables(spark, folder).zone_features)


def catalog_gaps_vs_reference_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes of each upload missing from the most-used layer."""
    t = Tables(spark, folder)
    return zones.catalog_gaps_vs_reference(t.zone_features, t.code_lists)


def postal_code_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw postal value with its padded form."""
    t = Tables(spark, folder)
    return requests.postal_code_normalization(t.code_requests, t.zone_features)


def inline_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct codes of inline lists."""
    return requests.inline_code_lists(Tables(spark, folder).code_lists)


def requested_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requested codes per list."""
    t = Tables(spark, folder)
    return requests.requested_codes(t.code_lists, t.code_requests).select("list_id", "code")


def code_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw code value classes per list."""
    t = Tables(spark, folder)
    return requests.code_quality_profile(t.code_lists, t.code_requests)


def duplicate_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines ingested more than once."""
    return requests.duplicate_request_rows(Tables(spark, folder).code_requests)


def code_column_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Lists naming a code column their CSV lacks."""
    return requests.code_column_errors(Tables(spark, folder).code_lists)


def matched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Requested codes found in each list's layer."""
    i = _Inputs(spark, folder)
    return matching.matched_codes(i.requested, i.catalog).select("list_id", "code")


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Requested codes not found in each list's layer."""
    i = _Inputs(spark, folder)
    return matching.unmatched_codes(i.requested, i.catalog).select("list_id", "code")


def code_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Zones that the codes not found were probably meant to name."""
    i = _Inputs(spark, folder)
    return matching.code_repairs(matching.unmatched_codes(i.requested, i.catalog), i.catalog)


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Found and not-found counts per list."""
    i = _Inputs(spark, folder)
    return matching.match_summary(i.lists, i.requested, i.catalog)


def flag_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Present flag of every feature of each list's layer."""
    i = _Inputs(spark, folder)
    return matching.flag_presence(i.lists, i.features, i.requested).select("list_id", "feature_id", "present")


def style_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fill and outline of every feature of each list's presence layer."""
    i = _Inputs(spark, folder)
    presence = matching.flag_presence(i.lists, i.features, i.requested).select(
        "list_id", "feature_id", "present")
    return matching.style_features(presence)


def present_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct codes of the present features per list."""
    i = _Inputs(spark, folder)
    return matching.matched_codes(i.requested, i.catalog).select("list_id", "code")


def presence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Present features and zones against requested codes per list."""
    i = _Inputs(spark, folder)
    return matching.presence_summary(i.lists, i.features, i.requested, i.catalog)


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each list's layer covered by its found codes."""
    i = _Inputs(spark, folder)
    return matching.coverage(i.lists, i.requested, i.catalog)


def coverage_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per-department coverage of postal lists."""
    i = _Inputs(spark, folder)
    return matching.coverage_by_department(i.lists, i.features, i.requested)


def top_unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes unmatched in the most lists, per mode."""
    i = _Inputs(spark, folder)
    return matching.top_unmatched_codes(i.requested, i.catalog)


def top_requested_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zones requested by the most lists, per layer and mode."""
    i = _Inputs(spark, folder)
    return matching.top_requested_zones(i.requested, i.catalog)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Features, zones and raw rows per list."""
    i = _Inputs(spark, folder)
    return matching.load_summary(i.lists, i.rows, i.features, i.catalog)


def resolve_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Each list's selection and the tier that produced it."""
    i = _Inputs(spark, folder)
    return selection.resolve_selection(i.lists, i.requested, i.catalog).select("list_id", "code", "source")


def invert_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue codes outside each list's resolved selection."""
    i = _Inputs(spark, folder)
    resolved = selection.resolve_selection(i.lists, i.requested, i.catalog)
    return selection.invert_selection(i.lists, resolved, i.catalog)

