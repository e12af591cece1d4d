"""Matching requested codes against zone catalogues, presence and coverage.

Every operator here is a semi-, anti- or marker join on the string key
``(zone_upload, mode, code)`` followed by counts.  The catalogue is distinct
by construction, so the marker joins never multiply rows.  No list-by-feature
product is built unless the result itself is one row per list and feature
(``flag_presence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import (ACTIVE_FILL, INACTIVE_FILL, POSTAL, STROKE, STROKE_WIDTH,
                               canonical_code, pad_postal, percent_label, zone_key)
from .requests import request_row_counts, usable_lists
from .skew import salted_join
from .zones import catalog_sizes, key_feature_counts, upload_feature_counts

LIST_KEYS = ["list_id", "zone_upload", "mode"]


def _catalog_as_list_key(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("upload_id").alias("zone_upload"), "mode", "code")


def mark_found(requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested codes with ``found``: whether the code is in the catalogue of
    the list's upload and mode (a marker left join; catalogue is distinct)."""
    cat = _catalog_as_list_key(catalog).withColumn("_hit", F.lit(True))
    return (requested.join(cat, ["zone_upload", "mode", "code"], "left")
            .withColumn("found", F.col("_hit").isNotNull()).drop("_hit"))


def matched_codes(requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested codes that exist in the list's catalogue (semi-join)."""
    return requested.join(_catalog_as_list_key(catalog), ["zone_upload", "mode", "code"], "left_semi")


def unmatched_codes(requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested codes that match no zone of the list's layer (anti-join)."""
    return requested.join(_catalog_as_list_key(catalog), ["zone_upload", "mode", "code"], "left_anti")


def code_repairs(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue codes that each unmatched code may have meant: ``(list_id, code, suggestion)``.

    Both sides meet on their canonical form (see ``canonical_code``)."""
    meant = _catalog_as_list_key(catalog).select("zone_upload", "mode", F.col("code").alias("suggestion"),
                                                 canonical_code("code").alias("_form"))
    return (unmatched.withColumn("_form", canonical_code("code")).where(F.col("_form").isNotNull())
            .join(meant, ["zone_upload", "mode", "_form"]).select("list_id", "code", "suggestion"))


def _per_list(lists: DataFrame, counts: DataFrame, names: list[str]) -> DataFrame:
    """Attach per-list counts to every list, zero where a list has none."""
    zero = F.lit(0).cast("bigint")
    return (lists.join(counts, "list_id", "left")
            .select(*lists.columns, *[F.coalesce(F.col(n), zero).alias(n) for n in names]))


def match_summary(code_lists: DataFrame, requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per usable list: distinct requested codes, found and not found."""
    counts = (mark_found(requested, catalog).groupBy("list_id")
              .agg(F.count(F.lit(1)).alias("n_requested"),
                   F.count_if("found").alias("n_matched"),
                   F.count_if(~F.col("found")).alias("n_unmatched")))
    lists = usable_lists(code_lists).select("list_id")
    return _per_list(lists, counts, ["n_requested", "n_matched", "n_unmatched"])


def flag_presence(code_lists: DataFrame, zone_features: DataFrame, requested: DataFrame,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Every feature of each usable list's upload with ``present``: the
    feature's key is one of the list's requested codes.

    The result is one row per (list, feature), so the list-to-features join
    is as large as the output and no larger; requested codes are distinct per
    list, so the marker join adds no rows.  A layer shared by many lists is a
    hot join key, split explicitly by ``salted_join``.  ``carry`` names extra
    feature columns to keep (for example ``geometry`` for drawing).  Any set
    of ``(list_id, code)`` rows can stand for ``requested``, such as a
    resolved selection.
    """
    lists = usable_lists(code_lists).select(*LIST_KEYS)
    features = zone_features.select(F.col("upload_id").alias("zone_upload"), "feature_id", "ID", "DEP",
                                    *carry)
    keyed = (salted_join(lists, features, ["zone_upload"], "list_id")
             .select("list_id", "zone_upload", "mode", "feature_id", zone_key(F.col("mode")).alias("code"),
                     *carry))
    req = requested.select("list_id", "code", F.lit(True).alias("_req")).distinct()
    return (keyed.join(req, ["list_id", "code"], "left")
            .select("list_id", "feature_id", F.coalesce(F.col("_req"), F.lit(False)).alias("present"),
                    "code", "zone_upload", "mode", *carry))


def style_features(presence: DataFrame, active: str = ACTIVE_FILL, inactive: str = INACTIVE_FILL,
                   stroke: str = STROKE, stroke_width: float = STROKE_WIDTH) -> DataFrame:
    """Fill by presence (by value, so a layer with every zone present is all
    active), with a thin outline."""
    return presence.select(
        "*",
        F.when(F.col("present"), F.lit(active)).otherwise(F.lit(inactive)).alias("fill"),
        F.lit(stroke).alias("stroke"), F.lit(float(stroke_width)).alias("stroke_width"))


def presence_summary(code_lists: DataFrame, zone_features: DataFrame, requested: DataFrame,
                     catalog: DataFrame) -> DataFrame:
    """Per usable list: features whose key is requested (a code owning three
    features counts three), distinct such keys, and distinct requested codes.

    Computed from per-key feature counts, so the list-by-feature product is
    never built.
    """
    kfc = key_feature_counts(zone_features).select(
        F.col("upload_id").alias("zone_upload"), "mode", "code", "n_features")
    joined = requested.join(kfc, ["zone_upload", "mode", "code"], "left")
    counts = joined.groupBy("list_id").agg(
        F.sum(F.coalesce(F.col("n_features"), F.lit(0))).cast("bigint").alias("n_present_features"),
        F.count_if(F.col("n_features").isNotNull()).alias("n_present_zones"),
        F.count(F.lit(1)).alias("n_selected"))
    lists = usable_lists(code_lists).select("list_id")
    return _per_list(lists, counts, ["n_present_features", "n_present_zones", "n_selected"])


def coverage(code_lists: DataFrame, requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per usable list: found codes over catalogue size, as a percentage and
    a one-decimal label; null when nothing is found."""
    found = (matched_codes(requested, catalog).groupBy("list_id")
             .agg(F.count(F.lit(1)).alias("n_selected")))
    sizes = catalog_sizes(catalog).select(F.col("upload_id").alias("zone_upload"), "mode", "n_zones")
    lists = usable_lists(code_lists).select(*LIST_KEYS)
    base = (_per_list(lists, found, ["n_selected"])
            .join(sizes, ["zone_upload", "mode"], "left")
            .withColumn("n_zones", F.coalesce(F.col("n_zones"), F.lit(0).cast("bigint"))))
    pct = F.when(F.col("n_selected") > 0, F.col("n_selected") / F.col("n_zones") * 100)
    return base.select("list_id", "n_selected", "n_zones", pct.alias("coverage_pct"),
                       percent_label(pct).alias("coverage_label"))


def coverage_by_department(code_lists: DataFrame, zone_features: DataFrame,
                           requested: DataFrame) -> DataFrame:
    """For postal lists: per department of the layer, its distinct postal
    zones and how many the list requests.  A code under two departments
    counts in both."""
    dept_zones = (zone_features.where(F.col("ID").isNotNull() & F.col("DEP").isNotNull())
                  .select(F.col("upload_id").alias("zone_upload"), F.col("DEP").alias("department"),
                          pad_postal("ID").alias("code"))
                  .distinct())
    zones_per_dept = dept_zones.groupBy("zone_upload", "department").agg(
        F.count(F.lit(1)).alias("n_zones"))
    postal_req = requested.where(F.col("mode") == POSTAL)
    selected = (postal_req.join(dept_zones, ["zone_upload", "code"])
                .groupBy("list_id", "department").agg(F.count(F.lit(1)).alias("n_selected")))
    lists = usable_lists(code_lists).where(F.col("mode") == POSTAL).select("list_id", "zone_upload")
    return (lists.join(zones_per_dept, "zone_upload")
            .join(selected, ["list_id", "department"], "left")
            .select("list_id", "department", "n_zones",
                    F.coalesce(F.col("n_selected"), F.lit(0).cast("bigint")).alias("n_selected"))
            .withColumn("coverage_pct", F.col("n_selected") / F.col("n_zones") * 100))


def top_unmatched_codes(requested: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """Per mode, the ``k`` codes unmatched in the most lists (ties by code).

    The rank filter is planned as a group limit, so only ``k`` rows per mode
    and map task cross the shuffle.
    """
    counts = (unmatched_codes(requested, catalog).groupBy("mode", "code")
              .agg(F.count(F.lit(1)).alias("n_lists")))
    w = Window.partitionBy("mode").orderBy(F.col("n_lists").desc(), F.col("code"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("mode", "rank", "code", "n_lists"))


def top_requested_zones(requested: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Per (upload, mode), the ``k`` catalogue codes requested by most lists."""
    counts = (matched_codes(requested, catalog).groupBy("zone_upload", "mode", "code")
              .agg(F.count(F.lit(1)).alias("n_lists")))
    w = Window.partitionBy("zone_upload", "mode").orderBy(F.col("n_lists").desc(), F.col("code"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("zone_upload", "mode", "rank", "code", "n_lists"))


def load_summary(code_lists: DataFrame, code_requests: DataFrame, zone_features: DataFrame,
                 catalog: DataFrame) -> DataFrame:
    """Per list (all of them): features of its upload, catalogue size in its
    mode, and raw request rows."""
    nf = upload_feature_counts(zone_features).select(F.col("upload_id").alias("zone_upload"), "n_features")
    sizes = catalog_sizes(catalog).select(F.col("upload_id").alias("zone_upload"), "mode", "n_zones")
    rows = request_row_counts(code_lists, code_requests)
    zero = F.lit(0).cast("bigint")
    return (code_lists.select(*LIST_KEYS)
            .join(nf, "zone_upload", "left")
            .join(sizes, ["zone_upload", "mode"], "left")
            .join(rows, "list_id", "left")
            .select("list_id", F.coalesce("n_features", zero).alias("n_features"),
                    F.coalesce("n_zones", zero).alias("n_zones"),
                    F.coalesce("n_request_rows", zero).alias("n_request_rows")))
