"""Zone layers: key binding, catalogues, extents and geometry profiles.

A zone layer is the feature table of one upload.  A feature's key is its
postal code (``ID`` padded to five characters) in postal mode or its
department (``DEP``) in dept mode; the catalogue of an upload in a mode is the
set of its distinct non-null keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import DEPT, POSTAL, pad_postal
from ..functions.geometry import ring_stats

CATALOG_KEYS = ["upload_id", "mode"]


def bind_zone_keys(zone_features: DataFrame) -> DataFrame:
    """Each feature with its key in both modes (nulls kept)."""
    return zone_features.select("feature_id", "upload_id",
                                pad_postal("ID").alias("postal_code"),
                                F.col("DEP").cast("string").alias("dept_code"))


def feature_keys(zone_features: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """One row per (feature, mode): ``(upload_id, feature_id, mode, code)``.

    Both modes come from a single scan of the layer table.
    """
    keyed = zone_features.select(
        "upload_id", "feature_id",
        F.explode(F.array(
            F.struct(F.lit(POSTAL).alias("mode"), pad_postal("ID").alias("code")),
            F.struct(F.lit(DEPT).alias("mode"), F.col("DEP").cast("string").alias("code")),
        )).alias("k")).select("upload_id", "feature_id", "k.mode", "k.code")
    return keyed if keep_nulls else keyed.where(F.col("code").isNotNull())


def zone_catalog(zone_features: DataFrame) -> DataFrame:
    """Distinct non-null zone codes per (upload_id, mode).

    Partial aggregation de-duplicates on the map side before the shuffle.
    """
    return feature_keys(zone_features).select("upload_id", "mode", "code").distinct()


def ordered_zone_catalog(zone_features: DataFrame) -> DataFrame:
    """The catalogue in display order: upload, mode, then code in binary order."""
    return zone_catalog(zone_features).orderBy("upload_id", "mode", "code")


def key_feature_counts(zone_features: DataFrame) -> DataFrame:
    """Features per key: ``(upload_id, mode, code, n_features)``."""
    return (feature_keys(zone_features).groupBy("upload_id", "mode", "code")
            .agg(F.count(F.lit(1)).alias("n_features")))


def catalog_sizes(catalog: DataFrame) -> DataFrame:
    """Catalogue size per (upload_id, mode)."""
    return catalog.groupBy(*CATALOG_KEYS).agg(F.count(F.lit(1)).alias("n_zones"))


def first_codes(catalog: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` codes of each catalogue in binary string order, ranked.

    A rank filter on ``row_number`` is planned as a group limit that keeps
    only ``n`` rows per catalogue on the map side, so a large catalogue never
    reaches one task whole.
    """
    w = Window.partitionBy(*CATALOG_KEYS).orderBy("code")
    return (catalog.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def upload_feature_counts(zone_features: DataFrame) -> DataFrame:
    """Features per upload, null keys and null shapes included."""
    return zone_features.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_features"))


def map_extent(zone_features: DataFrame) -> DataFrame:
    """Bounding box of all points of all features per upload (as stored).

    Each feature's box is computed row-wise with array expressions, then
    reduced per upload with partial aggregation.
    """
    pts = F.flatten(F.col("geometry"))
    per_feature = zone_features.select(
        "upload_id",
        F.array_min(pts.getField("x")).alias("x0"), F.array_max(pts.getField("x")).alias("x1"),
        F.array_min(pts.getField("y")).alias("y0"), F.array_max(pts.getField("y")).alias("y1"))
    return per_feature.groupBy("upload_id").agg(
        F.min("x0").alias("xmin"), F.min("y0").alias("ymin"),
        F.max("x1").alias("xmax"), F.max("y1").alias("ymax"))


def postal_zone_multiplicity(zone_features: DataFrame) -> DataFrame:
    """Per upload and postal code: features owning it and their departments."""
    return (zone_features.select("upload_id", pad_postal("ID").alias("postal_code"), "DEP")
            .where(F.col("postal_code").isNotNull())
            .groupBy("upload_id", "postal_code")
            .agg(F.count(F.lit(1)).alias("n_features"),
                 F.array_sort(F.collect_set("DEP")).alias("departments")))


def geometry_quality_audit(zone_features: DataFrame) -> DataFrame:
    """Per feature: null shape, parts, points, holes, open and short rings."""
    stats = ring_stats("geometry")
    return zone_features.select(
        "feature_id", "upload_id",
        F.col("geometry").isNull().alias("is_null"),
        *[F.when(F.col("geometry").isNull(), F.lit(0)).otherwise(stats[name]).cast(typ).alias(name)
          for name, typ in (("n_parts", "int"), ("n_points", "bigint"), ("n_holes", "int"),
                            ("n_open", "int"), ("n_short", "int"))])


def reference_upload(code_lists: DataFrame) -> DataFrame:
    """The upload most code lists use (ties: smallest id), as a one-row frame."""
    counts = code_lists.groupBy("zone_upload").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("zone_upload", F.struct(-F.col("n"), F.col("zone_upload")))
                      .alias("reference_upload"))


def postal_catalog(zone_features: DataFrame) -> DataFrame:
    """Distinct non-null padded postal codes per upload."""
    return (zone_features.select("upload_id", pad_postal("ID").alias("postal_code"))
            .where(F.col("postal_code").isNotNull()).distinct())


def catalog_gaps_vs_reference(zone_features: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Postal codes of each non-reference upload missing from the reference
    layer's catalogue.

    The reference id is a one-row frame joined as a broadcast (its size is
    one row by construction), so the plan never collects it to the driver.
    """
    ref = F.broadcast(reference_upload(code_lists))
    cat = postal_catalog(zone_features)
    ref_codes = (cat.join(ref, cat.upload_id == ref.reference_upload)
                 .select("postal_code"))
    others = (cat.join(ref, cat.upload_id == ref.reference_upload, "left_anti"))
    return others.join(ref_codes, "postal_code", "left_anti").select("upload_id", "postal_code")


def bind_zone_key(features: DataFrame, mode: str, column: str | None = None) -> DataFrame:
    """Features with ``code``: the key column of ``mode`` (``ID`` for postal,
    ``DEP`` for dept, or ``column`` when given) cast to text, padded in
    postal mode.  Names match exactly, case included; an absent column is an
    error that lists the columns there are."""
    name = column or ("ID" if mode == POSTAL else "DEP")
    if name not in features.columns:
        raise ValueError(f"column '{name}' not found; available: {', '.join(features.columns)}")
    code = F.col(name).cast("string")
    return features.withColumn("code", pad_postal(code) if mode == POSTAL else code)
