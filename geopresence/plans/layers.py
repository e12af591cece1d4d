"""Zone-layer ingest: uploaded shapefile bundles to one feature table.

Reads every upload under a root folder (ZIPs or loose files), writes an audit
row per bundle with its missing extensions, decodes the valid bundles and
writes their records as one Parquet feature table.  Invalid bundles are
skipped; they never stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bundles import bundle_validation_audit
from ..session import join_path, materialize
from ..sources.shapefile import TRUNCATED, bundle_files, decode_layers, plan_layers, scan_upload_members

# dBASE fields of a zone layer and the feature-table columns they fill.
LAYER_FIELDS = {"feature_id": ("FEATURE_ID", "bigint"), "DEP": ("DEP", "string"), "ID": ("ID", "string"),
                "NOM": ("NOM", "string"), "POPULATION": ("POPULATION", "bigint")}


def features_from_records(records: DataFrame) -> DataFrame:
    """Typed feature rows from decoded records (attributes by field name)."""
    attr = {name: F.col("attributes").getItem(field).cast(typ).alias(name)
            for name, (field, typ) in LAYER_FIELDS.items()}
    return records.select(attr["feature_id"], "upload_id", "layer", attr["DEP"], attr["ID"], attr["NOM"],
                          attr["POPULATION"], "shape_type", "geometry", "crs")


def ingest_zone_layers(spark: SparkSession, uploads_root: str, out: str) -> DataFrame:
    """Audit and decode every upload under ``uploads_root``; write
    ``out/audit`` and ``out/features`` (Parquet) and return the features.

    A bundle whose files are all there may still be broken; its ``error`` in the audit then says how."""
    members = materialize(scan_upload_members(spark, uploads_root), "upload_members")
    files = bundle_files(members)
    plan = materialize(plan_layers(files), "layer_plan")
    broken = plan.where(F.col("error").startswith(TRUNCATED)).select("upload_id", F.col("layer").alias("stem"), "error")
    audit = bundle_validation_audit(members.where(F.col("path").isNotNull()).select("upload_id", "archive", "path"))
    audit.join(broken, ["upload_id", "stem"], "left").write.parquet(join_path(out, "audit"))
    features_from_records(decode_layers(files, plan)).write.parquet(join_path(out, "features"))
    return spark.read.parquet(join_path(out, "features"))
