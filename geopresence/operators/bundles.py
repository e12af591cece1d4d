"""Shapefile bundles: grouping uploaded files and validating them.

A shapefile is several files sharing a directory and stem (``a.shp``,
``a.shx``, ``a.dbf`` required; ``.prj``, ``.cpg`` optional).  Uploads are
ZIP archives or loose files; ``members`` frames have one row per file with
``upload_id``, ``archive`` (null for loose files) and ``path``.  All of this is
string work on file names, done with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Extensions that make up a shapefile bundle, and the ones it cannot lack.
KNOWN_EXTENSIONS = ("shp", "shx", "dbf", "prj", "cpg")
REQUIRED_EXTENSIONS = ("dbf", "shp", "shx")
MAC_RESOURCE_FOLDER = "__MACOSX"


def in_mac_folder(path="path") -> Column:
    """True for archive members under a ``__MACOSX/`` folder (resource forks)."""
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike(rf"(^|/){MAC_RESOURCE_FOLDER}/")


def extension(path="path") -> Column:
    """Lower-cased text after the last dot of the file name (null if none)."""
    p = F.col(path) if isinstance(path, str) else path
    ext = F.regexp_extract(p, r"\.([^./]*)$", 1)
    return F.when(ext != "", F.lower(ext))


def stem(path="path") -> Column:
    """The path without its extension."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(p, r"\.[^./]*$", "")


def zip_bundle_members(members: DataFrame) -> DataFrame:
    """Shapefile layers found at any depth in each archive, with the
    archive's member count; an archive without one yields a null layer."""
    zipped = members.where(F.col("archive").isNotNull())
    archives = zipped.groupBy("upload_id", "archive").agg(F.count(F.lit(1)).alias("n_members"))
    layers = (zipped.where(~in_mac_folder() & (F.lower(F.col("path")).endswith(".shp")))
              .select("upload_id", "archive", F.expr("substring(path, 1, length(path) - 4)").alias("layer"))
              .distinct())
    return (archives.join(layers, ["upload_id", "archive"], "left")
            .select("upload_id", "archive", "layer", "n_members"))


def loose_file_bundles(members: DataFrame) -> DataFrame:
    """Loose files grouped into bundles by stem, with the known extensions
    they carry and how many files count."""
    loose = (members.where(F.col("archive").isNull())
             .select("upload_id", stem().alias("stem"), extension().alias("ext"))
             .where(F.col("ext").isin(*KNOWN_EXTENSIONS)))
    return loose.groupBy("upload_id", "stem").agg(
        F.array_sort(F.collect_set("ext")).alias("extensions"),
        F.count(F.lit(1)).alias("n_files"))


def bundle_validation_audit(members: DataFrame) -> DataFrame:
    """Per bundle, the required extensions it lacks and whether it is valid;
    an upload without any counted file gets one invalid row with a null stem."""
    counted = (members.where(~in_mac_folder())
               .select("upload_id", stem().alias("stem"), extension().alias("ext"))
               .where(F.col("ext").isin(*KNOWN_EXTENSIONS)))
    required = F.array(*[F.lit(e) for e in REQUIRED_EXTENSIONS])
    bundles = (counted.groupBy("upload_id", "stem").agg(F.collect_set("ext").alias("exts"))
               .select("upload_id", "stem", F.array_sort(F.array_except(required, F.col("exts"))).alias("missing")))
    empty_uploads = (members.select("upload_id").distinct()
                     .join(counted.select("upload_id"), "upload_id", "left_anti")
                     .select("upload_id", F.lit(None).cast("string").alias("stem"), required.alias("missing")))
    return (bundles.unionByName(empty_uploads)
            .withColumn("valid", F.size("missing") == 0))
