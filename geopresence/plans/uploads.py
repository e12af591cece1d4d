"""Jobs over uploaded files: shapefile bundles and code-list CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bundles, maps, matching, uploaded
from ..session import join_path, materialize, new_run_dir
from ..sources.code_csv import code_file_values, codes_of_values, scan_code_csv
from ..sources.shapefile import decode_layers, plan_layers
from ..sources.tables import Tables


def zip_bundle_members(spark: SparkSession, folder: str) -> DataFrame:
    """Shapefile layers inside each zipped upload."""
    return bundles.zip_bundle_members(Tables(spark, folder).bundle_files)


def loose_file_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Loose uploaded files grouped into bundles."""
    return bundles.loose_file_bundles(Tables(spark, folder).bundle_files)


def bundle_validation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required files per bundle of every upload."""
    return bundles.bundle_validation_audit(Tables(spark, folder).bundle_files)


def code_csv_rows(spark: SparkSession, csv_root: str, out: str | None = None) -> DataFrame:
    """All lines of a folder of code-list CSV files, tagged with their list.

    Files that cannot be read are named, with the reason, in the table ``<out>/failures``."""
    rows, failures = scan_code_csv(spark, csv_root)
    failures.write.parquet(join_path(out or new_run_dir(spark, "code_csv_scan"), "failures"))
    return rows


def import_code_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct codes of uploaded CSV files with any header: ``(file_id, code_column, code, error)``.

    A file that fails has one row with its ``error``: ``unreadable``, or ``no_column`` if its header lacks
    the chosen column.  The table ``<out>/failures`` names those files."""
    return imported_codes(Tables(spark, folder).code_files, out or new_run_dir(spark, "code_files"))


def imported_codes(files: DataFrame, out: str) -> DataFrame:
    """``import_code_files`` over a table of files; also writes ``<out>/failures``."""
    values = materialize(code_file_values(files), "code_file_values")
    failed = values.where(F.col("error").isNotNull()).select("file_id", "error")
    (failed.join(files.select("file_id", "name"), "file_id").select("file_id", "name", F.col("error").alias("reason"))
     .write.parquet(join_path(out, "failures")))
    none = F.lit(None).cast("string")
    return (codes_of_values(values, files).select("file_id", "code_column", "code", none.alias("error"))
            .unionByName(failed.select("file_id", none.alias("code_column"), none.alias("code"), "error")))


def match_uploaded_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole flow from uploaded files: decode the layers, read the code lists, match them, draw the maps.

    Returns one row per code list (see ``operators.uploaded.match_report``).  A broken layer or list only gives
    its own lists an ``error``.  Written below ``out``: ``failures`` (lists that cannot be read), ``unmatched``
    (codes not found), and ``maps/file_id=…/carte_codes_postaux.svg`` or ``carte_départements.svg`` for every
    list with a found code."""
    out = out or new_run_dir(spark, "uploaded_files")
    tables = Tables(spark, folder)
    files = layer_table_files(tables.layer_files)
    plan = materialize(plan_layers(files, default_encoding="latin-1"), "layer_plan")
    # Written once, which also gives every record a lasting id.
    records = materialize(decode_layers(files, plan).select(
        "upload_id", F.monotonically_increasing_id().alias("feature_id"), "shape_type", "geometry", "attributes"), "layer_records")
    codes = materialize(imported_codes(tables.code_files, out), "imported_codes")

    lists = materialize(uploaded.bound_lists(tables.code_files, layers_of_plan(plan), codes.where(F.col("error").isNotNull())),
                        "bound_lists")
    keyed = uploaded.keyed_records(records, lists)
    counts = materialize(uploaded.key_counts(keyed), "key_counts")
    looked_up = materialize(uploaded.codes_with_records(lists, codes, counts), "codes_looked_up")
    looked_up.where(F.col("n").isNull()).select("file_id", "code").write.parquet(join_path(out, "unmatched"))

    drawn = matching.style_features(uploaded.drawn_records(lists, keyed, looked_up))
    maps.write_svg_maps(maps.svg_lines(drawn, records, ["file_id", "map"]), join_path(out, "maps"), ["file_id", "map"])
    return uploaded.match_report(lists, looked_up, counts)


def layer_table_files(layer_files: DataFrame) -> DataFrame:
    """A table of uploads with one layer each, as the files that ``plan_layers`` reads."""
    return layer_files.select("upload_id", F.col("upload_id").alias("layer"), F.col("name").alias("path"),
                              bundles.extension("name").alias("ext"), "content")


def layers_of_plan(plan: DataFrame) -> DataFrame:
    """``upload_id, error, columns`` of each planned layer."""
    return plan.groupBy("upload_id").agg(F.first("error").alias("error"), F.first("columns").alias("columns"))


def code_column_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each readable code list, the column and the attribute of its layer that match best, whatever was chosen."""
    tables = Tables(spark, folder)
    files = layer_table_files(tables.layer_files)
    plan = materialize(plan_layers(files, default_encoding="latin-1"), "layer_plan")
    records = materialize(decode_layers(files, plan).select("upload_id", "attributes"), "layer_attributes")
    values = codes_of_values(code_file_values(tables.code_files, every_column=True), tables.code_files)
    columns = layers_of_plan(plan).where(F.col("error").isNull()).select("upload_id", "columns")
    return uploaded.column_matches(tables.code_files, values, records, columns)
