"""Matching uploaded code lists against uploaded layers with any attributes.

Each code list names the layer it is for and, if need be, the attribute that
holds the zone codes.  Lists that use the same attribute of a layer share its key
counts, so counting takes one pass over the records per attribute used, however
many lists there are.  Only drawing pairs each list with every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import POSTAL, normalize_code
from .skew import salted_join

# What is used of a layer: its attribute, read in one of the two modes.
BINDING = ["upload_id", "mode", "key"]
DEFAULT_KEYS = {"postal": "ID", "dept": "DEP"}
# Names of the drawn maps, by mode.
MAP_NAMES = {"postal": "carte_codes_postaux", "dept": "carte_départements"}


def _by_mode(values: dict[str, str]) -> Column:
    return F.when(F.col("mode") == POSTAL, F.lit(values["postal"])).otherwise(F.lit(values["dept"]))


def bound_lists(code_files: DataFrame, layers: DataFrame, csv_errors: DataFrame) -> DataFrame:
    """``file_id, upload_id, mode, key, error``: what each list is matched against, or the first thing that
    prevents it: ``layer``, ``key_column`` or ``csv``.

    ``layers`` has ``upload_id, error, columns``; ``csv_errors`` has the ``file_id`` of lists that cannot be read."""
    keyed = code_files.select("file_id", "upload_id", "mode", F.coalesce("key_column", _by_mode(DEFAULT_KEYS)).alias("key"))
    usable = layers.where(F.col("error").isNull()).select("upload_id", "columns")
    failed = csv_errors.select("file_id", F.lit(True).alias("_csv"))
    return (keyed.join(usable, "upload_id", "left").join(failed, "file_id", "left")
            .select("file_id", *BINDING,
                    F.when(F.col("columns").isNull(), "layer").when(~F.array_contains("columns", F.col("key")), "key_column")
                    .when(F.col("_csv"), "csv").alias("error")))


def keyed_records(records: DataFrame, lists: DataFrame) -> DataFrame:
    """Every record once for each way in which lists use its layer, with its ``code``: the attribute's
    text without surrounding spaces, padded in postal mode, null if blank."""
    text = F.nullif(F.trim(F.element_at("attributes", F.col("key"))), F.lit(""))
    return (records.join(lists.where(F.col("error").isNull()).select(*BINDING).distinct(), "upload_id")
            .select(*BINDING, "feature_id", "shape_type", normalize_code(text, F.col("mode")).alias("code")))


def key_counts(keyed: DataFrame) -> DataFrame:
    """Records, and records with a shape, for each code of each binding (one row for the null code)."""
    return keyed.groupBy(*BINDING, "code").agg(F.count("*").alias("n"), F.count_if(F.col("shape_type") != 0).alias("n_shapes"))


def codes_with_records(lists: DataFrame, codes: DataFrame, counts: DataFrame) -> DataFrame:
    """Requested codes ``file_id, code`` of usable lists with the records ``n`` that carry them (null: none do)."""
    usable = lists.where(F.col("error").isNull()).drop("error")
    return codes.select("file_id", "code").join(usable, "file_id").join(
        counts.where(F.col("code").isNotNull()).select(*BINDING, "code", "n"), [*BINDING, "code"], "left").select("file_id", "code", "n")


def match_report(lists: DataFrame, looked_up: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per list with its counts, which are null for a list with an error."""
    layers = counts.groupBy(*BINDING).agg(F.sum("n").alias("n_features"), F.count("code").alias("n_zones"),
                                          F.sum("n_shapes").alias("n_paths"))
    found = looked_up.groupBy("file_id").agg(F.count("*").alias("n_requested"), F.count("n").alias("n_found"),
                                             F.sum("n").alias("n_present_features"))
    names = ["n_features", "n_zones", "n_requested", "n_found", "n_present_features", "n_paths"]
    return (lists.join(layers, BINDING, "left").join(found, "file_id", "left")
            .select("file_id", "error", *[F.when(F.col("error").isNull(), F.coalesce(n, F.lit(0))).cast("long").alias(n) for n in names]))


def drawn_records(lists: DataFrame, keyed: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Every record of the layer of each list with a found code: ``file_id, map, upload_id, feature_id, present``."""
    present = looked_up.where(F.col("n").isNotNull()).select("file_id", "code", F.lit(True).alias("_present"))
    drawn = lists.join(present.select("file_id").distinct(), "file_id", "left_semi").select("file_id", *BINDING)
    return (salted_join(drawn, keyed, BINDING, "file_id").join(present, ["file_id", "code"], "left")
            .select("file_id", _by_mode(MAP_NAMES).alias("map"), "upload_id", "feature_id",
                    F.coalesce("_present", F.lit(False)).alias("present")))


def column_matches(code_files: DataFrame, values: DataFrame, records: DataFrame, columns: DataFrame) -> DataFrame:
    """The CSV column and layer attribute that share the most codes, per list: ``(file_id, code_column, key_column, n_found)``.

    ``values`` has the distinct codes of every column of each list (``file_id, position, code_column, code``), and
    ``columns`` the attributes of each layer in order.  Ties go to the first column, then to the first attribute.
    Lists that share no code with their layer have no row."""
    lists = code_files.select("file_id", "upload_id", "mode")
    attribute = F.posexplode("columns").alias("_place", "key_column")
    text = F.nullif(F.trim(F.element_at("attributes", F.col("key_column"))), F.lit(""))
    # Values are compared as codes of each mode in which lists use the layer.
    held = (records.select("upload_id", "attributes").join(columns, "upload_id").select("upload_id", "attributes", attribute)
            .select("upload_id", "_place", "key_column", text.alias("_text")).where(F.col("_text").isNotNull()).distinct()
            .join(lists.select("upload_id", "mode").distinct(), "upload_id")
            .select("upload_id", "mode", "_place", "key_column", normalize_code("_text", F.col("mode")).alias("code")).distinct())
    shared = (values.join(lists, "file_id").join(held, ["upload_id", "mode", "code"])
              .groupBy("file_id", "position", "code_column", "_place", "key_column").agg(F.count("*").alias("n_found")))
    best = F.min(F.struct((-F.col("n_found")).alias("less"), "position", "_place", "code_column", "key_column")).alias("best")
    return shared.groupBy("file_id").agg(best).select("file_id", "best.code_column", "best.key_column", (-F.col("best.less")).alias("n_found"))
