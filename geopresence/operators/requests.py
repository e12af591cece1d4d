"""Requested codes: from uploaded CSV rows or inline lists to distinct codes.

A code list is either a CSV (its rows are in ``code_requests``) or an inline
comma-separated string.  The list says which CSV column carries the codes and
whether codes are postal (padded to five characters) or departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import (CSV_COLUMNS, chosen_code_column, code_class,
                               code_column_exists, is_missing_code, normalize_code,
                               pad_postal, pick_csv_column)

LIST_KEYS = ["list_id", "zone_upload", "mode"]


def usable_lists(code_lists: DataFrame) -> DataFrame:
    """Lists whose codes can be read: inline lists, and CSV lists whose chosen
    column exists in the file."""
    return code_lists.where((F.col("source") == "inline") | code_column_exists())


def code_column_errors(code_lists: DataFrame) -> DataFrame:
    """CSV lists naming a code column the file doesn't have, with the
    columns it does have (names compare with case)."""
    return (code_lists
            .where((F.col("source") == "csv") & F.col("code_column").isNotNull()
                   & ~F.col("code_column").isin(*CSV_COLUMNS))
            .select("list_id", "code_column",
                    F.array(*[F.lit(c) for c in CSV_COLUMNS]).alias("available")))


def inline_pieces(code_lists: DataFrame) -> DataFrame:
    """One row per comma-separated piece of each inline list (untrimmed)."""
    return (code_lists.where(F.col("source") == "inline")
            .select(*LIST_KEYS, F.explode(F.split(F.col("zones"), ",", -1)).alias("raw")))


def raw_code_values(code_lists: DataFrame, code_requests: DataFrame) -> DataFrame:
    """Every raw code value of every usable list, repeats and missing values
    included: ``(list_id, zone_upload, mode, raw)``.

    The list table is the small side of the join; AQE broadcasts it when its
    measured size allows and uses a sort-merge join otherwise.
    """
    csv_lists = (usable_lists(code_lists).where(F.col("source") == "csv")
                 .select(*LIST_KEYS, chosen_code_column().alias("_chosen")))
    from_csv = (code_requests.select("list_id", *CSV_COLUMNS)
                .join(csv_lists, "list_id")
                .select(*LIST_KEYS, pick_csv_column(F.col("_chosen")).alias("raw")))
    return from_csv.unionByName(inline_pieces(code_lists))


def requested_codes(code_lists: DataFrame, code_requests: DataFrame) -> DataFrame:
    """Distinct requested codes per list: ``(list_id, zone_upload, mode, code)``.

    Missing values are dropped, postal codes padded, and only then
    de-duplicated, so ``1000`` and ``01000`` give one code.
    """
    raw = raw_code_values(code_lists, code_requests)
    return (raw.where(~is_missing_code("raw"))
            .select(*LIST_KEYS, normalize_code("raw", F.col("mode")).alias("code"))
            .distinct())


def inline_code_lists(code_lists: DataFrame) -> DataFrame:
    """Distinct codes of inline lists, padded in postal mode."""
    return (inline_pieces(code_lists).where(~is_missing_code("raw"))
            .select("list_id", normalize_code("raw", F.col("mode")).alias("code"))
            .distinct())


def code_quality_profile(code_lists: DataFrame, code_requests: DataFrame) -> DataFrame:
    """Per usable list, its raw values split into four classes that
    partition them: missing, five digits, one to four digits, other."""
    raw = raw_code_values(code_lists, code_requests).select("list_id", code_class("raw").alias("cls"))
    counts = raw.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("cls") == "missing").alias("n_missing"),
        F.count_if(F.col("cls") == "digits5").alias("n_digits5"),
        F.count_if(F.col("cls") == "digits_short").alias("n_digits_short"),
        F.count_if(F.col("cls") == "other").alias("n_other"))
    lists = usable_lists(code_lists).select("list_id")
    zero = F.lit(0).cast("bigint")
    return (lists.join(counts, "list_id", "left")
            .select("list_id", *[F.coalesce(F.col(c), zero).alias(c) for c in
                                 ("n_values", "n_missing", "n_digits5", "n_digits_short", "n_other")]))


def duplicate_request_rows(code_requests: DataFrame) -> DataFrame:
    """CSV lines present more than once, with the number of copies."""
    return (code_requests.groupBy("list_id", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def postal_code_normalization(code_requests: DataFrame, zone_features: DataFrame) -> DataFrame:
    """Every distinct raw postal value seen in requests and layers, with its
    padded matching form."""
    raws = (code_requests.select(F.col("CP").alias("raw"))
            .unionByName(zone_features.select(F.col("ID").alias("raw")))
            .where(F.col("raw").isNotNull())
            .distinct())
    return raws.select("raw", pad_postal("raw").alias("code"))


def request_row_counts(code_lists: DataFrame, code_requests: DataFrame) -> DataFrame:
    """Raw row count per list: CSV rows (repeats and nulls included), or the
    number of comma-separated pieces of an inline list (empty ones included)."""
    csv_rows = code_requests.groupBy("list_id").agg(F.count(F.lit(1)).alias("_csv_rows"))
    return (code_lists.select("list_id", "source", "zones")
            .join(csv_rows, "list_id", "left")
            .select("list_id", F.when(F.col("source") == "inline",
                                      F.when(F.col("zones").isNull(), F.lit(0))
                                      .otherwise(F.size(F.split(F.col("zones"), ",", -1))))
                    .otherwise(F.coalesce(F.col("_csv_rows"), F.lit(0)))
                    .cast("bigint").alias("n_request_rows")))


__all__ = ["usable_lists", "code_column_errors", "inline_pieces", "raw_code_values",
           "requested_codes", "inline_code_lists", "code_quality_profile",
           "duplicate_request_rows", "postal_code_normalization", "request_row_counts", "extract_codes"]


def extract_codes(rows: DataFrame, mode: str, column: str | None = None) -> DataFrame:
    """Distinct codes of one uploaded table of any columns: ``column`` when
    given (it must exist, names compare with case), else ``CP`` when there is
    one, else the first column.  Missing values are dropped and postal codes
    padded before de-duplication."""
    if column is not None and column not in rows.columns:
        raise ValueError(f"column '{column}' not found; available: {', '.join(rows.columns)}")
    name = column or ("CP" if "CP" in rows.columns else rows.columns[0])
    raw = F.col(name).cast("string")
    return (rows.select(raw.alias("raw")).where(~is_missing_code("raw"))
            .select(normalize_code("raw", mode).alias("code")).distinct())
