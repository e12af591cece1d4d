"""Finding catalogue codes that contain a text, through an index of substrings.

Every code is listed under each of its substrings of up to ``INDEX_CHARS``
characters, lower-cased.  A text of that length or less finds exactly its hits in the index; a
longer one looks up its beginning and checks the codes found.  So searches never
meet a whole catalogue, and a posting meets each short text at most once.
Upper and lower case are alike; ``%`` and ``_`` stand for themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .zones import catalog_sizes, first_codes

LAYER_KEYS = ["zone_upload", "mode"]
# Postal codes have five characters.
INDEX_CHARS = 5


def _substrings(text: Column) -> Column:
    """All distinct substrings of up to ``INDEX_CHARS`` characters of a text that isn't empty."""
    length = F.char_length(text)
    starting = lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(INDEX_CHARS), length - i + 1)),
                                     lambda n: F.substring(text, i, n))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), length), starting)))


def _as_layer_key(catalog: DataFrame) -> DataFrame:
    return catalog.withColumnRenamed("upload_id", "zone_upload")


def is_open(text: Column) -> Column:
    """Null and empty texts, which match every code."""
    return text.isNull() | (text == "")


def text_hits(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes that contain each text: ``(zone_upload, mode, value, code)``.  ``texts`` has distinct
    ``(zone_upload, mode, value)``; open texts are left out."""
    needle = F.lower("value")
    asked = texts.where(~is_open(F.col("value"))).select(*LAYER_KEYS, "value", F.substring(needle, 1, INDEX_CHARS).alias("_gram"))
    postings = (_as_layer_key(catalog).where(F.col("code") != "")
                .select(*LAYER_KEYS, "code", F.explode(_substrings(F.lower("code"))).alias("_gram")))
    return (postings.join(asked, [*LAYER_KEYS, "_gram"])
            .where((F.char_length(needle) <= INDEX_CHARS) | F.contains(F.lower("code"), needle))
            .select(*LAYER_KEYS, "value", "code"))


def hit_counts(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """``searches`` with ``n_hits``, the number of codes that contain each ``value``."""
    texts = searches.select(*LAYER_KEYS, "value").distinct()
    counts = text_hits(texts, catalog).groupBy(*LAYER_KEYS, "value").agg(F.count("*").alias("_hits"))
    sizes = _as_layer_key(catalog_sizes(catalog))
    n = F.when(is_open(F.col("value")), F.col("n_zones")).otherwise(F.col("_hits"))
    return (searches.join(counts, [*LAYER_KEYS, "value"], "left").join(sizes, LAYER_KEYS, "left")
            .select(*[searches[c] for c in searches.columns], F.coalesce(n, F.lit(0)).cast("long").alias("n_hits")))


def first_hits(searches: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """``searches`` with the first ``n`` codes, in binary order, that contain each ``value``: ``rank`` and ``code``."""
    texts = searches.select(*LAYER_KEYS, "value").distinct()
    order = Window.partitionBy(*LAYER_KEYS, "value").orderBy("code")
    ranked = text_hits(texts, catalog).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    firsts = _as_layer_key(first_codes(catalog, n))
    columns = [*searches.columns, "rank", "code"]
    return (searches.where(is_open(F.col("value"))).join(firsts, LAYER_KEYS).select(*columns)
            .unionByName(searches.join(ranked, [*LAYER_KEYS, "value"]).select(*columns)))
