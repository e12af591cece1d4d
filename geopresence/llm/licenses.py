"""Finding license notices in documents by MinHash over overlapping windows of text.

Words are lower-cased and stripped of punctuation.  Every window of five words
has three word triples; the smallest hash of these, under each of two orders,
is one band.  A notice and a document retrieve each other when any window
agrees in any band: an unchanged window always does, and one that shares two
of its four different triples does in three cases of four, while a notice has many
windows.  What is retrieved is then checked exactly: a notice counts as found
when the document holds at least three quarters of its five-word shingles, and
word for word the part in brackets, if it has one.  Such a notice is retrieved by
that part alone, so whole licence texts cost no more than a line.

Notices are a bounded table, which is what makes it right to broadcast their
bands.  Documents are never shuffled.  Null and empty texts hold no notice.
Rows that repeat a ``doc_id`` are scanned one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.rules import bind
from geopresence.sources.tables import read_table

GNU_LICENSES = (
    ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"), ("LGPL-2.0", "library", "Library General", "2"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
    ("AGPL-3.0", "program", "Affero General", "3"))
CC_LICENSES = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
               "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
               "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
#: Titles of the licences whose whole text is in the folder ``license_texts``.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for license, work, name, version in GNU_LICENSES:
        title = f"GNU {name} Public License"
        yield license, f"This work is licensed under the [{title}, version {version}]"
        yield license, f"Licensed under the [{title} v{version}]"
        yield license, (f"This {work} is free software; you can redistribute it and/or modify it under the terms of the [{title} as published "
                        f"by the Free Software Foundation; either version {version} of the License], or (at your option) any later version")
        yield license, (f"you can redistribute it and/or modify it under the terms of the [{title} version {version}] as published by the "
                        "Free Software Foundation")


def _cc_notices() -> Iterator[tuple[str, str]]:
    for short, name in CC_LICENSES.items():
        for version, kind in CC_VERSIONS.items():
            yield f"CC-{short}-{version}", f"This work is licensed under a [Creative Commons {name} {version}] {kind} License"
            yield f"CC-{short}-{version}", f"Licensed [under CC {short} {version}]"


def _whole_texts() -> Iterator[tuple[str, str]]:
    for license, title in TITLES.items():
        text = resources.files(__package__).joinpath("license_texts", f"{license}.txt").read_text("utf-8")
        yield license, f"[{title}] " + text.replace("[", " ").replace("]", " ")


#: Usual notices and whole texts, by the licence's SPDX identifier.  What is in brackets tells the licence and its
#: version from others with much the same words.
NOTICES = (
    ("Apache-2.0", "Licensed under [the Apache License, Version 2].0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, [provided that the above copyright notice and this permission notice appear in all copies]"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    *_gnu_notices(), *_cc_notices(), *_whole_texts(),
)
SHINGLE_WORDS = 5
TRIPLE_WORDS = 3
#: A second order of the hashes, by flipping these bits.
FLIP = 0x5DEECE66D1234567
LEAST_CONTAINED = 0.75


def plain_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def spaced(words: Column) -> Column:
    """The words with a space on either side of each, in which other such strings are found word for word."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.when(F.size(words) > 0, F.lit(" ")).otherwise(F.lit("")))


def runs(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size)))).otherwise(
        F.array().cast("array<bigint>"))


def bands(triples: Column) -> Column:
    """The smallest triple of each window of five words, under either order."""
    width = SHINGLE_WORDS - TRIPLE_WORDS + 1
    def smallest(t: Column, flip: int) -> Column:
        own = lambda i, k: F.get(t, i + k).bitwiseXOR(F.lit(flip))
        return F.transform(F.sequence(F.lit(0), F.size(t) - width), lambda i: F.least(*(own(i, k) for k in range(width))))
    return F.when(F.size(triples) >= width, F.concat(smallest(triples, 0), smallest(triples, FLIP))).otherwise(
        F.array().cast("array<bigint>"))


def scan_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``doc_id, license, contained``: the notices (``license, notice``) that documents hold, and how much of each.

    A notice's part in brackets has five words or more."""
    exact = F.regexp_extract("notice", r"\[([^\]]*)\]", 1)
    templates = notices.select(
        "license", spaced(plain_words(exact)).alias("exact"),
        bind(plain_words(F.col("notice")), lambda w: F.array_distinct(runs(w, SHINGLE_WORDS))).alias("shingles"),
        bind(plain_words(F.when(exact != "", exact).otherwise(F.col("notice"))), lambda w: bind(
            runs(w, TRIPLE_WORDS), lambda t: F.array_distinct(bands(t)))).alias("bands"))
    index = templates.select("license", "exact", "shingles", F.explode("bands").alias("band"))
    known = templates.agg(F.array_distinct(F.flatten(F.collect_list("bands"))).alias("known"))
    hits = (docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
            .join(F.broadcast(known))
            .withColumn("hits", bind(plain_words(F.col("text")), lambda w: bind(
                runs(w, TRIPLE_WORDS), lambda t: F.array_intersect(bands(t), F.col("known"))))).drop("known")
            .where(F.size("hits") > 0))
    held = hits.select("doc_id", "row", "hits", bind(plain_words(F.col("text")), lambda w: F.struct(
        runs(w, SHINGLE_WORDS).alias("shingles"), spaced(w).alias("plain"))).alias("held"))
    share = F.size(F.array_intersect("shingles", "held.shingles")) / F.size("shingles")
    return (held.select("doc_id", "row", "held", F.explode("hits").alias("band")).join(F.broadcast(index), "band")
            .where(F.contains("held.plain", "exact"))
            .withColumn("contained", share).where(F.col("contained") >= LEAST_CONTAINED)
            .groupBy("row", "doc_id", "license").agg(F.max("contained").alias("contained")).drop("row"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    notices = spark.createDataFrame(list(NOTICES), "license string, notice string")
    return scan_notices(read_table(spark, folder, "documents"), notices)
