"""Quality rules: fixed limits first, then robust outliers among documents of a kind.

Every document gets a few counts.  Too few words, or too many in repeated
passages, fail the base rules.  The rest are compared with the other documents
of their language and source by two statistics, the logarithms of the mean word
length and of the symbols per word.  Their centre and scatter come from a
minimum covariance determinant estimate: from medians on, the three quarters of
a group that lie closest give the next estimate, a few times over, so junk
cannot shift what counts as usual.  A document is rejected when its squared
Mahalanobis distance is beyond ``FARTHEST``.  A mean over few words is
uncertain, so each document's own sampling error adds to the scatter.

All of it is built-in DataFrame work: texts are counted where they are read,
and groups are only ever aggregated.  Null texts have no words and fail the
base rules.  Null languages and sources are groups of their own.  Rows that
repeat a ``doc_id`` are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.store import save
from geopresence.sources.tables import read_table

WHITE = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Share of a group that an estimate rests on, and what makes its scatter that of the whole (two normal statistics).
CORE, CORE_SCALE = 0.75, 1.86
STEPS = 3
#: Squared distance: a normal document is farther once in a hundred million.
FARTHEST = 36.0
#: Scatter that every group has at least, so that a group without symbols tolerates some.
LEAST_SCATTER = (0.03 ** 2, 0.15 ** 2)


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words in windows of five that the text holds twice or more, the first time included."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def places(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            marked = F.transform(s, lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["i"]))
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(bind(placed, places), start, lambda a, i: F.struct(
            (i + WINDOW_WORDS).alias("end"), (a["n"] + i + WINDOW_WORDS - F.greatest(a["end"], i)).alias("n")))["n"]

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW_WORDS)))
        return F.when(F.size(w) > WINDOW_WORDS, bind(
            windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)
    return bind(words, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every document, next to its language and source."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE, "") != "")
    counts = bind(words_of(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    return (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
                        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        counts.alias("c"))
            .select("*", F.col("c.n").cast("long").alias("n_words"), F.col("c.r").cast("long").alias("n_repeat_words")).drop("c"))


def distance(x: Column, y: Column, of: str = "") -> Column:
    """Squared Mahalanobis distance from a group's centre ``mx, my`` with its scatter and the document's own error."""
    c = {k: F.col(of + k) for k in ("mx", "my", "vx", "vy", "cxy")}
    vx = c["vx"] + LEAST_SCATTER[0] + 0.5 / F.col("n_words")
    vy = c["vy"] + LEAST_SCATTER[1] + 1.0 / F.col("n_words")
    dx, dy = x - c["mx"], y - c["my"]
    return (vy * dx * dx - 2 * c["cxy"] * dx * dy + vx * dy * dy) / (vx * vy - c["cxy"] * c["cxy"])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` (null where the base rules decide) and ``kept`` of every document."""
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = save(text_statistics(docs).withColumn("base_failed", failed)
                   .withColumn("x", F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1))
                   .withColumn("y", F.log1p(F.col("n_symbols") / F.greatest("n_words", F.lit(1)))), "text_statistics")
    x, y = F.col("x"), F.col("y")
    judged = counted.where(~F.col("base_failed"))
    group = ["lang", "source"]
    middle = judged.groupBy(*group).agg(F.percentile_approx("x", 0.5).alias("mx"), F.percentile_approx("y", 0.5).alias("my"))
    estimate = middle.select(*group, "mx", "my", *(F.lit(v).alias(k) for k, v in (("vx", 0.01), ("vy", 0.01), ("cxy", 0.0))))

    def placed(table: DataFrame, by: DataFrame) -> DataFrame:
        by = by.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "mx", "my", "vx", "vy", "cxy")
        return table.join(by, table["lang"].eqNullSafe(by["_lang"]) & table["source"].eqNullSafe(by["_source"]), "left").withColumn(
            "distance", distance(x, y)).drop("_lang", "_source", "mx", "my", "vx", "vy", "cxy")

    for _ in range(STEPS):
        near = placed(judged, estimate)
        reach = near.groupBy(*group).agg(F.percentile_approx("distance", CORE, 1000).alias("reach")).select(
            F.col("lang").alias("_lang"), F.col("source").alias("_source"), "reach")
        core = near.join(reach, near["lang"].eqNullSafe(reach["_lang"]) & near["source"].eqNullSafe(reach["_source"])).where("distance <= reach")
        estimate = save(core.groupBy(*group).agg(
            F.avg("x").alias("mx"), F.avg("y").alias("my"), (CORE_SCALE * F.var_pop("x")).alias("vx"),
            (CORE_SCALE * F.var_pop("y")).alias("vy"), (CORE_SCALE * F.covar_pop("x", "y")).alias("cxy")), "estimate")
    return placed(counted, estimate).withColumn("distance", F.when(~F.col("base_failed"), F.col("distance"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= FARTHEST))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
