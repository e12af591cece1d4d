"""Mixing document sources to target weights by weighted fair queueing.

Every source gets a target number of words, its weight's share of the total
budget, but never more than ``MOST_REPEATS`` times what it has; what it cannot
take goes to the others by weight.  Its documents queue up in a shuffled order,
again and again, and a document's virtual finish time is the number of words
its source has sent by then, divided by the source's target.  Sorted by finish
time, every stretch of the mix holds the sources in their target shares, and
the budget is spent at time 1, where the mix ends.

A source may hold most rows: running totals are taken within ranges of the
shuffled order and added up over the ranges.

Null texts have no words.  Rows that repeat a ``doc_id`` queue one by one.
Documents without words send nothing and are taken never.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopresence.llm.rows import free_name, row_key
from geopresence.llm.store import save
from geopresence.sources.tables import read_table

#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: The mix holds so many times the words of all documents.
BUDGET = 1.5
MOST_REPEATS = 2
#: Documents of a source in a range of the shuffled order, on average.
RANGE_ROWS = 2000


def word_count(text):
    """Runs of anything but space, tab and the line breaks of ASCII."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    letters = F.regexp_replace(spaced, "[^ ]+", "w")
    return F.coalesce(F.length(F.replace(letters, F.lit(" "), F.lit(""))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``source, source_size, n_docs, target`` of the table ``source, size``.

    Sources are filled up in the order in which they run out: all that run out
    get twice their size, and the rest share what is left by weight."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    most = MOST_REPEATS * F.col("source_size")
    place = F.row_number().over(order)
    filled = (weighted
              .withColumn("total", budget * F.sum("source_size").over(all_rows))
              .withColumn("left", F.col("total") - F.sum(most).over(so_far) + most)
              .withColumn("weight_left", F.sum("weight").over(all_rows) - F.sum("weight").over(so_far) + F.col("weight"))
              .withColumn("level", F.col("left") / F.col("weight_left"))
              .withColumn("place", place)
              .withColumn("open", most > F.col("level") * F.col("weight")))
    # The level of the first open source in that order: those that tie with it have counted it as filled.
    level = F.min(F.when(F.col("open"), F.struct(F.col("place"), F.col("level")))).over(all_rows)
    return (filled.withColumn("final", level["level"])
            .select("source", "source_size", "n_docs",
                    F.when(F.col("open"), F.col("final") * F.col("weight")).otherwise(most).cast("double").alias("target")))


def queue_documents(docs: DataFrame, seed: int = 0, weights: tuple = WEIGHTS, budget: float = BUDGET,
                    row: str | None = None) -> DataFrame:
    """``doc_id, row, source, size, source_size, target, place`` and ``copies``: how often the mix takes the document.

    ``place`` is the words that the source's queue sends before the document.  ``row`` may name a column of
    the input that tells rows apart; else a hash of id, source and text does."""
    key = row_key(docs, "doc_id", "source", "text", row=row)
    sized = save(docs.select(
        F.col("doc_id").cast("long"), key.alias("row"), F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size"),
        F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), key), "source", F.lit(seed)).alias("turn")), "sizes")
    targets = save(source_targets(sized, weights, budget), "targets")
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    ranges = F.ceil(F.col("n_docs") / RANGE_ROWS)
    placed = placed.withColumn("range", F.floor((F.shiftrightunsigned("turn", 1).cast("double") / 2.0 ** 63) * ranges))
    totals = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = totals.withColumn("before", F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("range_size"))
    joined = placed.alias("p").join(
        before.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")) & (F.col("p.range") == F.col("b.range")))
    own = Window.partitionBy("p.source", "p.range").orderBy("turn", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    place = F.col("before") + F.sum("size").over(own) - F.col("size")
    # A copy is taken if at least half of it lies before the source's target.
    rounds = F.ceil((F.col("target") - F.col("place") - F.col("size") / 2) / F.col("source_size"))
    return (joined.withColumn("place", place)
            .select("doc_id", "row", "p.source", "size", "source_size", "target", "place",
                    F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(MOST_REPEATS), rounds)))
                    .otherwise(0).cast("int").alias("copies")))


def mix_documents(docs: DataFrame, seed: int = 0, weights: tuple = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """The documents of the mix, with their repeats, in the order of their virtual finish times.

    The columns are those of ``docs``.  Rows alike in every column are
    taken as often as the queue takes them together."""
    key, finish = free_name(docs, "_row"), free_name(docs, "_finish")
    rows = docs.withColumn(key, row_key(docs))
    taken = (queue_documents(rows, seed, weights, budget, row=key).where("copies > 0")
             .groupBy("row").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                 F.sum("copies").alias("copies"), F.min(F.col("place") + F.col("size")).alias("end")))
    again = taken.select("row", "target", "source_size", "end", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_k"))
    timed = again.select(F.col("row").alias(key), ((F.col("end") + (F.col("_k") - 1) * F.col("source_size")) / F.col("target")).alias(finish))
    return (rows.dropDuplicates([key]).join(timed, key)
            .repartitionByRange(finish).sortWithinPartitions(finish, "doc_id", key).select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words of it that the mix takes."""
    return queue_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
