"""Selecting good documents by importance resampling over hashed n-grams.

Two bags of hashed n-grams (words or runs of symbols, and pairs of them) are
counted: one over all documents, one over documents labelled good.  A
document's weight is the mean log ratio of the two models over its n-grams:
text like the good sample scores above zero, text that only the raw corpus
holds far below.  Documents are then drawn without replacement by Gumbel top-k:
the k highest sums of a log weight and Gumbel noise.

k is the number of documents that score above a cut-off.  The cut-off is the
score that all but a thousandth of the labelled good documents reach, so the
draw keeps as many documents as look good, and noise only decides between those
next to it.

Null, empty and white texts score zero, as much as the raw corpus as a whole,
and rank with it.  Rows that repeat a ``doc_id`` are drawn one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopresence.llm.rows import row_key
from geopresence.llm.store import save
from geopresence.llm.words import blocks, byte_sums, mix, text_bytes
from geopresence.sources.tables import read_table

#: N-grams are counted in so many cells.
CELLS = 1 << 14
#: At most so many labelled good documents make the target model.
TARGET_DOCUMENTS = 20_000
#: Good documents that may fall below the cut-off.
MISSED = 0.001
#: Log weight of one unit of mean log ratio: how little noise moves the draw.
SHARPNESS = 200.0

_kind = np.full(256, 2, np.uint8)
_kind[list(b" \t\n\v\f\r")] = 0
for _letters in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
    _kind[list(_letters)] = 1
_fold = np.arange(256, dtype=np.uint8)
_fold[65:91] += 32


def letter_runs(data: np.ndarray, begins: np.ndarray, symbols: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of all runs of letters and digits, also of symbols if asked, and the lower-cased bytes."""
    kind = _kind[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[begins] = True
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:]
    wanted = (kind[first] == 1) | (symbols & (kind[first] == 2)) if len(data) else np.zeros(len(first), bool)
    return first[wanted], last[wanted], _fold[data]


def ngram_cells(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells of all n-grams of a block of texts, and the text (of the whole column) each belongs to."""
    data, offsets = text_bytes(texts)
    for at, to in blocks(offsets):
        part, begins = data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        first, last, folded = letter_runs(part, begins, symbols=True)
        sums, unpower = byte_sums(folded)
        runs = mix((sums[last] - sums[first]) * unpower[first], 13)
        owner = np.searchsorted(begins, first, "right") - 1
        pairs = mix(runs[:-1] + mix(runs[1:], 14), 15)[owner[1:] == owner[:-1]]
        yield ((np.concatenate([runs, pairs]) % np.uint64(CELLS)).astype(np.int64),
               at + np.concatenate([owner, owner[1:][owner[1:] == owner[:-1]]]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, CELLS), np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        for cells, owner in ngram_cells(batch.column("text")):
            counts[0] += np.bincount(cells, minlength=CELLS)
            counts[1] += np.bincount(cells[good[owner]], minlength=CELLS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS)), *map(pa.array, counts)], ["cell", "raw", "target"])


def _score(ratios: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, count = np.zeros(len(batch)), np.zeros(len(batch))
            for cells, owner in ngram_cells(batch.column("text")):
                total += np.bincount(owner, ratios[cells], minlength=len(batch))
                count += np.bincount(owner, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), batch.column("good"), pa.array(total / np.maximum(count, 1))],
                ["doc_id", "row", "good", "ratio"])
    return score


def score_documents(docs: DataFrame, labels: DataFrame, row: str | None = None) -> DataFrame:
    """``doc_id, row, good, ratio``: mean log ratio of the good to the raw model; ``good`` marks the target sample."""
    sample = (labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
              .orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS).withColumn("good", F.lit(True)))
    marked = (docs.select(F.col("doc_id").cast("long"), row_key(docs, "doc_id", "text", row=row).alias("row"), F.col("text").cast("string"))
              .join(F.broadcast(sample), "doc_id", "left").select("doc_id", "row", "text", F.coalesce("good", F.lit(False)).alias("good")))
    counts = np.zeros((2, CELLS))
    for cell, *found in (marked.mapInArrow(_count, "cell long, raw long, target long")
                         .groupBy("cell").agg(F.sum("raw"), F.sum("target")).collect()):
        counts[:, cell] = found
    shares = (counts + 1) / (counts.sum(axis=1, keepdims=True) + CELLS)
    ratios = np.log(shares[1] / shares[0]) if counts[1].sum() else np.zeros(CELLS)
    return marked.mapInArrow(_score(ratios), "doc_id long, row long, good boolean, ratio double")


def draw_documents(docs: DataFrame, labels: DataFrame, seed: int = 0, row: str | None = None) -> DataFrame:
    """``doc_id, row, ratio, log_weight, kept`` of every document.

    ``row`` may name a column of the input that tells rows apart; else a hash of id and text does."""
    scored = score_documents(docs, labels, row)
    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    weighed = save(scored.withColumn("log_weight", SHARPNESS * F.col("ratio") + noise), "weights")
    cut = weighed.where("good").agg(F.percentile_approx("ratio", MISSED, 100_000)).first()[0]
    k = weighed.where(F.col("ratio") >= (cut if cut is not None else float("-inf"))).count()
    # The k-th highest weight: first the step it lies in, then its rank there.
    step = F.floor(F.col("log_weight") * 100)
    steps = weighed.groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = steps.withColumn("so_far", F.sum("n").over(above)).where(F.col("so_far") >= k).orderBy(F.desc("step")).first()
    if edge is None:
        return weighed.select("doc_id", "row", "ratio", "log_weight", F.lit(True).alias("kept"))
    rank = F.row_number().over(Window.partitionBy("step").orderBy(F.desc("log_weight"), "doc_id", "row"))
    at_edge = weighed.withColumn("step", step).where(F.col("step") == edge["step"]).withColumn("rank", rank)
    return (weighed.where(step != edge["step"]).select("doc_id", "row", "ratio", "log_weight", (step > edge["step"]).alias("kept"))
            .union(at_edge.select("doc_id", "row", "ratio", "log_weight", F.col("rank") <= k - (edge["so_far"] - edge["n"]))))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight and whether the draw keeps it."""
    drawn = draw_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return drawn.drop("row")
