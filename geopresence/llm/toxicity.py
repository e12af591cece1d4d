"""Toxicity scores by a small convolutional network over hashed words.

A word is a run of letters or digits.  Its vector is the sum of the vectors of
its hash and of the hashes of its first five to eight bytes, so inflected and
compound forms share what they have in common.  Filters one, two and three
words wide slide over the whole text, each keeps its largest response (max
pooling), and a logistic unit weighs these.  Training is plain numpy on the
driver, over a sample of labelled documents of bounded number.

The text's language is guessed from its function words, never taken from a
column.  For every language the threshold that separates the training labels
best is moved to 0.7, so one limit on the score serves all.

Null and empty texts score as a text without any response.  Rows that repeat a
``doc_id`` are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.quality import letter_runs
from geopresence.llm.words import blocks, byte_sums, mix, text_bytes
from geopresence.sources.tables import read_table

CELLS = 1 << 16
DIMENSIONS = 6
FILTERS = 4
WIDTHS = (1, 2, 3)
PREFIX_BYTES = (5, 6, 7, 8)
#: At most so many training documents of either label.
TRAINING_DOCUMENTS = 2500
EPOCHS = 3
BATCH = 50
LIMIT = 0.7
#: Function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "de": "der die das und ist von den mit",
    "en": "the of and to is that for with",
    "es": "el los y que del por con para",
    "fr": "le les et des un du est pour",
}


def hash_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    sums, unpower = byte_sums(data)
    return mix(sums[-1:] * unpower[:1], 20)[0]


MARKERS = np.array([hash_of(w) for words in FUNCTION_WORDS.values() for w in words.split()])
MARKER_LANGUAGE = np.repeat(np.arange(len(FUNCTION_WORDS)), [len(w.split()) for w in FUNCTION_WORDS.values()])


def word_cells(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts (first, last): the cells of each word's parts, the text it is in, and the texts' languages."""
    data, offsets = text_bytes(texts)
    for at, to in blocks(offsets, 1 << 19):
        begins = offsets[at:to + 1] - offsets[at]
        first, last, folded = letter_runs(data[offsets[at]:offsets[to]], begins)
        sums, unpower = byte_sums(folded)
        parts = [mix((sums[last] - sums[first]) * unpower[first], 20)]
        parts += [mix((sums[np.minimum(first + n, last)] - sums[first]) * unpower[first], 21) for n in PREFIX_BYTES]
        owner = np.searchsorted(begins, first, "right") - 1
        order = np.argsort(MARKERS)
        place = np.minimum(np.searchsorted(MARKERS[order], parts[0]), len(MARKERS) - 1)
        marked = MARKERS[order][place] == parts[0]
        votes = np.bincount(owner[marked] * len(FUNCTION_WORDS) + MARKER_LANGUAGE[order][place[marked]],
                            minlength=(to - at) * len(FUNCTION_WORDS)).reshape(to - at, -1)
        yield at, to, (np.stack(parts, axis=1) % np.uint64(CELLS)).astype(np.int32), owner, votes.argmax(axis=1)


class Network:
    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.words = random.normal(0, 0.02, (CELLS, DIMENSIONS)).astype(np.float32)
        self.filters = [random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0] = np.abs(f[:, 0]) + 0.3
        self.weights = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
        self.bias = np.float32(-2)
        self.shift = np.zeros(len(FUNCTION_WORDS))

    def respond(self, cells: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Largest responses of all filters in each text, the words' vectors, and all responses."""
        vectors = self.words[cells].sum(axis=1)
        pooled, every = np.zeros((n, len(self.weights)), np.float32), []
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        for k, (width, taps) in enumerate(zip(WIDTHS, self.filters)):
            response = vectors @ taps[0]
            for step in range(1, width):
                response[:-step] += np.where((owner[step:] == owner[:-step])[:, None], vectors[step:] @ taps[step], 0)
            every.append(response)
            if len(begins):
                pooled[owner[begins], k * FILTERS:(k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(response, begins), 0)
        return pooled, vectors, every

    def logits(self, cells: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        return self.respond(cells, owner, n)[0] @ self.weights + self.bias

    def learn(self, cells: np.ndarray, owner: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch of texts."""
        pooled, vectors, every = self.respond(cells, owner, len(labels))
        error = (1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - labels).astype(np.float32)
        steps = [np.zeros_like(f) for f in self.filters]
        for k, (width, taps) in enumerate(zip(WIDTHS, self.filters)):
            for f in range(FILTERS):
                column = k * FILTERS + f
                best = np.flatnonzero((every[k][:, f] == pooled[owner, column]) & (pooled[owner, column] > 0))
                text, once = np.unique(owner[best], return_index=True)
                push = error[text] * self.weights[column]
                for step in range(width):
                    at = best[once] + step
                    inside = at < len(owner)
                    inside[inside] = owner[at[inside]] == text[inside]
                    own = push[inside, None]
                    steps[k][step, :, f] += (own * vectors[at[inside]]).sum(axis=0)
                    for part in range(cells.shape[1]):
                        np.add.at(self.words, cells[at[inside], part], -rate * own * taps[step, :, f])
        self.weights -= rate / len(labels) * (error @ pooled)
        self.bias -= rate * error.mean()
        for f, step in zip(self.filters, steps):
            f -= rate / len(labels) * step


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network and its thresholds to labelled texts."""
    network = Network(seed)
    found = list(word_cells(texts))
    counts = np.zeros((2, CELLS))
    for at, to, cells, owner, _ in found:
        pairs = np.unique(owner[:, None].astype(np.int64) * CELLS + cells)
        for label in (0, 1):
            counts[label] += np.bincount(pairs[labels[at:to][pairs // CELLS] == label] % CELLS, minlength=CELLS)
    # Words start from how much oftener toxic texts hold them than others.
    share = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    network.words[:, 0] = np.where(counts.sum(axis=0) >= 3, 0.3 * np.maximum(np.log(share[1] / share[0]), 0), 0)
    random = np.random.default_rng(seed)
    for epoch in range(EPOCHS):
        for k in random.permutation(len(found)):
            at, to, cells, owner, _ = found[k]
            for b in range(0, to - at, BATCH):
                own = slice(*np.searchsorted(owner, [b, min(b + BATCH, to - at)]))
                network.learn(cells[own], owner[own] - b, labels[at + b:min(at + b + BATCH, to)], 0.05 / (1 + epoch))
    logits = np.concatenate([network.logits(c, o, to - at) for at, to, c, o, _ in found] or [np.zeros(0)])
    languages = np.concatenate([x[4] for x in found] or [np.zeros(0, int)])
    for language in range(len(FUNCTION_WORDS)):
        own = languages == language
        if labels[own].any() and not labels[own].all():
            order = np.argsort(-logits[own])
            hits = np.cumsum(labels[own][order])
            best = int(np.argmax(2 * hits / (np.arange(len(hits)) + 1 + labels[own].sum())))
            ranked = logits[own][order]
            network.shift[language] = (ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2
    return network


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in batches:
            out = np.zeros(len(batch))
            for at, to, cells, owner, language in word_cells(batch.column("text")):
                out[at:to] = network.logits(cells, owner, to - at) - network.shift[language]
            out = 1 / (1 + np.exp(-np.clip(out, -50, 50) - np.log(LIMIT / (1 - LIMIT))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)], ["doc_id", "score"])
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, may_train: Column) -> DataFrame:
    """``doc_id, score`` of every document; labels are only read where ``may_train`` holds."""
    known = labels.where("toxic is not null and doc_id is not null").where(may_train).groupBy(F.col("doc_id").cast("long")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    sample = known.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS).union(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    network = train(rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string()), rows.column("toxic").to_numpy().astype(int))
    return docs.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(network)), "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document; a third of the labels is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))
