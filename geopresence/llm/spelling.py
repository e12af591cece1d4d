"""Spelling variants of a corpus's words, found with tries of letter counts.

Words are near if one inserted, deleted or replaced letter turns one into the
other.  Such an edit raises the count of at most one group of letters by one, the
surplus, and lowers that of at most one other, the deficit.  A trie arranges words by the
counts of one letter group after the other; a depth-first search spends one surplus and
one deficit on its way down, and the words at the leaves it reaches are checked letter by letter.

An edit also leaves the first or the second half of a word as it was.  So words
meet in shards that share a half, and every shard has a trie of its own.
The most frequent near word, if it is clearly more frequent, is a word's proper form.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.cells import meeting_cells
from geopresence.llm.partitions import apply_by_number
from geopresence.llm.store import drop, save, shuffle_partitions
from geopresence.sources.tables import read_table

LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A near word is a word's form if it occurs so many times as often.
MORE_FREQUENT = 2
#: One letter is dropped from so many words of a document, by a hash, to plant misspellings.
SLIP_EVERY = 97
#: Letters fall into groups by their code point modulo this.
LETTER_GROUPS = 8
#: A shard with more words is split.
SHARD = 1 << 14
#: Distinct words that a task counts before it sends them on, and words that search together.
COUNTED, SEARCHED = 1 << 18, 1 << 14
_LETTERS = re.compile("[a-zÀ-ÿ]+")


def _count_words(slip_every: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                # Only A to Z are lower-cased.
                runs = Counter(_LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, n in runs.items():
                    if slip_every and (h := zlib.crc32(word.encode(), start)) % slip_every == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                    if len(word) >= LEAST_LETTERS:
                        counts[word] += n
                if len(counts) > COUNTED:
                    yield flush()
        yield flush()
    return run


def word_counts(docs: DataFrame, slip_every: int | None = None) -> DataFrame:
    """``word, n``: how often each word of at least ``LEAST_LETTERS`` letters occurs, if ``LEAST_COUNT`` times or more.

    With ``slip_every``, one letter is missing from about one in so many of a document's distinct words."""
    return (docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInArrow(_count_words(slip_every), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at + 1:] == b[at:] or a[at:] == b[at + 1:])


def trie_pairs(cell: np.ndarray, words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of near words of the same cell, each pair once, through a trie of letter counts per cell."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * LETTER_GROUPS + letters % LETTER_GROUPS, minlength=len(words) * LETTER_GROUPS)
    # Very long words may share a count; that only brings more words to a leaf.
    counts = np.minimum(counts, 254).reshape(-1, LETTER_GROUPS)
    _, node = np.unique(cell, return_inverse=True)
    roots, levels = node, []
    for group in range(LETTER_GROUPS):
        level, node = np.unique(node * 256 + counts[:, group], return_inverse=True)
        levels.append(level)
    by_leaf = np.argsort(node, kind="stable")
    leaves = node[by_leaf]
    for begin in range(0, len(words), SEARCHED):
        asked = np.arange(begin, min(begin + SEARCHED, len(words)))
        at, surplus, deficit = roots[asked], np.zeros(len(asked), bool), np.zeros(len(asked), bool)
        for group, level in enumerate(levels):
            steps = []
            for change, free in ((-1, ~deficit), (0, np.ones(len(asked), bool)), (1, ~surplus)):
                own = counts[asked, group] + change
                edge = at * 256 + own
                place = np.minimum(np.searchsorted(level, edge), len(level) - 1)
                go = free & (own >= 0) & (level[place] == edge)
                steps.append((asked[go], place[go], surplus[go] | (change > 0), deficit[go] | (change < 0)))
            asked, at, surplus, deficit = (np.concatenate(x) for x in zip(*steps))
        low = np.searchsorted(leaves, at, "left")
        found = np.searchsorted(leaves, at, "right") - low
        place = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        left, right = np.repeat(asked, found), by_leaf[np.repeat(low, found) + place]
        once = left < right
        for a, b in zip(left[once].tolist(), right[once].tolist()):
            if one_edit(words[a], words[b]):
                yield a, b


def _near_in_cells(rows: pa.Table) -> pa.Table:
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    pairs = np.array(list(trie_pairs(rows.column("cell").to_numpy(), words)), np.int64).reshape(-1, 2)
    left, right = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    own = rows.column("word").combine_chunks()
    return pa.table({"word": own.take(pa.array(left)), "near": own.take(pa.array(right)), "near_n": n[right]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all near words of the distinct words ``word, n``, in both directions."""
    length = F.char_length("word")
    halves = []
    # Of two near words, one may be longer by a letter: halves are those of the shorter one.
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        halves += [F.xxhash64(F.lit(0), shorter, F.substring("word", F.lit(1), half)),
                   F.xxhash64(F.lit(1), shorter, F.substring("word", length - shorter + half + 1, shorter - half))]
    shards = meeting_cells(words.select("word", "n", F.explode(F.array(*halves)).alias("half")), "half", "word", SHARD)
    count = shuffle_partitions(words.sparkSession)
    dealt = shards.withColumn("bucket", F.pmod("cell", F.lit(count)).cast("int"))
    return apply_by_number(dealt, "bucket", count, _near_in_cells, "word string, near string, near_n long").distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct words ``word, n``.

    ``form`` is the near word with the largest count (ties: the first in code-point order), if it occurs at least
    ``MORE_FREQUENT`` times as often, else null.  ``root`` is where following forms ends."""
    words = save(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    better = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    formed = save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(better, F.col("best.near")).alias("form"),
        F.when(better, -F.col("best.less")).alias("form_n")), "forms")
    # Every round doubles the steps that a root is away; counts grow along them, so they end.
    roots = save(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not stepped.where("moved").isEmpty()
        drop(roots)
        roots = stepped
        if not moved:
            break
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents, with a letter missing here and there, and the forms that they are variants of."""
    return spelling_forms(word_counts(read_table(spark, folder, "documents"), SLIP_EVERY))
