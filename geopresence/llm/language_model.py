"""Scoring text by context-tree weighting over its bytes.

A text is its lower-cased words, each with a space behind it, and an end.  Each
byte is spelled bit by bit, and each bit is predicted in the contexts of the last
0 to ``DEPTH`` bytes, across words.  Every context has a Krichevsky-Trofimov
estimate, and its probability of the training texts is the mean of two: that of
its own estimate and that of all contexts one byte longer.  From these follow the
weights by which a bit's estimates are mixed, so contexts count as far as they
have described the corpus better than shorter ones.

The probabilities of all bytes in a context add up to one, so -log2 of a text's
probability is its code length in bits.

Counts cover every training document and grow with the corpus, so they stay
spread: each group of documents sends its distinct words and strings of bytes to
the buckets that count them.  Strings that share the last ``SHARED`` bytes of
their context meet in one bucket, which so has all longer contexts and weighs
them.  Shorter contexts are few; they are weighed last, from the buckets' sums,
and go to all tasks.

Null texts are empty and consist of the end.  Rows that repeat a ``doc_id`` are
scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.partitions import apply_by_number, apply_to_both
from geopresence.llm.store import drop, save, shuffle_partitions
from geopresence.llm.words import Words, blocks, mix, split_words, text_bytes
from geopresence.sources.tables import read_table

DEPTH = 5
#: Contexts of at least so many bytes are weighed in buckets.
SHARED = 3
WORD_END, TEXT_END = 32, 10
#: Documents are grouped so that a group has about so many bytes.
GROUP_BYTES = 16 << 20

#: Name of a text's end among the words.
END = mix(np.arange(1, dtype=np.uint64), 20)[0]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log(gamma(x)) for x > 0 by Stirling's series, shifted to where it is exact."""
    z = x + 6.0
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def byte_strings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, each behind the bytes before it, and how many each text has."""
    sizes = words.ends - words.begins + 1
    ends = np.append(0, np.cumsum(sizes))
    # Before a text lie as many ends as a context is long.
    texts = np.arange(len(words.first))
    begins = ends[words.first] + texts * (DEPTH + 1)
    before = (begins[:-1, None] + np.arange(DEPTH)).ravel()
    spaces = ends[1:] - 1 + np.repeat(texts[:-1], words.counts()) * (DEPTH + 1) + DEPTH
    stream = np.full(begins[-1], TEXT_END, np.uint8)
    spelled = np.ones(len(stream), bool)
    spelled[before] = spelled[begins[1:] - 1] = spelled[spaces] = False
    data = words.data[(words.data != 32) & ((words.data < 9) | (words.data > 13))]
    stream[spelled] = np.where((data >= 65) & (data <= 90), data + 32, data)
    stream[spaces] = WORD_END
    strings = stream.astype(np.int64)
    for back in range(1, DEPTH + 1):
        strings[back:] |= stream[:-back].astype(np.int64) << (8 * back)
    own = np.ones(len(stream), bool)
    own[before] = False
    return strings[own], np.diff(begins) - DEPTH


class ContextTree:
    """Contexts from ``shortest`` bytes up: per length the nodes (context, first bits of the byte), their estimate and its weight.

    ``roots`` has what the next shorter contexts need: their nodes, how many bits were one and how many there were,
    and the log-probability of those bits by the longer contexts."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray, shortest: int = 0):
        nodes = np.concatenate([strings >> 8 << 8 | 1 << k | (strings & 255) >> (8 - k) for k in range(8)])
        ones = np.concatenate([counts * (strings >> (7 - k) & 1) for k in range(8)])
        nodes, place = np.unique(nodes, return_inverse=True)
        self._weigh(nodes, np.bincount(place, ones), np.bincount(place, np.tile(counts, 8)), None, DEPTH, shortest)

    @classmethod
    def above(cls, nodes: np.ndarray, ones: np.ndarray, total: np.ndarray, longer: np.ndarray) -> ContextTree:
        """The contexts of fewer than ``SHARED`` bytes, from the roots of the others."""
        tree = cls.__new__(cls)
        tree._weigh(nodes, ones, total, longer, SHARED - 1, 0)
        return tree

    def _weigh(self, nodes, ones, total, longer, longest: int, shortest: int) -> None:
        self.longest, self.shortest = longest, shortest
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for depth in range(longest, shortest - 1, -1):
            own = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1.0) - np.log(np.pi)
            both = own if longer is None else np.logaddexp(own, longer) - np.log(2)
            weight = np.ones(len(own)) if longer is None else np.exp(own - both) / 2
            self.levels.insert(0, (nodes, (ones + 0.5) / (total + 1), weight))
            nodes, place = np.unique(nodes & ((1 << 8 * depth) - 1), return_inverse=True)
            ones, total, longer = (np.bincount(place, x, len(nodes)) for x in (ones, total, both))
        self.roots = nodes, ones, total, longer

    def _mixed(self, strings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of bit k of each string's last byte as far as contexts here give it, the share left to longer ones, and
        the estimate of the longest context seen."""
        node = strings >> 8 << 8 | 1 << k | (strings & 255) >> (8 - k)
        bit = strings >> (7 - k) & 1
        found, left = np.zeros(len(strings)), np.ones(len(strings))
        last = np.full(len(strings), 0.0 if self.shortest else 0.5)
        for depth, (nodes, estimate, weight) in enumerate(self.levels, self.shortest):
            if not len(nodes):
                break
            own = node & ((1 << 8 * (depth + 1)) - 1)
            place = np.minimum(np.searchsorted(nodes, own), len(nodes) - 1)
            seen = nodes[place] == own
            # The bit's own estimate, not what the other leaves of one, stays above zero.
            last = np.where(seen, np.where(bit == 1, estimate[place], 1 - estimate[place]), last)
            share = np.where(seen, weight[place], 0)
            found += left * share * last
            left *= 1 - share
        return found, left, last

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Probability of each bit of each string's last byte; zero if no context here was seen."""
        mixed = (self._mixed(strings, k) for k in range(8))
        return np.stack([found + left * last for found, left, last in mixed], 1).astype(np.float32)

    def log10(self, strings: np.ndarray, longer: np.ndarray | None = None) -> np.ndarray:
        """log10 of the probability of each string's last byte behind the others; ``longer`` has the ``bits`` by longer contexts."""
        known, place = np.unique(strings & ((1 << 8 * (self.longest + 1)) - 1), return_inverse=True)
        out = np.zeros(len(strings))
        for k in range(8):
            found, left, last = (x[place] for x in self._mixed(known, k))
            # What an unseen context would have said, the last one seen says.
            out += np.log10(found + left * (last if longer is None else np.where(longer[:, k] > 0, longer[:, k], last)))
        return out


class Places:
    """The distinct names at all places of a group's texts, bucket after bucket, and which of them each place has."""

    def __init__(self):
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, names: np.ndarray, sizes: np.ndarray) -> None:
        """A block of texts, which have so many places each."""
        coded = pa.array(names).dictionary_encode()
        self.blocks.append((coded.dictionary.to_numpy(), coded.indices.to_numpy(), sizes))

    def deal(self, buckets: int, key) -> None:
        """Put the names in order; those of equal ``key(names)`` get the same bucket."""
        names, place = np.unique(np.concatenate([own for own, _, _ in self.blocks]), return_inverse=True)
        bucket = (mix(key(names).astype(np.uint64), 21) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        parts = np.split(rank[place], np.cumsum([len(own) for own, _, _ in self.blocks])[:-1])
        self.names, self.edges = names[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        self.which = [(own[coded], sizes) for own, (_, coded, sizes) in zip(parts, self.blocks)]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often the chosen texts have each name."""
        found, at = np.zeros(len(self.names), np.int64), 0
        for which, sizes in self.which:
            found += np.bincount(which[np.repeat(chosen[at:at + len(sizes)], sizes)], minlength=len(found))
            at += len(sizes)
        return found

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the names' values over each text's places."""
        return np.concatenate([np.add.reduceat(values[which], np.cumsum(sizes) - sizes) for which, sizes in self.which])


def _places(docs: pa.Table, buckets: int) -> tuple[Places, Places]:
    """Words and ends of a group of documents, and its strings of bytes."""
    tokens, strings = Places(), Places()
    for chunk in docs.column("text").chunks:
        data, offsets = text_bytes(chunk)
        for at, to in blocks(offsets):
            words = split_words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            tokens.add(np.insert(words.hashes, words.first[1:], END), words.counts() + 1)
            strings.add(*byte_strings(words))
    tokens.deal(buckets, lambda names: names)
    strings.deal(buckets, lambda names: names >> 8 & ((1 << 8 * SHARED) - 1))
    return tokens, strings


def _deal_places(buckets: int):
    """A group's distinct words and strings by bucket, with how often its training documents have them."""
    def send(docs: pa.Table) -> pa.Table:
        train = ~docs.column("held_out").to_numpy().astype(bool)
        columns = {"bucket": pa.array(range(buckets), pa.int32()), "home": pa.array([docs.column("home")[0].as_py()] * buckets, pa.int32())}
        for name, own in zip(("word", "string"), _places(docs, buckets)):
            for column, values in ((f"{name}s", own.names), (f"{name}_counts", own.counts(train).astype(np.int32))):
                columns[column] = pa.array([values[b:e].tobytes() for b, e in zip(own.edges, own.edges[1:])], pa.binary())
        return pa.table(columns)
    return send


def _merged(rows: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A bucket's distinct words or strings, their corpus-wide counts, and which of them each group sent."""
    sent = [np.frombuffer(x.as_py(), kind) for x in rows.column(f"{name}s")]
    names, which = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.bincount(which, np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in rows.column(f"{name}_counts")]), len(names))
    return names, counts.astype(np.int64), np.split(which, np.cumsum([len(x) for x in sent])[:-1])


def _bucket_roots(rows: pa.Table) -> pa.Table:
    strings, counts, _ = _merged(rows, "string", np.int64)
    return pa.table(dict(zip(("node", "ones", "total", "longer"), ContextTree(strings[counts > 0], counts[counts > 0], SHARED).roots)))


def _answer(shorter):
    """For every group, corpus-wide counts of its words and log10 of its strings' probabilities, in the order sent.

    The row without a home has the number of words and of distinct ones."""
    def answer(rows: pa.Table) -> pa.Table:
        _, totals, own_words = _merged(rows, "word", np.uint64)
        strings, counts, own_strings = _merged(rows, "string", np.int64)
        tree = ContextTree(strings[counts > 0], counts[counts > 0], SHARED)
        logs = shorter.value.log10(strings, tree.bits(strings)).astype(np.float32)
        return pa.table({
            "bucket": pa.array([None, *rows.column("bucket").to_pylist()], pa.int32()), "home": pa.array([None, *rows.column("home").to_pylist()], pa.int32()),
            "counts": pa.array([None, *(totals[own].tobytes() for own in own_words)], pa.binary()),
            "logs": pa.array([None, *(logs[own].tobytes() for own in own_strings)], pa.binary()),
            "tokens": pa.array([int(totals.sum()), *[None] * len(rows)], pa.int64()),
            "distinct": pa.array([int((totals > 0).sum()), *[None] * len(rows)], pa.int64())})
    return answer


def _score(total: int, distinct: int, buckets: int):
    def score(docs: pa.Table, counted: pa.Table) -> pa.Table:
        tokens, strings = _places(docs, buckets)
        order = np.argsort(counted.column("bucket").to_numpy())
        counts, logs = (np.frombuffer(b"".join(counted.column(name)[int(k)].as_py() for k in order), kind)
                        for name, kind in (("counts", np.int64), ("logs", np.float32)))
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
            "n_tokens": pa.array(tokens.sums(np.ones(len(counts), np.int64))), "n_known": pa.array(tokens.sums((counts > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(docs), total)),
            "base_score": pa.array(tokens.sums(np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1))))),
            "score": pa.array(strings.sums(logs.astype(np.float64)))})
    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; scores are log10 probabilities."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(shuffle_partitions(spark), -(-n_bytes // GROUP_BYTES))
    at_home = docs.withColumn("home", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))
    sent = save(apply_by_number(at_home, "home", groups, _deal_places(groups),
                                "bucket int, home int, words binary, word_counts binary, strings binary, string_counts binary"), "sent_counts")
    # Decimals add up to the same sum in any order.
    roots = save(apply_by_number(sent.select("bucket", "strings", "string_counts"), "bucket", groups, _bucket_roots,
                                 "node long, ones double, total double, longer double")
                 .groupBy("node").agg(F.sum("ones").alias("ones"), F.sum("total").alias("total"),
                                      F.sum(F.col("longer").cast("decimal(38,9)")).cast("double").alias("longer")), "short_contexts")
    shorter = roots.toPandas().sort_values("node")
    shorter = spark.sparkContext.broadcast(ContextTree.above(*(shorter[c].to_numpy() for c in shorter)))
    counted = save(apply_by_number(sent, "bucket", groups, _answer(shorter),
                                   "bucket int, home int, counts binary, logs binary, tokens long, distinct long"), "context_counts")
    drop(sent, roots)
    total, distinct = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    found = counted.where("home is not null").select("home", "bucket", "counts", "logs")
    return apply_to_both(
        at_home, found, "home", groups, _score(total, distinct, groups),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, folder, "documents"), held_out)
