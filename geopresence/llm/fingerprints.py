"""Near copies by SimHash fingerprints, found with Burkhard-Keller trees.

A document's fingerprint has 64 bits, each set if it is set in more than half of
the hashes of its shingles.  Documents whose fingerprints differ in few bits are linked.

Fingerprints that differ in at most ``WITHIN`` bits agree in whole bands of bits:
of ``WITHIN + 2`` bands, in at least two.  So every fingerprint goes to one shard for
each pair of bands, named by its bits there, and each shard has a tree of its own.
In a tree, a node's children are keyed by their distance from it, and by the
triangle inequality a search follows only the keys within ``WITHIN`` of its own
distance.  Shards travel to their tasks by a shuffle: all trees together hold every
fingerprint, which is too much to broadcast.

Only distinct fingerprints are compared, and a shard sends on a link per fingerprint,
not one per pair, so large groups of copies cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.cells import meeting_cells
from geopresence.llm.graph import connected_components
from geopresence.llm.partitions import apply_by_number
from geopresence.llm.store import drop, save, shuffle_partitions
from geopresence.sources.tables import read_table

SHINGLE, SEED, BITS = 3, 42, 64
WITHIN = 3
#: A shard with more fingerprints is split.
SHARD = 1 << 16
#: Pairs of a search and a node that are looked at together, and shingles that are hashed together.
FRONTIER, PIECE = 1 << 20, 1 << 15


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles, lower-cased; 0 without words.  Shorter texts are one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(SHINGLE, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(begins), PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[b:e], SEED) for b, e in zip(begins[at:at + PIECE], ends[at:at + PIECE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "print": prints.view(np.int64)})


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Trees:
    """A Burkhard-Keller tree for each group of fingerprints; ``roots`` has the place of the group's root for each."""

    def __init__(self, prints: np.ndarray, roots: np.ndarray):
        self.prints, self.roots = prints, roots
        at = roots.copy()
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        edges, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # All fingerprints sink through their trees together; the first to take an edge becomes its node.
        while len(pending):
            edge = at[pending] * (BITS + 1) + distance(prints[pending], prints[at[pending]])
            taken, first, of = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            nodes.append(pending[first])
            at[pending] = pending[first][of]
            pending = np.delete(pending, first)
        edges, nodes = np.concatenate(edges), np.concatenate(nodes)
        order = np.argsort(edges)
        self.edges, self.nodes = edges[order], nodes[order]

    def links(self, within: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places whose fingerprints differ in at most ``within`` bits, in portions."""
        stack = [(np.arange(len(self.roots)), self.roots)]
        while stack:
            asked, node = stack.pop()
            if len(asked) > FRONTIER:
                half = len(asked) // 2
                stack += [(asked[:half], node[:half]), (asked[half:], node[half:])]
                continue
            away = distance(self.prints[asked], self.prints[node])
            near = (away <= within) & (asked != node)
            yield asked[near], node[near]
            low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(away - within, 0), "left")
            count = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(away + within, BITS), "right") - low
            if count.any():
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                stack.append((np.repeat(asked, count), self.nodes[np.repeat(low, count) + place]))


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places, and all that share a label with them, the smallest of their labels."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _shard_links(within: int):
    def run(rows: pa.Table) -> pa.Table:
        cell, prints = rows.column("cell").to_numpy(), rows.column("print").to_numpy().view(np.uint64)
        order = np.argsort(cell, kind="stable")
        cell, prints = cell[order], prints[order]
        _, first, counts = np.unique(cell, return_index=True, return_counts=True)
        shared = np.repeat(counts > 1, counts)
        prints, counts = prints[shared], counts[counts > 1]
        trees = Trees(prints, np.repeat(np.cumsum(counts) - counts, counts))
        labels = np.arange(len(prints))
        for a, b in trees.links(within):
            merge(labels, a, b)
        linked = labels != np.arange(len(labels))
        return pa.table({"a": prints[linked].view(np.int64), "b": prints[labels[linked]].view(np.int64)})
    return run


def print_links(prints: DataFrame, within: int = WITHIN) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``print`` wherever a chain of steps of ``within`` bits does."""
    bands = within + 2
    edges = [BITS * k // bands for k in range(bands + 1)]
    mask = lambda k: (1 << edges[k + 1]) - (1 << edges[k])
    signed = lambda m: m - (1 << BITS) if m >= 1 << (BITS - 1) else m
    keys = [F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(signed(mask(i) | mask(j)))))
            for n, (i, j) in enumerate(combinations(range(bands), 2))]
    shards = meeting_cells(prints.select("print", F.explode(F.array(*keys)).alias("shard")), "shard", "print", SHARD)
    count = shuffle_partitions(prints.sparkSession)
    dealt = shards.withColumn("bucket", F.pmod("cell", F.lit(count)).cast("int"))
    return apply_by_number(dealt, "bucket", count, _shard_links(within), "a long, b long")


def near_copies(docs: DataFrame, within: int = WITHIN) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document: its fingerprint in hexadecimal, and the smallest
    ``doc_id`` that links lead to, its own included.

    Null and empty texts have the fingerprint 0 and are linked like any other.  Rows that repeat a ``doc_id`` count
    one by one; a null ``doc_id`` names no component unless its documents have no other."""
    printed = save(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _fingerprints, "doc_id long, print long"), "fingerprints")
    prints = save(printed.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    links = save(print_links(prints, within).distinct(), "fingerprint_links")
    components = connected_components(links)
    placed = save(prints.join(components, F.col("print") == F.col("node"), "left")
                  .select("print", "least", F.coalesce("component", "print").alias("component")), "fingerprint_components")
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = save(placed.join(smallest, "component").select("print", "component_id"), "fingerprint_names")
    drop(links, prints, placed)
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of near copies of every document."""
    return near_copies(read_table(spark, folder, "documents"))
