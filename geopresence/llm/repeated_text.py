"""Removing text that repeats: exact 200-byte strings found by a suffix array in blocks.

A byte goes if some 200-byte string that covers it also starts elsewhere, in
another document or the same one.  Sorting all suffixes of a corpus takes many
times its size, so this follows the difference-cover construction and only as
far as 200 bytes deep:

* The cover holds 12 residues modulo 133 such that any two positions i and j
  reach it together: for some d < 133, both i + d and j + d lie in it.  The
  suffixes at cover positions, an eleventh of all, are named by their first 68
  bytes and sorted bucket by bucket.  Equal 200-byte strings hold equal cover
  suffixes, so a position that reaches none with a twin has no twin itself.
* Cover suffixes with a twin are sorted again by their first 332 bytes.  Those
  that still have one settle all 133 positions from there on, which leaves the
  ends of long repeats.  Positions that are not settled open the cover suffixes
  they reach, and with them all twins of these.
* The suffixes at the positions that reach an open one are named by their first
  200 bytes and sorted, a bucket for each task.  Neighbours with equal names
  repeat.

A bucket is a share of the names; how many there are follows the bytes of all texts, so
their size stays the same.  All places of one name lie in one bucket, though.  Names are 64-bit hashes, and travel
packed into arrays together with the positions they belong to.

Null texts are empty.  Rows that repeat a ``doc_id`` are documents of their
own: if their texts repeat, both lose them.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.partitions import apply_to_both
from geopresence.llm.store import drop, save
from geopresence.llm.words import blocks, byte_sums, mix, text_bytes
from geopresence.sources.tables import read_table

REPEAT_BYTES = 200
#: A perfect difference set: every residue modulo 133 is a difference of two of these.
COVER = (0, 1, 3, 17, 21, 58, 65, 73, 100, 105, 111, 124)
COVER_MODULUS = 133

#: A string this long with a twin makes a repeat of each of the modulus's strings in it.
LONG_BYTES = REPEAT_BYTES + COVER_MODULUS - 1

#: There is a bucket for so many bytes of text.
BUCKET_BYTES = 10 << 20
NAME_TURNS = 2

PACKED = "bucket int, keys binary, counts binary, places binary, names binary"
FOUND = "home int, keys binary, counts binary, places binary"


def names_at(sums: np.ndarray, unpower: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Names of the strings of ``size`` bytes at the given places."""
    return mix((sums[places + size] - sums[places]) * unpower[places], 12)


def deal(group: np.ndarray, keys: np.ndarray, owner: np.ndarray, places: np.ndarray, names: np.ndarray | None) -> pa.RecordBatch:
    """A row for each group, with its places packed by document."""
    order = np.lexsort((places, owner, group))
    group, owner, places = group[order], owner[order], places[order]
    names = None if names is None else names[order]
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    columns: list[list] = [[], [], [], [], []]
    for b, e in zip(begins, [*begins[1:], len(group)]):
        own = np.flatnonzero(np.diff(owner[b:e], prepend=-1))
        columns[0].append(int(group[b]))
        columns[1].append(keys[owner[b:e][own]].tobytes())
        columns[2].append(np.diff(np.append(own, e - b)).astype(np.int32).tobytes())
        columns[3].append(np.diff(places[b:e], prepend=0).astype(np.int32).tobytes())
        columns[4].append(b"" if names is None else names[b:e].tobytes())
    if names is None:
        columns.pop()
    fields = (PACKED if names is not None else FOUND).split(", ")
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int32() if f.endswith("int") else pa.binary()) for c, f in zip(columns, fields)],
        [f.split()[0] for f in fields])


def unpack_places(table: pa.Table) -> np.ndarray:
    """Places travel as steps from one to the next, which compress well."""
    parts = [np.cumsum(np.frombuffer(x, np.int32), dtype=np.int32) for x in table.column("places").to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def unpack(table: pa.Table | pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    parts = [np.frombuffer(x, kind) for x in table.column(column).to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _name_cover(buckets: int):
    depth = REPEAT_BYTES - COVER_MODULUS + 1

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for at, to in blocks(offsets):
                sizes = np.diff(offsets[at:to + 1])
                begins = offsets[at:to] - offsets[at]
                sums, unpower = byte_sums(data[offsets[at]:offsets[to]])
                # Residues are counted from the start of each document.
                turns = np.where(sizes >= REPEAT_BYTES, (sizes - depth) // COVER_MODULUS + 1, 0)
                owner = np.repeat(np.arange(to - at), turns)
                turn = np.arange(len(owner)) - np.repeat(np.cumsum(turns) - turns, turns)
                places = (turn[:, None] * COVER_MODULUS + np.array(COVER)).ravel()
                owner = np.repeat(owner, len(COVER))
                fits = places <= sizes[owner] - depth
                places, owner = places[fits], owner[fits]
                if len(places):
                    names = names_at(sums, unpower, places + begins[owner], depth)
                    yield deal(((names >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32), keys[at:to], owner, places, names)
    return name


def _sort_buckets(homes: int, long: bool = False, marked: bool = False):
    """Places whose name another place of the same bucket has too; those of long strings come as -1 - place.

    With ``marked``, places whose name, but for its last bit, belongs to an unsettled place."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None:
            return
        names = unpack(table, "names", np.uint64)
        order = np.argsort(names)
        in_order = names[order]
        if marked:
            begins = np.flatnonzero(np.diff(in_order >> np.uint64(1), prepend=~in_order[:1]))
            ends = np.append(begins[1:], len(names))
            twin = np.sort(order[np.repeat(in_order[ends - 1] & np.uint64(1) == 1, ends - begins)])
        else:
            same = np.zeros(len(names) + 1, bool)
            same[1:-1] = in_order[1:] == in_order[:-1]
            twin = np.sort(order[same[1:] | same[:-1]])
        del names, order, in_order
        if not len(twin):
            return
        owner = np.repeat(np.arange(sum(len(x) // 8 for x in table.column("keys").to_pylist())), unpack(table, "counts", np.int32))[twin]
        keys, places = unpack(table, "keys", np.int64), unpack_places(table)[twin]
        places = -1 - places if long else places
        home = (keys.astype(np.uint64) % np.uint64(homes)).astype(np.int32)[owner]
        yield deal(home, keys, owner, places, None)
    return sort


def by_document(found: pa.Table) -> dict[int, np.ndarray]:
    """Places of each document key."""
    keys, counts, places = unpack(found, "keys", np.int64), unpack(found, "counts", np.int32), unpack_places(found)
    owner = np.repeat(keys, counts)
    order = np.argsort(owner, kind="stable")
    owner, places = owner[order], places[order]
    begins = np.flatnonzero(np.diff(owner, prepend=~owner[:1])) if len(owner) else np.zeros(0, int)
    return {int(owner[b]): places[b:e] for b, e in zip(begins, [*begins[1:], len(owner)])}


def covered(places: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie from ``before`` ahead of a place to less than ``after`` behind it."""
    begins = np.bincount(np.minimum(np.maximum(places - before, 0), size), minlength=size + 1)
    ends = np.bincount(np.minimum(places + after, size), minlength=size + 1)
    return np.cumsum(begins - ends)[:-1] > 0


def unsettled(found: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Which cover places can be reached from a start that no long string settles."""
    starts = size - REPEAT_BYTES + 1
    left = np.concatenate([[0], np.cumsum(~covered(-1 - found[found < 0], 0, COVER_MODULUS, starts))])
    return left[np.minimum(places + 1, starts)] > left[np.clip(places - COVER_MODULUS + 1, 0, starts)]


def twin_places(found: np.ndarray, size: int) -> np.ndarray:
    return found[found >= 0]


def near_starts(found: np.ndarray, size: int) -> np.ndarray:
    """Starts of 200-byte strings that reach one of the cover places."""
    return np.flatnonzero(covered(found, COVER_MODULUS - 1, 1, size - REPEAT_BYTES + 1))


def long_starts(found: np.ndarray, size: int) -> np.ndarray:
    """Cover places with a twin that have room for a long string."""
    return found[found <= size - LONG_BYTES]


def _name_suffixes(buckets: int, choose: Callable[[np.ndarray, int], np.ndarray], depth: int, mark: bool = False, turn: int = 0, turns: int = 1):
    """Names of the strings of ``depth`` bytes at the places that ``choose`` takes from what is found so far, as far
    as their ``turn`` is on.

    With ``mark``, a name's last bit tells whether its place is unsettled."""
    def name(docs: pa.Table, found: pa.Table) -> pa.Table:
        twins, out = by_document(found), []
        docs = docs.combine_chunks()
        keys = docs.column("key").to_numpy()
        data, offsets = text_bytes(pa.concat_arrays(docs.column("text").chunks) if len(docs) else pa.array([], pa.string()))
        for at, to in blocks(offsets):
            sums, unpower = byte_sums(data[offsets[at]:offsets[to]])
            places, owners, marks = [], [], []
            for k in range(at, to):
                size = int(offsets[k + 1] - offsets[k])
                if (own := twins.get(int(keys[k]))) is not None and size >= REPEAT_BYTES:
                    places.append(choose(own, size))
                    owners.append(np.full(len(places[-1]), k - at))
                    if mark:
                        marks.append(unsettled(own, places[-1], size))
            if places and sum(map(len, places)):
                place, owner = np.concatenate(places), np.concatenate(owners)
                names = names_at(sums, unpower, place + (offsets[at:to] - offsets[at])[owner], depth)
                if mark:
                    names = names & ~np.uint64(1) | np.concatenate(marks).astype(np.uint64)
                group = names >> np.uint64(1)
                now = group // np.uint64(buckets) % np.uint64(turns) == turn
                group, owner, place, names = group[now], owner[now], place[now], names[now]
                out.append(deal((group % np.uint64(buckets)).astype(np.int32), keys[at:to], owner, place, names))
        return pa.Table.from_batches(out) if out else pa.table(
            {"bucket": pa.array([], pa.int32()), **{c: pa.array([], pa.binary()) for c in ("keys", "counts", "places", "names")}})
    return name


def _cut(docs: pa.Table, found: pa.Table) -> pa.Table:
    starts = by_document(found)
    removed, spans, kept = [], [], []
    for key, text in zip(docs.column("key").to_pylist(), docs.column("text")):
        raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_py()) else np.zeros(0, np.uint8)
        own = starts.get(key)
        gone = np.zeros(len(raw), bool)
        if own is not None:
            gone = covered(own[own >= 0], 0, REPEAT_BYTES, len(raw)) | covered(-1 - own[own < 0], 0, LONG_BYTES, len(raw))
        removed.append(int(gone.sum()))
        spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        kept.append(raw[~gone].tobytes())
    return pa.table({"doc_id": docs.column("doc_id"), "row": docs.column("row"), "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``doc_id, row, n_removed, n_spans, kept`` of every document: what is left of its bytes.

    ``row`` may name a column of the input that tells rows apart; else it is null."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1
    key = F.lit(None).cast("long") if row is None else F.col(row).cast("long")
    docs = docs.select(F.col("doc_id").cast("long"), key.alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    homes = 2 * buckets
    at_home = docs.withColumn("home", F.pmod(F.conv(F.hex("key"), 16, 10).cast("decimal(20,0)"), F.lit(homes)).cast("int"))
    twins = save(docs.select("key", "text").mapInArrow(_name_cover(buckets), PACKED)
                 .repartitionById(buckets, "bucket").mapInArrow(_sort_buckets(homes), FOUND), "cover_twins")
    texts = at_home.select("home", "key", "text")

    def sort_suffixes(name: str, found: DataFrame, choose: Callable, depth: int, turn: int = 0, turns: int = 1, **kind: bool) -> DataFrame:
        names = _name_suffixes(buckets, choose, depth, kind.get("marked", False), turn, turns)
        named = apply_to_both(texts, found, "home", homes, names, PACKED)
        return save(named.repartitionById(buckets, "bucket").mapInArrow(_sort_buckets(homes, **kind), FOUND), name)

    long = sort_suffixes("long_repeats", twins, long_starts, LONG_BYTES, long=True)
    still_open = sort_suffixes(
        "open_places", twins.union(long), twin_places, REPEAT_BYTES - COVER_MODULUS + 1, marked=True)
    drop(twins)
    # Most places are named here, so names take turns, which halves what lies on disk at once.
    repeats = long
    for turn in range(NAME_TURNS):
        repeats = repeats.union(sort_suffixes("repeats", still_open, near_starts, REPEAT_BYTES, turn, NAME_TURNS))
    drop(still_open)
    return apply_to_both(
        at_home, repeats, "home", homes, _cut, "doc_id long, row long, n_removed long, n_spans long, kept binary")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what is left."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
