"""Near-duplicate documents: a parity-sketch join on word shingles.

Two documents link when their sets of distinct five-word shingles, lower-cased,
have a Jaccard similarity of 0.75 or more.  The join finds every such link:

* Sets a and b that link differ in at most (|a| + |b|) / 7 shingles.  A set's
  sketch has K cells; every shingle falls into one cell and is XORed into it,
  so the number of cells that differ never exceeds the number of shingles that
  differ.  With more cells than that, linked sets agree in at least one cell.
* K depends on |a| + |b| alone and grows in powers of two (the size bands), so
  a set is sketched for the one or two bands its partners can fall into, and
  cells are matched by an equi-join on (band, cell, content).  In the bands of
  fewer than 64 cells many shingles may fall into few cells, so small sets have
  a cell for every shingle instead.
* Linked sets agree in many cells, so all but one fewer may be left out: each
  set leaves out those it shares with most others.
* Linked sets a and b share at least 3 (|a| + |b|) / 7 shingles.  So it is
  counted how many of a set's shingles any other set has, segment by segment (by
  their hashes).  Two sets share at most the smaller count of every segment, and
  pairs for which these add up to less are never made.
* Sets that share a cell are compared with one of them first, the one with the
  fewest shingles of its own.  Then only sets that no chain of links has joined
  so far are compared with each other, so a group of thousands of copies costs
  little more than its size, and no link that matters to a component is missed.
* Those last sets meet in their rarest shingles.  Linked sets share so many that
  the first one they share, from the rarest on, comes early in both.  Texts of one
  mould that are too different to link share only its common passages, which come
  late, so hardly any of their pairs are made.

Cells and sets travel as packed arrays, a row for each task and target
partition, which keeps the join's shuffle near eight bytes a cell.

Ids may be null or repeat: each row comes out, and its component follows from
its text alone.  Texts that are null or have no words
have an empty set and link with nothing; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopresence.llm.graph import connected_components
from geopresence.llm.rows import row_key
from geopresence.llm.store import drop, save, shuffle_partitions
from geopresence.llm.words import blocks, mix, shingles, split_words, text_bytes
from geopresence.sources.tables import read_table

SHINGLE_WORDS = 5
#: Bands below the first have so many cells (as a power of two) that no two shingles share one.
LEAST_BAND, OWN_CELLS = 6, 60
#: Groups of shingles in which two sets' counts are compared.
SEGMENTS = 32
#: Pairs of sets that are checked in one job.
PAIRS_AT_ONCE = 400_000


@dataclass
class Sets:
    """Sets of a block of texts: text ``at + k`` has members[first[k]:first[k + 1]], sorted and distinct."""

    at: int
    members: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def __getitem__(self, k: int) -> np.ndarray:
        return self.members[self.first[k]:self.first[k + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def names(self) -> np.ndarray:
        """A 64-bit name of each set, the same for equal sets."""
        sums = np.zeros(len(self.members) + 1, np.uint64)
        np.cumsum(mix(self.members, 3), out=sums[1:])
        total = sums[self.first[1:]] - sums[self.first[:-1]]
        return mix(total + self.sizes().astype(np.uint64), 4).astype(np.int64)


def sets_of(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[Sets]:
    """The sets of shingle hashes of all texts, block after block."""
    data, offsets = text_bytes(texts)
    for at, to in blocks(offsets):
        words = split_words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        hashes, counts = shingles(words, size)
        first = np.concatenate([[0], np.cumsum(counts)])
        for b, e in zip(first[:-1], first[1:]):
            hashes[b:e].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[first[:-1][counts > 0]] = True
        yield Sets(at, hashes[new], np.concatenate([[0], np.cumsum(new)])[first])


def agreement(sets: Sets, band: np.ndarray) -> np.ndarray:
    """Cells (of those that ``sketch`` gives) in which each set agrees with any set it links with, at least.

    A set that gives its empty cells may link with one that does not, so one cell is all that is sure."""
    sizes, cells = sets.sizes(), 1 << band
    differ = np.minimum(sizes // 3, cells // 2 - 1)
    owner = np.repeat(np.arange(len(sets)), sizes)
    cell = sets.members >> (64 - band).astype(np.uint64)[owner]
    new = np.ones(len(owner), bool)
    new[1:] = (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])
    filled = np.bincount(owner[new], minlength=len(sets))
    return np.where(filled <= sizes // 3, 1, np.maximum(1, filled - differ))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((6, 0), int)]
        for sets in sets_of(batch.column("text")):
            low, high = bands(sets.sizes())
            found.append(np.stack([sets.sizes(), sets.names(), low, agreement(sets, low), high, agreement(sets, high)]))
        sizes, names, *needs = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64(), mask=sizes == 0),
             *(pa.array(x, pa.int64()) for x in needs)],
            ["doc_id", "row", "n_shingles", "set_id", "low", "low_agree", "high", "high_agree"])


def cells_needed(total: np.ndarray) -> np.ndarray:
    """Cells for two sets with ``total`` shingles together: twice as many as can differ."""
    return 2 * (total // 7 + 1)


def bands(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bands (powers of two of the cells) that sets need for their smallest and their largest partner."""
    needed = (cells_needed(sizes + -(-3 * sizes // 4)), cells_needed(sizes + 4 * sizes // 3))
    low, high = (np.ceil(np.log2(cells)).astype(int) for cells in needed)
    return np.where(low < LEAST_BAND, OWN_CELLS, low), np.where(high < LEAST_BAND, OWN_CELLS, high)


def sketch(sets: Sets, chosen: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the chosen sets, each in its band, as names of (cell, XOR of what fell into it), and whose they are.
    The last six bits of a name are the band.

    Empty cells are equal in most sets, so they are left out unless so many are
    empty that a partner might agree in those alone."""
    sizes = sets.sizes()[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    members = sets.members[np.arange(len(owner)) + np.repeat(sets.first[chosen] - np.cumsum(sizes) + sizes, sizes)]
    cell = members >> (64 - band).astype(np.uint64)[owner]
    new = np.ones(len(owner), bool)
    new[1:] = (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    filled, cell, owner = np.bitwise_xor.reduceat(mix(members, 5), begins), cell[begins], owner[begins]
    count = np.bincount(owner, minlength=len(chosen))
    sparse = np.flatnonzero(count <= sizes // 3)
    if len(sparse):
        ends = np.cumsum(count)
        empty = [np.setdiff1d(np.arange(1 << band[k], dtype=np.uint64), cell[ends[k] - count[k]:ends[k]]) for k in sparse]
        owner = np.concatenate([owner, np.repeat(sparse, [len(x) for x in empty])])
        cell = np.concatenate([cell, *empty])
        filled = np.concatenate([filled, np.zeros(len(cell) - len(filled), np.uint64)])
    names = mix(filled ^ mix(cell + (band.astype(np.uint64) << np.uint64(40))[owner], 6))
    return names << np.uint64(6) | band.astype(np.uint64)[owner], chosen[owner]


PACKED = "part int, names binary, counts binary, cells binary"


def _packed(part: np.ndarray, names: np.ndarray, owner: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
    """A row for each target partition: the sets that have cells there, how many each, and the cells."""
    order = np.lexsort((owner, part))
    cells, owner, part = cells[order], owner[order], part[order]
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    out = []
    for b, e in zip(begins, [*begins[1:], len(part)]):
        own = np.flatnonzero(np.diff(owner[b:e], prepend=-1))
        n = np.diff(np.append(own, e - b)).astype(np.int32)
        out.append((int(part[b]), names[owner[b:e][own]].tobytes(), n.tobytes(), cells[b:e].tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
        ["part", "names", "counts", "cells"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The names of the sets and the cells of all packed rows."""
    names, counts, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for batch in batches:
        for kind, to, column in ((np.int64, names, "names"), (np.int32, counts, "counts"), (np.uint64, cells, "cells")):
            to += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(column)]
    return np.repeat(np.concatenate(names), np.concatenate(counts)), np.concatenate(cells)


def _deal_cells(parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in sets_of(batch.column("text")):
                names = sets.names()
                _, once = np.unique(names, return_index=True)
                once = once[sets.sizes()[once] > 0]
                if not len(once):
                    continue
                low, high = bands(sets.sizes()[once])
                cells, owner = map(np.concatenate, zip(sketch(sets, once, low), *(
                    [sketch(sets, once[high != low], high[high != low])] if (high != low).any() else [])))
                yield _packed(((cells >> np.uint64(6)) % np.uint64(parts)).astype(np.int32), names, owner, cells)
    return deal


def _equal_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of sets that agree in a cell; a group that meets in many cells comes out once."""
    owner, cell = _unpacked(batches)
    order = np.argsort(cell, kind="stable")
    cell, owner = cell[order], owner[order]
    same = np.zeros(len(cell) + 1, bool)
    same[1:-1] = cell[1:] == cell[:-1]
    keep = same[1:] | same[:-1]
    cell, owner = cell[keep], owner[keep]
    if not len(cell):
        return
    order = np.lexsort((owner, cell))
    cell, owner = cell[order], owner[order]
    new = np.ones(len(cell), bool)
    new[1:] = (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])
    cell, owner = cell[new], owner[new]
    begins = np.flatnonzero(np.diff(cell, prepend=~cell[:1]))
    sizes = np.diff(np.append(begins, len(cell)))
    groups = np.add.reduceat(mix(owner.astype(np.uint64), 8), begins)
    several = np.flatnonzero(sizes > 1)
    band = cell[begins] & np.uint64(63)
    groups = mix(groups + band, 9).astype(np.int64)
    _, once, met = np.unique(groups[several], return_index=True, return_counts=True)
    for k in range(0, len(once), 5000):
        chosen = several[once[k:k + 5000]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups[chosen]), pa.array(band[chosen].astype(np.int64)), pa.array(met[k:k + 5000]),
             pa.array([owner[begins[c]:begins[c] + sizes[c]] for c in chosen], pa.list_(pa.int64()))],
            ["run_id", "band", "cells", "members"])


def _keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [s[k].tobytes() for s in sets_of(batch.column("text")) for k in range(len(s))]
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(packed, pa.binary())], ["set_id", "members"])


def _deal_members(parts: int):
    """Shingles on their way to be counted.  Of those that several sets of a block have, one goes, under the name 0; how many
    such shingles each set has goes as counts without shingles."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("members")
            for at, to in blocks(np.concatenate([[0], np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False))])):
                own = [np.frombuffer(x.as_buffer(), np.uint64) for x in packed[at:to]]
                names = np.append(batch.column("set_id")[at:to].to_numpy(zero_copy_only=False), 0)
                owner, members = np.repeat(np.arange(to - at), [len(x) for x in own]), np.concatenate(own)
                order = np.argsort(members, kind="stable")
                owner, members = owner[order], members[order]
                part = (mix(members, 12) % np.uint64(parts)).astype(np.int32)
                again = np.append(members[1:] == members[:-1], False)
                shared = again | np.append(False, again[:-1])
                yield from _counted(part[shared], names[owner[shared]])
                owner[shared] = to - at
                yield _packed(part[~again], names, owner[~again], members[~again])
    return deal


def _counted(part: np.ndarray, names: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each partition: the names found with it and how often."""
    order = np.lexsort((names, part))
    part, names = part[order], names[order]
    new = np.flatnonzero((np.diff(part, prepend=-1) != 0) | np.append(True, names[1:] != names[:-1])[:len(names)])
    counts, part, names = np.diff(np.append(new, len(names))).astype(np.int32), part[new], names[new]
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    rows = [(int(part[b]), names[b:e].tobytes(), counts[b:e].tobytes(), b"") for b, e in zip(begins, [*begins[1:], len(part)])]
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            ["part", "names", "counts", "cells"])


def _count_shared(parts: int):
    """For each partition of sets, how many shingles of this partition's segment they share with others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts, dealt, segment = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [], 0
        for batch in batches:
            segment = batch.column("part")[0].as_py() % SEGMENTS if len(batch) else segment
            known = pc.equal(pc.binary_length(batch.column("cells")), 0)
            for row in batch.filter(known).to_pylist():
                names.append(np.frombuffer(row["names"], np.int64))
                counts.append(np.frombuffer(row["counts"], np.int32))
            dealt.append(batch.filter(pc.invert(known)))
        owner, members = _unpacked(dealt)
        order = np.argsort(members, kind="stable")
        owner, members = owner[order], members[order]
        same = np.zeros(len(members) + 1, bool)
        same[1:-1] = members[1:] == members[:-1]
        found = owner[(same[1:] | same[:-1])[:len(owner)] & (owner != 0)]
        names, place = np.unique(np.concatenate([*names, found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([*counts, np.ones(len(found), np.int32)]), len(names)).astype(np.int32)
        home = mix(names.astype(np.uint64), 13) % np.uint64(parts)
        for k in np.unique(home):
            own = home == k
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(k)], pa.int32()), pa.array([segment], pa.int32()),
                 *(pa.array([x[own].tobytes()], pa.binary()) for x in (names, counts))], ["part", "segment", "names", "counts"])
    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(r["segment"], np.frombuffer(r["names"], np.int64), np.frombuffer(r["counts"], np.int32)) for b in batches for r in b.to_pylist()]
    if not rows:
        return
    names = np.unique(np.concatenate([own for _, own, _ in rows]))
    shared = np.zeros((len(names), SEGMENTS), np.int32)
    for segment, own, counts in rows:
        shared[np.searchsorted(names, own), segment] += counts
    yield pa.RecordBatch.from_arrays(
        [pa.array(names), pa.array(shared.sum(axis=1, dtype=np.int64)), pa.array(list(shared), pa.list_(pa.int32()))],
        ["set_id", "shared", "segments"])


def shared_shingles(sets: DataFrame) -> DataFrame:
    """``set_id, n, shared, segments``: each set's size, and how many of its shingles any other set has, in all and by segment.
    Sets that share nothing are left out."""
    parts = shuffle_partitions(sets.sparkSession)
    shared = (sets.mapInArrow(_deal_members(parts), PACKED).repartitionById(parts, "part")
              .mapInArrow(_count_shared(parts), "part int, segment int, names binary, counts binary").repartitionById(parts, "part")
              .mapInArrow(_add_up, "set_id long, shared long, segments array<int>"))
    return sets.select("set_id", (F.octet_length("members") / 8).cast("long").alias("n")).join(shared, "set_id")


def keep_hopeful(met: DataFrame) -> DataFrame:
    """``met`` without the sets that share too little to link with even the smallest set of their run."""
    least = met.groupBy("run_id").agg(F.min("n").alias("least"), F.count("*").alias("sets"))
    return met.join(least, "run_id").where("sets > 1 and 7 * shared >= 3 * (n + least)").drop("least", "sets")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact check: 100 * intersection >= 75 * union."""
    for batch in batches:
        ok = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = 0
            if 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b)):
                joined = np.sort(np.concatenate([a, b]), kind="stable")
                both = int((joined[1:] == joined[:-1]).sum())
            ok.append(100 * both >= 75 * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set."""
    for batch in batches:
        packed = batch.column("members")
        for at, to in blocks(np.concatenate([[0], np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False))])):
            own = [np.frombuffer(x.as_buffer(), np.int64) for x in packed[at:to]]
            sizes = np.array([len(x) for x in own])
            whose = pa.array(np.repeat(np.arange(at, to), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id").take(whose), batch.column("component").take(whose),
                 pa.array(np.repeat(sizes, sizes), pa.int64()), pa.array(np.concatenate(own))],
                ["set_id", "component", "n", "shingle"])


def pairs_by_rare_shingles(shingled: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets of different components, with every pair that links among them.

    ``shingled`` has a row ``set_id, component, n, shingle`` for each shingle of a set of ``n``.  Shingles are put in one
    order for all sets, those of the fewest components first.  Two sets share nothing before the first shingle that
    they share, so what is left from there on in each must hold all that linked sets share.  Most sets with a
    shingle often are of one component; they need no pairs among themselves."""
    spread = (shingled.groupBy("shingle", "component").agg(F.count("*").alias("sets"))
              .groupBy("shingle").agg(F.count("*").alias("components"), F.max_by("component", F.struct("sets", "component")).alias("main")))
    rarest_first = Window.partitionBy("set_id").orderBy("components", "shingle")
    early = (shingled.join(spread, "shingle").withColumn("rest", F.col("n") + 1 - F.row_number().over(rarest_first))
             .where("components > 1 and 4 * rest >= 3 * n"))
    side = lambda rows, s: rows.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("set_id", "component", "n", "rest")))
    return (side(early.where("component <> main"), "a").join(side(early, "b"), "shingle")
            .where("component_a <> component_b and 7 * least(rest_a, rest_b) >= 3 * (n_a + n_b)")
            .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct())


def check_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set names whose sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("members").alias("set_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("members").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(_linked, "a long, b long")


def check_in_turns(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``check_links`` for a share of the pairs at a time, so that sets under way never take much disk."""
    pairs = save(pairs, "pairs")
    turns = 1 + pairs.count() // PAIRS_AT_ONCE
    found = None
    for turn in range(turns):
        own = pairs if turns == 1 else pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(turns)) == turn)
        links = save(check_links(own, sets), "links")
        found = links if found is None else found.union(links)
    if turns > 1:
        found = save(found, "links")
    drop(pairs)
    return found


def keep_rare_runs(runs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``run_id, set_id`` of the runs in which each set still has to look for partners.

    Linked sets agree in a known number of cells at least.  A set that shares
    fewer cells with others has no partner; for the rest, all but the last of
    that number may be left out, and the largest runs are.  As all sets leave
    out runs in one order, linked sets still meet in the smallest they share."""
    needs = sizes.where("set_id is not null").select("set_id", F.explode(F.array_distinct(F.array(
        F.struct(F.col("low").alias("band"), F.col("low_agree").alias("agree")),
        F.struct(F.col("high").alias("band"), F.col("high_agree").alias("agree"))))).alias("need"))
    needs = needs.select("set_id", "need.*").distinct()
    shared = runs.select("run_id", "band", "cells", F.size("members").alias("sets"), F.explode("members").alias("set_id"))
    in_set = Window.partitionBy("set_id", "band")
    largest_first = in_set.orderBy(F.desc("sets"), "run_id").rowsBetween(Window.unboundedPreceding, 0)
    return (shared.withColumn("so_far", F.sum("cells").over(largest_first))
            .join(needs, ["set_id", "band"]).where("so_far >= agree").select("run_id", "set_id"))


def link_runs(met: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links that join all sets that sets linking with each other can join, and the components they make.

    ``met`` has the runs (sets that share a cell) with what ``shared_shingles`` counts.  Each round compares one set of
    every run with all others there, after which that set leaves the run, as long as that closes a tenth of what is
    open.  It is the set that shares most of its shingles: near copies mostly link with the one that was changed least,
    and as all runs choose alike, few sets take that part.  At last the sets that are still open are compared with those
    of other components that share their rare shingles."""
    links, components, before, last = None, None, None, None
    may_link = F.expr("7 * least(shared_a, shared_b) >= 3 * (n_a + n_b) and 7 * aggregate("
                      "zip_with(segments_a, segments_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x) >= 3 * (n_a + n_b)")
    side = lambda rows, s: rows.select("run_id", *(F.col(c).alias(f"{c}_{s}") for c in ("set_id", "component", "n", "shared", "segments")))
    while True:
        placed = (met.withColumn("component", F.col("set_id")) if components is None else
                  met.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .withColumn("component", F.coalesce("component", "set_id")))
        split = placed.groupBy("run_id").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max_by("set_id", F.struct(F.col("shared") / F.col("n"), "set_id")).alias("first")).where("low <> high")
        several = save(placed.join(split.select("run_id", "first"), "run_id"), "open_runs")
        if last is not None:
            drop(last)
        still = several.count()
        if not still and links is not None:
            drop(several)
            return links, components
        narrowing = before is None or 10 * still <= 9 * before
        before = still
        if narrowing:
            pairs = (side(several.where("set_id = first"), "a").join(side(several, "b"), "run_id")
                     .where("component_a <> component_b").where(may_link)
                     .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct())
        else:
            shingled = save(several.select("set_id", "component").distinct().join(sets, "set_id")
                            .mapInArrow(_one_by_one, "set_id long, component long, n long, shingle long"), "open_shingles")
            pairs = pairs_by_rare_shingles(shingled)
        found = check_in_turns(pairs, sets)
        if links is None:
            links, components = found, connected_components(found)
        elif not found.isEmpty():
            all_links = save(links.union(found), "links")
            drop(links, components)
            links, components = all_links, connected_components(all_links)
        if not narrowing:
            drop(several, shingled)
            return links, components
        last, met = several, several.where("set_id <> first").drop("first", "component")


def link_documents(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Every row's ``doc_id, row, n_shingles, component_id, first_row``.

    ``component_id`` is the smallest doc_id that links reach, and ``first_row`` the row that has it.  ``row`` may
    name a column of the input that tells rows apart; else a hash of id and text does."""
    spark, parts = docs.sparkSession, shuffle_partitions(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), row_key(docs, "doc_id", "text", row=row).alias("row"), F.col("text").cast("string"))
    sizes = save(docs.mapInArrow(_summarise, "doc_id long, row long, n_shingles long, set_id long, low long, low_agree long, "
                                             "high long, high_agree long"), "set_sizes")
    runs = save(
        docs.select("text").mapInArrow(_deal_cells(parts), PACKED)
        .repartitionById(parts, "part").mapInArrow(_equal_cells, "run_id long, band long, cells long, members array<long>")
        .groupBy("run_id", "band").agg(F.sum("cells").alias("cells"), F.first("members").alias("members")), "equal_cells")
    met = save(keep_rare_runs(runs, sizes), "met")
    chosen = (sizes.where("set_id is not null").groupBy("set_id").agg(F.min("row").alias("row"))
              .join(met.select("set_id").distinct(), "set_id"))
    sets = save(
        docs.join(chosen, "row").select("set_id", "text")
        .mapInArrow(_keep_sets, "set_id long, members binary").dropDuplicates(["set_id"]), "sets")

    hopeful = save(keep_hopeful(met.join(shared_shingles(sets), "set_id")), "hopeful")
    links, joined = link_runs(hopeful, sets)

    # Name each component by its smallest document; null ids come last.
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = (sizes.where("set_id is not null").groupBy("set_id").agg(F.min(document).alias("least"))
               .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", "least", F.coalesce("component", "set_id").alias("component")))
    named = classes.groupBy("component").agg(F.min("least").alias("first"))
    labels = save(classes.join(named, "component").select(
        "set_id", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row")), "labels")
    drop(runs, met, hopeful, sets, links, joined)
    return sizes.join(labels, "set_id", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("first_row", "row").alias("first_row"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the component of near copies it belongs to."""
    return link_documents(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
