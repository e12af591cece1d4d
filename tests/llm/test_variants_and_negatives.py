"""Fingerprint groups, spelling variants and hard negatives against brute force.  All texts and vectors made up here are for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from geopresence.llm import cells, fingerprints, spelling

WORD = re.compile("[^\x20\x09-\x0D]+")


def rows_of(spark, folder, table):
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).collect()


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def components(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        parent[find(a)] = find(b)
    return [find(x) for x in range(n)]


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def check_groups(ids, texts, got):
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    away = np.bitwise_count(prints[:, None] ^ prints)
    roots = components(len(ids), np.argwhere(np.triu(away <= 3, 1)).tolist())
    least = defaultdict(list)
    for root, i in zip(roots, ids):
        least[root].append(i)
    want = Counter((i, f"{int(p):016x}", min((x for x in least[r] if x is not None), default=None)) for i, p, r in zip(ids, prints, roots))
    assert Counter(tuple(r)[:3] for r in got) == want


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_fingerprint_groups_equal_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    docs = rows_of(spark, folder, "documents")
    check_groups([d["doc_id"] for d in docs], [d["text"] for d in docs], fingerprints.fingerprint_components(spark, folder).collect())


def test_fingerprints_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(70_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One\ttwo"), (5, "one two"), (None, "one two"), (7, "\x1cx\x85y z é"), (8, long), (9, long + " end")]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, print string, cell int")
    check_groups([i for i, _ in rows], [t for _, t in rows], fingerprints.near_copies(table).collect())
    assert fingerprints.near_copies(table.limit(0)).count() == 0


def test_trees_find_all_close_fingerprints(spark, monkeypatch):
    # Clusters of fingerprints around a few centres, in shards that are split.
    monkeypatch.setattr(fingerprints, "SHARD", 40)
    monkeypatch.setattr(fingerprints, "FRONTIER", 500)
    rnd = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        centre = rnd.getrandbits(64)
        prints |= {centre ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randrange(6))}) for _ in range(150)}
    prints = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    links = [(place[r["a"]], place[r["b"]]) for r in fingerprints.print_links(table).collect()]
    want = components(len(prints), np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 3, 1)).tolist())
    found = components(len(prints), links)
    assert len({*zip(want, found)}) == len(set(want)) == len(set(found))


def test_rows_of_a_large_key_meet_in_bounded_cells(spark):
    rows = spark.range(300).selectExpr("if(id < 250, 1L, id) AS key", "id")
    held = defaultdict(set)
    for r in cells.meeting_cells(rows, "key", "id", 50).collect():
        held[r["cell"]].add(r["id"])
    assert max(map(len, held.values())) < 200
    assert {(a, b) for c in held.values() for a in c for b in c} >= {(a, b) for a in range(250) for b in range(250)}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(counts):
    names = sorted(counts)
    # Near words give the same string once each has lost at most one letter.
    bare, close = defaultdict(set), {}
    for w in names:
        for s in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}:
            bare[s].add(w)
    for w in names:
        others = set().union(*(bare[s] for s in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}))
        close[w] = sorted(v for v in others if near(w, v))
    form = {}
    for w in names:
        best = min(close[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(close[w]), counts.get(form[w])) for w in names}


def plain_words(docs):
    counts = Counter()
    for d in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", d["text"] or ""):
            run = lower(run)
            h = zlib.crc32(f"{d['doc_id']}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_spelling_variants_equal_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = spelling.spelling_variants(spark, folder).collect()
    want = plain_forms(plain_words(rows_of(spark, folder, "documents")))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_spelling_of_odd_words_in_split_shards(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD", 30)
    monkeypatch.setattr(spelling, "SEARCHED", 64)
    rnd = random.Random(3)
    counts = {"a" * 300: 9, "a" * 301: 40, "a" * 299 + "b": 5, "àéîõü": 7, "àéîõÜ": 30, "ÉcoleX".lower(): 3}
    counts |= {"".join(rnd.choice("abé") for _ in range(rnd.randrange(5, 9))): rnd.randrange(3, 200) for _ in range(400)}
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == plain_forms(counts)
    empty = spark.createDataFrame([(None, None), (1, ""), (2, "ab cd")], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.word_counts(empty, 97)).count() == 0


def plain_negatives(rows):
    used = []
    for r in rows:
        v, label = r["embedding"], r["label"]
        if label is None or v is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        used.append((r["vec_id"], (label + 1) % 10 if r["vec_id"] % 7 == 0 else label, np.floor(256 * np.array(v, float)).astype(np.int64)))
    out = Counter()
    for a, (anchor, label, v) in enumerate(used):
        if anchor % 100:
            continue
        scored = sorted((-int(v @ w), i, own) for b, (i, own, w) in enumerate(used) if b != a)
        for down, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -s) for s, i, own in scored if own != label and 30 * -down <= 100 * -s <= 90 * -down][:10]
            out.update((anchor, positive, k, i, -down, s) for k, (i, s) in enumerate(fit, 1))
    return out
