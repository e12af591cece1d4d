"""Every corpus job against a brute-force version, on small made-up rows with odd cases among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from geopresence.llm import language_model, licenses, mixing, near_duplicates, packing, quality, repeated_text, rules, toxicity, vector_search, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: near and exact copies, shared passages, and texts that are null, empty, white, short or long."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(("ka", "lo", "mi", "ten", "sur", "é")) for _ in range(draw.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(60), text(120).split()
    found: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "One two", 5: "one TWO", 6: text(9000), 7: "x" * 450}
    for k in range(10, 40):
        copy = list(base)
        for _ in range(k % 6):
            copy[draw.randrange(len(copy))] = word()
        found[k] = " ".join(copy)
    for k in range(40, 60):
        found[k] = f"{text(30)} {passage}\n{text(k)}"
    found[60] = found[41]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"s{k % 3}", len(t or ""), "x") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_match_brute_force(docs, texts, none):
    sets = {}
    for k, t in texts.items():
        w = words_of(t)
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.link_documents(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_duplicates.link_documents(none).count() == 0


def test_linked_short_texts_share_the_cells_they_count_on():
    draw = random.Random(2)
    texts = []
    for k in range(4000):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(7 + k % 14)]
        texts += [" ".join(words), " ".join(words[:-1])]
    linked = 0
    for sets in near_duplicates.sets_of(pa.array(texts)):
        cells = [{} for _ in range(len(sets))]
        for band in near_duplicates.bands(sets.sizes()):
            agree = near_duplicates.agreement(sets, band)
            for name, k in zip(*near_duplicates.sketch(sets, np.arange(len(sets)), band)):
                cells[k].setdefault(int(band[k]), (int(agree[k]), set()))[1].add(int(name))
        for a in range(0, len(sets), 2):
            one, other = set(sets[a].tolist()), set(sets[a + 1].tolist())
            if 100 * len(one & other) >= 75 * len(one | other):
                linked += 1
                assert any(len(cells[a][b][1] & cells[a + 1][b][1]) >= max(cells[a][b][0], cells[a + 1][b][0])
                           for b in cells[a].keys() & cells[a + 1].keys())
    assert linked > 3000


def test_near_copies_link_whatever_their_ids(spark):
    # Made-up texts: a chain in which each links with the next only, under repeated and null ids.
    words = [f"w{k}" for k in range(160)]
    chain = [" ".join(words[k:k + 100]) for k in (0, 10, 20, 30)]
    others = [" ".join(f"{x}{k}" for k in range(50)) for x in "abcdef"]
    ids = [7, None, None, 3]
    rows = [*zip(ids, chain), *((7 if k % 2 else None, t) for k, t in enumerate(others))]
    found = near_duplicates.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found if r["n_shingles"] == 96) == [(0, 3), (0, 3), (3, 3), (7, 3)]
    assert len({r["first_row"] for r in found}) == 1 + len(others)


def test_a_group_of_near_and_too_distant_copies(spark):
    # Made-up copies of one text with up to 14 words changed: some link with most others, some with none.
    draw = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for k in range(240):
        copy = list(base)
        for _ in range(k % 15):
            copy[draw.randrange(150)] = f"x{draw.randrange(40)}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(146)} for w in map(str.split, texts)]
    group = list(range(240))
    for a, b in [(a, b) for a in range(240) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.link_documents(docs).collect()}
    assert found == dict(enumerate(group)) and 2 < len(set(group)) < 200

    held = Counter(x for s in {frozenset(s) for s in sets} for x in s)
    packed = docs.withColumn("set_id", F.col("doc_id") + 1).mapInArrow(near_duplicates._keep_sets, "set_id long, members binary")
    shared = near_duplicates.shared_shingles(packed.dropDuplicates(["members"])).collect()
    assert sorted((r["n"], r["shared"]) for r in shared) == sorted(
        (len(s), sum(held[x] > 1 for x in s)) for s in {frozenset(s) for s in sets})


def test_texts_of_one_mould_that_are_too_different_make_few_pairs(spark, monkeypatch):
    # Made-up texts: each shares every one of its own passages with one other text, and the rest with all.
    passage = lambda k, j: [f"common{j}x{i}" for i in range(22)] + [f"own{j}x{min(k, k ^ 1 << j)}x{i}" for i in range(8)]
    texts = [" ".join(w for j in range(6) for w in passage(k, j)) for k in range(64)]
    compared, check = [], near_duplicates.check_in_turns
    monkeypatch.setattr(near_duplicates, "check_in_turns", lambda pairs, sets: compared.append(pairs.count()) or check(pairs, sets))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.link_documents(docs).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found) and len(found) == 64
    assert compared[-1] <= 64 * 6 // 2


def test_repeats_match_brute_force(docs, texts, none):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(b[i:i + 200] for b in raw.values() for i in range(len(b) - 199))
    left = {}
    for k, b in raw.items():
        gone = {j for i in range(len(b) - 199) if seen[b[i:i + 200]] > 1 for j in range(i, i + 200)}
        left[k] = bytes(c for j, c in enumerate(b) if j not in gone)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(docs).collect()} == left
    assert left[60] == b"" and left[7] == b""
    assert repeated_text.remove_repeats(none).count() == 0


def test_cover_reaches_every_pair():
    differences = {(a - b) % repeated_text.COVER_MODULUS for a in repeated_text.COVER for b in repeated_text.COVER}
    assert len(differences) == repeated_text.COVER_MODULUS


def test_packing_is_gapless_and_lossless(docs, texts, none):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = packing.pack_documents(docs, vocabulary, 512).collect()
    ids, used = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = np.frombuffer(p["tokens"], "<u4").tolist()
        assert p["start"] == len(ids.setdefault(p["doc_id"], [])) and p["length"] == len(own)
        ids[p["doc_id"]] += own
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used[p["sequence_id"]]
        used[p["sequence_id"]] += p["length"]
    assert ids == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    assert max(used.values()) <= 512 and sum(512 - n for n in used.values()) < 3 * 512
    assert packing.pack_documents(none, vocabulary).count() == 0


def test_long_regular_words_keep_their_own_tokens(spark):
    # Two made-up words of 2,048 letters that every polynomial hash modulo 2**64 takes for the same.
    order = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    texts = [order, order.translate(str.maketrans("ab", "ba"))]
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    assert len(set(words.split_words(data, np.array([0, len(data)])).hashes.tolist())) == 2
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), packing.default_vocabulary())
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(packing.default_vocabulary())
    got = {k: b"".join(r["tokens"] for r in sorted(packed.where(F.col("doc_id") == k).collect(), key=lambda r: r["start"])) for k in (0, 1)}
    assert got == {k: np.array([*own.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for k, t in enumerate(texts)}


def test_mix_meets_targets(docs, texts, none):
    rows = mixing.queue_documents(docs).collect()
    sizes = {k: len(words_of(t)) for k, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert math.isclose(sum(t for t, _ in targets.values()), 1.5 * sum(sizes.values()))
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values()) and all(r["copies"] <= 2 for r in rows)
    for source, (target, _) in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= max(r["size"] for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.queue_documents(none).count() == 0


def test_targets_of_sources_that_tie(spark):
    # All three run out at the same level; together they may take 1.5 times what they have.
    sizes = spark.createDataFrame([("a", 500), ("b", 200), ("c", 100)], "source string, size long")
    assert {r["source"]: round(r["target"], 6) for r in mixing.source_targets(sizes).collect()} == {"a": 750, "b": 300, "c": 150}
    sizes = spark.createDataFrame([("a", 50), ("b", 20), ("c", 1000), (None, 1000)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert (targets["a"], targets["b"]) == (100, 40) and abs(sum(targets.values()) - 3105) < 1e-6 and max(targets.values()) <= 2000


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None] + [0.0] * 6), (302, [float("nan")] * 8), (0, vectors[0][1]), (303, vectors[5][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    good = [(i, np.floor(256 * np.array(v))) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    wanted = []
    for a, (i, v) in enumerate(good):
        if i % 50 == 0:
            others = sorted((-int(v @ w), j) for b, (j, w) in enumerate(good) if b != a)[:5]
            wanted += [(i, rank, j, -s) for rank, (s, j) in enumerate(others, 1)]
    assert sorted(map(tuple, vector_search.top_products(table, F.col("vec_id") % 50 == 0).collect())) == sorted(wanted)
    assert vector_search.top_products(table.limit(0), F.lit(True)).count() == 0


def test_rules_count_exactly(docs, texts, none):
    for r in rules.judge_documents(docs).collect():
        w = WORD.findall(texts[r["doc_id"]] or "")
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(w), len(repeated))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r["base_failed"] and r["kept"])
    assert rules.judge_documents(none).count() == 0


def test_model_scores(docs, texts, none):
    rows = language_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect()
    counts = Counter(w for k, t in texts.items() if k % 10 for w in [*words_of(t), "\n"])
    total = sum(counts.values())
    for r in rows:
        tokens = [*words_of(texts[r["doc_id"]]), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["train_tokens"] == total and r["score"] < 0
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
    assert language_model.score_texts(none, F.lit(False)).count() == 0


def test_model_beats_word_frequencies_on_held_out_rows(spark):
    # Made-up sentences in which each word allows few others after it.
    draw = random.Random(8)
    after = {k: [draw.randrange(50) for _ in range(3)] for k in range(50)}
    rows = []
    for k in range(300):
        w = [draw.randrange(50)]
        while len(w) < 80:
            w.append(draw.choice(after[w[-1]]))
        rows.append((k, " ".join(f"w{x}" for x in w)))
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0)
    held_out = scored.where("held_out").collect()
    assert len(held_out) == 30 and all(r["score"] > 0.6 * r["base_score"] for r in held_out)


def test_long_unseen_words_cost_by_their_length(spark):
    # Made-up texts; the long ones are single words that the model has never seen.
    rows = [*((k, "some plain words here") for k in range(1, 9)), (10, "zq" * 500), (20, "zq" * 5000), (30, "zq" * 50000)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0)
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all(math.isfinite(s) for s in score.values())
    assert 9 < score[20] / score[10] < 11 and 9 < score[30] / score[20] < 11


def test_model_predicts_bytes_across_words(spark):
    # Made-up texts: only the word before tells which of two endings, and whether the text ends, comes next.
    rows = [(k, ("ab xyzq " if k % 2 else "cd xyzw ") * 40) for k in range(200)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 < 2).collect()
    strings, sizes = language_model.byte_strings(words.split_words(np.frombuffer(b" Ab  cab", np.uint8), np.array([0, 4, 4, 8])))
    assert sizes.tolist() == [4, 1, 5] and bytes(int(x) & 255 for x in strings) == b"ab \n\ncab \n"
    assert int(strings[3]).to_bytes(6) == b"\n\nab \n" and int(strings[4]).to_bytes(6) == b"\n" * 6
    # By its words alone, each would cost at least a bit for every second one.
    assert len(scored) == 200 and all(r["score"] > -0.5 * 40 * math.log10(2) for r in scored)


def test_weights_are_those_of_the_whole_tree():
    # Split between short and long contexts, the tree says the same as in one piece.
    draw = np.random.default_rng(5)
    text = draw.choice(np.frombuffer(b"abc ", np.uint8), 3000)
    strings, _ = language_model.byte_strings(words.split_words(text, np.array([0, 3000])))
    strings, counts = np.unique(strings, return_counts=True)
    whole, long = language_model.ContextTree(strings, counts), language_model.ContextTree(strings, counts, language_model.SHARED)
    asked = np.append(strings, int.from_bytes(b"zzzab "))
    assert np.allclose(whole.log10(asked), language_model.ContextTree.above(*long.roots).log10(asked, long.bits(asked)), rtol=1e-5)


def test_model_spends_no_more_than_all_probability():
    strings = np.array([int.from_bytes(b"  a"), int.from_bytes(b" ab"), int.from_bytes(b"ab ")])
    tree = language_model.ContextTree(strings, np.array([5.0, 3.0, 3.0]))
    for context in (b"  ", b" a", b"zz"):
        every = np.array([int.from_bytes(context + bytes([b])) for b in range(256)])
        assert math.isclose((10 ** tree.log10(every)).sum(), 1, rel_tol=1e-5)


def test_classifiers_separate_held_out_rows(spark, none):
    # Invented texts: insults mark toxic rows, runs of symbols mark junk.
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    rows, labels = [], []
    for k in range(600):
        w = [word() for _ in range(60)]
        toxic, good = int(k % 3 == 0), int(k % 5 > 0)
        if toxic:
            w[draw.randrange(60)] = draw.choice(("scoundrel", "nitwit"))
        rows.append((k, " ".join(w if good else [x + "***" for x in w]), "en", "s", 0, ""))
        labels.append((k, good, toxic))
    docs = spark.createDataFrame([*rows, (1000, None, None, None, 0, ""), (1001, "", "en", "s", 0, "")], SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, known, F.col("doc_id") < 400).collect()}
    assert len(scores) == 602 and sum((scores[k] >= 0.7) == (k % 3 == 0) for k in range(400, 600)) >= 190
    kept = {r["doc_id"] for r in quality.draw_documents(docs, known).where("kept").collect()}
    assert sum((k in kept) == (k % 5 > 0) for k in range(600)) >= 590
    assert toxicity.score_toxicity(none, known.limit(0), F.lit(True)).count() == 0
    assert quality.draw_documents(none, known.limit(0)).count() == 0


def test_notices_are_found(spark, none):
    notices = spark.createDataFrame(list(licenses.NOTICES), "license string, notice string")
    docs = spark.createDataFrame(
        [(1, "some text. Released under the MIT License. more"), (2, "the license of this text is unknown to all"), (3, None), (4, ""),
         (5, "this work is licensed under the gnu general public license version 3 or later")], "doc_id long, text string")
    assert sorted((r[0], r[1]) for r in licenses.scan_notices(docs, notices).collect()) == [(1, "MIT"), (5, "GPL-3.0")]
    assert licenses.scan_notices(none, notices).count() == 0


def test_notices_tell_licences_and_versions_apart(spark):
    header = ("# This {} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", header.format("program", "General", 2)],
        "GPL-3.0": [header.format("program", "General", 3)], "LGPL-2.1": [header.format("library", "Lesser General", "2.1")],
        "AGPL-3.0": [header.format("program", "Affero General", 3)],
        "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
        "ISC": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies."]}
    rows = [(k, license, text) for k, (license, text) in enumerate((x, t) for x, own in texts.items() for t in own)]
    # The whole text up to its end, without the notice that follows there.
    whole = resources.files(licenses.__package__).joinpath("license_texts", "GPL-3.0.txt").read_text("utf-8")
    rows.append((len(rows), "GPL-3.0", whole[:whole.index("END OF TERMS")]))
    notices = spark.createDataFrame(list(licenses.NOTICES), "license string, notice string")
    docs = spark.createDataFrame([(k, t) for k, _, t in rows], "doc_id long, text string")
    assert sorted((r[0], r[1]) for r in licenses.scan_notices(docs, notices).collect()) == [(k, x) for k, x, _ in rows]
