"""Session jobs: searches against expected-result SQL, and the declarative replay
against a brute-force, action-by-action replay in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from geopresence.operators import matching_sql, sessions_sql
from geopresence.plans import sessions
from sparkfixtures import assert_same_rows, duck

SQL_CASES = {
    "search_zones": sessions_sql.SEARCH_ZONES_SQL,
    "default_selection": sessions_sql.DEFAULT_SELECTION_SQL,
    "select_all_or_none": sessions_sql.SELECT_ALL_OR_NONE_SQL,
    "resolve_session_selection": sessions_sql.RESOLVE_SESSION_SELECTION_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_job_matches_expected_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = getattr(sessions, name)(spark, folder)
    assert_same_rows(got, duck(folder).execute(SQL_CASES[name]).fetchall())


def brute_force_replay(folder: str):
    """Replay every session action by action with Python sets.

    Returns the final selection per session, and per export action the
    selection at that point, plus catalogue and per-key feature counts."""
    con = duck(folder)
    catalog = defaultdict(set)
    for upload, mode, code in con.execute(matching_sql.ZONE_CATALOG_SQL).fetchall():
        catalog[(upload, mode)].add(code)
    requested = defaultdict(set)
    for list_id, code in con.execute(matching_sql.REQUESTED_CODES_SQL).fetchall():
        requested[list_id].add(code)
    features = defaultdict(int)
    for upload, pid, dep in con.execute("SELECT upload_id, ID, DEP FROM zone_features").fetchall():
        if pid is not None:
            features[(upload, "postal", con.execute(
                f"SELECT {matching_sql.pad_postal_sql('$1')}", [pid]).fetchall()[0][0])] += 1
        if dep is not None:
            features[(upload, "dept", dep)] += 1
    actions = con.execute("""SELECT session_id, zone_upload, mode, action, value, action_id
                             FROM selection_actions ORDER BY session_id, ts, action_id""").fetchall()
    finals, exports = {}, {}
    state = {}
    for session_id, upload, mode, action, value, action_id in actions:
        cat = catalog[(upload, mode)]
        if session_id not in state:
            state[session_id] = set(sorted(cat)[:5])
        sel = state[session_id]
        if action == "pick" and value is not None:
            sel.add(value)
        elif action == "unpick" and value is not None:
            sel.discard(value)
        elif action == "apply_csv":
            hits = requested.get(value, set()) & cat
            if hits:
                sel = set(hits)
        elif action == "select_all":
            sel = set(cat)
        elif action == "clear":
            sel = set()
        elif action == "invert":
            sel = cat - sel
        elif action == "export":
            found = sel & cat
            exports[action_id] = (session_id, value, len(sel), len(found),
                                  sum(features[(upload, mode, c)] for c in sel),
                                  (len(found) / len(cat) * 100) if found else None)
        state[session_id] = sel
        finals[session_id] = (upload, mode, sel)
    return finals, exports, catalog


@pytest.fixture(scope="module", params=["sf001", "odd"])
def replayed(request):
    folder = request.getfixturevalue(request.param)
    return folder, brute_force_replay(folder)


def test_replay_matches_brute_force(spark, replayed):
    folder, (finals, _, _) = replayed
    want = [(s, c) for s, (_, _, sel) in finals.items() for c in sel]
    assert_same_rows(sessions.session_selection_replay(spark, folder), want)


def test_missing_selected_matches_brute_force(spark, replayed):
    folder, (finals, _, catalog) = replayed
    want = [(s, c) for s, (u, m, sel) in finals.items() for c in sel if c not in catalog[(u, m)]]
    assert_same_rows(sessions.missing_selected(spark, folder), want)


def test_export_maps_match_brute_force(spark, replayed):
    folder, (_, exports, _) = replayed
    want = [(a, *v) for a, v in exports.items()]
    assert_same_rows(sessions.session_export_maps(spark, folder), want)


def test_one_huge_session_spanning_many_ranges(spark):
    """A made-up session of 3000 actions (most of all actions) replays like
    the action-by-action walk, though it spans several scan ranges."""
    import datetime as dt
    import random

    from geopresence.operators import sessions as ops
    rnd = random.Random(11)
    codes = [f"{n:05d}" for n in range(10000, 10040)]
    features = spark.createDataFrame([(i, "u1", c, None) for i, c in enumerate(codes)],
                                     "feature_id long, upload_id string, ID string, DEP string")
    from geopresence.operators import zones
    catalog = zones.zone_catalog(features)
    requested = spark.createDataFrame([("L1", "u1", "postal", c) for c in codes[5:12]],
                                      "list_id string, zone_upload string, mode string, code string")
    kinds = ["pick", "unpick", "invert", "select_all", "clear", "apply_csv", "search", "export"]
    weights = [30, 20, 8, 2, 2, 3, 5, 3]
    start = dt.datetime(2024, 3, 1)
    rows, sel = [], set(sorted(codes)[:5])
    for i in range(3000):
        action = rnd.choices(kinds, weights)[0]
        value = (rnd.choice(codes + ["99999"]) if action in ("pick", "unpick")
                 else rnd.choice(["L1", "L2"]) if action == "apply_csv" else None)
        rows.append((i, "hot", "u1", "postal", start + dt.timedelta(seconds=i // 2), action, value))
        if action == "pick":
            sel.add(value)
        elif action == "unpick":
            sel.discard(value)
        elif action == "invert":
            sel = set(codes) - sel
        elif action == "select_all":
            sel = set(codes)
        elif action == "clear":
            sel = set()
        elif action == "apply_csv" and value == "L1":
            sel = set(codes[5:12])
    rows.append((5000, "small", "u1", "postal", start, "pick", "99999"))
    actions = spark.createDataFrame(rows, "action_id long, session_id string, zone_upload string, mode string, "
                                          "ts timestamp, action string, value string")
    want = [("hot", c) for c in sel] + [("small", c) for c in sorted(codes)[:5] + ["99999"]]
    assert_same_rows(ops.session_selection_replay(actions, catalog, requested), want)


def test_search_index_finds_long_texts_and_literal_signs(spark):
    # Made-up codes, some longer than the substrings that the index holds.
    from geopresence.operators import search
    codes = ["59000", "59100", "2A", "zone-Nord-12", "zone-nord-13", "50%", "", "İstanbul"]
    catalog = spark.createDataFrame([("u", "dept", c) for c in codes], "upload_id string, mode string, code string")
    texts = ["59", "2a", "ZONE-NORD", "zone-nord-13", "zone-sud", "%", "_", None, "", "5", "İSTANBUL"]
    searches = spark.createDataFrame([(i, "u", "dept", t) for i, t in enumerate(texts)], "id int, zone_upload string, mode string, value string")
    want = {i: sorted(c for c in codes if (t or "").lower() in c.lower()) for i, t in enumerate(texts)}
    assert {r["id"]: r["n_hits"] for r in search.hit_counts(searches, catalog).collect()} == {i: len(c) for i, c in want.items()}
    got = search.first_hits(searches, catalog, 3).collect()
    assert sorted((r["id"], r["rank"], r["code"]) for r in got) == sorted((i, k, c) for i, cs in want.items() for k, c in enumerate(cs[:3], 1))
