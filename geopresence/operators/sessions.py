"""Interactive map sessions: searches, bulk actions and action-log replay.

A session works on one zone layer (``zone_upload``) in one mode and logs its
actions in ``(ts, action_id)`` order.  The selection starts as the first five
catalogue codes; ``pick``/``unpick`` add or remove one code, ``apply_csv``
replaces the selection with a list's found codes (when it has any),
``select_all``/``clear`` set it to the whole catalogue or nothing, and
``invert`` complements it within the catalogue.

Replay is declarative rather than a loop over actions.  At any point of the
log the selection is decided by the last *resetting* action (``select_all``,
``clear``, an effective ``apply_csv``, or the initial state), the parity of
``invert`` actions since then, and the last ``pick``/``unpick`` of each code
since then.  So a selection is the union of a base set (catalogue, list hits,
first five, or their complements) minus codes touched later, plus the touched
codes that end selected.  Each piece is a join whose size is that of the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import contains_ignore_case
from ..session import materialize
from .search import first_hits, hit_counts
from .skew import salted_join
from .zones import catalog_sizes, first_codes, key_feature_counts

SESSION_KEYS = ["zone_upload", "mode"]
RESETS = ("select_all", "clear")
DEFAULT_PICK = 5


def _catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("upload_id").alias("zone_upload"), "mode", "code")


def _searches(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action") == "search").select("action_id", "session_id", *SESSION_KEYS, "value")


def search_zones(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per search action, catalogue codes containing its text (ignoring case)."""
    return hit_counts(_searches(actions), catalog).select("action_id", "session_id", "n_hits")


def default_selection(actions: DataFrame, catalog: DataFrame, n: int = DEFAULT_PICK) -> DataFrame:
    """Per search action, the first ``n`` hits in binary order, ranked."""
    return first_hits(_searches(actions), catalog, n).select("action_id", "rank", "code")


def select_all_or_none(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Selection size after each select-all (catalogue size) or clear (0)."""
    sizes = catalog_sizes(catalog).select(F.col("upload_id").alias("zone_upload"), "mode", "n_zones")
    bulk = actions.where(F.col("action").isin(*RESETS))
    return (bulk.join(sizes, SESSION_KEYS, "left")
            .select("action_id", F.when(F.col("action") == "select_all",
                                        F.coalesce(F.col("n_zones"), F.lit(0).cast("bigint")))
                    .otherwise(F.lit(0).cast("bigint")).alias("n_selected")))


def csv_hits(actions: DataFrame, catalog: DataFrame, requested: DataFrame) -> DataFrame:
    """For each list applied in a session's layer and mode, its requested
    codes that are in that catalogue: ``(zone_upload, mode, list_id, code)``."""
    applied = (actions.where(F.col("action") == "apply_csv")
               .select(*SESSION_KEYS, F.col("value").alias("list_id")).distinct())
    return (applied.join(requested.select("list_id", "code"), "list_id")
            .join(_catalog(catalog), [*SESSION_KEYS, "code"], "left_semi"))


def _annotated(actions: DataFrame, hits: DataFrame) -> DataFrame:
    """Actions with their running invert count and the last resetting action
    at or before them (null: none yet, the initial selection holds)."""
    effective = (hits.select(F.col("zone_upload").alias("_upload"), F.col("mode").alias("_mode"),
                             F.col("list_id").alias("_list")).distinct()
                 .withColumn("_has_hits", F.lit(True)))
    a = actions.join(effective, (F.col("zone_upload") == F.col("_upload")) & (F.col("mode") == F.col("_mode"))
                     & (F.col("value") == F.col("_list")) & (F.col("action") == "apply_csv"),
                     "left").drop("_upload", "_mode")
    kind = (F.when(F.col("action").isin(*RESETS), F.col("action"))
             .when(F.col("_has_hits").isNotNull(), F.lit("apply_csv")))
    a = a.withColumns({"_kind": kind, "_inv": F.when(F.col("action") == "invert", 1).otherwise(0)})
    return _prefix_scan(a).drop("_list", "_has_hits", "_kind", "_inv")


def _prefix_scan(a: DataFrame) -> DataFrame:
    """Per action, ``inv_cum`` (inverts so far in its session) and ``g`` (the
    last resetting action so far, with the invert count at that point).

    A distributed prefix scan rather than one window per session, so that a
    session holding a large share of all actions is split across tasks: the
    actions are range-partitioned by (session, ts, action_id), each range is
    scanned on its own, and every range then adds the totals of the earlier
    ranges of the same session, taken from a small per-range summary.
    """
    n = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range id is written with the rows: every branch below must see the
    # same ranges, which re-running the exchange per branch would not promise.
    ranged = materialize(a.repartitionByRange(n, "session_id", "ts", "action_id")
                         .withColumn("_part", F.spark_partition_id()), "session_action_ranges")
    upto = (Window.partitionBy("session_id", "_part").orderBy("ts", "action_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = ranged.withColumn("_inv_local", F.sum("_inv").over(upto))
    earlier = Window.partitionBy("session_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    inv_before = (ranged.groupBy("session_id", "_part").agg(F.sum("_inv").alias("_n"))
                  .select("session_id", "_part",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_inv_before")))
    scanned = (ranged.join(inv_before, ["session_id", "_part"])
               .withColumn("inv_cum", F.col("_inv_local") + F.col("_inv_before")))
    reset = F.when(F.col("_kind").isNotNull(), F.struct(
        F.col("ts").alias("ts"), F.col("action_id").alias("id"), F.col("_kind").alias("kind"),
        F.col("value").alias("list_id"), F.col("inv_cum").alias("inv")))
    scanned = scanned.withColumn("_reset", reset).withColumn(
        "_g_local", F.last("_reset", ignorenulls=True).over(upto))
    g_before = (scanned.groupBy("session_id", "_part").agg(F.max("_reset").alias("_last"))
                .select("session_id", "_part", F.max("_last").over(earlier).alias("_g_before")))
    return (scanned.join(g_before, ["session_id", "_part"])
            .withColumn("g", F.coalesce("_g_local", "_g_before"))
            .drop("_part", "_inv_local", "_inv_before", "_reset", "_g_local", "_g_before"))


def _cut_points(ann: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The chosen actions with the last reset before each and whether later inverts flip it."""
    cut = (ann.join(cutoffs.select(F.col("action_id")), "action_id", "left_semi")
           .select("session_id", *SESSION_KEYS, F.col("action_id").alias("cut_id"),
                   F.col("ts").alias("cut_ts"), F.col("inv_cum").alias("cut_inv"), "g"))
    return cut.select("*", F.coalesce(F.col("g.kind"), F.lit("initial")).alias("kind"),
                     F.col("g.list_id").alias("list_id"),
                     ((F.col("cut_inv") - F.coalesce(F.col("g.inv"), F.lit(0))) % 2 == 1).alias("flip"))


def _touched_codes(ann: DataFrame, cut: DataFrame, cat: DataFrame) -> DataFrame:
    """Codes picked or unpicked since the last reset of each chosen action:
    ``_in_cat`` (null outside the catalogue) and ``ends_selected``."""
    # A pick or unpick matters to a cutoff when both follow the same last
    # reset, so that reset's id is part of the join key: events meet only
    # the cutoffs of their own reset segment.
    segment = F.coalesce(F.col("g.id"), F.lit(-1).cast("bigint"))
    picks = (ann.where(F.col("action").isin("pick", "unpick") & F.col("value").isNotNull())
             .select("session_id", segment.alias("_segment"), F.col("ts").alias("e_ts"),
                     F.col("action_id").alias("e_id"), "action", F.col("value").alias("code"),
                     F.col("inv_cum").alias("e_inv")))
    upto_cut = F.struct("e_ts", "e_id") <= F.struct("cut_ts", "cut_id")
    touched = (cut.withColumn("_segment", segment).join(picks, ["session_id", "_segment"]).where(upto_cut)
               .groupBy("session_id", "cut_id", *SESSION_KEYS, "code", "cut_inv")
               .agg(F.max(F.struct("e_ts", "e_id", "action", "e_inv")).alias("e"))
               .join(cat.withColumn("_in_cat", F.lit(True)), [*SESSION_KEYS, "code"], "left"))
    picked = F.col("e.action") == "pick"
    later_inverts = F.col("cut_inv") - F.col("e.e_inv")
    ends_selected = F.when(F.col("_in_cat").isNotNull(), picked != (later_inverts % 2 == 1)).otherwise(
        picked & (later_inverts == 0))
    return touched.withColumn("ends_selected", ends_selected)


def selections_at(actions: DataFrame, catalog: DataFrame, requested: DataFrame,
                  cutoffs: DataFrame) -> DataFrame:
    """Selections after chosen actions: ``cutoffs`` holds ``action_id``s; the
    result is ``(session_id, cut_id, zone_upload, mode, code)``."""
    hits = materialize(csv_hits(actions, catalog, requested), "session_list_hits")
    ann = materialize(_annotated(actions, hits), "session_actions")
    cut = _cut_points(ann, cutoffs)
    cat = _catalog(catalog)
    firsts = _catalog(first_codes(catalog, DEFAULT_PICK)).withColumn("_first", F.lit(True))
    hit_mark = hits.withColumn("_hit", F.lit(True))
    keys = ["session_id", "cut_id", *SESSION_KEYS, "code"]

    needs_catalog = ((F.col("kind") == "select_all") & ~F.col("flip")) | (
        (F.col("kind") != "select_all") & F.col("flip"))
    whole = (salted_join(cut.where(needs_catalog), cat, SESSION_KEYS, "cut_id")
             .join(firsts, [*SESSION_KEYS, "code"], "left")
             .join(hit_mark, [*SESSION_KEYS, "list_id", "code"], "left"))
    in_base = (F.when(F.col("kind") == "select_all", True)
                .when(F.col("kind") == "apply_csv", F.col("_hit").isNotNull())
                .when(F.col("kind") == "initial", F.col("_first").isNotNull())
                .otherwise(False))
    from_whole = whole.where(in_base != F.col("flip")).select(*keys)
    from_hits = (cut.where((F.col("kind") == "apply_csv") & ~F.col("flip"))
                 .join(hits, [*SESSION_KEYS, "list_id"]).select(*keys))
    from_firsts = (cut.where((F.col("kind") == "initial") & ~F.col("flip"))
                   .join(firsts, SESSION_KEYS).select(*keys))
    base = from_whole.unionByName(from_hits).unionByName(from_firsts)

    touched = _touched_codes(ann, cut, cat)
    touched_keys = touched.select(*keys)
    return (base.join(touched_keys, keys, "left_anti")
            .unionByName(touched.where("ends_selected").select(*keys)))


def final_actions(actions: DataFrame) -> DataFrame:
    """The last action of each session, as a one-column ``action_id`` frame."""
    last = actions.groupBy("session_id").agg(F.max(F.struct("ts", "action_id")).alias("m"))
    return last.select(F.col("m.action_id").alias("action_id"))


def session_selection_replay(actions: DataFrame, catalog: DataFrame, requested: DataFrame) -> DataFrame:
    """The selection each session ends with: ``(session_id, code)``."""
    return (selections_at(actions, catalog, requested, final_actions(actions))
            .select("session_id", "code"))


def missing_selected(actions: DataFrame, catalog: DataFrame, requested: DataFrame) -> DataFrame:
    """Codes of each session's final selection that own no feature."""
    # Every other way to select a code takes it from the catalogue.
    ann = materialize(_annotated(actions, csv_hits(actions, catalog, requested)), "session_actions")
    touched = _touched_codes(ann, _cut_points(ann, final_actions(actions)), _catalog(catalog))
    return touched.where(F.col("ends_selected") & F.col("_in_cat").isNull()).select("session_id", "code")


def session_export_maps(actions: DataFrame, catalog: DataFrame, requested: DataFrame,
                        zone_features: DataFrame) -> DataFrame:
    """What each exported map shows: selection size, codes found, present
    features and coverage, with the selection replayed up to the export.

    No selection is built: sizes start from those of the catalogue, the applied
    list or the first codes, and only codes picked or unpicked since then correct them."""
    exports = actions.where(F.col("action") == "export")
    hits = materialize(csv_hits(actions, catalog, requested), "session_list_hits")
    ann = materialize(_annotated(actions, hits), "session_actions")
    cut = _cut_points(ann, exports.select("action_id"))
    per_code = key_feature_counts(zone_features).select(F.col("upload_id").alias("zone_upload"), "mode", "code", "n_features")
    firsts = _catalog(first_codes(catalog, DEFAULT_PICK))
    size = lambda codes, keys, name: (codes.join(per_code, [*SESSION_KEYS, "code"]).groupBy(*keys)
                                      .agg(F.struct(F.count("*").alias("codes"), F.sum("n_features").alias("features")).alias(name)))
    none = F.struct(F.lit(0).cast("long").alias("codes"), F.lit(0).cast("long").alias("features"))
    base = (cut.join(size(_catalog(catalog), SESSION_KEYS, "_all"), SESSION_KEYS, "left")
            .join(size(hits, [*SESSION_KEYS, "list_id"], "_list"), [*SESSION_KEYS, "list_id"], "left")
            .join(size(firsts, SESSION_KEYS, "_firsts"), SESSION_KEYS, "left")
            .withColumn("_all", F.coalesce("_all", none))
            .withColumn("_base", F.coalesce(F.when(F.col("kind") == "select_all", F.col("_all"))
                                            .when(F.col("kind") == "apply_csv", F.col("_list"))
                                            .when(F.col("kind") == "initial", F.col("_firsts")), none)))
    flipped = lambda part: F.when(F.col("flip"), F.col(f"_all.{part}") - F.col(f"_base.{part}")).otherwise(F.col(f"_base.{part}"))

    marks = lambda codes, name: codes.withColumn(name, F.lit(True))
    touched = (_touched_codes(ann, cut, _catalog(catalog)).select("cut_id", *SESSION_KEYS, "code", "_in_cat", "ends_selected")
               .join(cut.select("cut_id", "kind", "list_id", "flip"), "cut_id")
               .join(marks(hits, "_hit"), [*SESSION_KEYS, "list_id", "code"], "left")
               .join(marks(firsts.select(*SESSION_KEYS, "code"), "_first"), [*SESSION_KEYS, "code"], "left")
               .join(per_code, [*SESSION_KEYS, "code"], "left"))
    started = (F.when(F.col("kind") == "select_all", True).when(F.col("kind") == "apply_csv", F.col("_hit").isNotNull())
               .when(F.col("kind") == "initial", F.col("_first").isNotNull()).otherwise(False))
    was_in = F.col("_in_cat").isNotNull() & (started != F.col("flip"))
    change = F.col("ends_selected").cast("long") - was_in.cast("long")
    changes = touched.withColumn("_change", change).groupBy("cut_id").agg(
        F.sum("_change").alias("_codes"), F.sum(F.when(F.col("_in_cat").isNotNull(), F.col("_change"))).alias("_found"),
        F.sum(F.col("_change") * F.col("n_features")).alias("_features"))
    counted = base.join(changes, "cut_id", "left")
    with_change = lambda part, by: (flipped(part) + F.coalesce(by, F.lit(0))).cast("long")
    counted = counted.select("cut_id", with_change("codes", "_codes").alias("n_selected"), with_change("codes", "_found").alias("n_found"),
                             with_change("features", "_features").alias("n_present_features"), F.col("_all.codes").alias("n_zones"))
    return (exports.join(counted, exports.action_id == counted.cut_id)
            .select("action_id", "session_id", F.col("value").alias("format"), "n_selected", "n_found", "n_present_features",
                    F.when(F.col("n_found") > 0, F.col("n_found") / F.col("n_zones") * 100).alias("coverage_pct")))


def resolved_selections(actions: DataFrame, catalog: DataFrame, requested: DataFrame, n_default: int = DEFAULT_PICK) -> DataFrame:
    """Each session's selection in tiers that never mix: ``(session_id, code, source)``.

    ``manual``: codes that the last search shows and whose last pick or unpick is a pick.  Without any,
    ``csv``: found codes of the list applied last.  Without any, ``default``: the first codes that the search shows."""
    last = lambda kind: F.max(F.when(F.col("action") == kind, F.struct("ts", "action_id", "value")))["value"]
    sessions = materialize(
        actions.groupBy("session_id").agg(F.max(F.struct("ts", "action_id", *SESSION_KEYS)).alias("_last"),
                                          last("search").alias("value"), last("apply_csv").alias("list_id"))
        .select("session_id", *[f"_last.{k}" for k in SESSION_KEYS], "value", "list_id"), "sessions")
    cat = _catalog(catalog)
    in_catalog = lambda codes: codes.join(cat, [*SESSION_KEYS, "code"], "left_semi")
    tier = lambda codes, name: codes.select("session_id", "code", F.lit(name).alias("source"))

    touched = (actions.where(F.col("action").isin("pick", "unpick") & F.col("value").isNotNull())
               .groupBy("session_id", F.col("value").alias("code")).agg(F.max_by("action", F.struct("ts", "action_id")).alias("_how")))
    picked = touched.where(F.col("_how") == "pick").join(sessions, "session_id").where(contains_ignore_case("code", "value"))
    manual = materialize(tier(in_catalog(picked), "manual"), "manual_selections")
    others = sessions.join(manual, "session_id", "left_anti")
    imported = materialize(tier(in_catalog(others.join(requested.select("list_id", "code"), "list_id")), "csv"), "csv_selections")
    rest = others.join(imported, "session_id", "left_anti")
    return manual.unionByName(imported).unionByName(tier(first_hits(rest, catalog, n_default), "default"))
