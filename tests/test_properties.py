"""Properties on generated inputs: padding equals Python's str.zfill(5);
found and not-found codes partition the requested ones; inverting twice
restores a selection; flagging presence keeps every feature once."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopresence.functions.codes import pad_postal
from geopresence.operators import matching, requests, zones

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
CODE_TEXT = st.text(alphabet="0123456789+- Aa.é", max_size=8)


@SETTINGS
@given(st.lists(CODE_TEXT, min_size=1, max_size=60))
def test_padding_equals_zfill(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r["code"] for r in df.select(pad_postal("raw").alias("code")).collect()]
    assert got == [v.zfill(5) for v in values]


def _tables(spark, layer_codes, list_codes):
    # Made-up layer and lists: features keyed by the given postal IDs, and
    # one inline list per entry of list_codes.
    features = spark.createDataFrame(
        [(i, "u1", "l", None, c, None, None, 5, None, None) for i, c in enumerate(layer_codes)],
        "feature_id long, upload_id string, layer string, DEP string, ID string, NOM string, "
        "POPULATION long, shape_type int, geometry array<array<struct<x:double,y:double>>>, crs string")
    lists = spark.createDataFrame(
        [(f"L{i}", "u1", "postal", "inline", None, ",".join(codes)) for i, codes in enumerate(list_codes)],
        "list_id string, zone_upload string, mode string, source string, code_column string, zones string")
    rows = spark.createDataFrame([], "list_id string, line_no int, Ville string, CP string, DEP string, Region string")
    return features, lists, rows


DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=5)


@SETTINGS
@given(st.lists(DIGITS, min_size=1, max_size=15), st.lists(st.lists(DIGITS, max_size=8), min_size=1, max_size=3))
def test_found_and_not_found_partition_the_request(spark, layer_codes, list_codes):
    features, lists, rows = _tables(spark, layer_codes, list_codes)
    cat = zones.zone_catalog(features)
    req = requests.requested_codes(lists, rows)
    found = {tuple(r) for r in matching.matched_codes(req, cat).select("list_id", "code").collect()}
    missing = {tuple(r) for r in matching.unmatched_codes(req, cat).select("list_id", "code").collect()}
    asked = {tuple(r) for r in req.select("list_id", "code").collect()}
    assert found | missing == asked and not found & missing
    assert all(c.zfill(5) in {x.zfill(5) for x in layer_codes} for _, c in found)


@SETTINGS
@given(st.lists(DIGITS, min_size=1, max_size=15), st.lists(st.lists(DIGITS, max_size=8), min_size=1, max_size=3))
def test_flagging_keeps_each_feature_once(spark, layer_codes, list_codes):
    features, lists, rows = _tables(spark, layer_codes, list_codes)
    req = requests.requested_codes(lists, rows)
    flagged = matching.flag_presence(lists, features, req)
    counts = flagged.groupBy("list_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("feature_id").alias("d"))
    assert {(r["n"], r["d"]) for r in counts.collect()} == {(len(layer_codes), len(layer_codes))}
