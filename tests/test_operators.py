"""Single operators on small made-up frames: key binding, code extraction
from a table of any columns, and the previous-day window."""

from __future__ import annotations

import datetime as dt

import pytest

from geopresence.operators.archive import previous_day_messages
from geopresence.operators.requests import extract_codes
from geopresence.operators.zones import bind_zone_key


def test_bind_zone_key_pads_postal_and_lists_columns_when_absent(spark):
    features = spark.createDataFrame([(1, 1000, "01"), (2, None, "2A")], "feature_id long, ID long, DEP string")
    got = [(r["feature_id"], r["code"]) for r in bind_zone_key(features, "postal").orderBy("feature_id").collect()]
    assert got == [(1, "01000"), (2, None)]
    with pytest.raises(ValueError, match="available: feature_id, ID, DEP"):
        bind_zone_key(features, "dept", column="dep")


def test_extract_codes_fallbacks(spark):
    # Made-up CSV tables.
    with_cp = spark.createDataFrame([("Lille", "59000"), ("Bourg", "1000"), ("x", "NA"), ("y", None),
                                     ("z", "01000")], "Ville string, CP string")
    assert sorted(r["code"] for r in extract_codes(with_cp, "postal").collect()) == ["01000", "59000"]
    without_cp = spark.createDataFrame([("01",), ("59",), ("01",)], "dep string")
    assert sorted(r["code"] for r in extract_codes(without_cp, "dept").collect()) == ["01", "59"]
    with pytest.raises(ValueError, match="available: Ville, CP"):
        extract_codes(with_cp, "postal", column="cp")


def test_previous_day_boundaries(spark):
    msgs = spark.createDataFrame([(1, dt.datetime(2024, 3, 15, 23, 59, 59, 999999)),
                                  (2, dt.datetime(2024, 3, 16, 0, 0)), (3, dt.datetime(2024, 3, 15, 0, 0))],
                                 "message_id long, ts timestamp")
    got = sorted(r["message_id"] for r in previous_day_messages(msgs, "2024-03-16").collect())
    assert got == [1, 3]
