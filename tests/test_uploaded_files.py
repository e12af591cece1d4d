"""Matching uploaded lists against uploaded layers, compared with a plain reading of the same files."""

from __future__ import annotations

import glob
import os
import struct
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geopresence.plans import uploads
from geopresence.plans.layers import ingest_zone_layers
from geopresence.sources import shapefile
from geopresence.sources.code_csv import Unreadable, csv_lines
from test_shapefile import SQUARE, _dbf, _polygon, _shp


def plain_layer(files: dict[str, bytes]):
    """Column names and ``(has a shape, values)`` of each record; None for a broken layer."""
    if not {"shp", "shx", "dbf"} <= set(files):
        return None
    for ext in ("shp", "shx"):
        if len(files[ext]) < 100 or len(files[ext]) < 2 * struct.unpack(">i", files[ext][24:28])[0]:
            return None
    dbf, shp = files["dbf"], files["shp"]
    n, header, width = struct.unpack("<IHH", dbf[4:12])
    if len(dbf) < header + n * width:
        return None
    columns = [(dbf[a:a + 11].split(b"\0")[0].decode(), dbf[a + 16]) for a in range(32, header - 31, 32)]
    codec = "utf-8" if "cpg" in files else "latin-1"
    at, records = 100, []
    for i in range(n):
        row, values = dbf[header + i * width + 1:header + (i + 1) * width], {}
        for name, size in columns:
            values[name], row = row[:size].decode(codec).strip(" "), row[size:]
        records.append((struct.unpack("<i", shp[at + 8:at + 12])[0] != 0, values))
        at += 8 + 2 * struct.unpack(">i", shp[at + 4:at + 8])[0]
    return [c for c, _ in columns], records


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_flow_equals_a_plain_reading(spark, request, tmp_path, folder_name):
    folder, out = request.getfixturevalue(folder_name), str(tmp_path / "out")
    files = defaultdict(dict)
    for f in spark.read.parquet(os.path.join(folder, "layer_files.parquet")).collect():
        files[f["upload_id"]][f["name"].rsplit(".")[-1].lower()] = bytes(f["content"])
    codes, bad = defaultdict(set), set()
    for r in uploads.import_code_files(spark, folder).collect():
        codes[r["file_id"]].add(r["code"])
        if r["error"]:
            bad.add(r["file_id"])
    want, drawn, missing = {}, {}, set()
    for f in spark.read.parquet(os.path.join(folder, "code_files.parquet")).collect():
        postal, own = f["mode"] == "postal", codes[f["file_id"]]
        key = f["key_column"] or ("ID" if postal else "DEP")
        layer = plain_layer(files[f["upload_id"]])
        error = "layer" if layer is None else "key_column" if key not in layer[0] else "csv" if f["file_id"] in bad else None
        want[f["file_id"]] = (error, *[None] * 6)
        if error is None:
            keys = [v[key].zfill(5) if postal and v[key] else v[key] for _, v in layer[1]]
            found = own & set(keys)
            shapes = sum(s for s, _ in layer[1])
            want[f["file_id"]] = (None, len(keys), len(set(keys) - {""}), len(own), len(found), sum(k in found for k in keys), shapes)
            missing |= {(f["file_id"], c) for c in own - found}
            if found:
                drawn[f"{f['file_id']}/carte_{'codes_postaux' if postal else 'départements'}.svg"] = shapes
    got = uploads.match_uploaded_files(spark, folder, out=out).collect()
    assert {r["file_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert {tuple(r) for r in spark.read.parquet(f"{out}/unmatched").collect()} == missing
    maps = glob.glob(f"{out}/maps/file_id=*/*")
    assert {m.split("file_id=")[1]: len(list(ET.parse(m).getroot())) for m in maps} == drawn


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_suggested_columns_equal_a_plain_comparison(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    files = defaultdict(dict)
    for f in spark.read.parquet(os.path.join(folder, "layer_files.parquet")).collect():
        files[f["upload_id"]][f["name"].rsplit(".")[-1].lower()] = bytes(f["content"])
    want = set()
    for f in spark.read.parquet(os.path.join(folder, "code_files.parquet")).collect():
        layer, pad = plain_layer(files[f["upload_id"]]), 5 if f["mode"] == "postal" else 0
        try:
            header, *lines = csv_lines(f["content"])
        except Unreadable:
            continue
        best = (0,)
        for i, column in enumerate(header):
            own = {r[i].zfill(pad) for r in lines if i < len(r) and r[i] not in ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")}
            for j, key in enumerate(layer[0] if layer else []):
                found = own & {v[key].zfill(pad) for _, v in layer[1] if v[key]}
                best = max(best, (len(found), -i, -j, column, key)) if found else best
        if best[0]:
            want.add((f["file_id"], best[3], best[4], best[0]))
    got = uploads.code_column_suggestions(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def _index(records: list[bytes]) -> bytes:
    at, body = 50, b""
    for r in records:
        body += struct.pack(">ii", at, len(r) // 2)
        at += 4 + len(r) // 2
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2) + bytes(72) + body


def test_one_layer_decodes_in_many_tasks(spark, monkeypatch):
    # A made-up layer of 40 squares, each with its number.
    monkeypatch.setattr(shapefile, "SLICE_RECORDS", 5)
    monkeypatch.setattr(shapefile, "SLICE_BYTES", 900)
    records = [_polygon([SQUARE]) for _ in range(40)]
    rows = [(b"*" if i == 7 else b" ", [str(i), "59", "59000", "é", ""]) for i in range(40)]
    files = spark.createDataFrame(
        [("u", "u", f"a.{e}", e, c) for e, c in (("shp", _shp(records)), ("shx", _index(records)), ("dbf", _dbf(rows)))],
        "upload_id string, layer string, path string, ext string, content binary")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = spark.createDataFrame(shapefile.plan_layers(files).collect(), shapefile.PLAN_SCHEMA)
        got = shapefile.decode_layers(files, plan).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert plan.count() >= 8 and len({r["task"] for r in got}) > 3
    assert sorted(r["record"] for r in got) == [i + 1 for i in range(40) if i != 7]
    assert all(r["attributes"]["FEATURE_ID"] == str(r["record"] - 1) and r["attributes"]["NOM"] == "é" for r in got)
    assert all([(p["x"], p["y"]) for p in r["geometry"][0]] == SQUARE for r in got)


def test_broken_layers_are_audited_and_stop_no_other(spark, tmp_path):
    # Made-up uploads: one whole, one with a truncated .shp, one whose .dbf is junk.
    records, rows = [_polygon([SQUARE])], [(b" ", ["1", "59", "59000", "Lille", "2"])]
    whole = {"shp": _shp(records), "shx": _index(records), "dbf": _dbf(rows)}
    for name, files in (("good", whole), ("cut", whole | {"shp": _shp(records)[:-20]}), ("junk", whole | {"dbf": b"junk"})):
        os.makedirs(tmp_path / "uploads" / name)
        for ext, content in files.items():
            (tmp_path / "uploads" / name / f"layer.{ext}").write_bytes(content)
    got = ingest_zone_layers(spark, str(tmp_path / "uploads"), str(tmp_path / "out"))
    assert [(r["upload_id"], r["feature_id"]) for r in got.collect()] == [("good", 1)]
    audit = spark.read.parquet(str(tmp_path / "out" / "audit")).collect()
    assert {r["upload_id"]: (r["valid"], r["error"]) for r in audit} == {
        "good": (True, None), "cut": (True, "truncated: shp"), "junk": (True, "truncated: dbf")}
