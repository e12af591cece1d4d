"""The shapefile decoder on a hand-assembled layer (made up for the test):
a square with a hole, a two-part shape and a null shape, zipped with a
__MACOSX resource fork and a stray readme."""

from __future__ import annotations

import io
import os
import struct
import zipfile

from geopresence.plans.layers import ingest_zone_layers
from geopresence.sources.shapefile import crs_from_prj

SQUARE = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]
HOLE = [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)]
PART_A = [(20, 0), (20, 1), (21, 1), (21, 0), (20, 0)]
PART_B = [(30, 0), (30, 1), (31, 1), (31, 0), (30, 0)]


def _polygon(rings):
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    body = struct.pack("<i4dii", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    start = 0
    for r in rings:
        body += struct.pack("<i", start)
        start += len(r)
    for x, y in pts:
        body += struct.pack("<2d", x, y)
    return body


def _shp(records):
    body = b""
    for i, rec in enumerate(records):
        body += struct.pack(">ii", i + 1, len(rec) // 2) + rec
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2)
    header += struct.pack("<2i8d", 1000, 5, 0, 0, 31, 10, 0, 0, 0, 0)
    return header + body


def _dbf(rows):
    fields = [("FEATURE_ID", "N", 10), ("DEP", "C", 3), ("ID", "C", 6), ("NOM", "C", 12), ("POPULATION", "N", 8)]
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(f[2] for f in fields)
    out = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len)
    for name, t, w in fields:
        out += name.encode().ljust(11, b"\x00") + t.encode() + b"\x00" * 4 + bytes([w, 0]) + b"\x00" * 14
    out += b"\x0d"
    for flag, row in rows:
        out += flag
        for (name, t, w), v in zip(fields, row):
            b = v.encode("utf-8")
            out += b.rjust(w) if t == "N" else b.ljust(w)
    return out + b"\x1a"


def test_hand_assembled_layer(spark, tmp_path):
    records = [_polygon([SQUARE, HOLE]), _polygon([PART_A, PART_B]), struct.pack("<i", 0), _polygon([SQUARE])]
    rows = [(b" ", ["1", "59", "59000", "Lille", "1200"]), (b" ", ["2", "2A", "20000", "Ajaccio é", ""]),
            (b" ", ["3", "", "1000", "", "5"]), (b"*", ["4", "75", "75001", "Supprimé", "9"])]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("deep/layer.shp", _shp(records))
        zf.writestr("deep/layer.SHX", b"\x00" * 100)
        zf.writestr("deep/layer.dbf", _dbf(rows))
        zf.writestr("deep/layer.prj", 'PROJCS["RGF93 / Lambert-93",GEOGCS["RGF93",AUTHORITY["EPSG","4171"]],'
                                      'AUTHORITY["EPSG","2154"]]')
        zf.writestr("__MACOSX/deep/._layer.shp", b"junk")
        zf.writestr("readme.txt", b"hello")
    root = tmp_path / "uploads"
    os.makedirs(root / "u1")
    (root / "u1" / "layer.zip").write_bytes(buf.getvalue())
    os.makedirs(root / "u2")
    (root / "u2" / "only.shp").write_bytes(_shp(records))
    got = {r["feature_id"]: r for r in ingest_zone_layers(spark, str(root), str(tmp_path / "out")).collect()}
    assert sorted(got) == [1, 2, 3]
    one = got[1]
    assert (one["upload_id"], one["layer"], one["DEP"], one["ID"], one["NOM"], one["POPULATION"]) == \
        ("u1", "deep/layer", "59", "59000", "Lille", 1200)
    assert [[(p["x"], p["y"]) for p in ring] for ring in one["geometry"]] == [SQUARE, HOLE]
    assert one["crs"] == "EPSG:2154"
    assert len(got[2]["geometry"]) == 2 and got[2]["NOM"] == "Ajaccio é" and got[2]["POPULATION"] is None
    assert got[3]["geometry"] is None and got[3]["shape_type"] == 0 and got[3]["DEP"] is None
    audit = {(r["upload_id"], r["stem"]): r["missing"]
             for r in spark.read.parquet(str(tmp_path / "out" / "audit")).collect()}
    assert audit == {("u1", "deep/layer"): [], ("u2", "only"): ["dbf", "shx"]}


def test_crs_names():
    assert crs_from_prj("EPSG:4326") == "EPSG:4326"
    assert crs_from_prj("  ") is None
    assert crs_from_prj('GEOGCS["WGS 84",AUTHORITY["EPSG","4326"]]') == "EPSG:4326"
