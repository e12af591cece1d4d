"""Distributed reading of uploaded shapefile bundles.

Uploads sit under a root folder, one folder per upload: ZIP archives
(members at any depth) or loose files.  ``scan_upload_members`` lists every
file of every upload as a row, unpacking archives inside the executors, so a
folder of thousands of archives becomes one table of members.

``plan_layers`` then reads each layer's headers and its index (``.shx``), which
holds where every record begins, and cuts the layer into slices of bounded size.
``decode_layers`` cuts the bytes of those slices out of the ``.shp`` and ``.dbf``
files and decodes each slice on its own, so that one large layer spreads over many
tasks.  A layer with a missing or truncated file gives a row with its error in the
plan and stops no other.  Formats follow the ESRI Shapefile Technical Description
(1998) and the dBASE III file layout.  Any attributes are kept, as text.
"""

from __future__ import annotations

import codecs
import re
import struct
import sys
import zipfile

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bundles import REQUIRED_EXTENSIONS, extension, in_mac_folder, stem
from . import stores

# Executors may not have this package installed: ship this module's code
# (the decoders) with the tasks that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "upload_id string, archive string, path string, content binary"
RECORD_SCHEMA = ("upload_id string, layer string, record int, shape_type int, "
                 "geometry array<array<struct<x: double, y: double>>>, "
                 "attributes map<string, string>, crs string")
# One row per slice of a layer; a layer without records has one, with count 0, and a broken one
# has one with its error.
PLAN_SCHEMA = ("upload_id string, layer string, error string, columns array<string>, widths array<int>, kinds string, encoding string, "
               "crs string, n_records int, shp_path string, dbf_path string, first int, count int, "
               "shp_at bigint, shp_size bigint, dbf_at bigint, dbf_size bigint")

# Polygons and lines, plain, with Z or with M: they share the layout of parts and points.
PARTED_TYPES = (3, 5, 13, 15, 23, 25)
NULL_SHAPE = 0
SHP_HEADER, DBF_HEADER = 100, 32
# A slice holds about so many bytes of shapes, and at most so many records.
SLICE_BYTES, SLICE_RECORDS = 4 << 20, 20_000
# Members of an archive that one task unpacks hold about so many bytes.
GROUP_BYTES = 64 << 20
MISSING_FILES, TRUNCATED = "missing files", "truncated"


def _upload_and_path(file_col: str, root: str):
    """``(upload_id, relative path)`` of a file under ``root/<upload_id>/``."""
    rel = F.expr(f"substring(`{file_col}`, length('{root.rstrip('/')}') + 2)")
    return (F.regexp_extract(rel, r"^([^/]+)/", 1).alias("upload_id"),
            F.regexp_replace(rel, r"^[^/]+/", "").alias("path"))


def _list_members(batches):
    """Groups of members of each archive, of about ``GROUP_BYTES`` unpacked; a broken archive has one without members."""
    for batch in batches:
        out = []
        for file in batch.column("file").to_pylist():
            system, name = stores.open_store(file)
            groups, size = [[]], 0
            try:
                with system.open_input_file(name) as source, zipfile.ZipFile(source) as archive:
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        if groups[-1] and size + info.file_size > GROUP_BYTES:
                            groups.append([])
                            size = 0
                        groups[-1].append(info.filename)
                        size += info.file_size
            except zipfile.BadZipFile:
                out.append({"file": file, "part": 0, "members": None})
                continue
            out += [{"file": file, "part": i, "members": g} for i, g in enumerate(groups) if g]
        yield pa.RecordBatch.from_pylist(out, _GROUPS)


_GROUPS = pa.schema([("file", pa.string()), ("part", pa.int32()), ("members", pa.list_(pa.string()))])


def _read_members(batches):
    """The bytes of each group's members; archives are read only where those members are."""
    columns = pa.schema([("file", pa.string()), ("path", pa.string()), ("content", pa.binary())])
    for batch in batches:
        for group in batch.to_pylist():
            if group["members"] is None:
                yield pa.RecordBatch.from_pylist([{"file": group["file"]}], columns)
                continue
            system, name = stores.open_store(group["file"])
            with system.open_input_file(name) as source, zipfile.ZipFile(source) as archive:
                for member in group["members"]:
                    yield pa.RecordBatch.from_pylist(
                        [{"file": group["file"], "path": member, "content": archive.read(member)}], columns)


def scan_upload_members(spark: SparkSession, root: str) -> DataFrame:
    """Every file of every upload under ``root``: ``(upload_id, archive,
    path, content)``; archive members carry their archive's name, loose files
    a null archive.  An unreadable archive yields one row with a null path.

    No task holds an archive: one lists its members, and groups of them are then unpacked apart.  A member
    must fit a row, which holds up to 2 GB."""
    qualified = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = qualified.getFileSystem(spark._jsc.hadoopConfiguration())
    base = fs.makeQualified(qualified).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).withColumnRenamed("path", "file")
    is_zip = F.lower(F.col("file")).endswith(".zip")
    # Spark reads no content for these, only their names.
    groups = files.where(is_zip).select("file").mapInArrow(_list_members, "file string, part int, members array<string>")
    unpacked = groups.repartition("file", "part").mapInArrow(_read_members, "file string, path string, content binary")
    upload, path_in_upload = _upload_and_path("file", base)
    archives = unpacked.select(upload, F.regexp_extract("file", r"([^/]+)$", 1).alias("archive"), "path", "content")
    loose = files.where(~is_zip).select(upload, F.lit(None).cast("string").alias("archive"), path_in_upload, "content")
    return archives.unionByName(loose)


_EPSG_IN_WKT = re.compile(r'AUTHORITY\["EPSG",\s*"?(\d+)"?\]\s*\]\s*$')


def crs_from_prj(text: str | None) -> str | None:
    """A CRS name from a .prj: ``EPSG:n`` as given, or the outermost EPSG
    authority of a WKT definition; None when there is none."""
    if text is None:
        return None
    text = text.strip().lstrip("\ufeff")
    if not text:
        return None
    if re.fullmatch(r"[A-Za-z]+:\d+", text):
        return text.upper()
    m = _EPSG_IN_WKT.search(text)
    return f"EPSG:{m.group(1)}" if m else text


# ---------------------------------------------------------------- planning

def _declared_size(ext: str, head: bytes) -> int | None:
    """Bytes that a file has by its own header; None if it is too short to have one."""
    if ext == "dbf":
        if len(head) < DBF_HEADER:
            return None
        records, header, width = struct.unpack("<IHH", head[4:12])
        return header + records * width
    return 2 * struct.unpack(">i", head[24:28])[0] if len(head) >= SHP_HEADER else None


def _dbf_columns(head: bytes) -> list[tuple[str, int, str]]:
    """Names, widths and types (one letter) of a dBASE table's columns."""
    out, at = [], DBF_HEADER
    end = min(struct.unpack("<H", head[8:10])[0], len(head))
    while at + 32 <= end and head[at] != 0x0D:
        out.append((head[at:at + 11].split(b"\0", 1)[0].decode("latin-1").strip(), head[at + 16], chr(head[at + 11])))
        at += 32
    return out


def _encoding(cpg: bytes | None, default: str) -> str:
    """The codec that a ``.cpg`` names; UTF-8 if it names none, and ``default`` without a ``.cpg``."""
    if cpg is None:
        return default
    try:
        return codecs.lookup(cpg.decode("ascii", "replace").strip().lower().removeprefix("ansi ")).name
    except LookupError:
        return "utf-8"


def _slices(index: bytes, shp_size: int) -> list[tuple[int, int, int, int]]:
    """``(first record, records, first byte, bytes)`` of each slice of a ``.shp``, from its index.

    An index that does not lead from record to record through the whole file is of no use: then the layer is one
    slice, whose records are found by their own headers."""
    entries = np.frombuffer(index, ">i4", 2 * (max(len(index) - SHP_HEADER, 0) // 8), min(SHP_HEADER, len(index))).astype("i8")
    begins, ends = 2 * entries[::2], 2 * entries[::2] + 8 + 2 * entries[1::2]
    if shp_size > SHP_HEADER and not (len(begins) and begins[0] == SHP_HEADER and ends[-1] == shp_size
                                      and (begins[1:] == ends[:-1]).all()):
        return [(0, -1, SHP_HEADER, shp_size - SHP_HEADER)]
    out, at = [], 0
    while at < len(begins):
        to = int(np.searchsorted(ends, begins[at] + SLICE_BYTES, "right"))
        to = min(max(to, at + 1), at + SLICE_RECORDS, len(begins))
        out.append((at, to - at, int(begins[at]), int(ends[to - 1] - begins[at])))
        at = to
    return out


def _plan_layer(default_encoding: str):
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
             "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in PLAN_SCHEMA.split(", ")])

    def plan(key: tuple, table: pa.Table) -> pa.Table:
        # Of files with the same extension the first by name counts.
        files = {f["ext"]: f for f in sorted(table.to_pylist(), key=lambda f: f["path"], reverse=True)}
        layer = {"upload_id": key[0].as_py(), "layer": key[1].as_py()}

        def rows(data: list[dict]) -> pa.Table:
            return pa.Table.from_pylist([layer | r for r in data], schema)

        missing = [e for e in REQUIRED_EXTENSIONS if e not in files]
        if missing:
            return rows([{"error": f"{MISSING_FILES}: {', '.join(missing)}"}])
        sizes = {e: _declared_size(e, files[e]["head"]) for e in REQUIRED_EXTENSIONS}
        short = [e for e in REQUIRED_EXTENSIONS if sizes[e] is None or files[e]["size"] < sizes[e]]
        if short:
            return rows([{"error": f"{TRUNCATED}: {', '.join(short)}"}])
        head = files["dbf"]["head"]
        stated, header, width = struct.unpack("<IHH", head[4:12])
        columns = _dbf_columns(head)
        shared = {
            "columns": [c[0] for c in columns], "widths": [c[1] for c in columns], "kinds": "".join(c[2] for c in columns), "n_records": stated,
            "encoding": _encoding(files["cpg"]["head"] if "cpg" in files else None, default_encoding),
            "crs": crs_from_prj(files["prj"]["head"].decode("utf-8", "replace")) if "prj" in files else None,
            "shp_path": files["shp"]["path"], "dbf_path": files["dbf"]["path"]}
        slices = []
        for first, count, at, size in _slices(files["shx"]["head"][:sizes["shx"]], sizes["shp"]):
            last = stated if count < 0 else min(first + count, stated)
            slices.append(shared | {"first": first, "count": count, "shp_at": at, "shp_size": size,
                                    "dbf_at": header + min(first, stated) * width, "dbf_size": max(last - first, 0) * width})
        return rows(slices or [shared | {"first": 0, "count": 0}])
    return plan


def plan_layers(files: DataFrame, default_encoding: str = "utf-8") -> DataFrame:
    """How to read each layer, as rows of ``PLAN_SCHEMA``.

    ``files`` has ``upload_id, layer, path, ext, content``, with all files of a layer.  Only headers and the
    index of each layer reach its planning task; the format keeps an index below a fifth of its ``.shp``,
    which holds at most 4 GB."""
    head = F.when(F.col("ext") == "shx", F.col("content")).otherwise(F.substring("content", 1, 65535))
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("long")
    heads = files.where(F.col("ext").isin("shp", "shx", "dbf", "prj", "cpg")).select(
        "upload_id", "layer", "path", "ext", size.alias("size"), F.coalesce(head, F.lit(b"")).alias("head"))
    return heads.groupBy("upload_id", "layer").applyInArrow(_plan_layer(default_encoding), PLAN_SCHEMA)


# ---------------------------------------------------------------- decoding

def _decode_shapes(data: bytes):
    """Shape types, and geometry as an Arrow array, of a run of ``.shp`` records."""
    types, ring_counts, point_counts, points = [], [], [], []
    at = 0
    while at + 8 <= len(data):
        body = at + 8
        at = body + 2 * struct.unpack_from(">i", data, at + 4)[0]
        kind = struct.unpack_from("<i", data, body)[0] if at >= body + 4 and body + 4 <= len(data) else NULL_SHAPE
        types.append(kind)
        rings, n_points = struct.unpack_from("<ii", data, body + 36) if kind in PARTED_TYPES else (0, 0)
        ring_counts.append(rings)
        if rings:
            starts = np.frombuffer(data, "<i4", rings, body + 44)
            point_counts.append(np.diff(starts, append=n_points))
            points.append(np.frombuffer(data, "<f8", 2 * n_points, body + 44 + 4 * rings))
    joined = lambda arrays, kind: np.concatenate(arrays) if arrays else np.zeros(0, kind)
    offsets = lambda counts: pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    xy = joined(points, "f8").reshape(-1, 2)
    rings = pa.ListArray.from_arrays(offsets(joined(point_counts, "i4")), pa.StructArray.from_arrays(
        [pa.array(xy[:, 0]), pa.array(xy[:, 1])], ["x", "y"]))
    return types, pa.ListArray.from_arrays(offsets(ring_counts), rings, mask=pa.array(np.array(ring_counts, int) == 0))


def _decode_rows(data: bytes, widths: list[int], kinds: str, encoding: str) -> list[list | None]:
    """Text values of a run of dBASE records (None when blank); a deleted record is None."""
    record = 1 + sum(widths)
    ends = np.cumsum([1, *widths])
    out: list[list | None] = []
    for at in range(0, len(data) - record + 1, record):
        if data[at] == 0x2A:
            out.append(None)
            continue
        texts = (data[at + b:at + e].decode(encoding, "replace").rstrip(" \0") for b, e in zip(ends, ends[1:]))
        # Numbers are padded on the left.
        out.append([(t.lstrip(" ") if k in "NF" else t) or None for t, k in zip(texts, kinds)])
    return out


def _decode_slices(batches):
    geometry_type = pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
    for batch in batches:
        for s in batch.to_pylist():
            types, geometry = _decode_shapes(s["shp"] or b"")
            rows = _decode_rows(s["dbf"] or b"", s["widths"], s["kinds"], s["encoding"])
            rows += [[None] * len(s["widths"])] * (len(types) - len(rows))
            kept = [i for i, row in enumerate(rows[:len(types)]) if row is not None]
            n, columns = len(kept), s["columns"]
            attributes = pa.MapArray.from_arrays(
                pa.array(np.arange(n + 1) * len(columns), pa.int32()), pa.array(columns * n, pa.string()),
                pa.array([v for i in kept for v in rows[i]], pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([s["upload_id"]] * n, pa.string()), pa.array([s["layer"]] * n, pa.string()),
                pa.array([s["first"] + i + 1 for i in kept], pa.int32()), pa.array([types[i] for i in kept], pa.int32()),
                geometry.take(pa.array(kept, pa.int64())).cast(geometry_type), attributes, pa.array([s["crs"]] * n, pa.string())],
                ["upload_id", "layer", "record", "shape_type", "geometry", "attributes", "crs"])


def decode_layers(files: DataFrame, plan: DataFrame) -> DataFrame:
    """The records of every layer that ``plan`` (written, see ``plan_layers``) has no error for.

    Spark cuts each slice's bytes out of the files, so a task that decodes holds slices, never a layer."""
    slice_keys = ["upload_id", "layer", "first"]
    slices = plan.where(F.col("error").isNull() & (F.col("count") != 0))

    def cut(kind: str) -> DataFrame:
        part = F.substring("content", F.col(f"{kind}_at").cast("int") + 1, F.col(f"{kind}_size").cast("int"))
        return (files.where(F.col("ext") == kind).select("upload_id", "layer", F.col("path").alias(f"{kind}_path"), "content")
                .join(slices.select(*slice_keys, f"{kind}_path", f"{kind}_at", f"{kind}_size"), ["upload_id", "layer", f"{kind}_path"])
                .select(*slice_keys, part.alias(kind)).repartition(*slice_keys))
    return (cut("shp").join(cut("dbf"), slice_keys)
            .join(slices.select(*slice_keys, "columns", "widths", "kinds", "encoding", "crs"), slice_keys)
            .mapInArrow(_decode_slices, RECORD_SCHEMA))


def bundle_files(members: DataFrame) -> DataFrame:
    """Upload members as files of layers, a layer being the files that share a directory and
    stem; resource forks under ``__MACOSX/`` are dropped."""
    return (members.where(F.col("path").isNotNull() & ~in_mac_folder())
            .select("upload_id", stem().alias("layer"), "path", extension().alias("ext"), "content"))
