"""Bundle audits against expected-result SQL, and the CSV folder reader on small
hand-written files (made up for the test) with a byte-order mark, quoted
commas, quotes and line breaks, empty fields, and one malformed file."""

from __future__ import annotations

import os

import pytest

from geopresence.operators import bundles_sql
from geopresence.plans import uploads
from geopresence.sources.code_csv import scan_code_csv
from sparkfixtures import assert_same_rows, duck

SQL_CASES = {
    "zip_bundle_members": bundles_sql.ZIP_BUNDLE_MEMBERS_SQL,
    "loose_file_bundles": bundles_sql.LOOSE_FILE_BUNDLES_SQL,
    "bundle_validation_audit": bundles_sql.BUNDLE_VALIDATION_AUDIT_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_job_matches_expected_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = getattr(uploads, name)(spark, folder)
    assert_same_rows(got, duck(folder).execute(SQL_CASES[name]).fetchall())


def test_bundle_rules_on_small_members(spark):
    rows = [("u1", None, "a.shp"), ("u1", None, "a.SHX"), ("u1", None, "b.dbf"),
            ("u2", "z.zip", "__MACOSX/._x.shp"), ("u2", "z.zip", "notes.txt"),
            ("u3", "y.zip", "d/one.shp"), ("u3", "y.zip", "d/two.Shp")]
    members = spark.createDataFrame(rows, "upload_id string, archive string, path string")
    from geopresence.operators import bundles
    audit = {(r["upload_id"], r["stem"]): (r["missing"], r["valid"])
             for r in bundles.bundle_validation_audit(members).collect()}
    assert audit[("u1", "a")] == (["dbf"], False)
    assert audit[("u1", "b")] == (["shp", "shx"], False)
    assert audit[("u2", None)] == (["dbf", "shp", "shx"], False)
    layers = sorted((r["upload_id"], r["layer"]) for r in bundles.zip_bundle_members(members).collect())
    assert layers == [("u2", None), ("u3", "d/one"), ("u3", "d/two")]


def _write(path: str, text: str, bom: bool = False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)


def test_csv_reader_edge_cases(spark, tmp_path):
    root = str(tmp_path / "lists")
    # Made-up town names and codes.
    _write(f"{root}/l1/a.csv", 'Ville,CP,DEP,Region\n"E ""x"", y",59000,59,\n'
                               'Lille,,NA,"two\nlines"\n', bom=True)
    _write(f"{root}/l2/b.csv", "Ville,CP,DEP,Region\nA, 1000,01,R\n")
    _write(f"{root}/l3/c.csv", 'Ville,CP,DEP,Region\n"never closed,1,2,3\nB,2,3,4\n')
    rows, failures = scan_code_csv(spark, root)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("l1", 1, 'E "x", y', "59000", "59", None),
                   ("l1", 2, "Lille", None, "NA", "two\nlines"),
                   ("l2", 1, "A", " 1000", "01", "R")]
    assert [r["list_id"] for r in failures.collect()] == ["l3"]
