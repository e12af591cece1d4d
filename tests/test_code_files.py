"""Reading uploaded CSV files with any header.  All files here are made up for the test."""

from __future__ import annotations

import csv
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geopresence.plans import uploads
from geopresence.sources.code_csv import Unreadable, csv_lines

MISSING = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


@pytest.mark.parametrize("content,lines", [
    (b'\xef\xbb\xbfa,b\r\n1,2\r\n', [["a", "b"], ["1", "2"]]),
    (b'a,b\n"x, ""y""\nz",2\n\n  \n3', [["a", "b"], ['x, "y"\nz', "2"], ["3"]]),
    (b'\n\na\n""\nb"c\n"d"e\n', [["a"], [""], ['b"c'], ["de"]]),
    (b'a;b\n1;2\n', [["a;b"], ["1;2"]]),
])
def test_lines_of_a_file(content, lines):
    assert list(csv_lines(content)) == lines


@pytest.mark.parametrize("content", [b"", b"\n \n", b'a,b\n"1,2\n', b'a\n"x""\n', b"a,b\n1,2,3\n", "é\n1".encode("latin-1")])
def test_unreadable_files(content):
    with pytest.raises(Unreadable):
        list(csv_lines(content))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.text(st.sampled_from('ab",\né '), max_size=5), min_size=2, max_size=4), min_size=1, max_size=6))
def test_round_trip_of_written_rows(rows):
    rows = [(r + [""] * 4)[:4] for r in rows]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerows(rows)
    assert list(csv_lines(out.getvalue().encode())) == rows


def test_import_names_failed_files_and_goes_on(spark, tmp_path):
    files = [
        (1, "postal", None, "a.csv", b'Ville,CP\nx,1000\ny,01000\nz, 590\nw,NA\nv,\nu,""\nt,+12\n'),
        (2, "dept", "Dep", "b.csv", b"Dep\n1\n01\n2A"),
        (3, "postal", "cp", "c.csv", b"CP\n59000"),
        (4, "postal", None, "d.csv", b'CP\n"59000'),
        (5, "postal", None, "e.csv", b"first,second\n59000.0,x"),
        (6, "postal", None, "f.csv", b"CP"),
    ]
    table = spark.createDataFrame(files, "file_id bigint, mode string, code_column string, name string, content binary")
    got = uploads.imported_codes(table, str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "CP", "01000", None), (1, "CP", "0 590", None), (1, "CP", "+0012", None),
        (2, "Dep", "1", None), (2, "Dep", "01", None), (2, "Dep", "2A", None),
        (3, None, None, "no_column"), (4, None, None, "unreadable"), (5, "first", "59000.0", None)], key=str)
    failed = spark.read.parquet(str(tmp_path / "out" / "failures")).collect()
    assert sorted(map(tuple, failed)) == [(3, "c.csv", "no_column"), (4, "d.csv", "unreadable")]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_import_equals_a_plain_reading(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = set()
    for f in spark.read.parquet(os.path.join(folder, "code_files.parquet")).collect():
        key = f["file_id"]
        try:
            # An open quote swallows the rest of the file, so quotes are counted.
            text = bytes(f["content"]).decode("utf-8-sig")
            rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            assert rows and text.count('"') % 2 == 0 and all(len(r) <= len(rows[0]) for r in rows)
        except (UnicodeDecodeError, AssertionError):
            want.add((key, None, None, "unreadable"))
            continue
        header = rows[0]
        name = f["code_column"] or ("CP" if "CP" in header else header[0])
        if name not in header:
            want.add((key, None, None, "no_column"))
            continue
        for row in rows[1:]:
            value = (row + [""] * 9)[header.index(name)]
            if value not in MISSING:
                want.add((key, name, value.zfill(5) if f["mode"] == "postal" else value, None))
    got = list(map(tuple, uploads.import_code_files(spark, folder).collect()))
    assert len(got) == len(set(got)) and set(got) == want
