"""Reader for uploaded code-list CSV files with any header.

A file is UTF-8, perhaps with a byte-order mark, with commas between fields.
Double-quoted fields may hold commas, line breaks and doubled quotes.  The first
line is the file's own header; blank lines are skipped and missing last fields
are null.  Everything stays text, so ``01`` keeps its zero and ``59000`` never
becomes ``59000.0``.

A file that is not UTF-8, has no header, leaves a quote open or has a line with
more fields than its header is ``unreadable``: it gives one row that says so,
and the other files are unaffected.

Files come as rows with their bytes, from a table or from a folder, and each is
parsed by one task, which sends on what it reads in batches.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import CSV_COLUMNS, DEFAULT_CODE_COLUMN, is_missing_code, normalize_code
from ..session import join_path, materialize

# Executors may not have this package installed: ship this module's code with the tasks that parse.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE = "unreadable"
NO_COLUMN = "no_column"
# Rows in a batch that a parsing task sends on.
BATCH_ROWS = 20_000

# One field and what ends it.  A closed quoted field may have text after it; a
# field that starts with a quote but matches only as plain text is never closed.
_FIELD = re.compile(r'(?:"((?>[^"]*(?:""[^"]*)*))"([^,\n]*)|([^,\n]*))(,|\n|\Z)')


class Unreadable(ValueError):
    """The bytes are not a CSV file with a header."""


def csv_lines(content: bytes) -> Iterator[list[str]]:
    """The lines of a CSV file as lists of fields, the header first."""
    try:
        text = bytes(content).decode("utf-8-sig")
    except UnicodeDecodeError as e:
        raise Unreadable("not UTF-8") from e
    fields: list[str] = []
    width = None
    for match in _FIELD.finditer(text):
        quoted, after, plain, end = match.groups()
        if quoted is None and plain.startswith('"'):
            raise Unreadable("open quote")
        tail = plain if quoted is None else after
        if end == "\n" and tail.endswith("\r"):
            tail = tail[:-1]
        fields.append(tail if quoted is None else quoted.replace('""', '"') + tail)
        if end == ",":
            continue
        if len(fields) > 1 or quoted is not None or fields[0].strip(" \t"):
            width = width or len(fields)
            if len(fields) > width:
                raise Unreadable("more fields than the header")
            yield fields
        fields = []
        if not end:
            break
    if width is None:
        raise Unreadable("no header")


def _parse_files(files: DataFrame, keys: list[str], read, columns: str) -> DataFrame:
    """Rows that ``read(content, file's other columns)`` yields for each file, behind its ``keys``; a file that fails
    partway gives only the row of its failure, as ``read`` parses a file to its end before its first row."""
    names = [c.split()[0] for c in columns.split(", ")]
    schema = ", ".join([f"`{k}` {files.schema[k].dataType.simpleString()}" for k in keys] + [columns])

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                own = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                content = own.pop("content")
                rows: list[tuple] = []

                def flush():
                    data = {k: pa.array([own[k]] * len(rows), batch.schema.field(k).type) for k in keys}
                    data |= {n: [r[j] for r in rows] for j, n in enumerate(names)}
                    return pa.RecordBatch.from_pydict(data, schema=out_schema(batch.schema))
                for row in read(content or b"", own):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS:
                        yield flush()
                        rows.clear()
                if rows:
                    yield flush()

    kinds = {"string": pa.string(), "int": pa.int32(), "array<string>": pa.list_(pa.string())}
    typed = [(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")]

    def out_schema(given: pa.Schema) -> pa.Schema:
        return pa.schema([given.field(k) for k in keys] + [pa.field(n, t) for n, t in typed])
    return files.mapInArrow(run, schema)


def _distinct_columns(content: bytes) -> tuple[list[str], list[dict]]:
    """A file's header, and the distinct values of each column."""
    lines = csv_lines(content)
    header = next(lines)
    values: list[dict] = [{} for _ in header]
    for fields in lines:
        for seen, value in zip(values, fields):
            seen[value] = None
    return header, values


def code_file_values(files: DataFrame, every_column: bool = False) -> DataFrame:
    """Distinct raw values of each file's code column: ``(file_id, position, code_column, raw, error)``.

    ``files`` has ``file_id``, ``code_column`` and ``content``.  The column is the one that
    ``code_column`` names, letter for letter; if that is null, ``CP``; without a ``CP``, the first.
    A failed file has one row, with its ``error``.  With ``every_column``, all columns are read and
    the chosen one does not matter."""
    def read(content, own):
        try:
            header, values = _distinct_columns(content)
        except Unreadable:
            yield None, None, None, UNREADABLE
            return
        chosen = own["code_column"]
        if every_column:
            positions = range(len(header))
        elif chosen is None:
            positions = [header.index(DEFAULT_CODE_COLUMN) if DEFAULT_CODE_COLUMN in header else 0]
        elif chosen in header:
            positions = [header.index(chosen)]
        else:
            yield None, None, None, NO_COLUMN
            return
        for at in positions:
            for value in values[at]:
                yield at, header[at], value, None
    return _parse_files(files.select("file_id", "code_column", "content"), ["file_id"], read,
                        "position int, code_column string, raw string, error string")


def codes_of_values(values: DataFrame, modes: DataFrame) -> DataFrame:
    """Distinct codes of raw values: missing ones dropped, postal ones padded.

    ``modes`` has each file's ``mode``."""
    return (values.where(F.col("error").isNull() & ~is_missing_code("raw"))
            .join(modes.select("file_id", "mode"), "file_id")
            .withColumn("code", normalize_code("raw", F.col("mode"))).drop("raw", "mode", "error").distinct())


def scan_code_csv(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read every list's CSV in a folder ``<root>/<list_id>/<file>.csv``.

    Returns ``(rows, failures)``: rows are ``(list_id, line_no, Ville, CP,
    DEP, Region)`` with ``line_no`` the data line number from 1, empty fields as
    null, and null where the file's header lacks the column; failures are
    ``(file, list_id, reason)``, one for each file that cannot be read, none of
    whose lines are among the rows.
    """
    def read(content, own):
        try:
            lines = list(csv_lines(content))
        except Unreadable as e:
            yield None, None, str(e)
            return
        places = [lines[0].index(c) if c in lines[0] else None for c in CSV_COLUMNS]
        for number, fields in enumerate(lines[1:], 1):
            yield number, [fields[p] or None if p is not None and p < len(fields) else None for p in places], None

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[cC][sS][vV]").load(join_path(root, "*"))
             .select(F.col("path").alias("file"), "content"))
    # Parsed once: both results read it.
    parsed = materialize(_parse_files(files, ["file"], read, "line_no int, fields array<string>, reason string")
                         .withColumn("list_id", F.regexp_extract("file", r"/([^/]+)/[^/]+$", 1)), "code_csv_lines")
    rows = parsed.where(F.col("reason").isNull()).select(
        "list_id", "line_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(CSV_COLUMNS)])
    return rows, parsed.where(F.col("reason").isNotNull()).select("file", "list_id", "reason")
