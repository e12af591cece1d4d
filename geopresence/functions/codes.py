"""Column expressions for zone codes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSTAL = "postal"
DEPT = "dept"
MODES = (POSTAL, DEPT)

# Columns of an uploaded code-list CSV, in file order.  A list's chosen code
# column must name one of them exactly (case-sensitive); null means "CP".
CSV_COLUMNS = ("Ville", "CP", "DEP", "Region")
DEFAULT_CODE_COLUMN = "CP"

# Values treated as missing in a list of requested codes, besides null and
# the empty string (the usual spreadsheet and dataframe NA spellings).
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Styling of presence layers: fill of present and absent zones, outline.
ACTIVE_FILL = "#2ca25f"
INACTIVE_FILL = "#e0e0e0"
STROKE = "#ffffff"
STROKE_WIDTH = 0.3

POSTAL_WIDTH = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_postal(c) -> Column:
    """Zero-pad a postal code on the left to five characters.

    Values of five or more characters are returned unchanged (never
    truncated); a leading ``+`` or ``-`` stays in front of the zeros, so
    ``-12`` becomes ``-0012``.  Nothing is trimmed; null stays null.
    """
    c = _col(c)
    sign = F.substring(c, 1, 1)
    return (F.when(F.length(c) >= POSTAL_WIDTH, c)
             .when(sign.isin("+", "-"),
                   F.concat(sign, F.lpad(c.substr(F.lit(2), F.length(c)), POSTAL_WIDTH - 1, "0")))
             .otherwise(F.lpad(c, POSTAL_WIDTH, "0")))


def is_missing_code(c) -> Column:
    """True for null, empty or an NA-like token (never null itself)."""
    c = _col(c)
    return c.isNull() | (c == "") | c.isin(*MISSING_TOKENS)


def _mode(mode) -> Column:
    """A mode given as a literal (``"postal"``/``"dept"``) or as a column."""
    return F.lit(mode) if isinstance(mode, str) and mode in MODES else _col(mode)


def normalize_code(c, mode) -> Column:
    """Matching form of a code in ``mode``: padded in postal mode, else as is."""
    c = _col(c)
    return F.when(_mode(mode) == POSTAL, pad_postal(c)).otherwise(c)


def zone_key(mode, postal_col="ID", dept_col="DEP") -> Column:
    """Key of a feature in ``mode``: padded ``ID`` (postal) or ``DEP`` (dept)."""
    mode = _mode(mode)
    return F.when(mode == POSTAL, pad_postal(postal_col)).otherwise(_col(dept_col).cast("string"))


def chosen_code_column(code_column="code_column") -> Column:
    """The CSV column a list takes its codes from (null means ``CP``)."""
    return F.coalesce(_col(code_column), F.lit(DEFAULT_CODE_COLUMN))


def code_column_exists(code_column="code_column") -> Column:
    """True when the chosen column is one of the CSV's columns, case included."""
    return chosen_code_column(code_column).isin(*CSV_COLUMNS)


def pick_csv_column(chosen: Column) -> Column:
    """Value of the CSV column named by ``chosen`` in a code_requests row."""
    expr = None
    for name in CSV_COLUMNS:
        expr = (F.when(chosen == name, F.col(name)) if expr is None
                else expr.when(chosen == name, F.col(name)))
    return expr


def canonical_code(c) -> Column:
    """What a code is without the usual slips of hand entry: spaces around it, a final ``.0``, case and
    leading zeros.  Null if nothing is left."""
    bare = F.upper(F.regexp_replace(F.trim(_col(c)), r"\.0\z", ""))
    return F.nullif(F.ltrim(bare, F.lit("0")), F.lit(""))


def code_class(c) -> Column:
    """Profile class of a raw code: missing, digits5, digits_short or other."""
    c = _col(c)
    all_digits = F.translate(c, "0123456789", "") == ""
    n = F.length(c)
    return (F.when(is_missing_code(c), F.lit("missing"))
             .when(all_digits & (n == POSTAL_WIDTH), F.lit("digits5"))
             .when(all_digits & (n >= 1) & (n < POSTAL_WIDTH), F.lit("digits_short"))
             .otherwise(F.lit("other")))


def contains_ignore_case(haystack, needle) -> Column:
    """Literal substring test after lower-casing both sides.

    ``%`` and ``_`` match only themselves; a null or empty needle matches all.
    """
    haystack, needle = _col(haystack), _col(needle)
    return (needle.isNull() | (needle == "")
            | F.lower(haystack).contains(F.lower(needle)))


def percent_label(pct) -> Column:
    """One-decimal label with a trailing ``%``; rounds half to even on the
    exact double, as printf-style formatting does (6.25 -> 6.2, 0.15 -> 0.1)."""
    pct = _col(pct)
    return F.when(pct.isNotNull(), F.concat(F.format_number(pct, 1), F.lit("%")))
