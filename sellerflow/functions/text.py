"""Missing-value tokens, whitespace stripping and product keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that spreadsheet exports and pandas-based tools read as "missing".
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The characters Python's str.strip() removes (str.isspace): ASCII \t..\r, the
# separators \x1c..\x1f, space, NEL, no-break space and the Unicode space and line
# separators. All of them lie below U+3001.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for NULL or a cell exactly equal to a missing token (no trimming)."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def normalize_missing(c) -> Column:
    """The cell, or NULL when it is a missing token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and line breaks included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_key(c) -> Column:
    """Join key of a product id: outer whitespace removed, case kept.

    NULL for NULL, missing tokens and cells that are empty after stripping, so that
    blank keys never match each other in joins.
    """
    stripped = strip_ws(normalize_missing(c))
    return F.when(stripped != "", stripped)


def blank_if_null(c) -> Column:
    """Text of the cell, with missing tokens and NULL printed as ''."""
    return F.coalesce(normalize_missing(_col(c).cast("string")), F.lit(""))
