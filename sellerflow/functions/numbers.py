"""Numbers typed as text: lenient money parsing and strict plain-number coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerflow.functions.text import _col, strip_ws

# A plain decimal number: optional sign, digits, optional fraction. No exponent,
# no symbols, no nan/inf.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same with so few digits before the point that it is always finite; nearly all cells are.
FINITE_NUMBER = PLAIN_NUMBER.replace("[0-9]+(", "[0-9]{1,300}(")


def plain_number(text) -> Column:
    """DOUBLE of text that already is a plain decimal number, else NULL (finite only)."""
    t = _col(text)
    v = t.try_cast("double")
    return F.when(t.rlike(FINITE_NUMBER), v).when(t.rlike(PLAIN_NUMBER) & (F.abs(v) < F.lit(float("inf"))), v)


def coerce_number(c) -> Column:
    """Strict reading: outer whitespace removed, then a plain number, so '$5.00' is NULL."""
    return plain_number(strip_ws(c))


def parse_money(c) -> Column:
    """Lenient reading: every '$' and ',' removed, whitespace stripped, then a plain number.

    '$1,050.00' gives 1050.0, '0' gives 0.0; 'tbd', 'N/A', 'NaN' and NULL give NULL.
    """
    return plain_number(strip_ws(F.translate(_col(c), "$,", "")))


def number_text(c) -> Column:
    """The shortest decimal text of a DOUBLE, with a fraction and without exponent: '5.0', '12.35'."""
    return F.call_function("format_number", _col(c), F.lit("0.0" + "#" * 40))


def whole_number(c) -> Column:
    """BIGINT of a trimmed whole number ('12', '+3'), else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.try_cast("bigint"))
