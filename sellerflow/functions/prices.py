"""Sale prices, list prices and money text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerflow.functions.numbers import parse_money, plain_number
from sellerflow.functions.text import _col, normalize_missing, strip_ws

# Listing and requested prices are the expected sale price marked up by 15 percent.
LIST_PRICE_MARKUP = 1.15

# The restock word sellers type into the sale price column.
REPLEN = "Replen"


def _format(x: Column, pattern: str) -> Column:
    """format_number with a DecimalFormat pattern (rounds the exact binary value, half-even)."""
    return F.call_function("format_number", x, F.lit(pattern))


def clean_sale_price(c, drop_commas: bool = False) -> Column:
    """Sale price text without '$' (and ',' when asked) and outer whitespace; NULL when missing."""
    chars = "$," if drop_commas else "$"
    return strip_ws(F.translate(normalize_missing(c), chars, ""))


def is_exact_replen(c) -> Column:
    """The catalog sync's restock test: the cleaned price is exactly 'Replen', case-sensitive."""
    return F.coalesce(clean_sale_price(c) == F.lit(REPLEN), F.lit(False))


def mentions_replen(c) -> Column:
    """The prep run's restock test: the text contains 'replen' in any case."""
    return F.coalesce(F.upper(_col(c)).contains("REPLEN"), F.lit(False))


def requested_list_price(c, factor: float = LIST_PRICE_MARKUP) -> Column:
    """Prep manifest price: 'Replen', the marked-up price in shortest form ('23.0', '11.38'), or ''.

    The product is rounded to cents from its exact binary value (9.90 * 1.15 gives 11.38),
    which is how format_number rounds.
    """
    s = F.coalesce(clean_sale_price(c, drop_commas=True), F.lit(""))
    v = plain_number(s)
    return (
        F.when(F.upper(s).contains("REPLEN"), F.lit(REPLEN))
        .when(v.isNotNull(), _format(v * F.lit(float(factor)), "0.0#"))
        .otherwise(F.lit(""))
    )


def listing_price(c, factor: float = LIST_PRICE_MARKUP) -> Column:
    """Listing feed price: money value times the markup with exactly two decimals, NULL when unreadable."""
    v = parse_money(c)
    return F.when(v.isNotNull(), _format(v * F.lit(float(factor)), "0.00"))


def format_money(x) -> Column:
    """'$1234.50': dollars with two decimals and no grouping; NULL stays NULL."""
    x = _col(x)
    return F.when(x.isNotNull(), F.concat(F.lit("$"), _format(x, "0.00")))


def format_signed(x) -> Column:
    """'+1.50' or '-0.75'; '' when NULL."""
    x = _col(x)
    return F.coalesce(F.when(x.isNotNull(), _format(x, "+0.00;-0.00")), F.lit(""))
