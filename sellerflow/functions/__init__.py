"""Column expressions for cleaning and formatting buy-sheet, catalog and repricer cells.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it
runs inside whole-stage codegen on the executors.
"""

from sellerflow.functions.text import MISSING_TOKENS, WHITESPACE, is_missing, normalize_missing, strip_ws, normalize_key, blank_if_null
from sellerflow.functions.numbers import PLAIN_NUMBER, plain_number, parse_money, coerce_number, number_text, whole_number
from sellerflow.functions.dates import parse_timestamp, parse_date, format_date, parse_mark
from sellerflow.functions.prices import (
    LIST_PRICE_MARKUP,
    clean_sale_price,
    is_exact_replen,
    mentions_replen,
    requested_list_price,
    listing_price,
    format_money,
    format_signed,
)
from sellerflow.functions.manifest import bundle_flag, units_in_bundle
from sellerflow.functions.sku import generate_sku

__all__ = [
    "MISSING_TOKENS", "WHITESPACE", "is_missing", "normalize_missing", "strip_ws", "normalize_key", "blank_if_null",
    "PLAIN_NUMBER", "plain_number", "parse_money", "coerce_number", "number_text", "whole_number",
    "parse_timestamp", "parse_date", "format_date", "parse_mark",
    "LIST_PRICE_MARKUP", "clean_sale_price", "is_exact_replen", "mentions_replen", "requested_list_price",
    "listing_price", "format_money", "format_signed",
    "bundle_flag", "units_in_bundle", "generate_sku",
]
