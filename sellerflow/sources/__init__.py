"""Readers for the landed tables and raw seller files."""

from sellerflow.sources.tables import (
    BUY_SHEET_COLUMNS,
    SHEET_TEXT_COLUMNS,
    read_table,
    buy_sheet,
    catalog_rows,
    repricer_rows,
    seller_registry,
    watermarks,
    listing_headers,
)

__all__ = [
    "BUY_SHEET_COLUMNS", "SHEET_TEXT_COLUMNS", "read_table", "buy_sheet", "catalog_rows", "repricer_rows",
    "seller_registry", "watermarks", "listing_headers",
]
