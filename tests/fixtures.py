"""Small table folders built by the tests (all rows are made up)."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from sellerflow.sources.tables import (
    BUY_SHEET_COLUMNS,
    CATALOG_COLUMNS,
    HEADER_COLUMNS,
    REGISTRY_COLUMNS,
    REPRICER_COLUMNS,
    WATERMARK_COLUMNS,
)

ARROW = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "int": pa.int32(),
         "timestamp_ntz": pa.timestamp("us")}


def write_table(folder: str, name: str, layout: dict[str, str], rows: list[dict]) -> None:
    schema = pa.schema([(c, ARROW[t]) for c, t in layout.items()])
    table = pa.Table.from_pylist([{c: r.get(c) for c in layout} for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_folder(folder: str, buy=(), catalog=(), repricer=(), registry=(), marks=(), headers=()) -> str:
    os.makedirs(folder, exist_ok=True)
    write_table(folder, "buy_sheet", BUY_SHEET_COLUMNS, list(buy))
    write_table(folder, "catalog_rows", CATALOG_COLUMNS, list(catalog))
    write_table(folder, "repricer_rows", REPRICER_COLUMNS, list(repricer))
    write_table(folder, "seller_registry", REGISTRY_COLUMNS, list(registry))
    write_table(folder, "watermarks", WATERMARK_COLUMNS, list(marks))
    write_table(folder, "listing_headers", HEADER_COLUMNS, list(headers))
    return folder


def template_headers(width: int = 60) -> list[dict]:
    """A made-up listing template: filler headers with the needed ones spread over it."""
    needed = {
        3: "Your Search Term", 4: "Recommended Action", 6: "Amazon's Title", 1: "Record Action", 9: "Seller SKU",
        12: "Merchant Suggested ASIN", 17: "Offering Condition Type", 21: "Fulfillment Channel Code (US)",
        24: "Your Price USD (Sell on Amazon, US)", 40: "Amazon's Title", 55: "Are batteries required?",
        58: "Dangerous Goods Regulations",
    }
    return [{"position": p, "header": needed.get(p, f"Filler {p}")} for p in range(1, width + 1)]
