"""The landed Parquet tables: one folder holds one ``<name>.parquet`` per table.

Each reader selects a fixed column list with fixed types, so a plan's ``ReadSchema``
is exactly the columns it uses once Catalyst prunes the rest, and filters on the
raw columns reach the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text columns of a buy sheet, in sheet order.
SHEET_TEXT_COLUMNS = (
    "purchase_date", "product_name", "asin", "cogs", "sale_price", "size_color",
    "bundled", "amount_purchased", "order_no", "prep_notes",
)

BUY_SHEET_COLUMNS = {
    "row_ord": "bigint", "tenant": "string", "landed_at": "timestamp_ntz", "source_file": "string",
    **{c: "string" for c in SHEET_TEXT_COLUMNS},
}
CATALOG_COLUMNS = {
    "row_ord": "bigint", "tenant": "string", "asin": "string", "sku": "string", "title": "string",
    "labels": "string", "cost": "double", "vat_category": "string", "hide": "string", "notes": "string",
}
REPRICER_COLUMNS = {
    "row_ord": "bigint", "tenant": "string", "sku": "string", "asin": "string", "cost": "string",
    "min_price": "string", "max_price": "string", "listing_ref": "string",
}
REGISTRY_COLUMNS = {
    "tenant": "string", "display_name": "string", "sheet_ref": "string", "email": "string",
    "catalog_ref": "string", "joined_at": "timestamp_ntz",
}
WATERMARK_COLUMNS = {"mark_id": "string", "pipeline": "string", "scope": "string", "last_processed_date": "string"}
HEADER_COLUMNS = {"position": "int", "header": "string"}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; with ``columns``, select and cast to that layout."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is None:
        return df
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns.items()])


def buy_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every seller's purchase log, all cells as typed."""
    return read_table(spark, folder, "buy_sheet", BUY_SHEET_COLUMNS)


def catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored cost catalog snapshot of every seller, with any further columns it has."""
    raw = read_table(spark, folder, "catalog_rows")
    known = [F.col(c).cast(t).alias(c) for c, t in CATALOG_COLUMNS.items()]
    return raw.select(*known, *[F.col(f"`{c}`") for c in raw.columns if c not in CATALOG_COLUMNS])


def repricer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repricer exports of every seller: the columns the file has, in its order and spelling.

    Known columns get their types; further ones pass through, so that an export can be
    written back whole and a missing column can be told from a differently spelled one.
    """
    raw = read_table(spark, folder, "repricer_rows")
    return raw.select([
        F.col(f"`{c}`").cast(REPRICER_COLUMNS[c]).alias(c) if c in REPRICER_COLUMNS else F.col(f"`{c}`")
        for c in raw.columns
    ])


def seller_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seller_registry", REGISTRY_COLUMNS)


def watermarks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watermarks", WATERMARK_COLUMNS)


def listing_headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_headers", HEADER_COLUMNS)
