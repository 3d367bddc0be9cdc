"""Typed staging views of the raw tables: parsed dates, keys and costs next to the raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import (
    clean_sale_price,
    coerce_number,
    is_exact_replen,
    normalize_key,
    parse_money,
    parse_timestamp,
    whole_number,
)
from sellerflow.operators.keys import first_per_key
from sellerflow.sources.tables import BUY_SHEET_COLUMNS

# Columns and types of a staged buy sheet: the raw cells plus the parsed ones.
STAGED_COLUMNS = {
    **BUY_SHEET_COLUMNS,
    "purchase_ts": "timestamp_ntz",
    "purchase_day": "date",
    "asin_key": "string",
    "cost": "double",
    "sale_clean": "string",
    "is_replen": "boolean",
    "units": "bigint",
}
STAGED_SCHEMA = ", ".join(f"{c} {t}" for c, t in STAGED_COLUMNS.items())


def stage_buy_sheet(raw: DataFrame) -> DataFrame:
    """Buy-sheet lines with the parsed columns every job uses.

    purchase_ts / purchase_day: the typed date, NULL when unreadable. asin_key: the
    trimmed product key, NULL when blank. cost: the lenient money value of cogs.
    sale_clean: price text without '$' and outer whitespace. is_replen: exactly
    'Replen'. units: amount purchased as a whole number. Catalyst drops whichever of
    these a plan does not use.
    """
    ts = parse_timestamp("purchase_date")
    return raw.select(
        "*",
        ts.alias("purchase_ts"),
        F.to_date(ts).alias("purchase_day"),
        normalize_key("asin").alias("asin_key"),
        parse_money("cogs").alias("cost"),
        clean_sale_price("sale_price").alias("sale_clean"),
        is_exact_replen("sale_price").alias("is_replen"),
        whole_number("amount_purchased").alias("units"),
    )


def stage_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows with their trimmed key."""
    return raw.withColumn("asin_key", normalize_key("asin"))


def stage_repricer(raw: DataFrame) -> DataFrame:
    """Repricer rows with the trimmed key and the strictly parsed cost ('$5.00' is NULL)."""
    return raw.withColumn("asin_key", normalize_key("asin")).withColumn("cost_value", coerce_number("cost"))


def catalog_first_rows(catalog: DataFrame) -> DataFrame:
    """One row per (tenant, asin_key): the lowest-row_ord catalog row, which lookups use.

    Columns: tenant, asin_key, catalog_row_ord, sku, catalog_cost.
    """
    keyed = catalog.filter(F.col("asin_key").isNotNull()).select(
        "tenant", "asin_key", "row_ord", "sku", F.col("cost").alias("catalog_cost")
    )
    return first_per_key(keyed, ["tenant", "asin_key"], "row_ord", ["sku", "catalog_cost"]).withColumnRenamed(
        "row_ord", "catalog_row_ord"
    )


def first_purchases(purchases: DataFrame, columns=("cost",)) -> DataFrame:
    """One row per (tenant, asin_key): the lowest-row_ord purchase line, cost NULL or not."""
    keyed = purchases.filter(F.col("asin_key").isNotNull())
    return first_per_key(keyed, ["tenant", "asin_key"], "row_ord", list(columns))
