"""Repricer cost backfill jobs."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow import sources
from sellerflow.operators import backfill as bf
from sellerflow.operators.columns import resolve_columns
from sellerflow.operators.staging import stage_repricer
from sellerflow.plans.inputs import staged_buy_sheet, staged_repricer
from sellerflow.sources.tables import read_table


def _backfilled(spark: SparkSession, folder: str) -> DataFrame:
    repricer = bf.require_columns(sources.repricer_rows(spark, folder))
    return bf.backfill_costs(stage_repricer(repricer), staged_buy_sheet(spark, folder))


def backfill_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Each repricer row with the buy-sheet cost that would fill it and the line it comes from."""
    return _backfilled(spark, folder).select(
        "tenant", "row_ord", "asin_key", "cost_value", "source_row_ord", "new_cost"
    )


def backfill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every cost the backfill writes, with the row's 0-based position in its export."""
    return bf.backfill_audit(_backfilled(spark, folder))


def backfill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: repricer rows, rows missing a cost before and after, rows filled."""
    return bf.backfill_summary(_backfilled(spark, folder))


def coerce_repricer_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Repricer costs read strictly: '$5.00', '', 'nan' and 'inf' count as missing."""
    return staged_repricer(spark, folder).select("tenant", "row_ord", "cost", "cost_value")


def ingest_repricer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Repricer rows kept as text (leading zeros stay) with the parsed cost and trimmed key."""
    bf.require_columns(sources.repricer_rows(spark, folder))
    return staged_repricer(spark, folder).select(
        "tenant", "row_ord", "sku", "asin", "cost", "listing_ref", "asin_key", "cost_value",
        F.col("cost_value").isNotNull().alias("has_cost"),
    )


def cost_backfill_strict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per repricer seller: would the strict backfill stop on an unreadable buy-sheet cost, and where."""
    return bf.strict_check(sources.buy_sheet(spark, folder), sources.repricer_rows(spark, folder))


def repricer_unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repricer rows whose key never appears in the seller's buy sheet, so they can never be filled."""
    repricer = staged_repricer(spark, folder)
    keys = (
        staged_buy_sheet(spark, folder)
        .filter(F.col("asin_key").isNotNull())
        .select("tenant", "asin_key")
        .distinct()
    )
    unmatched = repricer.join(keys, ["tenant", "asin_key"], "left_anti")
    return unmatched.select("tenant", "row_ord", "asin", F.col("cost_value").isNotNull().alias("has_cost"))


def resolve_export_columns(
    spark: SparkSession,
    folder: str,
    sheet_mapping: Mapping[str, str] | None = None,
    export_mapping: Mapping[str, str] = MappingProxyType({"COGS": "cost"}),
) -> DataFrame:
    """The product-id and cost columns of the buy sheet and the repricer export, as ASIN and COGS.

    The mappings name the header that holds a column; without a stored header that still
    exists, headers are matched ignoring case. ``source`` names the table of each row.
    """
    found = [
        resolve_columns(read_table(spark, folder, name), ("ASIN", "COGS"), mapping).select(
            F.lit(name).alias("source"), "tenant", "row_ord", "ASIN", "COGS"
        )
        for name, mapping in (("buy_sheet", sheet_mapping), ("repricer_rows", export_mapping))
    ]
    return found[0].unionByName(found[1])
