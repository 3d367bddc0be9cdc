"""Typed staging of the raw tables and cell-level parsing jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow import sinks, sources
from sellerflow.functions import (
    bundle_flag,
    format_date,
    listing_price,
    normalize_key,
    normalize_missing,
    requested_list_price,
    units_in_bundle,
)
from sellerflow.operators.catalog import first_rows_flag
from sellerflow.operators.changes import added_lines, line_changes
from sellerflow.operators.staging import STAGED_SCHEMA, stage_buy_sheet
from sellerflow.plans.inputs import staged_buy_sheet, staged_catalog
from sellerflow.session import new_run_folder
from sellerflow.sources.files import read_purchase_sheets


STAGING_COLUMNS = ("tenant", "row_ord", "landed_at", "purchase_ts", "asin_key", "cost", "sale_clean", "is_replen")


def write_staging(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the typed staging table (all raw and parsed columns) as Parquet partitioned by tenant.

    Returns the written table, read with the staged schema so that seller ids stay text.
    """
    return save_staging(staged_buy_sheet(spark, folder), posixpath.join(out, "staging"))


def save_staging(staged: DataFrame, path: str) -> DataFrame:
    """Write staged lines by seller. They are dealt by seller first, large ones over several tasks,
    so that a task writes a few files and not one for every seller."""
    staged.hint("rebalance", "tenant").write.mode("errorifexists").partitionBy("tenant").parquet(path)
    return read_staging(staged.sparkSession, path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """A typed staging table written by :func:`write_staging` (seller ids read as text)."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def ingest_buy_sheet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every buy-sheet line into the typed staging table and return its typed columns.

    Nothing is dropped or merged; double entries stay. The table is written under
    ``out`` (a fresh run folder by default), partitioned by tenant.
    """
    out = out or new_run_folder(spark, "ingest_buy_sheet")
    return write_staging(spark, folder, out).select(*STAGING_COLUMNS)


LANDED_COLUMNS = ("purchase_ts", "product_name", "asin_key", "cost", "sale_clean", "amount_purchased", "order_no")


def land_sheets(spark: SparkSession, root: str, mappings: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Land sellers' raw CSV purchase sheets as the typed staging table that every run can read.

    ``root`` has a folder of CSV files for each seller, whose headers may differ; ``mappings``
    (tenant, column, header) names the columns that sellers call by names of their own. Written
    below ``out``: ``staging``, to be given to the runs, and ``rejected`` with the sheets that
    lack a product id or cost column, which don't keep the others from landing.
    """
    out = out or new_run_folder(spark, "land_sheets")
    lines, rejected = read_purchase_sheets(spark, root, mappings)
    rejected.write.parquet(posixpath.join(out, "rejected"))
    return save_staging(stage_buy_sheet(lines), posixpath.join(out, "staging"))


def landed_lines(staged: DataFrame) -> DataFrame:
    """The typed cells of landed lines: one row for each line of a seller's sheet, counted from 1."""
    as_typed = {c: normalize_missing(c) for c in ("product_name", "amount_purchased", "order_no")}
    return staged.withColumns(as_typed).select("tenant", F.col("row_ord").alias("line"), *LANDED_COLUMNS)


def sheet_changes(
    spark: SparkSession, old: str, new: str, mappings: DataFrame | None = None, out: str | None = None, widest: int = 100
) -> DataFrame:
    """Compare two downloads of the sellers' whole CSV sheets: lines added or removed, and how often.

    An edited line counts as removed and added; the order of lines doesn't matter. Written below
    ``out``: ``lines`` (the new download), ``changes`` (returned) and ``staging``, the added lines
    as a typed table that can be given to the runs in place of all lines. A sheet that can't be
    used in either download (see :func:`read_purchase_sheets`) is left out of the comparison.
    """
    out = out or new_run_folder(spark, "sheet_changes")
    (before, bad), (after, also_bad) = (read_purchase_sheets(spark, root, mappings, widest=widest) for root in (old, new))
    unusable = bad.unionByName(also_bad)
    unusable.write.parquet(posixpath.join(out, "rejected"))
    unusable = spark.read.schema(unusable.schema).parquet(posixpath.join(out, "rejected")).select("tenant").distinct()
    after.join(unusable, "tenant", "left_anti").select(*after.columns).write.parquet(posixpath.join(out, "lines"))
    lines = spark.read.parquet(posixpath.join(out, "lines"))
    line_changes(before.join(unusable, "tenant", "left_anti"), lines).write.parquet(posixpath.join(out, "changes"))
    changes = spark.read.parquet(posixpath.join(out, "changes"))
    save_staging(stage_buy_sheet(added_lines(lines, changes)), posixpath.join(out, "staging"))
    return changes


def ingest_cost_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Catalog rows with trimmed keys, the row lookups use per key, and rows per key.

    The staged catalog is stored as committed version 1 of ``<out>/catalog``, the
    snapshot later syncs read.
    """
    out = out or new_run_folder(spark, "ingest_cost_catalog")
    flagged = first_rows_flag(staged_catalog(spark, folder))
    path = sinks.write_snapshot(flagged, posixpath.join(out, "catalog"), 1)
    return spark.read.parquet(path).select(
        "tenant", "row_ord", "asin_key", "sku", "title", "cost", "lookup_row", "rows_for_key"
    )


def normalize_asins(spark: SparkSession, folder: str) -> DataFrame:
    """The join key of every ASIN cell of the buy sheet, catalog and repricer export."""
    parts = []
    for name, df in (
        ("buy_sheet", sources.buy_sheet(spark, folder)),
        ("catalog_rows", sources.catalog_rows(spark, folder)),
        ("repricer_rows", sources.repricer_rows(spark, folder)),
    ):
        parts.append(df.select(F.lit(name).alias("source"), "tenant", "row_ord", "asin", normalize_key("asin").alias("asin_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """purchase_date text as a timestamp and as the manifest's yyyy-MM-dd text."""
    return staged_buy_sheet(spark, folder).select(
        "tenant", "row_ord", "purchase_date", "purchase_ts", format_date("purchase_ts").alias("order_date")
    )


def parse_buy_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Buy-sheet unit costs read leniently ('$1,050.00' is 1050.0; 'tbd' is NULL)."""
    return staged_buy_sheet(spark, folder).select("tenant", "row_ord", "cogs", "cost")


def requested_list_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The prep manifest's requested list price of every line."""
    return sources.buy_sheet(spark, folder).select(
        "tenant", "row_ord", "sale_price", requested_list_price("sale_price").alias("requested_price")
    )


def listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The listing feed price of every line: sale price x 1.15 with two decimals."""
    return sources.buy_sheet(spark, folder).select(
        "tenant", "row_ord", "sale_price", listing_price("sale_price").alias("listing_price")
    )


def bundle_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest's bundle flag and units-in-bundle cells of every line."""
    return sources.buy_sheet(spark, folder).select(
        "tenant", "row_ord", "bundled",
        bundle_flag("bundled").alias("bundled_flag"), units_in_bundle("bundled").alias("units_in_bundle"),
    )
