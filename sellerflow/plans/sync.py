"""Catalog sync jobs: classification, its result tables, the new catalog and listing feed."""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow import sinks, sources
from sellerflow.functions import format_money, format_signed, generate_sku
from sellerflow.operators import catalog as cat
from sellerflow.operators import control
from sellerflow.operators.keys import first_per_key, redealt
from sellerflow.operators.replay import replay_catalog
from sellerflow.operators.report import report_lines
from sellerflow.operators.staging import catalog_first_rows, stage_catalog
from sellerflow.plans.inputs import mark_of, staged_buy_sheet, staged_catalog
from sellerflow.session import new_run_folder

DEFAULT_SALT = ""


@dataclass
class SyncInputs:
    """Everything a catalog sync run derives before it writes anything."""

    mark: dt.date
    tenants: DataFrame  # tenant, report_to
    candidates: DataFrame  # staged lines of sync tenants dated on or after the mark
    catalog: DataFrame  # staged catalog, all sellers
    events: DataFrame  # classified purchases


# Columns of a staged line the catalog sync reads; everything else is pruned at the scan.
SYNC_COLUMNS = (
    "tenant", "row_ord", "landed_at", "purchase_day", "asin_key", "cost", "product_name", "sale_price", "is_replen",
)


def sync_inputs(
    spark: SparkSession,
    folder: str,
    salt: str = DEFAULT_SALT,
    all_tenants: bool = False,
    staged: DataFrame | None = None,
    catalog: DataFrame | None = None,
    watermarks: DataFrame | None = None,
    per_tenant: bool = False,
    skip_missing_cost: bool = False,
) -> SyncInputs:
    """Classify the purchases a sync run sees.

    By default only sellers the registry serves (non-blank sheet) take part; with
    ``all_tenants`` every seller in the buy sheet does, as in the diagnostic jobs that
    read no registry. ``staged`` may supply an already written staging table,
    ``catalog`` and ``watermarks`` a stored catalog version and watermark table in
    place of the folder's. With ``per_tenant`` each registry seller starts from its own
    stored mark ('sync/<tenant>') when it has one, else from the shared mark. With
    ``skip_missing_cost`` purchases without a readable cost are left out of the comparison.
    """
    staged = (staged if staged is not None else staged_buy_sheet(spark, folder)).select(*SYNC_COLUMNS)
    marks = watermarks if watermarks is not None else sources.watermarks(spark, folder)
    mark = control.shared_mark(marks, "sync")
    if all_tenants:
        tenants = staged.select("tenant").distinct().withColumn("report_to", F.lit(None).cast("string"))
        scoped = staged
    else:
        tenants = control.sync_tenants(sources.seller_registry(spark, folder))
        scoped = cat.for_tenants(staged, tenants)
    if per_tenant and not all_tenants:
        own = control.resolve_watermarks(sources.seller_registry(spark, folder), marks, per_tenant=True)
        own = own.filter(F.col("pipeline") == "sync").select("tenant", F.col("mark").alias("_mark"))
        candidates = (
            scoped.join(own, "tenant")
            .filter(F.col("purchase_day") >= F.col("_mark"))
            .drop("_mark")
        )
    else:
        candidates = cat.since(scoped, mark)
    book = stage_catalog(catalog) if catalog is not None else staged_catalog(spark, folder)
    purchases = cat.sync_purchases(candidates)
    purchases = purchases.where("cost is not null") if skip_missing_cost else purchases
    events = cat.classify(purchases, catalog_first_rows(book), salt)
    return SyncInputs(mark, tenants, candidates, book, events)


def catalog_sync_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every sync-tenant purchase since the sync watermark labelled NEW, FILL, DRIFT or SAME."""
    return cat.event_table(sync_inputs(spark, folder).events)


def completed_cost_updates(spark: SparkSession, folder: str) -> DataFrame:
    """FILL events: the purchases that supply a cost for a key whose cost was unknown."""
    ev = sync_inputs(spark, folder).events.filter(F.col("action") == "FILL")
    return ev.select("tenant", "row_ord", "asin_key", "sku", "product_name", F.col("cost").alias("new_cost"))


def potential_cost_updates(spark: SparkSession, folder: str) -> DataFrame:
    """DRIFT events: purchases whose cost disagrees with the settled catalog cost."""
    ev = sync_inputs(spark, folder).events.filter(F.col("action") == "DRIFT")
    diff = F.col("cost") - F.col("prior_cost")
    return ev.select(
        "tenant", "row_ord", "asin_key", "sku", "product_name",
        F.col("prior_cost").alias("old_cost"), F.col("cost").alias("new_cost"),
        diff.alias("difference"), F.coalesce(diff > 0, F.lit(False)).alias("rising"),
    )


def new_products(spark: SparkSession, folder: str) -> DataFrame:
    """NEW events: one per key the catalog lacks, with its first purchase's name and cost."""
    ev = cat.new_product_events(sync_inputs(spark, folder).events)
    return ev.select("tenant", "row_ord", "asin_key", "sku", "product_name", "cost")


def new_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows for new products with the fixed labels, tax category and visibility."""
    return cat.new_catalog_rows(sync_inputs(spark, folder).events).drop("_seq")


def apply_cost_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row with the fill applied to all rows of a filled key."""
    s = sync_inputs(spark, folder)
    return cat.apply_cost_fills(s.catalog, s.events).select("tenant", "row_ord", "asin", "sku", "cost", "filled")


def upsert_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalog after a sync: fills applied and one appended row per new product.

    It is written as committed version 1 of ``<out>/catalog``; the snapshot that was
    read stays untouched.
    """
    out = out or new_run_folder(spark, "upsert_catalog")
    s = sync_inputs(spark, folder)
    after = cat.upsert_catalog(s.catalog, s.events).drop("appended")
    path = sinks.write_snapshot(after, posixpath.join(out, "catalog"), 1)
    return spark.read.parquet(path).select(*cat.CATALOG_OUTPUT)


def catalog_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a sync adds or whose cost it changes, with old and new cost."""
    s = sync_inputs(spark, folder)
    after = cat.upsert_catalog(s.catalog, s.events)
    before = s.catalog.select("tenant", "row_ord", F.col("cost").alias("old_cost"))
    added = after.filter("appended").select(
        "tenant", "row_ord", "asin", F.lit("added").alias("change"),
        F.lit(None).cast("double").alias("old_cost"), F.col("cost").alias("new_cost"),
    )
    changed = (
        after.filter(~F.col("appended"))
        .join(before, ["tenant", "row_ord"])
        .filter(~F.col("cost").eqNullSafe(F.col("old_cost")))
        .select("tenant", "row_ord", "asin", F.lit("filled").alias("change"), "old_cost", F.col("cost").alias("new_cost"))
    )
    return added.unionByName(changed)


def listing_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One listing-feed row per new product."""
    return cat.listing_rows(sync_inputs(spark, folder).events)


def listing_feed_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows laid out as template cells; fails on an invalid template."""
    headers = sources.listing_headers(spark, folder)
    return cat.layout_listing_rows(cat.listing_rows(sync_inputs(spark, folder).events), headers)


def validate_listing_template(spark: SparkSession, folder: str) -> DataFrame:
    """One row per needed template slot with its position and whether the template is usable."""
    return cat.template_slots(sources.listing_headers(spark, folder))


def running_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The settled cost each purchase since the sync watermark is compared with (all sellers)."""
    ev = sync_inputs(spark, folder, all_tenants=True).events
    return ev.select("tenant", "row_ord", "asin_key", "cost", "prior_cost")


def classify_purchases(spark: SparkSession, folder: str, since: dt.date = control.DEFAULT_MARK) -> DataFrame:
    """Every seller's purchases dated on or after ``since`` labelled against the catalog."""
    staged = staged_buy_sheet(spark, folder)
    catalog = staged_catalog(spark, folder)
    ev = cat.classify(cat.sync_purchases(cat.since(staged, since)), catalog_first_rows(catalog))
    return ev.select("tenant", "row_ord", "asin_key", "cost", "prior_cost", "action")


def unlisted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the first purchase since the sync watermark of each key the catalog lacks."""
    staged = staged_buy_sheet(spark, folder)
    purchases = cat.sync_purchases(cat.since(staged, mark_of(spark, folder, "sync")))
    keys = staged_catalog(spark, folder).filter(F.col("asin_key").isNotNull()).select("tenant", "asin_key").distinct()
    first = first_per_key(purchases, ["tenant", "asin_key"], "row_ord", ["product_name", "cost", "sale_price"])
    return first.join(keys, ["tenant", "asin_key"], "left_anti").select("tenant", "asin_key", "row_ord", "product_name", "cost", "sale_price")


def _looked_up(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_buy_sheet(spark, folder).filter(F.col("asin_key").isNotNull())
    first = redealt(catalog_first_rows(staged_catalog(spark, folder)), "catalog_row_ord")
    return staged.join(first, ["tenant", "asin_key"], "left").withColumn(
        "in_catalog", F.col("catalog_row_ord").isNotNull()
    )


def catalog_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed purchase line with the SKU and cost of its key's first catalog row."""
    return _looked_up(spark, folder).select("tenant", "row_ord", "asin_key", "in_catalog", "sku", "catalog_cost")


def cost_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyed purchase: is its cost missing, and does it differ from the first catalog cost."""
    df = _looked_up(spark, folder)
    changed = F.col("catalog_cost").isNotNull() & (
        F.col("cost").isNull() | (F.col("cost") != F.col("catalog_cost"))
    )
    return df.select(
        "tenant", "row_ord", "cost", "catalog_cost",
        F.col("cost").isNull().alias("cost_missing"), changed.alias("changed"),
    )


def money_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Report money text for purchases of catalog keys with a known cost: '$1234.50' and '+1.50'."""
    df = _looked_up(spark, folder).filter(F.col("catalog_cost").isNotNull())
    delta = F.col("cost") - F.col("catalog_cost")
    return df.select(
        "tenant", "row_ord", F.col("catalog_cost").alias("old_cost"), F.col("cost").alias("new_cost"),
        format_money("catalog_cost").alias("old_text"), delta.alias("delta"),
        format_signed(delta).alias("delta_text"), F.coalesce(delta > 0, F.lit(False)).alias("rising"),
    )


def generated_skus(spark: SparkSession, folder: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """A stable generated SKU for every (seller, key) in the buy sheet."""
    keys = staged_buy_sheet(spark, folder).filter(F.col("asin_key").isNotNull()).select("tenant", "asin_key").distinct()
    return keys.select("tenant", "asin_key", generate_sku("tenant", "asin_key", salt).alias("sku"))


def first_purchase_per_asin(spark: SparkSession, folder: str) -> DataFrame:
    """Per (seller, key) the lowest-row_ord line, any date, its cost NULL or not."""
    staged = staged_buy_sheet(spark, folder).filter(F.col("asin_key").isNotNull())
    first = first_per_key(staged, ["tenant", "asin_key"], "row_ord", ["cogs", "cost"])
    return first.select("tenant", "asin_key", "row_ord", "cogs", "cost")


def next_watermark_by_data(spark: SparkSession, folder: str, per_tenant: bool = False) -> DataFrame:
    """The sync watermark the next run starts from: the latest purchase date processed."""
    s = sync_inputs(spark, folder)
    return cat.next_mark_by_data(s.candidates, s.mark, s.tenants, per_tenant)


def batch_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per sync seller: earliest and latest date the run processes and how many lines."""
    s = sync_inputs(spark, folder)
    return s.candidates.groupBy("tenant").agg(
        F.min("purchase_day").alias("first_day"), F.max("purchase_day").alias("last_day"),
        F.count(F.lit(1)).alias("rows"),
    )


def replen_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """Restock lines since the sync watermark that the sync skips (price exactly 'Replen')."""
    staged = cat.since(staged_buy_sheet(spark, folder), mark_of(spark, folder, "sync"))
    return staged.filter("is_replen").select("tenant", "row_ord", "sale_price")


def purchases_since_watermark(spark: SparkSession, folder: str, pipeline: str = "sync") -> DataFrame:
    """Lines dated on or after the pipeline's shared watermark, inclusive."""
    staged = cat.since(staged_buy_sheet(spark, folder), mark_of(spark, folder, pipeline))
    return staged.select("tenant", "row_ord", "purchase_day")


def weekly_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and ISO week (Monday), how many catalog-missing keys were first bought."""
    staged = staged_buy_sheet(spark, folder).filter(
        F.col("asin_key").isNotNull() & F.col("purchase_day").isNotNull()
    )
    keys = staged_catalog(spark, folder).filter(F.col("asin_key").isNotNull()).select("tenant", "asin_key").distinct()
    first = first_per_key(staged, ["tenant", "asin_key"], "row_ord", ["purchase_day"]).join(
        keys, ["tenant", "asin_key"], "left_anti"
    )
    return (
        first.select("tenant", F.date_trunc("week", "purchase_day").cast("date").alias("week_start"))
        .groupBy("tenant", "week_start")
        .agg(F.count(F.lit(1)).alias("new_products"))
    )


def catalog_sync_history_replay(spark: SparkSession, folder: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The catalog the daily sync would leave after running once per landing day over the whole history."""
    tenants = control.sync_tenants(sources.seller_registry(spark, folder))
    staged = cat.for_tenants(staged_buy_sheet(spark, folder), tenants)
    return replay_catalog(staged, staged_catalog(spark, folder), mark_of(spark, folder, "sync"), salt)


def change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sync seller's HTML change report as ordered lines (tenant, part, seq, html)."""
    s = sync_inputs(spark, folder)
    return report_lines(s.events, s.tenants)
