"""Catalog sync: reconcile purchases with each seller's cost catalog.

Every purchase since the sync watermark is labelled against the catalog row its
product key finds first:

* NEW   - the catalog lacks the key and this is the key's first purchase;
* FILL  - the cost it would be compared with is unknown, so the purchase supplies it;
* DRIFT - its cost is unreadable or differs exactly from that settled cost;
* SAME  - otherwise.

The settled cost of a key only ever moves from unknown to known, so it is "the
catalog cost, else the first non-NULL cost of an earlier purchase". That makes the
whole sequential loop an aggregation per (tenant, key) - partial, so a hot key costs
one buffer per map task - joined back to the purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from sellerflow.functions import generate_sku, listing_price, number_text, strip_ws
from sellerflow.operators.keys import first_per_key, ordinal_within, redealt

# Literal values a new catalog row and a new listing carry.
NEW_ROW_LABELS = "#FBA"
NEW_ROW_VAT_CATEGORY = "A_GEN_STANDARD"
NEW_ROW_HIDE = "NO"
LISTING_ACTION = "Ready To list > Enter required details."
LISTING_RECORD_ACTION = "Add Product"
LISTING_CONDITION = "New"
LISTING_CHANNEL = "AMAZON_NA"

# Listing template: each field goes under the first header with exactly this text.
LISTING_FIELDS = (
    ("Your Search Term", "search_term"),
    ("Recommended Action", "recommended_action"),
    ("Amazon's Title", "title"),
    ("Record Action", "record_action"),
    ("Seller SKU", "seller_sku"),
    ("Merchant Suggested ASIN", "suggested_asin"),
    ("Offering Condition Type", "condition"),
    ("Fulfillment Channel Code (US)", "channel"),
    ("Your Price USD (Sell on Amazon, US)", "price"),
)
# Two template cells are filled by position (1-based): batteries required, dangerous goods.
LISTING_FIXED_CELLS = ((55, "No"), (58, "Unknown"))

EVENT_COLUMNS = ("tenant", "row_ord", "asin", "sku", "product_name", "cost", "prior_cost", "action")


class InvalidListingTemplate(ValueError):
    """Raised when the listing template lacks a needed header or positional column."""


def since(staged: DataFrame, mark: dt.date) -> DataFrame:
    """Lines dated on or after ``mark`` (inclusive); unreadable dates drop out."""
    return staged.filter(F.col("purchase_day") >= F.lit(mark))


def for_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Keep the rows of the given sellers."""
    return df.join(tenants.select("tenant").distinct(), "tenant", "left_semi")


def sync_purchases(candidates: DataFrame) -> DataFrame:
    """Drop exact 'Replen' restocks and lines without a product key."""
    return candidates.filter(~F.col("is_replen") & F.col("asin_key").isNotNull())


def key_summary(purchases: DataFrame, catalog_first: DataFrame, order: str = "row_ord") -> DataFrame:
    """Per (tenant, asin_key): first purchase, first costed purchase and the catalog row found."""
    costed_order = F.when(F.col("cost").isNotNull(), F.col(order))
    per_key = purchases.groupBy("tenant", "asin_key").agg(
        F.min(order).alias("_first_ord"),
        F.min(costed_order).alias("_fc_ord"),
        F.min_by("cost", costed_order).alias("first_cost"),
    )
    return per_key.join(catalog_first, ["tenant", "asin_key"], "left")


def classify(
    purchases: DataFrame,
    catalog_first: DataFrame,
    salt: str = "",
    order: str = "row_ord",
) -> DataFrame:
    """Label each purchase NEW, FILL, DRIFT or SAME.

    ``purchases`` carries tenant, row_ord, asin_key, cost and product_name (plus
    anything else, passed through); ``catalog_first`` is ``catalog_first_rows`` of the
    catalog. ``order`` is the column that defines "earlier" (row_ord for a sheet,
    arrival order for a stream). Adds in_catalog, catalog_cost, first_cost, prior_cost,
    action and sku (the catalog's, or a generated one for keys it lacks).
    """
    summary = redealt(key_summary(purchases, catalog_first, order), "_first_ord")
    joined = purchases.join(summary, ["tenant", "asin_key"])
    in_catalog = F.col("catalog_row_ord").isNotNull()
    earlier_cost = F.when(F.col(order) > F.col("_fc_ord"), F.col("first_cost"))
    prior = F.coalesce(F.col("catalog_cost"), earlier_cost)
    action = (
        F.when(~in_catalog & (F.col(order) == F.col("_first_ord")), F.lit("NEW"))
        .when(prior.isNull(), F.lit("FILL"))
        .when(F.col("cost").isNull() | (F.col("cost") != prior), F.lit("DRIFT"))
        .otherwise(F.lit("SAME"))
    )
    catalog_sku = F.col("sku")
    return (
        joined.withColumn("in_catalog", in_catalog)
        .withColumn("prior_cost", prior)
        .withColumn("action", action)
        .withColumn("sku", F.when(in_catalog, catalog_sku).otherwise(generate_sku("tenant", "asin_key", salt)))
        .drop("_first_ord", "_fc_ord", "catalog_row_ord")
    )


def event_table(events: DataFrame) -> DataFrame:
    """The published event columns of a sync run."""
    return events.select(
        "tenant", "row_ord", F.col("asin_key").alias("asin"), "sku", "product_name", "cost", "prior_cost", "action"
    )


def cost_fills(events: DataFrame, order: str = "row_ord") -> DataFrame:
    """Per (tenant, asin_key) the cost of its first FILL event that has a cost."""
    fills = events.filter((F.col("action") == "FILL") & F.col("cost").isNotNull())
    return first_per_key(fills, ["tenant", "asin_key"], order, ["cost"]).select(
        "tenant", "asin_key", F.col("cost").alias("fill_cost")
    )


def apply_cost_fills(catalog: DataFrame, events: DataFrame, order: str = "row_ord") -> DataFrame:
    """Write fills into the staged catalog: every row of a filled key takes the fill.

    A known cost is never replaced by NULL because only non-NULL fills exist. Adds
    ``filled``.
    """
    fills = cost_fills(events, order)
    return (
        catalog.join(fills, ["tenant", "asin_key"], "left")
        .withColumn("filled", F.col("fill_cost").isNotNull())
        .withColumn("cost", F.coalesce("fill_cost", "cost"))
        .drop("fill_cost")
    )


def new_product_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("action") == "NEW")


def new_catalog_rows(events: DataFrame, order: str = "row_ord") -> DataFrame:
    """One catalog row per NEW event: key, generated SKU, title, the key's first known cost.

    ``_seq`` carries the event's position in the order that numbers appended rows.
    """
    return new_product_events(events).select(
        "tenant",
        F.col(order).alias("_seq"),
        F.col("asin_key").alias("asin"),
        "sku",
        F.col("product_name").alias("title"),
        F.col("first_cost").alias("cost"),
        F.lit(NEW_ROW_LABELS).alias("labels"),
        F.lit(NEW_ROW_VAT_CATEGORY).alias("vat_category"),
        F.lit(NEW_ROW_HIDE).alias("hide"),
    )


CATALOG_OUTPUT = ("tenant", "row_ord", "asin", "sku", "title", "labels", "cost", "vat_category", "hide", "notes")


def catalog_columns(catalog: DataFrame) -> list[str]:
    """The columns of a stored catalog: the known ones, then those that only pass through."""
    return [*CATALOG_OUTPUT, *[c for c in catalog.columns if c not in (*CATALOG_OUTPUT, "asin_key")]]


def upsert_catalog(catalog: DataFrame, events: DataFrame, order: str = "row_ord") -> DataFrame:
    """The catalog after a sync: fills applied, then one appended row per NEW event.

    Appended rows continue the seller's row_ord (highest existing, or 0) in event
    order, so a second run over the same input finds every key and appends nothing.
    Columns the job doesn't know are kept, null in appended rows. Adds ``appended``.
    """
    existing = apply_cost_fills(catalog, events, order).select(*catalog_columns(catalog), F.lit(False).alias("appended"))
    return existing.unionByName(appended_rows(catalog, events, order), allowMissingColumns=True)


def layout_catalog_rows(catalog: DataFrame, heads: DataFrame) -> DataFrame:
    """Rows of :func:`upsert_catalog` as cells in the order of each seller's own catalog file.

    ``heads`` has a row for each seller with ``names``, the catalog column below each title.
    Only product id, SKU and cost are written anew, a cost that can't be read excepted; all other
    ``cells`` stay as received. New products, without ``cells``, get every column they have.
    """
    text = {"asin": strip_ws("asin"), "sku": strip_ws("sku"), "cost": number_text("cost")}

    def cell(name: Column, i: Column) -> Column:
        received = F.get("cells", i)
        for column in ("title", "labels", "vat_category", "hide"):
            received = F.when(F.col("cells").isNull() & (name == column), F.col(column)).otherwise(received)
        for column, value in text.items():
            received = F.when(name == column, F.coalesce(value, received)).otherwise(received)
        return F.coalesce(received, F.lit(""))

    laid_out = catalog.join(F.broadcast(heads.select("tenant", "names")), "tenant")
    return laid_out.select("tenant", "row_ord", F.transform("names", cell).alias("cells"))


def changed_rows(catalog: DataFrame, events: DataFrame, order: str = "row_ord") -> DataFrame:
    """Only the rows that :func:`upsert_catalog` changes or appends, as they stand afterwards."""
    filled = catalog.join(cost_fills(events, order), ["tenant", "asin_key"]).withColumn("cost", F.col("fill_cost"))
    new = appended_rows(catalog, events, order).drop("appended")
    return filled.select(*catalog_columns(catalog)).unionByName(new, allowMissingColumns=True)


def appended_rows(catalog: DataFrame, events: DataFrame, order: str = "row_ord") -> DataFrame:
    """One catalog row per NEW event, numbered on from the seller's highest row_ord."""
    new_rows = new_catalog_rows(events, order)
    ranked = ordinal_within(new_rows, ["tenant"], "_seq", "_n", bucket_key=_order_number(new_rows, "_seq"))
    top = catalog.groupBy("tenant").agg(F.max("row_ord").alias("_max"))
    return ranked.join(top, "tenant", "left").select(
        "tenant",
        (F.coalesce("_max", F.lit(0)) + F.col("_n") + 1).alias("row_ord"),
        "asin", "sku", "title", "labels", "cost", "vat_category", "hide",
        F.lit(None).cast("string").alias("notes"),
        F.lit(True).alias("appended"),
    )


def _order_number(df: DataFrame, column: str) -> Column:
    """A number that never decreases along ``column``: the column itself, or for an
    arrival struct (landed_at, row_ord) the landing time in whole seconds."""
    if isinstance(df.schema[column].dataType, StructType):
        ts = F.col(column).getField(df.schema[column].dataType.fields[0].name)
        days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
        if isinstance(df.schema[column].dataType.fields[0].dataType, DateType):
            return days
        return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.col(column)


def listing_rows(events: DataFrame) -> DataFrame:
    """One listing-feed row per NEW event with the marketplace fields the template needs."""
    return new_product_events(events).select(
        "tenant",
        "row_ord",
        F.col("asin_key").alias("search_term"),
        F.lit(LISTING_ACTION).alias("recommended_action"),
        F.col("product_name").alias("title"),
        F.lit(LISTING_RECORD_ACTION).alias("record_action"),
        F.col("sku").alias("seller_sku"),
        F.col("asin_key").alias("suggested_asin"),
        F.lit(LISTING_CONDITION).alias("condition"),
        F.lit(LISTING_CHANNEL).alias("channel"),
        listing_price("sale_price").alias("price"),
    )


def template_slots(headers: DataFrame) -> DataFrame:
    """One row per needed template slot with its position (NULL when missing) and ``ok``."""
    spark = headers.sparkSession
    named = spark.createDataFrame([(name,) for name, _ in LISTING_FIELDS], "slot string")
    found = headers.groupBy(F.col("header").alias("slot")).agg(F.min("position").alias("position"))
    named_pos = named.join(found, "slot", "left")
    fixed = spark.createDataFrame(
        [(f"position {p}", p) for p, _ in LISTING_FIXED_CELLS], "slot string, want int"
    )
    have = headers.select(F.col("position").alias("want")).distinct()
    fixed_pos = fixed.join(have.withColumn("position", F.col("want")), "want", "left").select("slot", "position")
    slots = named_pos.unionByName(fixed_pos)
    all_ok = slots.select(F.coalesce(F.min(F.col("position").isNotNull()), F.lit(False))).scalar()
    return slots.select("slot", F.col("position").cast("int"), all_ok.alias("ok"))


def check_template(headers: DataFrame) -> dict[str, int]:
    """Validate the template up front; return {field column: 1-based position} plus '_width'.

    The template is one header row of fixed size, so it is read on the driver once.
    """
    rows = headers.select("position", "header").collect()
    first: dict[str, int] = {}
    for r in sorted(rows, key=lambda r: r["position"]):
        if r["header"] is not None:
            first.setdefault(r["header"], r["position"])
    present = {r["position"] for r in rows}
    missing = [name for name, _ in LISTING_FIELDS if name not in first]
    missing += [f"position {p}" for p, _ in LISTING_FIXED_CELLS if p not in present]
    if missing:
        raise InvalidListingTemplate(f"listing template lacks: {', '.join(missing)}")
    return {col: first[name] for name, col in LISTING_FIELDS} | {"_width": max(present)}


def layout_listing_rows(listings: DataFrame, headers: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Lay each listing out as an array of template cells (index = position - 1).

    Fields go under their first matching header, 'No' and 'Unknown' to positions 55 and
    58, and every other cell is ''. ``positions`` may pass a :func:`check_template`
    result already computed.
    """
    positions = dict(positions or check_template(headers))
    width = positions.pop("_width")
    by_position: dict[int, Column] = {p: F.coalesce(F.col(c), F.lit("")) for c, p in positions.items()}
    for p, value in LISTING_FIXED_CELLS:
        by_position[p] = F.lit(value)
    cells = F.array(*[by_position.get(p, F.lit("")) for p in range(1, width + 1)])
    return listings.select("tenant", "row_ord", cells.alias("cells"))


def listing_titles(headers: DataFrame) -> list[str]:
    """The template's header row from position 1 to its last, '' where a header is missing."""
    titles = {r["position"]: r["header"] or "" for r in headers.collect()}
    return [titles.get(p, "") for p in range(1, max(titles, default=0) + 1)]


def first_rows_flag(catalog: DataFrame) -> DataFrame:
    """Staged catalog with lookup_row (the row lookups use) and rows_for_key."""
    first = catalog.filter(F.col("asin_key").isNotNull()).groupBy("tenant", "asin_key").agg(
        F.min("row_ord").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        catalog.join(first, ["tenant", "asin_key"], "left")
        .withColumn("lookup_row", F.coalesce(F.col("row_ord") == F.col("_first"), F.lit(False)))
        .withColumn("rows_for_key", F.coalesce("_rows", F.lit(0)).cast("bigint"))
        .drop("_first", "_rows")
    )


def next_mark_by_data(
    candidates: DataFrame, mark: dt.date, tenants: DataFrame | None = None, per_tenant: bool = False
) -> DataFrame:
    """Sync watermark for the next run: the latest date among the lines considered.

    ``candidates`` are the lines after the date filter and before the Replen filter.
    Shared (scope '*') by default; with ``per_tenant`` one row per seller in
    ``tenants``. Never earlier than ``mark``.
    """
    if not per_tenant:
        latest = candidates.agg(F.max("purchase_day").alias("_latest"))
        return latest.select(
            F.lit("*").alias("scope"), F.greatest(F.coalesce("_latest", F.lit(mark)), F.lit(mark)).alias("next_mark")
        )
    latest = candidates.groupBy("tenant").agg(F.max("purchase_day").alias("_latest"))
    return tenants.select("tenant").join(latest, "tenant", "left").select(
        F.col("tenant").alias("scope"),
        F.greatest(F.coalesce("_latest", F.lit(mark)), F.lit(mark)).alias("next_mark"),
    )
