"""Prep-center manifest: one row per purchase line the prep center must expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import (
    blank_if_null,
    bundle_flag,
    format_date,
    requested_list_price,
    units_in_bundle,
)

# Manifest columns in file order, with the header text the prep center's sheet uses.
MANIFEST_COLUMNS = (
    ("order_date", "Order Date"),
    ("supplier_retailer", "Supplier / Retailer"),
    ("item_name_description", "Item Name / Description"),
    ("size_color", "Size / Color"),
    ("bundled", "Bundled?"),
    ("units_in_bundle", "# Units in Bundle"),
    ("units_expected", "# Units Expected"),
    ("asin", "ASIN"),
    ("cogs", "COGS"),
    ("requested_list_price", "Requested List Price"),
    ("seller_notes_prep_request", "Seller Notes / Prep Request"),
    ("tracking_no", "Tracking #"),
    ("custom_msku", "Custom MSKU"),
    ("order_no", "Order #"),
    ("upc_no", "UPC #"),
    ("fba_or_fbm", "FBA or FBM"),
)
MANIFEST_FIELDS = tuple(c for c, _ in MANIFEST_COLUMNS)
MANIFEST_HEADERS = tuple(h for _, h in MANIFEST_COLUMNS)
MANIFEST_FILE_NAME = "IF_Prep_Sheet.csv"


def to_prep_manifest(staged: DataFrame) -> DataFrame:
    """Map staged buy-sheet lines to tenant, row_ord and the 16 manifest text columns.

    No deduplication; restocks stay; ASIN and COGS pass through raw; missing tokens
    print as ''.
    """
    return staged.select(
        "tenant",
        "row_ord",
        format_date("purchase_ts").alias("order_date"),
        F.lit("N/A").alias("supplier_retailer"),
        blank_if_null("product_name").alias("item_name_description"),
        blank_if_null("size_color").alias("size_color"),
        bundle_flag("bundled").alias("bundled"),
        units_in_bundle("bundled").alias("units_in_bundle"),
        blank_if_null("amount_purchased").alias("units_expected"),
        blank_if_null("asin").alias("asin"),
        blank_if_null("cogs").alias("cogs"),
        requested_list_price("sale_price").alias("requested_list_price"),
        blank_if_null("prep_notes").alias("seller_notes_prep_request"),
        F.lit("").alias("tracking_no"),
        F.lit("").alias("custom_msku"),
        blank_if_null("order_no").alias("order_no"),
        F.lit("").alias("upc_no"),
        F.lit("FBA").alias("fba_or_fbm"),
    )
