"""A hand-traced seller: every catalog-sync action, the manifest prices, the new catalog,
the listing feed, the next watermark and the backfill. All rows are made up."""

import csv
import datetime as dt
import glob

import pytest

from fixtures import template_headers, write_folder
from sellerflow.plans import backfill, prep, sync
from sellerflow.plans.ingest import ingest_buy_sheet

LANDED = dt.datetime(2025, 1, 10, 9, 0, 0)
SHEET = [
    # row_ord, date, asin, cogs, sale price
    (0, "2024-12-31", "A1", "$1.00", "$20.00"),
    (1, "2025-01-01", " A1 ", "$5.00", "$20.00"),
    (2, "2025-01-02", "A1", "$6.50", "$20.00"),
    (3, "2025-01-02", "A2", "$4.00", "$10.00"),
    (4, "2025-01-03", "A2", "$3.50", "$10.00"),
    (5, "2025-01-03", "A3", None, "$9.90"),
    (6, "2025-01-04", "A3", "$2.00", "$9.90"),
    (7, "2025-01-04", "A3", "$2.00", "$9.90"),
    (8, "2025-01-09", "A4", "$7.00", "Replen"),
    (9, "TBD", "A5", "$8.00", "$30.00"),
    (10, "2025-01-05", "A6", "$1,050.00", "$1,299.00"),
    (11, "2025-01-05", "A1", "tbd", "REPLEN soon"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    buy = [
        {"row_ord": o, "tenant": "t1", "landed_at": LANDED, "source_file": "t1/2025-01-10.csv", "purchase_date": d,
         "product_name": f'Made-up item {a.strip()}, "deluxe"', "asin": a, "cogs": c, "sale_price": p,
         "amount_purchased": "2", "order_no": "000123"}
        for o, d, a, c, p in SHEET
    ]
    catalog = [
        {"row_ord": 1, "tenant": "t1", "asin": "A1", "sku": "S1", "cost": 5.0},
        {"row_ord": 2, "tenant": "t1", "asin": "A2", "sku": "S2", "cost": None},
        {"row_ord": 3, "tenant": "t1", "asin": "A2", "sku": "S2B", "cost": 9.0},
        {"row_ord": 4, "tenant": "t1", "asin": "A9", "sku": "S9", "cost": None},
    ]
    repricer = [
        {"row_ord": i, "tenant": "t1", "sku": f"R{i}", "asin": a, "cost": c, "listing_ref": "007"}
        for i, (a, c) in enumerate([("A1", None), ("A2", "0"), ("A3", None), ("A4", "$3.00"), ("A6", None), ("ZZ", None)])
    ]
    registry = [{"tenant": "t1", "sheet_ref": "sheet-1", "email": " ops@example.net "}]
    marks = [
        {"mark_id": "sync/*", "pipeline": "sync", "scope": "*", "last_processed_date": "2025-01-01"},
        {"mark_id": "prep/*", "pipeline": "prep", "scope": "*", "last_processed_date": "2025-01-01"},
    ]
    return write_folder(root, buy, catalog, repricer, registry, marks, template_headers())


def test_actions_and_prior_costs(spark, folder):
    got = {r["row_ord"]: (r["action"], r["prior_cost"]) for r in sync.catalog_sync_events(spark, folder).collect()}
    assert got == {
        1: ("SAME", 5.0), 2: ("DRIFT", 5.0), 3: ("FILL", None), 4: ("DRIFT", 4.0), 5: ("NEW", None),
        6: ("FILL", None), 7: ("SAME", 2.0), 10: ("NEW", None), 11: ("DRIFT", 5.0),
    }


def test_manifest_prices(spark, folder):
    got = {r["row_ord"]: r["requested_list_price"] for r in prep.prep_manifest(spark, folder).collect()}
    assert got == {1: "23.0", 2: "23.0", 3: "11.5", 4: "11.5", 5: "11.38", 6: "11.38", 7: "11.38", 8: "Replen",
                   10: "1493.85", 11: "Replen"}


def test_catalog_after_sync(spark, folder):
    rows = sorted(sync.upsert_catalog(spark, folder).collect(), key=lambda r: r["row_ord"])
    assert [(r["row_ord"], r["asin"], r["cost"]) for r in rows] == [
        (1, "A1", 5.0), (2, "A2", 4.0), (3, "A2", 4.0), (4, "A9", None), (5, "A3", 2.0), (6, "A6", 1050.0),
    ]
    new = [r for r in rows if r["row_ord"] > 4]
    assert all(r["labels"] == "#FBA" and r["vat_category"] == "A_GEN_STANDARD" and r["hide"] == "NO" for r in new)
    assert len({r["sku"] for r in new}) == 2


def test_listing_feed(spark, folder):
    rows = {r["search_term"]: r for r in sync.listing_feed_rows(spark, folder).collect()}
    assert {k: r["price"] for k, r in rows.items()} == {"A3": "11.38", "A6": "1493.85"}
    cells = {r["row_ord"]: r["cells"] for r in sync.listing_feed_layout(spark, folder).collect()}
    a3 = cells[5]
    assert len(a3) == 60 and a3[2] == "A3" and a3[54] == "No" and a3[57] == "Unknown" and a3[39] == ""
    assert a3[23] == "11.38" and a3[0] == "Add Product"


def test_next_sync_watermark_counts_restocks(spark, folder):
    assert sync.next_watermark_by_data(spark, folder).first()["next_mark"] == dt.date(2025, 1, 9)


def test_backfill(spark, folder):
    got = {r["row_ord"]: r["new_cost"] for r in backfill.backfill_costs(spark, folder).collect()}
    assert got == {0: 1.0, 1: 0.0, 2: None, 3: 7.0, 4: 1050.0, 5: None}
    audit = sorted((r["idx"], r["asin"]) for r in backfill.backfill_audit(spark, folder).collect())
    assert audit == [(0, "A1"), (3, "A4"), (4, "A6")]
    assert backfill.backfill_summary(spark, folder).first()["filled"] == 3


def test_strict_backfill_stops_on_unreadable_cost(spark, folder):
    row = backfill.cost_backfill_strict_check(spark, folder).first()
    assert (row["ok"], row["first_bad_row_ord"], row["bad_costs"]) == (False, 11, 1)
