"""The history replay equals a literal day-by-day run of the daily sync, simulated in Python."""

import datetime as dt

import pytest

from table_folders import sf_dir
from fixtures import template_headers, write_folder
from sellerflow.plans import sync
from sellerflow.plans.inputs import staged_buy_sheet, staged_catalog
from sellerflow.operators import control
from sellerflow import sources


def simulate(lines, catalog, sync_tenants, start, sku_of):
    """Run the daily job once per calendar day from the first to the last landing day."""
    cat_rows = [dict(r) for r in catalog]
    mark = start
    days = sorted({ln["landed_day"] for ln in lines})
    if not days:
        return cat_rows
    day = days[0]
    while day <= days[-1]:
        seen = [ln for ln in lines if ln["tenant"] in sync_tenants and ln["landed_day"] <= day
                and ln["purchase_day"] is not None and ln["purchase_day"] >= mark]
        events = sorted((ln for ln in seen if not ln["is_replen"] and ln["asin_key"] is not None),
                        key=lambda r: (r["tenant"], r["row_ord"]))
        first_rows = {}
        for r in sorted(cat_rows, key=lambda r: r["row_ord"]):
            if r["asin_key"] is not None:
                first_rows.setdefault((r["tenant"], r["asin_key"]), r)
        fills, news, earliest, first_cost = {}, [], {}, {}
        for ev in events:
            k = (ev["tenant"], ev["asin_key"])
            in_cat = k in first_rows
            prior = first_rows[k]["cost"] if in_cat else None
            if prior is None:
                prior = earliest.get(k)
            if not in_cat and k not in first_cost:
                news.append(ev)
                action = "NEW"
            elif prior is None:
                action = "FILL"
            else:
                action = "OTHER"
            first_cost.setdefault(k, None)
            if ev["cost"] is not None:
                earliest.setdefault(k, ev["cost"])
                if first_cost[k] is None:
                    first_cost[k] = ev["cost"]
            if action == "FILL" and ev["cost"] is not None:
                fills.setdefault(k, ev["cost"])
        for r in cat_rows:
            k = (r["tenant"], r["asin_key"])
            if k in fills:
                r["cost"] = fills[k]
        for ev in news:
            k = (ev["tenant"], ev["asin_key"])
            top = max([r["row_ord"] for r in cat_rows if r["tenant"] == ev["tenant"]], default=0)
            cat_rows.append({"tenant": ev["tenant"], "row_ord": top + 1, "asin": ev["asin_key"], "asin_key": ev["asin_key"],
                             "sku": sku_of[k], "cost": first_cost[k], "appended": True})
        if seen:
            mark = max(mark, max(ln["purchase_day"] for ln in seen))
        day += dt.timedelta(days=1)
    return cat_rows


def check(spark, folder):
    staged = staged_buy_sheet(spark, folder).select(
        "tenant", "row_ord", "landed_at", "purchase_day", "asin_key", "cost", "is_replen"
    )
    lines = [dict(r.asDict(), landed_day=r["landed_at"].date()) for r in staged.collect()]
    catalog = [dict(r.asDict(), appended=False) for r in
               staged_catalog(spark, folder).select("tenant", "row_ord", "asin", "asin_key", "sku", "cost").collect()]
    tenants = {r["tenant"] for r in control.sync_tenants(sources.seller_registry(spark, folder)).collect()}
    start = control.shared_mark(sources.watermarks(spark, folder), "sync")
    skus = {(r["tenant"], r["asin_key"]): r["sku"] for r in sync.generated_skus(spark, folder).collect()}
    want = sorted((r["tenant"], r["row_ord"], r["asin"], r["sku"], r["cost"], r["appended"])
                  for r in simulate(lines, catalog, tenants, start, skus))
    got = sorted(tuple(r) for r in sync.catalog_sync_history_replay(spark, folder).select(
        "tenant", "row_ord", "asin", "sku", "cost", "appended").collect())
    assert got == want


def test_replay_matches_day_by_day_runs_on_small_scale_tables(spark):
    check(spark, sf_dir("sf0.001"))


def day(d):
    return dt.datetime(2025, 1, d, 8, 0, 0)


@pytest.fixture
def backdated_folder(tmp_path):
    """Made-up lines: one typed late (missed), one settling a cost on a later day, restocks moving the mark."""
    rows = [
        (1, day(1), "2025-01-01", "K1", None, "$5.00"),
        (2, day(2), "2025-01-02", "K1", "$3.00", "$5.00"),
        (3, day(2), "2025-01-03", "K2", "$4.00", "Replen"),
        (4, day(3), "2024-12-20", "K3", "$9.00", "$5.00"),
        (5, day(3), "2025-01-03", "K4", None, "$5.00"),
        (6, day(5), "2025-01-04", "K4", "$6.00", "$5.00"),
        (7, day(5), "2025-01-05", "C1", "$2.00", "$5.00"),
        (8, day(6), "1/6/25", "C2", "$2.50", "$5.00"),
    ]
    buy = [{"row_ord": o, "tenant": "t1", "landed_at": ts, "source_file": "x", "purchase_date": d, "asin": a,
            "cogs": c, "sale_price": p, "product_name": f"item {a}"} for o, ts, d, a, c, p in rows]
    catalog = [{"row_ord": 10, "tenant": "t1", "asin": "C1", "sku": "SC1", "cost": None},
               {"row_ord": 11, "tenant": "t1", "asin": "C1", "sku": "SC1B", "cost": 1.0},
               {"row_ord": 12, "tenant": "t1", "asin": "C2", "sku": "SC2", "cost": 7.0}]
    registry = [{"tenant": "t1", "sheet_ref": "s", "email": "e@example.net"}]
    marks = [{"mark_id": "sync/*", "pipeline": "sync", "scope": "*", "last_processed_date": "2024-12-25"}]
    return write_folder(str(tmp_path), buy, catalog, [], registry, marks, template_headers())


def test_replay_handles_late_lines_and_late_costs(spark, backdated_folder):
    check(spark, backdated_folder)
    got = {(r["asin"], r["row_ord"], r["cost"]) for r in sync.catalog_sync_history_replay(spark, backdated_folder).collect()}
    assert ("K1", 13, 3.0) in got
    assert not any(a == "K3" for a, _, _ in got)
    assert {("C1", 10, 2.0), ("C1", 11, 2.0), ("C2", 12, 7.0)} <= got
