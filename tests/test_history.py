"""The history jobs equal daily runs simulated one by one in Python."""

import datetime as dt
from collections import defaultdict

import pytest

from table_folders import sf_dir
from test_replay import backdated_folder
from sellerflow import sources
from sellerflow.operators import control
from sellerflow.plans import history, prep, sync
from sellerflow.plans.inputs import staged_buy_sheet, staged_catalog

DAY = dt.timedelta(days=1)


def lines_of(spark, folder):
    columns = ("tenant", "row_ord", "landed_at", "purchase_day", "asin_key", "cost", "is_replen")
    return [dict(r.asDict(), landed=r["landed_at"].date()) for r in staged_buy_sheet(spark, folder).select(*columns).collect()]


def days_of(lines):
    day, last = min(r["landed"] for r in lines), max(r["landed"] for r in lines)
    while day <= last:
        yield day
        day += DAY


def synced(spark, folder):
    """Every event, by running each day's sync against the costs the last one left."""
    lines = lines_of(spark, folder)
    tenants = {r["tenant"] for r in control.sync_tenants(sources.seller_registry(spark, folder)).collect()}
    costs = {}
    for r in sorted(staged_catalog(spark, folder).collect(), key=lambda r: r["row_ord"]):
        if r["asin_key"] is not None:
            costs.setdefault((r["tenant"], r["asin_key"]), r["cost"])
    mark, events = control.shared_mark(sources.watermarks(spark, folder), "sync"), []
    for day in days_of(lines):
        kept = [r for r in lines if r["tenant"] in tenants and r["landed"] <= day and r["purchase_day"] and r["purchase_day"] >= mark]
        found = dict(costs)
        for r in sorted(kept, key=lambda r: r["row_ord"]):
            key, cost = (r["tenant"], r["asin_key"]), r["cost"]
            if r["is_replen"] or r["asin_key"] is None:
                continue
            prior = found.get(key)
            action = "NEW" if key not in found else "FILL" if prior is None else "SAME" if cost == prior else "DRIFT"
            events.append((day, r["tenant"], r["row_ord"], r["asin_key"], cost, prior, action))
            found[key] = cost if prior is None else prior
        costs, mark = found, max([mark, *(r["purchase_day"] for r in kept)])
    return events


def check_events(spark, folder):
    found = [tuple(r) for r in history.sync_history_events(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(synced(spark, folder), key=str)


def test_sync_events_of_stored_tables(spark):
    check_events(spark, sf_dir("sf0.001"))


def test_sync_events_with_late_lines_and_late_costs(spark, backdated_folder):
    check_events(spark, backdated_folder)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_prep_announcements(spark, name):
    folder = sf_dir(name)
    lines = lines_of(spark, folder)
    tenants = {r["tenant"] for r in control.prep_tenants(sources.seller_registry(spark, folder)).collect()}
    dated = [r for r in lines if r["tenant"] in tenants and r["purchase_day"]]
    by_dates, runs, mark = defaultdict(list), defaultdict(list), dt.date(2000, 1, 1)
    for r in dated:
        by_dates[r["landed"], r["purchase_day"]].append(r)
    for day in days_of(lines):
        for landed, bought in by_dates:
            if landed <= day and bought >= mark:
                runs[landed, bought].append(day)
        mark = day
    expected = [
        (r["tenant"], r["row_ord"], r["purchase_day"], len(days), days[0] if days else None, days[-1] if days else None)
        for dates, rows in by_dates.items() for days in [runs[dates]] for r in rows
    ]
    assert sorted(map(tuple, history.prep_history_replay(spark, folder).collect()), key=str) == sorted(expected, key=str)


def check_versions(spark, folder):
    """Versions follow from the events: each run's first cost of a product fills all its rows."""
    rows = [r.asDict() for r in staged_catalog(spark, folder).collect()]
    skus = {(r["tenant"], r["asin_key"]): r["sku"] for r in sync.generated_skus(spark, folder).collect()}
    versions = {(r["tenant"], r["row_ord"]): [[r["asin"], r["sku"], r["cost"], None, None]] for r in rows}
    of_key, top = defaultdict(list), defaultdict(int)
    for r in rows:
        top[r["tenant"]] = max(top[r["tenant"]], r["row_ord"])
        if r["asin_key"] is not None:
            of_key[r["tenant"], r["asin_key"]].append(r["row_ord"])
    runs = defaultdict(list)
    for event in synced(spark, folder):
        runs[event[0]].append(event)
    for day, events in runs.items():
        first_cost, prior = {}, {}
        for _, tenant, _, asin, cost, before, action in events:
            key = tenant, asin
            if key not in prior:
                prior[key] = before
                if action == "NEW":
                    top[tenant] += 1
                    of_key[key].append(top[tenant])
                    versions[tenant, top[tenant]] = [[asin, skus[key], None, day, None]]
            if cost is not None:
                first_cost.setdefault(key, cost)
        for key, cost in first_cost.items():
            for row in of_key[key] if prior[key] is None else ():
                last = versions[key[0], row][-1]
                if last[3] == day:
                    last[2] = cost
                elif last[2] != cost:
                    last[4] = day
                    versions[key[0], row].append([*last[:2], cost, day, None])
    expected = [(*key, i, *version) for key, found in versions.items() for i, version in enumerate(found, 1)]
    found = [tuple(r) for r in history.catalog_history(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    last = sorted((r[0], r[1], r[3], r[4], r[5]) for r in found if r[7] is None)
    replayed = sync.catalog_sync_history_replay(spark, folder).select("tenant", "row_ord", "asin", "sku", "cost")
    assert sorted(last, key=str) == sorted(map(tuple, replayed.collect()), key=str)


def test_catalog_versions_of_stored_tables(spark):
    check_versions(spark, sf_dir("sf0.001"))


def test_catalog_versions_with_late_lines_and_late_costs(spark, backdated_folder):
    check_versions(spark, backdated_folder)


def test_catch_up_announces_what_daily_runs_missed_once(spark, tmp_path):
    folder, store = sf_dir("sf0.001"), str(tmp_path / "announced")
    found = history.prep_catch_up_run(spark, folder, str(tmp_path / "one"), store)
    announced = {(r["tenant"], r["row_ord"]) for r in history.prep_history_replay(spark, folder).collect() if r["manifests"]}
    every = {(r["tenant"], r["row_ord"]): r for r in prep.prep_manifest_rows(spark, folder).collect()}
    tenants = {r["tenant"] for r in control.prep_tenants(sources.seller_registry(spark, folder)).collect()}
    expected = [r for key, r in every.items() if key not in announced and key[0] in tenants]
    assert expected and sorted(map(tuple, found.collect())) == sorted(map(tuple, expected))
    assert history.prep_catch_up_run(spark, folder, str(tmp_path / "two"), store).count() == 0
    assert history.prep_catch_up_run(spark, folder, str(tmp_path / "three"), store).count() == 0
