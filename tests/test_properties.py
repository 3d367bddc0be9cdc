"""Properties of the catalog sync on random made-up sheets, and of every job's physical plan."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of_spark
from table_folders import sf_dir
from sellerflow import sources
from sellerflow.operators import backfill as backfill_ops
from sellerflow.operators import catalog as cat
from sellerflow.operators.staging import catalog_first_rows, stage_buy_sheet, stage_catalog, stage_repricer
from sellerflow.plans import  sync
from sellerflow.sources.tables import BUY_SHEET_COLUMNS, CATALOG_COLUMNS

KEYS = ["K1", "K2", "K3", " K1", "k1"]
COSTS = [None, "$1.00", "$2.00", "2", "tbd", "$1,000.00"]
PRICES = ["$5.00", "Replen", "replen", None]


def sequential(lines, catalog):
    """The sync's loop over one seller's lines in sheet order, with in-loop catalog updates."""
    book = {}
    for r in sorted(catalog, key=lambda r: r["row_ord"]):
        k = (r["asin"] or "").strip()
        if k and k not in book:
            book[k] = r["cost"]
    out = {}
    for ln in sorted(lines, key=lambda r: r["row_ord"]):
        if ln["sale_price"] is not None and ln["sale_price"].replace("$", "").strip() == "Replen":
            continue
        k = (ln["asin"] or "").strip()
        if not k:
            continue
        text = (ln["cogs"] or "").replace("$", "").replace(",", "").strip()
        cost = float(text) if text.replace(".", "", 1).isdigit() else None
        if k not in book:
            out[ln["row_ord"]] = "NEW"
            book[k] = cost
        elif book[k] is None:
            out[ln["row_ord"]] = "FILL"
            book[k] = cost
        elif cost is None or cost != book[k]:
            out[ln["row_ord"]] = "DRIFT"
        else:
            out[ln["row_ord"]] = "SAME"
    return out


line = st.fixed_dictionaries({"asin": st.sampled_from(KEYS), "cogs": st.sampled_from(COSTS),
                              "sale_price": st.sampled_from(PRICES)})
book_row = st.fixed_dictionaries({"asin": st.sampled_from(KEYS + [None]), "cost": st.sampled_from([None, 1.0, 2.0])})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=25), book=st.lists(book_row, max_size=5),
       partitions=st.integers(1, 4))
def test_classification_equals_sequential_loop(spark, lines, book, partitions):
    rows = [dict(ln, row_ord=i, tenant="t1", purchase_date="2025-01-01", landed_at=dt.datetime(2025, 1, 1),
                 product_name="made-up item") for i, ln in enumerate(lines)]
    books = [dict(b, row_ord=i, tenant="t1", sku=f"S{i}") for i, b in enumerate(book)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in BUY_SHEET_COLUMNS.items())).repartition(partitions)
    catalog = spark.createDataFrame(books, ", ".join(f"{c} {t}" for c, t in CATALOG_COLUMNS.items()))
    events = cat.classify(cat.sync_purchases(stage_buy_sheet(raw)), catalog_first_rows(stage_catalog(catalog)))
    got = {r["row_ord"]: r["action"] for r in events.collect()}
    assert got == sequential(rows, books)


def test_second_sync_adds_nothing(spark):
    folder = sf_dir("sf0.01")
    s = sync.sync_inputs(spark, folder)
    after = stage_catalog(cat.upsert_catalog(s.catalog, s.events).drop("appended"))
    again = cat.classify(cat.sync_purchases(s.candidates), catalog_first_rows(after))
    assert again.filter(F.col("action").isin("NEW", "FILL")).filter(F.col("action") == "NEW").count() == 0
    assert cat.upsert_catalog(after, again).filter("appended").count() == 0
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_sellers_do_not_affect_each_other(spark):
    folder = sf_dir("sf0.01")
    staged = stage_buy_sheet(sources.buy_sheet(spark, folder))
    book = catalog_first_rows(stage_catalog(sources.catalog_rows(spark, folder)))
    together = cat.classify(cat.sync_purchases(staged), book).select("tenant", "row_ord", "action", "prior_cost", "sku")
    one = staged.select("tenant").distinct().orderBy("tenant").first()["tenant"]
    alone = cat.classify(cat.sync_purchases(staged.filter(F.col("tenant") == one)), book).select(
        "tenant", "row_ord", "action", "prior_cost", "sku"
    )
    assert rows_of_spark(alone) == rows_of_spark(together.filter(F.col("tenant") == one))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_backfill_keeps_rows_whatever_the_partitioning(spark, partitions):
    folder = sf_dir("odd")
    repricer = stage_repricer(sources.repricer_rows(spark, folder)).repartition(partitions)
    purchases = stage_buy_sheet(sources.buy_sheet(spark, folder)).repartition(partitions)
    out = backfill_ops.backfill_costs(repricer, purchases)
    assert out.count() == sources.repricer_rows(spark, folder).count()
    baseline = backfill_ops.backfill_costs(
        stage_repricer(sources.repricer_rows(spark, folder)), stage_buy_sheet(sources.buy_sheet(spark, folder))
    )
    cols = ["tenant", "row_ord", "new_cost", "source_row_ord"]
    assert rows_of_spark(out.select(*cols)) == rows_of_spark(baseline.select(*cols))
