"""Skew-safe helpers against plain window versions, plus validation, snapshots and estimates."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from table_folders import sf_dir
from fixtures import template_headers, write_folder
from sellerflow import sources
from sellerflow.operators import analytics, backfill, catalog, control
from sellerflow.operators.estimate import suggest_costs
from sellerflow.operators.keys import first_per_key, ordinal_within
from sellerflow.operators.quality import duplicate_lines
from sellerflow.sources.tables import SHEET_TEXT_COLUMNS
from sellerflow.operators.staging import catalog_first_rows
from sellerflow.plans.inputs import staged_buy_sheet, staged_catalog


@pytest.fixture
def hot(spark):
    """A made-up table where one group holds most rows, with NULL values and repeats."""
    return spark.range(0, 20_000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % 1_000_003).alias("o"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(((F.col("id") * 31) % 5).cast("double")).alias("v"),
    )


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 97])
def test_ordinal_within_equals_row_number(spark, hot, rows_per_bucket):
    got = ordinal_within(hot, ["g"], "o", "n", rows_per_bucket=rows_per_bucket).select("g", "o", "n")
    want = hot.select("g", "o", (F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1).alias("n"))
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 89])
def test_count_changes_equals_lag(spark, hot, rows_per_bucket):
    vals = hot.filter(F.col("v").isNotNull())
    got = analytics.count_changes(vals, ["g"], "o", "v", rows_per_bucket=rows_per_bucket)
    prev = F.lag("v").over(Window.partitionBy("g").orderBy("o"))
    want = vals.withColumn("p", prev).groupBy("g").agg(
        F.count_if(F.col("p").isNotNull() & (F.col("p") != F.col("v"))).alias("changes")
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_first_per_key_keeps_nulls(spark, hot):
    got = first_per_key(hot, ["g"], "o", ["v"])
    w = Window.partitionBy("g").orderBy("o")
    want = hot.withColumn("r", F.row_number().over(w)).filter("r = 1").select("g", "o", "v")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_duplicate_lines_equal_window_version(spark):
    raw = sources.buy_sheet(spark, sf_dir("odd"))
    w = Window.partitionBy("tenant", *SHEET_TEXT_COLUMNS)
    want = raw.select("tenant", "row_ord", F.min("row_ord").over(w).alias("f"), F.count(F.lit(1)).over(w).alias("c"))
    want = want.filter(F.col("row_ord") > F.col("f"))
    assert rows_of_spark(duplicate_lines(raw)) == rows_of_spark(want)


def test_template_without_a_needed_header_is_rejected(spark, tmp_path):
    headers = [h for h in template_headers() if h["header"] != "Seller SKU"]
    folder = write_folder(str(tmp_path), headers=headers)
    slots = catalog.template_slots(sources.listing_headers(spark, folder)).collect()
    assert {r["slot"]: r["position"] for r in slots}["Seller SKU"] is None
    assert not any(r["ok"] for r in slots)
    with pytest.raises(catalog.InvalidListingTemplate):
        catalog.check_template(sources.listing_headers(spark, folder))


def test_sync_fails_without_sheets(spark, tmp_path):
    folder = write_folder(str(tmp_path), registry=[{"tenant": "t1", "sheet_ref": "  ", "email": "a@example.net"}])
    with pytest.raises(control.NoSyncTenants):
        control.sync_tenants(sources.seller_registry(spark, folder))


def test_export_needs_asin_and_cost_columns(spark):
    df = spark.createDataFrame([("x", "1")], "ASIN string, cost string")
    with pytest.raises(backfill.MissingExportColumns):
        backfill.require_columns(df)


def test_approximations_are_close(spark):
    folder = sf_dir("sf0.01")
    staged = staged_buy_sheet(spark, folder)
    exact = {r["tenant"]: r["n"] for r in staged.groupBy("tenant").agg(F.count_distinct("asin_key").alias("n")).collect()}
    for r in analytics.approx_products(staged).collect():
        assert abs(r["products"] - exact[r["tenant"]]) <= 0.05 * exact[r["tenant"]]
    costs = staged.filter(F.col("cost").isNotNull()).select("tenant", "cost")
    for r in analytics.approx_cost_quantiles(staged).collect():
        mine = costs.filter(F.col("tenant") == r["tenant"])
        n = mine.count()
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            share = mine.filter(F.col("cost") <= v).count() / n
            assert abs(share - q) <= 0.01


def test_cost_suggestions_on_held_out_lines(spark):
    folder = sf_dir("sf0.01")
    staged = staged_buy_sheet(spark, folder)
    costed = staged.filter(F.col("cost").isNotNull() & F.col("asin_key").isNotNull())
    held = F.xxhash64("tenant", "row_ord") % 10 == 0
    training = staged.filter(~(held & F.col("cost").isNotNull()))
    test = costed.filter(held)
    out = suggest_costs(test.drop("cost").withColumn("cost", F.lit(None).cast("double")), training,
                        catalog_first_rows(staged_catalog(spark, folder)))
    scored = out.join(test.select("tenant", "row_ord", F.col("cost").alias("truth")), ["tenant", "row_ord"])
    stats = scored.agg(
        F.avg(F.col("suggested_cost").isNotNull().cast("double")).alias("coverage"),
        F.percentile_approx(F.try_divide(F.abs(F.col("suggested_cost") - F.col("truth")), F.col("truth")), 0.5).alias("mape"),
    ).first()
    assert stats["coverage"] > 0.9
    assert stats["mape"] < 0.1


def test_cost_changes_need_no_broadcast_of_products(spark):
    plan = analytics.count_changes(spark.range(10).selectExpr("1 t", "id k", "id o", "1.0 v"), ["t", "k"], "o", "v")._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "strategy=broadcast" in line and "k#" in line.split("strategy")[0]] == []
