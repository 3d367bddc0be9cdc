"""Column checks on the stored files, files per seller, and joins that survive a hot key."""

import csv
import io
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from sellerflow import sources
from sellerflow.operators.backfill import MissingExportColumns
from sellerflow.plans import backfill, prep, sync
from table_folders import sf_dir


@pytest.fixture
def folder(tmp_path):
    """A copy of the odd tables whose files a test may replace."""
    shutil.copytree(sf_dir("odd"), tmp_path / "tables")
    os.chmod(tmp_path / "tables", 0o755)
    return str(tmp_path / "tables")


def replaced(spark, folder, name, change):
    """The same tables with ``change`` applied to one of them."""
    path = f"{folder}/{name}.parquet"
    changed = change(spark.read.parquet(path)).toPandas()
    os.chmod(path, 0o644)
    changed.to_parquet(path, coerce_timestamps="us", row_group_size=5_000)
    return folder


def joined_parts(path):
    """A seller's parts, joined in name order."""
    return "".join(open(os.path.join(path, n), newline="").read() for n in sorted(os.listdir(path)) if n.startswith("part-"))


def test_absent_sheet_columns_get_defaults(spark, folder):
    replaced(spark, folder, "buy_sheet", lambda df: df.drop("size_color", "prep_notes"))
    rows = prep.conform_sheet_columns(spark, folder).select("size_color", "prep_notes").distinct().collect()
    assert [tuple(r) for r in rows] == [("N/A", "")]


def test_export_and_sheet_columns_resolve(spark):
    counts = {r["source"]: r["count"] for r in backfill.resolve_export_columns(spark, sf_dir("odd")).groupBy("source").count().collect()}
    assert counts == {"buy_sheet": sources.buy_sheet(spark, sf_dir("odd")).count(), "repricer_rows": sources.repricer_rows(spark, sf_dir("odd")).count()}


@pytest.mark.parametrize("job", [sync.classify_purchases, sync.catalog_lookup])
def test_hot_key_is_split(spark, folder, job):
    """One product of one seller with a third of all lines, which must not stay in one task."""
    def heated(df):
        one = df.where("purchase_date rlike '^2025-'").limit(1).drop("row_ord", "asin", "sale_price", "order_no")
        hot = one.withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(60_000)))).select(
            "*", (F.col("id") + 10_000_000).alias("row_ord"), F.when(F.col("id") % 3 == 0, "B0HOT").otherwise(F.concat(F.lit("B"), "id")).alias("asin"),
            F.lit("5").alias("sale_price"), F.sha2(F.col("id").cast("string"), 256).alias("order_no"),
        )
        return df.unionByName(hot.select(df.columns))

    replaced(spark, folder, "buy_sheet", heated)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.files.maxPartitionBytes": "200k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = job(spark, folder)
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert re.search(r"Join\(skew=true\)", plan)
