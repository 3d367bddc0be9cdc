"""Prep-center manifest jobs."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow import sources
from sellerflow.operators import catalog as cat
from sellerflow.operators import control
from sellerflow.operators.columns import conform_columns
from sellerflow.operators.prep import to_prep_manifest
from sellerflow.plans.inputs import mark_of, staged_buy_sheet
from sellerflow.sources.tables import SHEET_TEXT_COLUMNS, read_table

# The prep run dates its watermark by the seller's calendar; the older run used UTC.
PREP_ZONE = "America/New_York"
LEGACY_PREP_ZONE = "UTC"


def prep_manifest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every seller as the 16 manifest columns, no date filter or deduplication."""
    return to_prep_manifest(staged_buy_sheet(spark, folder))


def prep_batch(
    spark: SparkSession,
    folder: str,
    staged: DataFrame | None = None,
    watermarks: DataFrame | None = None,
    per_tenant: bool = False,
) -> tuple[DataFrame, DataFrame, dt.date]:
    """(prep tenants, their staged lines dated on or after the prep mark, the shared mark).

    With ``per_tenant`` each seller starts from its own 'prep/<tenant>' mark when it has
    one.
    """
    registry = sources.seller_registry(spark, folder)
    tenants = control.prep_tenants(registry)
    marks = watermarks if watermarks is not None else sources.watermarks(spark, folder)
    mark = control.shared_mark(marks, "prep")
    staged = staged if staged is not None else staged_buy_sheet(spark, folder)
    scoped = cat.for_tenants(staged, tenants)
    if per_tenant:
        own = control.resolve_watermarks(registry, marks, per_tenant=True)
        own = own.filter(F.col("pipeline") == "prep").select("tenant", F.col("mark").alias("_mark"))
        batch = (
            scoped.join(own, "tenant")
            .filter(F.col("purchase_day") >= F.col("_mark"))
            .drop("_mark")
        )
    else:
        batch = cat.since(scoped, mark)
    return tenants, batch, mark


def prep_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows of prep sellers' lines dated on or after the prep watermark."""
    _, batch, _ = prep_batch(spark, folder)
    return to_prep_manifest(batch)


def idle_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Prep sellers with no line dated on or after the prep watermark, with their latest date."""
    tenants = control.prep_tenants(sources.seller_registry(spark, folder))
    mark = mark_of(spark, folder, "prep")
    per_tenant = staged_buy_sheet(spark, folder).groupBy("tenant").agg(
        F.max("purchase_day").alias("last_day"),
        F.count_if(F.col("purchase_day") >= F.lit(mark)).alias("_since"),
    )
    joined = tenants.join(per_tenant, "tenant", "left")
    return joined.filter(F.coalesce("_since", F.lit(0)) == 0).select("tenant", "recipient", "last_day")


def next_mark_by_clock(run_ts: dt.datetime | None, zone: str) -> dt.date:
    """Calendar date of the run instant in ``zone`` (a naive instant is taken as UTC)."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(ZoneInfo(zone)).date()


def next_watermark_by_clock(
    spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, zone: str = PREP_ZONE
) -> DataFrame:
    """The prep watermark the next run starts from: the run's date in the sellers' time zone."""
    previous = mark_of(spark, folder, "prep")
    return spark.createDataFrame(
        [("*", previous, next_mark_by_clock(run_ts, zone))], "scope string, previous_mark date, next_mark date"
    )


def conform_sheet_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Buy-sheet lines with every sheet column present (absent ones defaulted) in sheet order."""
    return conform_columns(read_table(spark, folder, "buy_sheet"), SHEET_TEXT_COLUMNS, keep=("tenant", "row_ord"))
