"""Buy-sheet quality jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from sellerflow import sources
from sellerflow.operators import quality
from sellerflow.plans.ingest import write_staging
from sellerflow.plans.inputs import staged_buy_sheet
from sellerflow.session import new_run_folder


def buy_sheet_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per buy-sheet line and reason it cannot be used fully, with the raw cell."""
    return quality.rejects(staged_buy_sheet(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the staging table and, beside it, the quarantine of rejected lines; return the quarantine."""
    out = out or new_run_folder(spark, "buy_sheet_rejects")
    staging = write_staging(spark, folder, out)
    path = posixpath.join(out, "quarantine")
    quality.rejects(staging).write.mode("errorifexists").partitionBy("reason").parquet(path)
    schema = "tenant string, row_ord bigint, raw_value string, reason string"
    return spark.read.schema(schema).parquet(path).select("tenant", "row_ord", "reason", "raw_value")


def sheet_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: unreadable dates, blank and padded keys, junk costs and prices, restocks."""
    return quality.sheet_quality(staged_buy_sheet(spark, folder))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and sheet column: NULL, missing-token and blank cells."""
    return quality.missing_value_profile(sources.buy_sheet(spark, folder))


def duplicate_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines typed twice: same seller and content as an earlier line."""
    return quality.duplicate_lines(sources.buy_sheet(spark, folder))
