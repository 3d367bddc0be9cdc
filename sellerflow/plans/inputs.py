"""Staged inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sellerflow import sources
from sellerflow.operators import control
from sellerflow.operators.staging import stage_buy_sheet, stage_catalog, stage_repricer


def staged_buy_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The buy sheet with its parsed columns."""
    return stage_buy_sheet(sources.buy_sheet(spark, folder))


def staged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return stage_catalog(sources.catalog_rows(spark, folder))


def staged_repricer(spark: SparkSession, folder: str) -> DataFrame:
    return stage_repricer(sources.repricer_rows(spark, folder))


def mark_of(spark: SparkSession, folder: str, pipeline: str) -> dt.date:
    """The shared stored watermark of ``pipeline``, else 2000-01-01."""
    return control.shared_mark(sources.watermarks(spark, folder), pipeline)
