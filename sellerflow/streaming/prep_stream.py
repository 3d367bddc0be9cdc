"""Prep manifest rows as purchase lines land, each line exactly once across restarts.

Unlike the daily batch run, which filters by a watermark that moves every day and so
misses lines typed weeks late, the stream tracks progress by landed file and keeps one
start date fixed when it is first started: late back-dated lines are picked up.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow import sinks, sources
from sellerflow.operators import catalog as cat
from sellerflow.operators import control
from sellerflow.operators.prep import MANIFEST_COLUMNS, MANIFEST_FIELDS, to_prep_manifest
from sellerflow.operators.staging import stage_buy_sheet
from sellerflow.session import new_run_folder
from sellerflow.sources.tables import table_path
from sellerflow.streaming.common import read_landed_lines, run_available, write_batch

MANIFEST_SCHEMA = "tenant string, row_ord bigint, " + ", ".join(f"{c} string" for c in MANIFEST_FIELDS)


def fixed_start(spark: SparkSession, out: str, watermarks: DataFrame, pipeline: str) -> dt.date:
    """The stream's start date: the stored shared mark when first started, kept in ``out`` after that."""
    marker = posixpath.join(out, "_start")
    if sinks.path_exists(spark, marker):
        return dt.date.fromisoformat(sinks.read_marker(spark, marker).strip())
    start = control.shared_mark(watermarks, pipeline)
    sinks.write_marker(spark, marker, start.isoformat())
    return start


def start_prep_stream(
    spark: SparkSession, landed: str, registry: DataFrame, watermarks: DataFrame, out: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the prep stream over everything landed in ``landed`` so far (resumable).

    Per micro-batch it writes ``manifest/batch_id=n`` (Parquet rows), per-seller quoted
    CSV files under ``manifests/batch_id=n`` and the count of unreadable dates under
    ``bad_dates/batch_id=n``.
    """
    start = fixed_start(spark, out, watermarks, "prep")
    tenants = control.prep_tenants(registry)
    lines = read_landed_lines(spark, landed, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage_buy_sheet(batch)
        rows = to_prep_manifest(cat.since(cat.for_tenants(staged, tenants), start))
        write_batch(rows, posixpath.join(out, "manifest"), batch_id)
        written = batch.sparkSession.read.parquet(posixpath.join(out, "manifest", f"batch_id={batch_id}"))
        csv_root = posixpath.join(out, "manifests", f"batch_id={batch_id}")
        sinks.write_tenant_csv(written, csv_root, MANIFEST_COLUMNS, quote_all=True, mode="overwrite")
        # Reads the dates again: keeping all cells of the batch in memory would take far more than its files.
        bad = staged.agg(F.count_if(F.col("purchase_ts").isNull()).alias("bad_dates"), F.count(F.lit(1)).alias("rows"))
        write_batch(bad.withColumn("batch_id", F.lit(batch_id)), posixpath.join(out, "bad_dates"), batch_id)

    run_available(lines, posixpath.join(out, "_checkpoint"), handle)


def prep_manifest_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the prep stream over the folder's buy sheet and return every manifest row it produced."""
    out = out or new_run_folder(spark, "prep_manifest_stream")
    start_prep_stream(
        spark, table_path(folder, "buy_sheet"), sources.seller_registry(spark, folder),
        sources.watermarks(spark, folder), out,
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(posixpath.join(out, "manifest")).select(
        "tenant", "row_ord", *MANIFEST_FIELDS
    )
