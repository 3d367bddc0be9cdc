"""Per-seller counts of landed purchase lines by landing day, kept current as files land."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions import strip_ws
from sellerflow.operators.staging import stage_buy_sheet
from sellerflow.session import new_run_folder
from sellerflow.sources.tables import table_path
from sellerflow.streaming.common import read_landed_lines, run_available, write_batch

DAILY_SCHEMA = "tenant string, landed_day date, lines bigint, bad_dates bigint, blank_keys bigint, batch_id bigint"


def daily_counts(staged: DataFrame) -> DataFrame:
    """tenant, landed_day, lines, bad_dates (unreadable dates), blank_keys (asin NULL or blank)."""
    blank = F.col("asin").isNull() | (strip_ws("asin") == "")
    return staged.groupBy("tenant", F.to_date("landed_at").alias("landed_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("purchase_ts").isNull()).alias("bad_dates"),
        F.count_if(blank).alias("blank_keys"),
    )


def start_daily_stream(spark: SparkSession, landed: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Keep per-seller daily counts of landed lines as a stateful streaming aggregation.

    Every line is counted once however late it lands: there is no event-time cut-off,
    and the state holds one row per seller and calendar day. Each micro-batch writes
    the (tenant, day) rows whose totals changed to ``<out>/updates/batch_id=n``.
    """
    counts = daily_counts(stage_buy_sheet(read_landed_lines(spark, landed, max_files_per_trigger)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_batch(stamped, posixpath.join(out, "updates"), batch_id)

    run_available(counts, posixpath.join(out, "_checkpoint"), handle, output_mode="update")


def current_daily_table(spark: SparkSession, out: str) -> DataFrame:
    """The daily table as of the last micro-batch: per (tenant, day) its most recent update."""
    updates = spark.read.schema(DAILY_SCHEMA).parquet(posixpath.join(out, "updates"))
    latest = updates.groupBy("tenant", "landed_day").agg(
        F.max(F.struct("batch_id", "lines", "bad_dates", "blank_keys")).alias("_u")
    )
    return latest.select("tenant", "landed_day", "_u.lines", "_u.bad_dates", "_u.blank_keys")


def landed_rows_daily_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the daily-count stream over the folder's buy sheet and return the daily table."""
    out = out or new_run_folder(spark, "landed_rows_daily_stream")
    start_daily_stream(spark, table_path(folder, "buy_sheet"), out)
    return current_daily_table(spark, out)
