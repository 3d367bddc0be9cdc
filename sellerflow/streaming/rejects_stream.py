"""Quarantine of unusable purchase lines as files land, each line and reason once across restarts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from sellerflow.operators.quality import rejects
from sellerflow.operators.staging import stage_buy_sheet
from sellerflow.session import new_run_folder
from sellerflow.sources.tables import table_path
from sellerflow.streaming.common import read_landed_lines, run_available, write_batch

REJECT_SCHEMA = "tenant string, row_ord bigint, reason string, raw_value string"


def start_rejects_stream(spark: SparkSession, landed: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Append each micro-batch's rejects to ``<out>/rejects`` (one folder per batch, replay-safe)."""
    lines = read_landed_lines(spark, landed, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rejects(stage_buy_sheet(batch)), posixpath.join(out, "rejects"), batch_id)

    run_available(lines, posixpath.join(out, "_checkpoint"), handle)


def purchase_rejects_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the quarantine stream over the folder's buy sheet and return the quarantine table."""
    out = out or new_run_folder(spark, "purchase_rejects_stream")
    start_rejects_stream(spark, table_path(folder, "buy_sheet"), out)
    return spark.read.schema(REJECT_SCHEMA).parquet(posixpath.join(out, "rejects")).select(
        "tenant", "row_ord", "reason", "raw_value"
    )
