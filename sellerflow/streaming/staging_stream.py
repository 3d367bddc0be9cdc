"""Incremental staging: parse newly landed buy-sheet files into the typed staging table.

Each run appends only the files landed since the previous run, so the daily jobs can
read typed columns (``staging=`` in the pipeline runs) without re-parsing the whole
history. The Parquet file sink records committed files in its own log, so a lost
executor or a restart never adds a line twice; readers of the table go through that
log.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from sellerflow.operators.staging import STAGED_SCHEMA, stage_buy_sheet
from sellerflow.streaming.common import read_landed_lines


def update_staging(
    spark: SparkSession, landed: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append every not yet staged landed file to the staging table at ``table`` (partitioned by tenant)."""
    staged = stage_buy_sheet(read_landed_lines(spark, landed, max_files_per_trigger))
    query = (
        staged.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("tenant")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_staging_table(spark: SparkSession, table: str) -> DataFrame:
    """The staging table as committed by :func:`update_staging` (files listed in the sink's log)."""
    return spark.read.schema(STAGED_SCHEMA).parquet(table)


def staging_paths(root: str) -> tuple[str, str]:
    """(table, checkpoint) folders for a staging table kept under ``root``."""
    return posixpath.join(root, "staging"), posixpath.join(root, "_staging_checkpoint")
