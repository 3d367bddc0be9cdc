"""File-stream source for landed buy-sheet lines and an idempotent per-batch writer."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sellerflow.sources.tables import BUY_SHEET_COLUMNS

BUY_SHEET_SCHEMA = ", ".join(f"{c} {t}" for c, t in BUY_SHEET_COLUMNS.items())


def landed_path(path: str) -> str:
    """A directory of landed Parquet files as is; a single ``.parquet`` file as a glob matching only it."""
    if path.endswith(".parquet"):
        folder, name = posixpath.split(path)
        return posixpath.join(folder, "{" + name + "}")
    return path


def read_landed_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Buy-sheet lines as a stream of newly landed Parquet files, with the fixed buy-sheet schema."""
    reader = spark.readStream.schema(BUY_SHEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed_path(path))


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``<root>/batch_id=<n>``, replacing a replayed batch's files.

    The batch folder is the unit of output: a batch that is replayed after a failure
    rewrites the same folder, so every input line appears exactly once.
    """
    df.write.mode("overwrite").format(fmt).save(posixpath.join(root, f"batch_id={batch_id}"))


def run_available(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> None:
    """Process everything landed so far in micro-batches, then stop (restartable from ``checkpoint``)."""
    writer = (
        stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
