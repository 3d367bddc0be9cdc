"""Catalog sync as purchase lines land, carrying the catalog between micro-batches.

Micro-batch n reads the newest committed catalog version not above n, classifies its
lines against it in arrival order (landed_at, then row_ord), writes its events and
listing rows, and commits catalog version n + 1 when it changed the catalog (a batch
without new products or filled costs commits nothing). Version 0 is the stored
catalog. A version holds only the rows its batch changed; reading merges them, and every
COMPACT_AFTER versions a whole catalog is written, so that reads stay short. A
batch replayed after a failure therefore reads the catalog from before itself and
rewrites the same outputs; the result does not depend on where batches split,
because a key's settled cost only moves from unknown to known and every earlier
purchase's effect is already in the catalog it reads.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow import sinks, sources
from sellerflow.operators import catalog as cat
from sellerflow.operators import control
from sellerflow.operators.staging import catalog_first_rows, stage_buy_sheet, stage_catalog
from sellerflow.session import new_run_folder
from sellerflow.sources.tables import table_path
from sellerflow.streaming.common import read_landed_lines, run_available, write_batch

ARRIVAL = "arrival"
COMPACT_AFTER = 20
EVENT_FIELDS = (
    "tenant", "row_ord", "asin_key", "sku", "product_name", "cost", "prior_cost", "action", "first_cost",
    "sale_price", ARRIVAL,
)
EVENT_SCHEMA = (
    "tenant string, row_ord bigint, asin_key string, sku string, product_name string, cost double, "
    "prior_cost double, action string, first_cost double, sale_price string, "
    "arrival struct<landed_at: timestamp_ntz, row_ord: bigint>"
)


def stream_events(batch: DataFrame, tenants: DataFrame, catalog: DataFrame, salt: str = "") -> DataFrame:
    """Classify one micro-batch of lines against the catalog it starts from, in arrival order.

    The stream's start date is fixed at the default mark, so late back-dated lines are
    classified when they land; lines without a readable date are left out.
    """
    staged = cat.since(stage_buy_sheet(batch), control.DEFAULT_MARK)
    purchases = cat.sync_purchases(cat.for_tenants(staged, tenants)).withColumn(
        ARRIVAL, F.struct("landed_at", "row_ord")
    )
    return cat.classify(purchases, catalog_first_rows(catalog), salt, order=ARRIVAL)


def start_sync_stream(
    spark: SparkSession, landed: str, registry: DataFrame, catalog: DataFrame, out: str, salt: str = "",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the sync stream over everything landed in ``landed`` so far (resumable).

    Outputs under ``out``: ``events/batch_id=n``, ``listing/batch_id=n`` and the
    catalog versions under ``catalog``.
    """
    tenants = control.sync_tenants(registry)
    catalog_root = posixpath.join(out, "catalog")
    if sinks.latest_version(spark, catalog_root) is None:
        sinks.write_snapshot(catalog.select(*cat.catalog_columns(catalog)), catalog_root, 0)
    lines = read_landed_lines(spark, landed, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        version = sinks.latest_version(session, catalog_root, before=batch_id + 1)
        before = stage_catalog(sinks.read_snapshot(session, catalog_root, version))
        events = stream_events(batch, tenants, before, salt).select(*EVENT_FIELDS)
        events_root = posixpath.join(out, "events")
        write_batch(events, events_root, batch_id)
        written = session.read.schema(EVENT_SCHEMA).parquet(posixpath.join(events_root, f"batch_id={batch_id}"))
        write_batch(cat.listing_rows(written), posixpath.join(out, "listing"), batch_id)
        changes = written.filter(
            (F.col("action") == "NEW") | ((F.col("action") == "FILL") & F.col("cost").isNotNull())
        )
        if changes.take(1):
            if len(sinks.changes_to(session, catalog_root, version)[1]) < COMPACT_AFTER:
                changed = cat.changed_rows(before, written, order=ARRIVAL)
                sinks.write_snapshot(changed, catalog_root, batch_id + 1, changed_by=("tenant", "row_ord"))
            else:
                after = cat.upsert_catalog(before, written, order=ARRIVAL).drop("appended")
                sinks.write_snapshot(after, catalog_root, batch_id + 1)

    run_available(lines, posixpath.join(out, "_checkpoint"), handle)


def catalog_sync_stream(spark: SparkSession, folder: str, out: str | None = None, salt: str = "") -> DataFrame:
    """Run the sync stream over the folder's buy sheet and return every classified line."""
    out = out or new_run_folder(spark, "catalog_sync_stream")
    start_sync_stream(
        spark, table_path(folder, "buy_sheet"), sources.seller_registry(spark, folder),
        sources.catalog_rows(spark, folder), out, salt,
    )
    events = spark.read.schema(EVENT_SCHEMA).parquet(posixpath.join(out, "events"))
    return events.select(
        "tenant", "row_ord", F.col("asin_key").alias("asin"), "sku", "product_name", "cost", "prior_cost", "action"
    )
